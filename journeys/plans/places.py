"""Where things happen: a map of demand, and orders found again by time and place."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from journeys.functions.columns import epoch_micros, strip_whitespace, valid_point, wkt_point_lat, wkt_point_lon
from journeys.operators import orders as ops
from journeys.operators.attribution import hit_moments
from journeys.operators.outcomes import rollup_for
from journeys.operators.proximity import join_nearby
from journeys.plans.orders import ORDERS_WITHOUT_SESSION_SQL, PARSE_DROPOFF_POINTS_SQL, TRANSACTIONS_WITHOUT_BACKEND_SQL
from journeys.plans.outcomes import SESSION_ROLLUP_SQL, haversine_sql
from journeys.plans.sessions import SESSION_KEY_SQL
from journeys.profiles import WAREHOUSE
from journeys.sources.tables import backend_orders, session_export

NO_ORDER_IDS = ("", "(not set)")


def link_unmatched_orders(spark: SparkSession, folder: str, km: float = 2.0, minutes: int = 30) -> DataFrame:
    """For backend orders that no session knows, the shop transaction they probably are.

    Candidates are transactions without a backend record, made up to ``minutes`` before the order was recorded by a session
    whose checkout lies within ``km`` of the drop-off. The latest of them is taken; ``candidates`` tells how many there were.
    """
    sessions, orders = session_export(spark, folder), backend_orders(spark, folder)
    lost = ops.orders_without_session(orders, sessions).select("backendOrderId").distinct()
    points = orders.select(
        "backendOrderId",
        "frontendOrderId",
        epoch_micros("orderTimestamp").alias("us"),
        wkt_point_lon("geopointDropoff").alias("lon"),
        wkt_point_lat("geopointDropoff").alias("lat"),
    )
    points = points.where(valid_point("lon", "lat")).distinct().join(lost, "backendOrderId", "left_semi")

    unknown = ops.transactions_without_backend(sessions, orders).select("transactionId")
    made = hit_moments(sessions, "transactionId").groupBy("session", "transactionId").agg((F.min("moment") * 1000).alias("us"))
    made = made.where(~strip_whitespace("transactionId").isin(*NO_ORDER_IDS)).join(unknown, "transactionId", "left_semi")
    ends = rollup_for(sessions, WAREHOUSE).select("session", F.col("end_lon").alias("lon"), F.col("end_lat").alias("lat"))
    made = made.join(ends.where("lon IS NOT NULL"), "session")

    pairs = join_nearby(points, made, km, minutes * 60_000_000)
    best = F.min(F.struct("gap_us", "right.transactionId", "right.session", "distance_km")).alias("best")
    found = pairs.groupBy("left.backendOrderId", "left.frontendOrderId").agg(best, F.count(F.lit(1)).alias("candidates"))
    return found.select(
        "backendOrderId",
        "frontendOrderId",
        "best.session",
        "best.transactionId",
        (F.col("best.gap_us") / 1e6).alias("gap_seconds"),
        "best.distance_km",
        "candidates",
    )


LINK_UNMATCHED_ORDERS_SQL = f"""
WITH lost AS (
  SELECT DISTINCT o.backendOrderId, o.frontendOrderId, epoch_us(o.orderTimestamp) AS us, p.dropoff_lon AS lon, p.dropoff_lat AS lat
  FROM ({ORDERS_WITHOUT_SESSION_SQL}) o JOIN ({PARSE_DROPOFF_POINTS_SQL}) p USING (backendOrderId) WHERE p.valid),
made AS (
  SELECT {SESSION_KEY_SQL} AS session, u.h.transactionId AS tid, min(visitStartTime * 1000 + u.h.time) * 1000 AS us
  FROM session_export, unnest(hit) AS u(h)
  WHERE u.h.time IS NOT NULL AND u.h.transactionId IN (SELECT transactionId FROM ({TRANSACTIONS_WITHOUT_BACKEND_SQL}))
    AND regexp_replace(u.h.transactionId, '^[ \\t\\n\\r\\f\\x0B]+|[ \\t\\n\\r\\f\\x0B]+$', '', 'g') NOT IN ('', '(not set)')
  GROUP BY 1, 2),
pairs AS (
  SELECT lost.*, m.session, m.tid, lost.us - m.us AS gap, {haversine_sql('lost.lon', 'lost.lat', 'r.end_lon', 'r.end_lat')} AS km
  FROM lost JOIN made m ON lost.us - m.us BETWEEN 0 AND 1800000000 JOIN ({SESSION_ROLLUP_SQL}) r ON r.session = m.session),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY backendOrderId ORDER BY gap, tid, session) AS nth,
         count(*) OVER (PARTITION BY backendOrderId) AS n
  FROM pairs WHERE km <= 2)
SELECT backendOrderId, frontendOrderId, session, tid AS transactionId, gap / 1e6 AS gap_seconds, km AS distance_km,
       CAST(n AS BIGINT) AS candidates
FROM ranked WHERE nth = 1
"""

#: Cells of the map per degree.
CELLS = 64


def demand_map(spark: SparkSession, folder: str) -> DataFrame:
    """How many sessions browse, check out and order, and how many deliveries arrive, in each cell of the map."""
    kinds = ("browsing", "checkouts", "orders", "deliveries")

    def point(lon: str, lat: str, *counts) -> F.Column:
        return F.struct(F.col(lon).alias("lon"), F.col(lat).alias("lat"), *[F.lit(c).cast("bigint").alias(k) for c, k in zip(counts, kinds)])

    ordered = F.col("transactionId").isNotNull().cast("int")
    rollup = rollup_for(session_export(spark, folder), WAREHOUSE)
    points = rollup.select(F.inline(F.array(point("start_lon", "start_lat", 1, 0, 0, 0), point("end_lon", "end_lat", 0, 1, ordered, 0))))
    dropoffs = backend_orders(spark, folder).where("status_id = 24").select(
        wkt_point_lon("geopointDropoff").alias("lon"), wkt_point_lat("geopointDropoff").alias("lat")
    )
    dropoffs = dropoffs.where(valid_point("lon", "lat")).select(point("lon", "lat", 0, 0, 0, 1).alias("p")).select("p.*")
    points = points.where("lon IS NOT NULL AND lat IS NOT NULL").unionByName(dropoffs)
    cells = [F.floor(F.col(axis) * CELLS).alias(name) for axis, name in (("lon", "cell_x"), ("lat", "cell_y"))]
    return points.groupBy(*cells).agg(*[F.sum(k).alias(k) for k in kinds])


DEMAND_MAP_SQL = f"""
WITH r AS ({SESSION_ROLLUP_SQL}),
points AS (
  SELECT start_lon AS x, start_lat AS y, 1 AS b, 0 AS c, 0 AS o, 0 AS d FROM r WHERE start_lon IS NOT NULL
  UNION ALL SELECT end_lon, end_lat, 0, 1, CASE WHEN transactionId IS NULL THEN 0 ELSE 1 END, 0 FROM r WHERE end_lon IS NOT NULL
  UNION ALL SELECT dropoff_lon, dropoff_lat, 0, 0, 0, 1 FROM ({PARSE_DROPOFF_POINTS_SQL}) JOIN backend_orders USING (backendOrderId)
            WHERE valid AND status_id = 24)
SELECT CAST(floor(x * 64) AS BIGINT) AS cell_x, CAST(floor(y * 64) AS BIGINT) AS cell_y, CAST(sum(b) AS BIGINT) AS browsing,
       CAST(sum(c) AS BIGINT) AS checkouts, CAST(sum(o) AS BIGINT) AS orders, CAST(sum(d) AS BIGINT) AS deliveries
FROM points GROUP BY 1, 2
"""

"""What visitors do over time: where they came from, where they get deliveries, and whether they return."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from journeys.functions.columns import great_circle_km, valid_point, wkt_point_lat, wkt_point_lon
from journeys.operators import attribution
from journeys.plans.orders import PARSE_DROPOFF_POINTS_SQL
from journeys.plans.outcomes import haversine_sql
from journeys.sources.tables import backend_orders, session_export

DELIVERED = 24


def _backend_ids(orders: DataFrame) -> DataFrame:
    """Each frontend id that reached the backend, and whether any of its records is delivered."""
    with_id = orders.where(F.col("frontendOrderId").isNotNull())
    delivered = F.coalesce(F.max(F.col("status_id") == DELIVERED), F.lit(False))
    return with_id.groupBy(F.col("frontendOrderId").alias("transactionId")).agg(delivered.alias("delivered"))


def referrer_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Credit each order to the site its visitor last came from, at the order or before it, in any session.

    Each referrer has a row, with its visitors. Orders without an earlier referrer have the row NULL.
    """
    sessions = session_export(spark, folder)
    touches = attribution.referrer_touches(sessions)
    orders = attribution.visitor_transactions(sessions).join(_backend_ids(backend_orders(spark, folder)), "transactionId")
    credited = attribution.with_latest(orders, touches, "referrer").groupBy("referrer").agg(
        F.lit(0).cast("bigint").alias("visitors"),
        F.count(F.lit(1)).alias("orders"),
        F.count(F.when(F.col("delivered"), 1)).alias("delivered_orders"),
    )
    none = F.lit(0).cast("bigint")
    visitors = touches.groupBy("referrer").agg(
        F.count_distinct("fullvisitorid").alias("visitors"), none.alias("orders"), none.alias("delivered_orders")
    )
    counts = ("visitors", "orders", "delivered_orders")
    return visitors.unionByName(credited).groupBy("referrer").agg(*[F.sum(c).alias(c) for c in counts])


REFERRER_ATTRIBUTION_SQL = """
WITH hits AS (
  SELECT fullvisitorid, visitStartTime * 1000 + u.h.time AS moment, u.h.transactionId AS tid, u.h.customDimensions AS dims
  FROM session_export, unnest(hit) AS u(h) WHERE u.h.time IS NOT NULL),
touches AS (
  SELECT DISTINCT fullvisitorid, moment, lower(regexp_extract(c.d.value, '://([^/?#:]*)', 1)) AS referrer
  FROM hits, unnest(dims) AS c(d) WHERE c.d.index = 25 AND regexp_extract(c.d.value, '://([^/?#:]*)', 1) <> ''),
placed AS (
  SELECT fullvisitorid, tid, min(moment) AS moment,
         EXISTS (SELECT 1 FROM backend_orders b WHERE b.frontendOrderId = tid AND b.status_id = 24) AS delivered
  FROM hits WHERE tid IN (SELECT frontendOrderId FROM backend_orders WHERE frontendOrderId IS NOT NULL) GROUP BY 1, 2),
credited AS (
  SELECT delivered, (SELECT t.referrer FROM touches t WHERE t.fullvisitorid = p.fullvisitorid AND t.moment <= p.moment
                     ORDER BY t.moment DESC, t.referrer LIMIT 1) AS referrer
  FROM placed p),
counts AS (
  SELECT referrer, count(DISTINCT fullvisitorid) AS visitors, 0 AS orders, 0 AS delivered FROM touches GROUP BY 1
  UNION ALL SELECT referrer, 0, count(*), count(*) FILTER (WHERE delivered) FROM credited GROUP BY 1)
SELECT referrer, CAST(sum(visitors) AS BIGINT) AS visitors, CAST(sum(orders) AS BIGINT) AS orders,
       CAST(sum(delivered) AS BIGINT) AS delivered_orders
FROM counts GROUP BY 1
"""


def visitor_address_history(spark: SparkSession, folder: str, moved_km: float = 2.0) -> DataFrame:
    """The places a visitor's deliveries went to, in order: one row per stay.

    A stay ends when a drop-off lies more than ``moved_km`` from the one just before; small moves continue it, even
    where they add up.
    """
    sessions, orders = session_export(spark, folder), backend_orders(spark, folder)
    ids = sessions.select("fullvisitorid", F.explode("hit.transactionId").alias("transactionId"))
    ids = ids.where(F.col("transactionId").isNotNull()).distinct()
    lon, lat = wkt_point_lon("geopointDropoff"), wkt_point_lat("geopointDropoff")
    delivered = orders.where((F.col("status_id") == DELIVERED) & valid_point(lon, lat)).select(
        "backendOrderId", F.col("frontendOrderId").alias("transactionId"), "orderTimestamp", lon.alias("lon"), lat.alias("lat")
    )
    in_time = Window.partitionBy("fullvisitorid").orderBy("orderTimestamp", "backendOrderId")
    moved = great_circle_km(F.lag("lon").over(in_time), F.lag("lat").over(in_time), "lon", "lat")
    steps = ids.join(delivered, "transactionId").withColumn("moved_km", moved)
    new_stay = F.when(F.col("moved_km").isNull() | (F.col("moved_km") > moved_km), 1).otherwise(0)
    steps = steps.withColumn("stay", F.sum(new_stay).over(in_time.rowsBetween(Window.unboundedPreceding, 0)))
    first = F.min(F.struct("orderTimestamp", "backendOrderId", "lon", "lat", "moved_km")).alias("first")
    stays = steps.groupBy("fullvisitorid", "stay").agg(
        first, F.max("orderTimestamp").alias("last_order"), F.count(F.lit(1)).alias("deliveries")
    )
    return stays.select(
        "fullvisitorid",
        "stay",
        F.col("first.orderTimestamp").alias("first_order"),
        "last_order",
        "deliveries",
        "first.lon",
        "first.lat",
        "first.moved_km",
    )


VISITOR_ADDRESS_HISTORY_SQL = f"""
WITH ids AS (
  SELECT DISTINCT fullvisitorid, u.h.transactionId AS tid FROM session_export, unnest(hit) AS u(h)
  WHERE u.h.transactionId IS NOT NULL),
points AS ({PARSE_DROPOFF_POINTS_SQL}),
steps AS (
  SELECT fullvisitorid, orderTimestamp, backendOrderId, dropoff_lon AS lon, dropoff_lat AS lat,
         lag(dropoff_lon) OVER w AS lon0, lag(dropoff_lat) OVER w AS lat0
  FROM ids JOIN backend_orders ON frontendOrderId = tid JOIN points USING (backendOrderId) WHERE valid AND status_id = 24
  WINDOW w AS (PARTITION BY fullvisitorid ORDER BY orderTimestamp, backendOrderId)),
moves AS (SELECT *, {haversine_sql('lon0', 'lat0', 'lon', 'lat')} AS km FROM steps),
stays AS (
  SELECT *, count(*) FILTER (WHERE km IS NULL OR km > 2)
    OVER (PARTITION BY fullvisitorid ORDER BY orderTimestamp, backendOrderId ROWS UNBOUNDED PRECEDING) AS stay
  FROM moves)
SELECT fullvisitorid, CAST(stay AS BIGINT) AS stay, min(orderTimestamp) AS first_order, max(orderTimestamp) AS last_order,
       CAST(count(*) AS BIGINT) AS deliveries, first(lon ORDER BY orderTimestamp, backendOrderId) AS lon,
       first(lat ORDER BY orderTimestamp, backendOrderId) AS lat, first(km ORDER BY orderTimestamp, backendOrderId) AS moved_km
FROM stays GROUP BY 1, 2
"""

#: Day 0 of the calendar was a Thursday, so weeks that start on Monday begin three days earlier.
_FIRST_MONDAY = -3


def _week(seconds: Column) -> Column:
    """Number of the week, from Monday 00:00 UTC, that an epoch time lies in."""
    return F.floor((F.floor(seconds / 86400) - _FIRST_MONDAY) / 7)


def visitor_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Of the visitors whose first visit was in the same week, how many return, and order, in each later week.

    Visits are reduced to one row per visitor and week before anything else, so a
    visitor's activity doesn't matter.
    """
    visits = session_export(spark, folder).select("fullvisitorid", _week(F.col("visitStartTime")).alias("week"), "hit.transactionId")
    ordering = visits.select("fullvisitorid", "week", F.explode("transactionId").alias("transactionId")).distinct()
    ordering = ordering.join(_backend_ids(backend_orders(spark, folder)), "transactionId")
    weeks = visits.select("fullvisitorid", "week", F.lit(False).alias("ordered")).unionByName(
        ordering.select("fullvisitorid", "week", F.lit(True).alias("ordered"))
    )
    weeks = weeks.groupBy("fullvisitorid", "week").agg(F.max("ordered").alias("ordered"))
    cohort = F.min("week").over(Window.partitionBy("fullvisitorid"))
    counts = weeks.withColumn("cohort", cohort).groupBy("cohort", (F.col("week") - F.col("cohort")).alias("weeks_later")).agg(
        F.count(F.lit(1)).alias("visitors"), F.count(F.when(F.col("ordered"), 1)).alias("ordering_visitors")
    )
    # All visitors of a cohort are there in its first week.
    everyone = F.max("visitors").over(Window.partitionBy("cohort"))
    return counts.select(
        F.date_from_unix_date((F.col("cohort") * 7 + _FIRST_MONDAY).cast("int")).alias("cohort_week"),
        "weeks_later",
        "visitors",
        "ordering_visitors",
        (F.col("visitors") / everyone).alias("returning_share"),
    )


VISITOR_RETENTION_SQL = """
WITH visits AS (
  SELECT fullvisitorid, CAST(date_trunc('week', make_timestamp(visitStartTime * 1000000)) AS DATE) AS week, hit FROM session_export),
ordering AS (
  SELECT DISTINCT fullvisitorid, week FROM visits, unnest(hit) AS u(h)
  WHERE u.h.transactionId IN (SELECT frontendOrderId FROM backend_orders WHERE frontendOrderId IS NOT NULL)),
weeks AS (
  SELECT DISTINCT fullvisitorid, week, (fullvisitorid, week) IN (SELECT (fullvisitorid, week) FROM ordering) AS ordered FROM visits),
cohorts AS (SELECT *, min(week) OVER (PARTITION BY fullvisitorid) AS cohort_week FROM weeks)
SELECT cohort_week, CAST((week - cohort_week) // 7 AS BIGINT) AS weeks_later, CAST(count(*) AS BIGINT) AS visitors,
       CAST(count(*) FILTER (WHERE ordered) AS BIGINT) AS ordering_visitors,
       count(*) / (SELECT count(DISTINCT fullvisitorid) FROM cohorts o WHERE o.cohort_week = c.cohort_week) AS returning_share
FROM cohorts c GROUP BY 1, 2
"""

"""Orders and answers traced back: what the reports miss, how orders came about, and what callers didn't see."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from journeys.functions.columns import delivered_with_dropoff, epoch_micros, great_circle_km, over_threshold, session_key, valid_point
from journeys.operators.attribution import with_latest, with_totals
from journeys.operators.funnel import funnel_hits, session_rollup
from journeys.operators.outcomes import rollup_for
from journeys.operators.pivot import pivot_dimensions, pivot_hits
from journeys.operators.sequences import frequent_paths
from journeys.operators.sessions import hit_fields
from journeys.plans.outcomes import SESSION_ROLLUP_SQL, haversine_sql
from journeys.plans.nested import HIT_PIVOT_NUMERIC_SQL
from journeys.plans.sessions import SESSION_KEY_SQL
from journeys.profiles import WAREHOUSE
from journeys.sources.sinks import stored
from journeys.sources.tables import backend_orders, session_export, visitor_requests


def _recorded(orders: DataFrame) -> DataFrame:
    """Each order id that reached the backend: when first, and whether one of its records is a delivery to a known place."""
    with_id = orders.where(F.col("frontendOrderId").isNotNull())
    return with_id.groupBy(F.col("frontendOrderId").alias("transactionId")).agg(
        F.min(epoch_micros("orderTimestamp")).alias("recorded"), F.max(delivered_with_dropoff()).alias("delivered")
    )


def missed_order_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Orders that no outcome report has, with the outcome that the located hit nearest to the order suggests.

    The reports need a located funnel hit, and take one order of each session. Here a session's
    hits are passed once in each direction, so that each order meets the last place before it and the first after it.
    """
    sessions = session_export(spark, folder)
    hits = sessions.select("fullvisitorid", session_key().alias("session"), F.explode(hit_fields(sessions, "hitNumber", "transactionId")).alias("h"))
    orders = hits.where(F.col("h.transactionId").isNotNull()).groupBy("session", F.col("h.transactionId").alias("transactionId"))
    orders = orders.agg(F.max("fullvisitorid").alias("fullvisitorid"), F.min("h.hitNumber").alias("order_hit"))
    orders = orders.join(_recorded(backend_orders(spark, folder)), "transactionId")

    pivoted = pivot_hits(sessions, WAREHOUSE)
    rollup = stored(session_rollup(funnel_hits(pivoted, WAREHOUSE), WAREHOUSE).select("session", "transactionId", "start_lon", "start_lat"))
    missed = stored(orders.join(rollup, ["session", "transactionId"], "left_anti"))

    place = F.struct("hitNumber", "lon", "lat").alias("place")
    places = pivoted.where(F.col("hitNumber").isNotNull() & valid_point("lon", "lat")).select("session", F.col("hitNumber").alias("at"), place)
    places = places.join(missed.select("session"), "session", "left_semi")
    steps = missed.select("session", F.col("order_hit").alias("at"), F.struct("*").alias("order"))
    steps = steps.unionByName(places, allowMissingColumns=True)

    def nearest(at: Column) -> Column:
        """The last place passed before the order, in the direction that ``at`` gives, led by how far off it is."""
        way = Window.partitionBy("session").orderBy(at, F.col("order").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
        passed = F.last("place", ignorenulls=True).over(way)
        gap = F.abs(passed["hitNumber"] - F.col("at")).alias("gap")
        return F.when(gap.isNotNull(), F.struct(gap, passed["hitNumber"].alias("hit"), passed["lon"].alias("lon"), passed["lat"].alias("lat")))

    near = steps.select("order", nearest(F.col("at").asc()).alias("before"), nearest(F.col("at").desc()).alias("after"))
    near = near.where(F.col("order").isNotNull()).select("order.*", F.least("before", "after").alias("near"))
    moved = great_circle_km("start_lon", "start_lat", "near.lon", "near.lat")
    return near.join(rollup.drop("transactionId"), "session", "left").select(
        "session",
        "fullvisitorid",
        "transactionId",
        "order_hit",
        F.col("near.hit").alias("place_hit"),
        "near.lon",
        "near.lat",
        moved.alias("moved_km"),
        over_threshold(moved, WAREHOUSE.threshold_km).alias("address_changed"),
        F.col("delivered").alias("order_delivered"),
    )


MISSED_ORDER_OUTCOMES_SQL = f"""
WITH rollup AS ({SESSION_ROLLUP_SQL}),
orders AS (
  SELECT {SESSION_KEY_SQL} AS session, fullvisitorid, u.h.transactionId AS tid, min(u.h.hitNumber) AS order_hit
  FROM session_export, unnest(hit) AS u(h)
  WHERE u.h.transactionId IN (SELECT frontendOrderId FROM backend_orders WHERE frontendOrderId IS NOT NULL) GROUP BY 1, 2, 3),
missed AS (SELECT * FROM orders o WHERE NOT EXISTS (SELECT 1 FROM rollup r WHERE r.session = o.session AND r.transactionId = o.tid)),
located AS (
  SELECT session, hitNumber, lon, lat FROM ({HIT_PIVOT_NUMERIC_SQL}) WHERE hitNumber IS NOT NULL AND abs(lat) <= 90 AND abs(lon) <= 180),
ranked AS (
  SELECT m.*, l.hitNumber AS place_hit, l.lon, l.lat,
         row_number() OVER (PARTITION BY m.session, m.tid ORDER BY abs(l.hitNumber - m.order_hit), l.hitNumber) AS nth
  FROM missed m LEFT JOIN located l ON l.session = m.session AND m.order_hit IS NOT NULL),
measured AS (
  SELECT k.*, {haversine_sql('r.start_lon', 'r.start_lat', 'k.lon', 'k.lat')} AS km
  FROM ranked k LEFT JOIN rollup r ON r.session = k.session WHERE nth = 1)
SELECT session, fullvisitorid, tid AS transactionId, order_hit, place_hit, lon, lat, km AS moved_km, coalesce(km > 2, false) AS address_changed,
       tid IN (SELECT frontendOrderId FROM backend_orders
               WHERE frontendOrderId IS NOT NULL AND status_id = 24 AND geopointDropoff IS NOT NULL) AS order_delivered
FROM measured
"""


def order_journeys(spark: SparkSession, folder: str) -> DataFrame:
    """For each session with orders, the visits that led to it: those since the visitor's previous session with orders.

    Each visit looks ahead for the next session with orders, hour by hour, so that a visitor
    with very many visits isn't handled in one piece.
    """
    sessions = session_export(spark, folder)
    ids = sessions.select("fullvisitorid", "visitStartTime", F.explode("hit.transactionId").alias("transactionId"))
    first = ids.where(F.col("transactionId").isNotNull()).groupBy("fullvisitorid", "transactionId").agg(F.min("visitStartTime").alias("ordered"))
    orders = first.join(_recorded(backend_orders(spark, folder)), "transactionId").groupBy("fullvisitorid", "ordered").agg(
        F.count(F.lit(1)).alias("orders"), F.count(F.when(F.col("delivered"), 1)).alias("delivered_orders")
    )
    orders = stored(orders)

    points = rollup_for(sessions, WAREHOUSE).select("session", "start_lon", "start_lat", "end_lon", "end_lat")
    visits = sessions.select("fullvisitorid", "visitStartTime", session_key().alias("session")).distinct().join(points, "session", "left")
    # Time runs backwards here: the latest earlier order is the next one.
    ahead = orders.select("fullvisitorid", (F.col("ordered") * -1000).alias("moment"), "ordered")
    visits = with_latest(visits.withColumn("moment", F.col("visitStartTime") * -1000), ahead, "ordered").where(F.col("ordered").isNotNull())
    start = F.when(F.col("start_lon").isNotNull(), F.struct("visitStartTime", "start_lon", "start_lat"))
    end = F.when(F.col("visitStartTime") == F.col("ordered"), F.struct("end_lon", "end_lat"))
    journeys = visits.groupBy("fullvisitorid", "ordered").agg(
        F.count(F.lit(1)).alias("sessions"), F.min("visitStartTime").alias("began"), F.min(start).alias("start"), F.max(end).alias("end")
    )
    moved = great_circle_km("start.start_lon", "start.start_lat", "end.end_lon", "end.end_lat")
    return journeys.join(orders, ["fullvisitorid", "ordered"]).select(
        session_key("fullvisitorid", "ordered").alias("session"),
        "fullvisitorid",
        "orders",
        "delivered_orders",
        "sessions",
        ((F.col("ordered") - F.col("began")) / 3600).alias("hours_to_order"),
        moved.alias("moved_km"),
        over_threshold(moved, WAREHOUSE.threshold_km).alias("address_changed"),
    )


ORDER_JOURNEYS_SQL = f"""
WITH rollup AS ({SESSION_ROLLUP_SQL}),
first AS (
  SELECT fullvisitorid, u.h.transactionId AS tid, min(visitStartTime) AS ordered,
         u.h.transactionId IN (SELECT frontendOrderId FROM backend_orders
                               WHERE frontendOrderId IS NOT NULL AND status_id = 24 AND geopointDropoff IS NOT NULL) AS delivered
  FROM session_export, unnest(hit) AS u(h)
  WHERE u.h.transactionId IN (SELECT frontendOrderId FROM backend_orders WHERE frontendOrderId IS NOT NULL) GROUP BY 1, 2),
orders AS (
  SELECT fullvisitorid, ordered, count(*) AS orders, count(*) FILTER (WHERE delivered) AS delivered_orders,
         lag(ordered) OVER (PARTITION BY fullvisitorid ORDER BY ordered) AS previous
  FROM first GROUP BY 1, 2),
visits AS (
  SELECT DISTINCT v.fullvisitorid, visitStartTime, start_lon, start_lat, end_lon, end_lat
  FROM (SELECT *, {SESSION_KEY_SQL} AS key FROM session_export) v LEFT JOIN rollup r ON r.session = v.key),
journeys AS (
  SELECT o.fullvisitorid, ordered, orders, delivered_orders, count(*) AS sessions, min(visitStartTime) AS began,
         arg_min(start_lon, visitStartTime) FILTER (WHERE start_lon IS NOT NULL) AS lon0,
         arg_min(start_lat, visitStartTime) FILTER (WHERE start_lon IS NOT NULL) AS lat0,
         max(end_lon) FILTER (WHERE visitStartTime = ordered) AS lon1, max(end_lat) FILTER (WHERE visitStartTime = ordered) AS lat1
  FROM orders o JOIN visits v ON v.fullvisitorid = o.fullvisitorid AND visitStartTime <= ordered AND visitStartTime > coalesce(previous, -1)
  GROUP BY 1, 2, 3, 4),
measured AS (SELECT *, {haversine_sql('lon0', 'lat0', 'lon1', 'lat1')} AS km FROM journeys)
SELECT fullvisitorid || CAST(ordered AS VARCHAR) AS session, fullvisitorid, orders, delivered_orders, sessions,
       (ordered - began) / 3600 AS hours_to_order, km AS moved_km, coalesce(km > 2, false) AS address_changed
FROM measured
"""


def outdated_answers(spark: SparkSession, folder: str) -> DataFrame:
    """For each lookup request, how many of the visitor's sessions and orders existed by then, and how many hadn't landed yet.

    Sessions and orders count from the moment that they exist, and once more from the moment that they have
    landed too. What is missing at a request is the difference of the two running totals.
    """
    sessions = session_export(spark, folder)
    landed = F.min(epoch_micros("exportTime")).alias("landed")
    visits = sessions.groupBy("fullvisitorid", "visitStartTime").agg(landed)
    visits = visits.select("fullvisitorid", (F.col("visitStartTime") * 1_000_000).alias("since"), "landed", F.lit(1).alias("s"), F.lit(0).alias("o"))
    ids = sessions.select("fullvisitorid", "exportTime", F.explode("hit.transactionId").alias("transactionId"))
    ids = ids.where(F.col("transactionId").isNotNull()).groupBy("fullvisitorid", "transactionId").agg(landed)
    orders = ids.join(_recorded(backend_orders(spark, folder)), "transactionId")
    orders = orders.select("fullvisitorid", F.col("recorded").alias("since"), "landed", F.lit(0).alias("s"), F.lit(1).alias("o"))

    none = F.lit(0)
    seen = F.when(F.col("landed").isNotNull(), F.greatest("since", "landed"))
    exists = F.struct(F.col("since").alias("moment"), F.col("s").alias("sessions"), none.alias("landed_sessions"), F.col("o").alias("orders"), none.alias("landed_orders"))
    lands = F.struct(seen.alias("moment"), none.alias("sessions"), F.col("s").alias("landed_sessions"), none.alias("orders"), F.col("o").alias("landed_orders"))
    steps = visits.unionByName(orders).where(F.col("since").isNotNull()).select("fullvisitorid", F.inline(F.array(exists, lands)))

    requests = visitor_requests(spark, folder).select("request_id", "fullvisitorid", epoch_micros("requested_at").alias("moment"))
    amounts = ("sessions", "landed_sessions", "orders", "landed_orders")
    answered = with_totals(requests, steps.where(F.col("moment").isNotNull()), amounts)
    missing_sessions, missing_orders = F.col("sessions") - F.col("landed_sessions"), F.col("orders") - F.col("landed_orders")
    return answered.select(
        "request_id",
        "fullvisitorid",
        "sessions",
        missing_sessions.alias("missing_sessions"),
        "orders",
        missing_orders.alias("missing_orders"),
        ((missing_sessions > 0) | (missing_orders > 0)).alias("outdated"),
    )


OUTDATED_ANSWERS_SQL = """
WITH visits AS (SELECT fullvisitorid, make_timestamp(visitStartTime * 1000000) AS since, min(exportTime) AS landed FROM session_export GROUP BY 1, 2),
recorded AS (SELECT frontendOrderId AS tid, min(orderTimestamp) AS since FROM backend_orders WHERE frontendOrderId IS NOT NULL GROUP BY 1),
ids AS (
  SELECT fullvisitorid, tid, since, min(exportTime) AS landed
  FROM (SELECT fullvisitorid, exportTime, unnest(hit).transactionId AS tid FROM session_export) JOIN recorded USING (tid) GROUP BY 1, 2, 3),
counts AS (
  SELECT request_id, r.fullvisitorid,
         (SELECT count(*) FROM visits v WHERE v.fullvisitorid = r.fullvisitorid AND since <= requested_at) AS sessions,
         (SELECT count(*) FROM visits v WHERE v.fullvisitorid = r.fullvisitorid AND since <= requested_at AND landed > requested_at) AS missing_sessions,
         (SELECT count(*) FROM ids i WHERE i.fullvisitorid = r.fullvisitorid AND since <= requested_at) AS orders,
         (SELECT count(*) FROM ids i WHERE i.fullvisitorid = r.fullvisitorid AND since <= requested_at AND landed > requested_at) AS missing_orders
  FROM visitor_requests r)
SELECT *, missing_sessions + missing_orders > 0 AS outdated FROM counts
"""


def frequent_screen_paths(spark: SparkSession, folder: str, one_in: int = 20) -> DataFrame:
    """Screen sequences that at least one in ``one_in`` sessions follow, and how many of those sessions order.

    A session follows a path if its screens come in that order, whatever lies between them.
    """
    # Hits without dimensions have no screen, but may carry an order.
    hits = pivot_dimensions(session_export(spark, folder), {"screen": (WAREHOUSE.screen_index, None)}, keep_hits_without_dimensions=True)
    shown = F.when(F.col("hitNumber").isNotNull() & F.col("screen").isNotNull(), F.struct("hitNumber", "screen"))
    sessions = hits.where(F.col("session").isNotNull()).groupBy("session").agg(
        F.sort_array(F.collect_list(shown))["screen"].alias("items"), F.max(F.col("transactionId").isNotNull()).cast("bigint").alias("ordering")
    )
    sequences = sessions.where(F.size("items") > 0).groupBy("items").agg(F.count(F.lit(1)).alias("sessions"), F.sum("ordering").alias("ordering_sessions"))
    sequences = stored(sequences)
    total = sequences.agg(F.sum("sessions")).first()[0] or 0
    paths = frequent_paths(sequences, ("sessions", "ordering_sessions"), -(-total // one_in))
    return paths.withColumn("order_share", F.col("ordering_sessions") / F.col("sessions"))

"""Order-side jobs: hit-to-order matching, backend order reports and request volume."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from journeys.functions.columns import utc_date_from_timestamp
from journeys.operators import orders as ops
from journeys.operators.sessions import unnest_hits as unnest_hits_op
from journeys.sources.tables import (
    backend_orders,
    order_status_codes,
    session_export,
    visitor_requests,
)

from journeys.plans.outcomes import DROPOFF_POINT_SQL_PATTERN
from journeys.plans.sessions import SESSION_KEY_SQL


def hits_to_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Every hit with a transaction id, paired with each backend record of that id."""
    return ops.hits_to_orders(unnest_hits_op(session_export(spark, folder)), backend_orders(spark, folder))


HITS_TO_ORDERS_SQL = f"""
SELECT {SESSION_KEY_SQL} AS session, s.fullvisitorid, u.h.hitNumber AS hitNumber,
       u.h.transactionId AS transactionId, s.timeOnSite, b.backendOrderId, b.status_id, b.geopointDropoff
FROM session_export s, unnest(s.hit) AS u(h)
JOIN backend_orders b ON b.frontendOrderId = u.h.transactionId
"""


def avg_time_to_order(spark: SparkSession, folder: str) -> DataFrame:
    """Mean visit length in minutes over every (row, hit, backend row) match.

    The name is historical: it averages whole visit durations, once per
    matching hit and backend record, not the time until the order.
    """
    return ops.avg_time_to_order(unnest_hits_op(session_export(spark, folder)), backend_orders(spark, folder))


AVG_TIME_TO_ORDER_SQL = """
SELECT avg(s.timeOnSite) / 60.0 AS avg_time_to_order
FROM session_export s, unnest(s.hit) AS u(h)
JOIN backend_orders b ON b.frontendOrderId = u.h.transactionId
"""


def orders_without_session(spark: SparkSession, folder: str) -> DataFrame:
    """Backend records whose frontend id is NULL or on no hit of the export."""
    return ops.orders_without_session(backend_orders(spark, folder), session_export(spark, folder))


ORDERS_WITHOUT_SESSION_SQL = """
SELECT backendOrderId, frontendOrderId, status_id, orderTimestamp FROM backend_orders b
WHERE b.frontendOrderId IS NULL OR NOT EXISTS (
  SELECT 1 FROM session_export s, unnest(s.hit) AS u(h) WHERE u.h.transactionId = b.frontendOrderId)
"""


def transactions_without_backend(spark: SparkSession, folder: str) -> DataFrame:
    """Hit transaction ids (exact text) with no backend record, with hit and session counts."""
    return ops.transactions_without_backend(session_export(spark, folder), backend_orders(spark, folder))


TRANSACTIONS_WITHOUT_BACKEND_SQL = f"""
SELECT u.h.transactionId AS transactionId, CAST(count(*) AS BIGINT) AS hits,
       CAST(count(DISTINCT {SESSION_KEY_SQL}) AS BIGINT) AS sessions
FROM session_export, unnest(hit) AS u(h)
WHERE u.h.transactionId IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM backend_orders b WHERE b.frontendOrderId = u.h.transactionId)
GROUP BY 1
"""


def duplicate_frontend_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Frontend ids with two or more backend records, their statuses and delivered records."""
    return ops.duplicate_frontend_orders(backend_orders(spark, folder))


DUPLICATE_FRONTEND_ORDERS_SQL = """
SELECT frontendOrderId, CAST(count(*) AS BIGINT) AS records,
       list_sort(list_distinct(list(status_id) FILTER (WHERE status_id IS NOT NULL))) AS statuses,
       CAST(count(*) FILTER (WHERE status_id = 24) AS BIGINT) AS delivered_records
FROM backend_orders WHERE frontendOrderId IS NOT NULL
GROUP BY 1 HAVING count(*) >= 2
"""


def parse_dropoff_points(spark: SparkSession, folder: str) -> DataFrame:
    """Longitude, latitude and validity of every backend drop-off text."""
    return ops.parse_dropoff_points(backend_orders(spark, folder))


PARSE_DROPOFF_POINTS_SQL = f"""
WITH p AS (
  SELECT backendOrderId,
    CASE WHEN regexp_matches(geopointDropoff, '{DROPOFF_POINT_SQL_PATTERN}')
         THEN TRY_CAST(regexp_extract(geopointDropoff, '{DROPOFF_POINT_SQL_PATTERN}', 1) AS DOUBLE) END AS x,
    CASE WHEN regexp_matches(geopointDropoff, '{DROPOFF_POINT_SQL_PATTERN}')
         THEN TRY_CAST(regexp_extract(geopointDropoff, '{DROPOFF_POINT_SQL_PATTERN}', 4) AS DOUBLE) END AS y
  FROM backend_orders)
SELECT backendOrderId, x AS dropoff_lon, y AS dropoff_lat,
       coalesce(x IS NOT NULL AND y IS NOT NULL AND abs(y) <= 90 AND abs(x) <= 180, false) AS valid
FROM p
"""


def order_status_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Backend records per status, named from the (fixed, broadcast) status table."""
    orders = backend_orders(spark, folder)
    per_status = orders.groupBy("status_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("frontendOrderId").alias("distinct_frontend"),
        F.count("geopointDropoff").alias("with_dropoff"),
    )
    codes = order_status_codes(spark, folder).withColumnRenamed("status_id", "code")
    return per_status.join(F.broadcast(codes), per_status["status_id"] == codes["code"], "left").select(
        "status_id", "status_name", "is_final", "records", "distinct_frontend", "with_dropoff"
    )


ORDER_STATUS_SUMMARY_SQL = """
SELECT b.status_id, c.status_name, c.is_final, CAST(count(*) AS BIGINT) AS records,
       CAST(count(DISTINCT b.frontendOrderId) AS BIGINT) AS distinct_frontend,
       CAST(count(b.geopointDropoff) AS BIGINT) AS with_dropoff
FROM backend_orders b LEFT JOIN order_status_codes c ON c.status_id = b.status_id
GROUP BY 1, 2, 3
"""


def orders_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Backend records and distinct frontend ids per UTC order day and status."""
    orders = backend_orders(spark, folder)
    return orders.groupBy(
        utc_date_from_timestamp("orderTimestamp").alias("order_date"), "status_id"
    ).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("frontendOrderId").alias("frontend_ids"),
    )


ORDERS_PER_DAY_SQL = """
SELECT CAST(orderTimestamp AS DATE) AS order_date, status_id, CAST(count(*) AS BIGINT) AS records,
       CAST(count(DISTINCT frontendOrderId) AS BIGINT) AS frontend_ids
FROM backend_orders GROUP BY 1, 2
"""


def visitor_order_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per visitor: distinct orders that reached the backend, delivered ones, first order time.

    Transaction ids are reduced to distinct (visitor, id) pairs with their
    earliest visit start before the join, and the backend side to one row per
    id with a delivered flag, so both sides of the join are unique per key.
    """
    sessions = session_export(spark, folder)
    visitor_ids = (
        sessions.select("fullvisitorid", "visitStartTime", F.explode("hit.transactionId").alias("tid"))
        .where(F.col("tid").isNotNull())
        .groupBy("fullvisitorid", "tid")
        .agg(F.min("visitStartTime").alias("first_start"))
    )
    backend = (
        backend_orders(spark, folder)
        .where(F.col("frontendOrderId").isNotNull())
        .groupBy("frontendOrderId")
        .agg(F.max(F.col("status_id") == 24).alias("delivered"))
    )
    matched = visitor_ids.join(backend, visitor_ids["tid"] == backend["frontendOrderId"], "inner")
    return matched.groupBy("fullvisitorid").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count(F.when(F.col("delivered"), 1)).alias("delivered_orders"),
        F.min("first_start").alias("first_order_time"),
    )


VISITOR_ORDER_COUNTS_SQL = """
WITH v AS (
  SELECT fullvisitorid, u.h.transactionId AS tid, min(visitStartTime) AS first_start
  FROM session_export, unnest(hit) AS u(h) WHERE u.h.transactionId IS NOT NULL GROUP BY 1, 2),
b AS (SELECT frontendOrderId, bool_or(coalesce(status_id = 24, false)) AS delivered
      FROM backend_orders WHERE frontendOrderId IS NOT NULL GROUP BY 1)
SELECT fullvisitorid, CAST(count(*) AS BIGINT) AS orders,
       CAST(count(*) FILTER (WHERE delivered) AS BIGINT) AS delivered_orders,
       min(first_start) AS first_order_time
FROM v JOIN b ON b.frontendOrderId = v.tid GROUP BY 1
"""


def request_volume_report(spark: SparkSession, folder: str) -> DataFrame:
    """Requests per UTC day, distinct ids, and the share asking for unknown or malformed ids.

    Requests are counted per day and id before the join, and known visitor ids
    are made distinct, so an id that is asked for again and again is joined once a day.
    """
    requests = visitor_requests(spark, folder)
    known = session_export(spark, folder).select(F.col("fullvisitorid").alias("known_id")).distinct()
    per_id = requests.groupBy(utc_date_from_timestamp("requested_at").alias("request_date"), "fullvisitorid").agg(
        F.count(F.lit(1)).alias("n")
    )
    flagged = per_id.join(known, F.col("fullvisitorid") == F.col("known_id"), "left")
    per_day = flagged.groupBy("request_date").agg(
        F.sum("n").alias("requests"),
        F.count("fullvisitorid").alias("distinct_ids"),
        F.sum(F.when(F.col("known_id").isNull(), F.col("n")).otherwise(0)).alias("unanswered"),
    )
    return per_day.withColumn("unanswered_share", F.col("unanswered") / F.col("requests"))


REQUEST_VOLUME_REPORT_SQL = """
SELECT CAST(requested_at AS DATE) AS request_date, CAST(count(*) AS BIGINT) AS requests,
       CAST(count(DISTINCT fullvisitorid) AS BIGINT) AS distinct_ids,
       CAST(count(*) FILTER (WHERE fullvisitorid IS NULL OR NOT EXISTS (
         SELECT 1 FROM session_export s WHERE s.fullvisitorid = q.fullvisitorid)) AS BIGINT) AS unanswered,
       count(*) FILTER (WHERE fullvisitorid IS NULL OR NOT EXISTS (
         SELECT 1 FROM session_export s WHERE s.fullvisitorid = q.fullvisitorid)) / count(*) AS unanswered_share
FROM visitor_requests q GROUP BY 1
"""

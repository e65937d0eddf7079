"""Unnesting, flattening and pivoting jobs over the session export.

These expose the nested-data operators as jobs of ``(spark, folder)``, plus
the audits that read custom dimensions directly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from journeys.functions.columns import parse_number, session_key
from journeys.operators import nested, pivot, sessions as ops
from journeys.profiles import LOOKUP, WAREHOUSE
from journeys.sources.tables import custom_dimension_defs, session_export

from journeys.plans.sessions import SESSION_KEY_SQL

# DuckDB form of the plain-number rule: trim ASCII white space, full match, cast.
NUMBER_SQL = r"[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?"


def parse_number_sql(expr: str) -> str:
    trimmed = f"regexp_replace({expr}, '^[ \\t\\n\\r\\f\\x0B]+|[ \\t\\n\\r\\f\\x0B]+$', '', 'g')"
    return (
        f"(CASE WHEN regexp_full_match({trimmed}, '{NUMBER_SQL}') "
        f"THEN TRY_CAST({trimmed} AS DOUBLE) END)"
    )


def unnest_hits(spark: SparkSession, folder: str) -> DataFrame:
    return ops.unnest_hits(session_export(spark, folder))


UNNEST_HITS_SQL = f"""
SELECT {SESSION_KEY_SQL} AS session, fullvisitorid, visitStartTime, timeOnSite, operatingSystem,
       u.h.hitNumber AS hitNumber, u.h.time AS time, u.h.transactionId AS transactionId
FROM session_export, unnest(hit) AS u(h)
"""


def unnest_dimensions(spark: SparkSession, folder: str) -> DataFrame:
    return ops.unnest_dimensions(session_export(spark, folder))


UNNEST_DIMENSIONS_SQL = f"""
SELECT {SESSION_KEY_SQL} AS session, fullvisitorid, operatingSystem,
       u.h.hitNumber AS hitNumber, u.h.transactionId AS transactionId,
       c.d.index AS "index", c.d.value AS "value"
FROM session_export, unnest(hit) AS u(h), unnest(u.h.customDimensions) AS c(d)
"""


def explode_hits_keep_empty(spark: SparkSession, folder: str) -> DataFrame:
    return ops.explode_hits_keep_empty(session_export(spark, folder))


EXPLODE_HITS_KEEP_EMPTY_SQL = f"""
SELECT {SESSION_KEY_SQL} AS session, fullvisitorid, visitStartTime, timeOnSite, operatingSystem,
       u.h.hitNumber AS hitNumber, u.h.time AS time, u.h.transactionId AS transactionId
FROM session_export LEFT JOIN unnest(hit) AS u(h) ON true
"""


def flatten_structs(spark: SparkSession, folder: str) -> DataFrame:
    return nested.flatten_structs(session_export(spark, folder))


FLATTEN_STRUCTS_SQL = """
SELECT fullvisitorid, visitId, visitNumber, visitStartTime, date, timeOnSite, operatingSystem,
       device.deviceCategory AS device_deviceCategory, device.browser AS device_browser,
       device.isMobile AS device_isMobile, geoNetwork.country AS geoNetwork_country,
       geoNetwork.city AS geoNetwork_city, hit, exportTime
FROM session_export
"""


def flatten_nested(spark: SparkSession, folder: str) -> DataFrame:
    return nested.flatten_nested(session_export(spark, folder))


FLATTEN_NESTED_SQL = """
SELECT fullvisitorid, visitId, visitNumber, visitStartTime, date, timeOnSite, operatingSystem,
       device.deviceCategory AS device_deviceCategory, device.browser AS device_browser,
       device.isMobile AS device_isMobile, geoNetwork.country AS geoNetwork_country,
       geoNetwork.city AS geoNetwork_city,
       u.h.hitNumber AS hit_hitNumber, u.h.time AS hit_time, u.h.isInteractive AS hit_isInteractive,
       u.h.transactionId AS hit_transactionId,
       c.d.index AS hit_customDimensions_index, c.d.value AS hit_customDimensions_value,
       exportTime
FROM session_export
LEFT JOIN unnest(hit) AS u(h) ON true
LEFT JOIN unnest(u.h.customDimensions) AS c(d) ON true
"""


def hit_pivot_numeric(spark: SparkSession, folder: str) -> DataFrame:
    """Per (session, hitNumber): max of visitor, transaction, platform, screen and parsed lon/lat."""
    return pivot.pivot_hits(session_export(spark, folder), WAREHOUSE)


def _hit_pivot_sql(outer: bool, numeric: bool) -> str:
    join = (
        "LEFT JOIN unnest(hit) AS u(h) ON true LEFT JOIN unnest(u.h.customDimensions) AS c(d) ON true"
        if outer
        else ", unnest(hit) AS u(h), unnest(u.h.customDimensions) AS c(d)"
    )
    if numeric:
        coords = (
            f"max(CASE WHEN c.d.index = 18 THEN {parse_number_sql('c.d.value')} END) AS lon, "
            f"max(CASE WHEN c.d.index = 19 THEN {parse_number_sql('c.d.value')} END) AS lat"
        )
    else:
        coords = (
            "max(CASE WHEN c.d.index = 18 THEN c.d.value END) AS lat, "
            "max(CASE WHEN c.d.index = 19 THEN c.d.value END) AS lon"
        )
    return f"""
SELECT {SESSION_KEY_SQL} AS session, u.h.hitNumber AS hitNumber,
       max(fullvisitorid) AS fullvisitorid, max(u.h.transactionId) AS transactionId,
       max(operatingSystem) AS application_type,
       max(CASE WHEN c.d.index = 11 THEN c.d.value END) AS screen,
       {coords}
FROM session_export {join}
GROUP BY 1, 2
"""


HIT_PIVOT_NUMERIC_SQL = _hit_pivot_sql(outer=False, numeric=True)


def hit_pivot_raw(spark: SparkSession, folder: str) -> DataFrame:
    """As the numeric pivot, but hits without dimensions and rows without hits count, and coordinates stay text."""
    return pivot.pivot_hits(session_export(spark, folder), LOOKUP)


HIT_PIVOT_RAW_SQL = _hit_pivot_sql(outer=True, numeric=False)


def dimension_pivot_by_definition(spark: SparkSession, folder: str) -> DataFrame:
    """One named column per active hit-scope dimension definition, ascending by index."""
    definitions = pivot.active_hit_dimensions(custom_dimension_defs(spark, folder))
    return pivot.pivot_by_definitions(session_export(spark, folder), definitions)


DIMENSION_PIVOT_BY_DEFINITION_SQL = f"""
SELECT {SESSION_KEY_SQL} AS session, u.h.hitNumber AS hitNumber,
       max(CASE WHEN c.d.index = 11 THEN c.d.value END) AS screenName,
       max(CASE WHEN c.d.index = 12 THEN c.d.value END) AS appLanguage,
       max(CASE WHEN c.d.index = 18 THEN c.d.value END) AS longitude,
       max(CASE WHEN c.d.index = 19 THEN c.d.value END) AS latitude,
       max(CASE WHEN c.d.index = 25 THEN c.d.value END) AS referrerUrl
FROM session_export, unnest(hit) AS u(h), unnest(u.h.customDimensions) AS c(d)
GROUP BY 1, 2
"""


def undefined_dimension_indexes(spark: SparkSession, folder: str) -> DataFrame:
    """Dimension indexes in hits that no active definition covers, with usage counts.

    The definitions are a fixed dozen rows, so they are broadcast.
    """
    dims = ops.unnest_dimensions(session_export(spark, folder))
    defs = custom_dimension_defs(spark, folder)
    active = defs.where(F.col("active")).select(F.col("index").alias("active_index"))
    inactive = (
        defs.where(~F.col("active"))
        .select(F.col("index").alias("inactive_index"))
        .distinct()
    )
    usage = dims.groupBy("index").agg(
        F.count(F.lit(1)).alias("entries"),
        F.count_distinct("session").alias("sessions"),
        F.count_distinct("value").alias("distinct_values"),
    )
    undefined = usage.join(
        F.broadcast(active), usage["index"].eqNullSafe(active["active_index"]), "left_anti"
    )
    return undefined.join(
        F.broadcast(inactive), undefined["index"] == inactive["inactive_index"], "left"
    ).select(
        "index",
        F.col("inactive_index").isNotNull().alias("defined"),
        "entries",
        "sessions",
        "distinct_values",
    )


UNDEFINED_DIMENSION_INDEXES_SQL = f"""
WITH d AS (
  SELECT {SESSION_KEY_SQL} AS session, c.d.index AS idx, c.d.value AS val
  FROM session_export, unnest(hit) AS u(h), unnest(u.h.customDimensions) AS c(d))
SELECT idx AS "index",
       EXISTS (SELECT 1 FROM custom_dimension_defs x WHERE x.index = d.idx AND NOT x.active) AS defined,
       CAST(count(*) AS BIGINT) AS entries, CAST(count(DISTINCT session) AS BIGINT) AS sessions,
       CAST(count(DISTINCT val) AS BIGINT) AS distinct_values
FROM d
WHERE NOT EXISTS (SELECT 1 FROM custom_dimension_defs x WHERE x.index IS NOT DISTINCT FROM d.idx AND x.active)
GROUP BY idx
"""


def _coordinate_entries(sessions: DataFrame) -> DataFrame:
    dims = ops.unnest_dimensions(sessions)
    return dims.where(F.col("index").isin(18, 19)).select("index", "value")


def parse_coordinates(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct coordinate text under index 18 or 19, its parsed number and occurrences."""
    entries = _coordinate_entries(session_export(spark, folder)).where(F.col("value").isNotNull())
    counted = entries.groupBy("value").agg(F.count(F.lit(1)).alias("occurrences"))
    return counted.select("value", parse_number("value").alias("parsed"), "occurrences")


PARSE_COORDINATES_SQL = f"""
SELECT c.d.value AS value, {parse_number_sql('c.d.value')} AS parsed, CAST(count(*) AS BIGINT) AS occurrences
FROM session_export, unnest(hit) AS u(h), unnest(u.h.customDimensions) AS c(d)
WHERE c.d.index IN (18, 19) AND c.d.value IS NOT NULL
GROUP BY c.d.value
"""


def coordinate_index_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per coordinate index: entries, numeric share, values within +-90 and their range."""
    entries = _coordinate_entries(session_export(spark, folder)).select(
        "index", parse_number("value").alias("num")
    )
    return entries.groupBy("index").agg(
        F.count(F.lit(1)).alias("entries"),
        F.count("num").alias("numeric"),
        F.count(F.when(F.abs("num") <= 90.0, 1)).alias("within_90"),
        F.avg("num").alias("mean_value"),
        F.min("num").alias("min_value"),
        F.max("num").alias("max_value"),
    )


COORDINATE_INDEX_AUDIT_SQL = f"""
WITH e AS (
  SELECT c.d.index AS idx, {parse_number_sql('c.d.value')} AS num
  FROM session_export, unnest(hit) AS u(h), unnest(u.h.customDimensions) AS c(d)
  WHERE c.d.index IN (18, 19))
SELECT idx AS "index", CAST(count(*) AS BIGINT) AS entries, CAST(count(num) AS BIGINT) AS numeric,
       CAST(count(*) FILTER (WHERE abs(num) <= 90) AS BIGINT) AS within_90,
       avg(num) AS mean_value, min(num) AS min_value, max(num) AS max_value
FROM e GROUP BY idx
"""

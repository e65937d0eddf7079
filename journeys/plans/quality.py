"""Data-quality jobs: validation with quarantine, and deduplication of the export.

Exact repeated rows are found by grouping on every column (nested arrays and
structs included) and counting. Spark aggregates partially before the
exchange, so a group of copies collapses on the map side; no window over a
group of identical rows is ever formed, however many copies there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from journeys.functions.columns import strip_whitespace, utc_date_from_epoch_seconds, valid_point
from journeys.functions.columns import wkt_point_lat, wkt_point_lon
from journeys.operators.orders import left_join_spreading_nulls
from journeys.sources.sinks import overwrite_partitions, write_table
from journeys.sources.tables import backend_orders, order_status_codes, session_export

from journeys.plans.outcomes import DROPOFF_POINT_SQL_PATTERN

SESSION_RULES = ("no_hits", "bad_visitor", "bad_duration", "repeated_row", "date_mismatch")
ORDER_RULES = ("no_frontend_id", "no_status", "unknown_status", "bad_dropoff", "repeated_frontend_id")


def _rule_list(flags: dict[str, Column]) -> Column:
    """Names of the rules whose flag is true, in rule order."""
    return F.filter(
        F.array(*[F.when(flag, F.lit(name)) for name, flag in flags.items()]),
        lambda r: r.isNotNull(),
    )


def _summary(df: DataFrame, rules: tuple[str, ...], weight: str | None = None) -> DataFrame:
    """One ``(rule, rows)`` row per rule, every rule present even with 0 rows."""
    w = F.col(weight) if weight else F.lit(1)
    sums = df.agg(
        *[F.coalesce(F.sum(F.when(F.col(r), w).otherwise(0)), F.lit(0)).cast("long").alias(r) for r in rules]
    )
    stacked = ", ".join(f"'{r}', `{r}`" for r in rules)
    return sums.selectExpr(f"stack({len(rules)}, {stacked}) AS (rule, rows)")


def _session_flags(distinct_rows: DataFrame) -> DataFrame:
    """Row-level rule flags on distinct rows that carry their copy count ``n``."""
    vst = F.col("visitStartTime")
    start_day = utc_date_from_epoch_seconds(vst)
    same = F.date_format(start_day, "yyyyMMdd")
    next_day = F.date_format(F.date_add(start_day, 1), "yyyyMMdd")
    return distinct_rows.withColumns(
        {
            "no_hits": F.coalesce(F.size("hit") <= 0, F.lit(True)),
            "bad_visitor": ~F.coalesce(F.col("fullvisitorid").rlike(r"^[0-9]{19,20}\z"), F.lit(False)),
            "bad_duration": F.coalesce(F.col("timeOnSite") < 0, F.lit(False)),
            "date_mismatch": ~F.coalesce((F.col("date") == same) | (F.col("date") == next_day), F.lit(False)),
        }
    )


def _counted_rows(sessions: DataFrame) -> DataFrame:
    return sessions.groupBy(*sessions.columns).agg(F.count(F.lit(1)).alias("n"))


def session_export_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Rows breaking each rule of the export: no hits, bad visitor id, negative duration,
    repeated row (n-1 of n equal rows) and a date that is neither the start day nor the next."""
    sessions = session_export(spark, folder, strict=True)
    flagged = _session_flags(_counted_rows(sessions))
    base = _summary(flagged, tuple(r for r in SESSION_RULES if r != "repeated_row"), weight="n")
    repeats = flagged.agg(
        F.lit("repeated_row").alias("rule"), F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("long").alias("rows")
    )
    order = F.array(*[F.lit(r) for r in SESSION_RULES])
    return base.unionByName(repeats).orderBy(F.array_position(order, F.col("rule")))


def split_session_export(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Clean rows and quarantined rows (with a ``broken_rules`` array) of the export.

    Each distinct row is expanded back to its copies; the first copy carries
    the row's own rule breaks, the others also ``repeated_row``.
    """
    sessions = session_export(spark, folder, strict=True)
    columns = sessions.columns
    flagged = _session_flags(_counted_rows(sessions))
    copies = flagged.select("*", F.explode(F.sequence(F.lit(1), F.col("n"))).alias("copy"))
    rules = _rule_list(
        {
            "no_hits": F.col("no_hits"),
            "bad_visitor": F.col("bad_visitor"),
            "bad_duration": F.col("bad_duration"),
            "repeated_row": F.col("copy") > 1,
            "date_mismatch": F.col("date_mismatch"),
        }
    )
    tagged = copies.select(*columns, rules.alias("broken_rules"))
    clean = tagged.where(F.size("broken_rules") == 0).select(*columns)
    quarantine = tagged.where(F.size("broken_rules") > 0)
    return clean, quarantine


def write_session_export_validation(
    spark: SparkSession, folder: str, clean_path: str, quarantine_path: str, mode: str = "errorifexists"
) -> DataFrame:
    """Write clean rows and quarantined rows to their tables; return the rule summary."""
    clean, quarantine = split_session_export(spark, folder)
    write_table(clean, clean_path, mode=mode)
    write_table(quarantine, quarantine_path, mode=mode)
    return session_export_validation(spark, folder)


SESSION_EXPORT_VALIDATION_SQL = """
WITH f AS (
  SELECT coalesce(len(hit) <= 0, true) AS no_hits,
         NOT coalesce(regexp_full_match(fullvisitorid, '[0-9]{19,20}'), false) AS bad_visitor,
         coalesce(timeOnSite < 0, false) AS bad_duration,
         NOT coalesce(date = strftime(DATE '1970-01-01' + CAST(floor(visitStartTime / 86400) AS INTEGER), '%Y%m%d')
                   OR date = strftime(DATE '1970-01-01' + CAST(floor(visitStartTime / 86400) AS INTEGER) + 1, '%Y%m%d'),
                   false) AS date_mismatch
  FROM session_export),
r AS (SELECT (SELECT count(*) FROM session_export)
             - (SELECT count(*) FROM (SELECT DISTINCT * FROM session_export)) AS repeated)
SELECT * FROM (
  SELECT 'no_hits' AS rule, CAST(count(*) FILTER (WHERE no_hits) AS BIGINT) AS rows FROM f
  UNION ALL SELECT 'bad_visitor', CAST(count(*) FILTER (WHERE bad_visitor) AS BIGINT) FROM f
  UNION ALL SELECT 'bad_duration', CAST(count(*) FILTER (WHERE bad_duration) AS BIGINT) FROM f
  UNION ALL SELECT 'repeated_row', CAST(repeated AS BIGINT) FROM r
  UNION ALL SELECT 'date_mismatch', CAST(count(*) FILTER (WHERE date_mismatch) AS BIGINT) FROM f)
"""


def _order_flags(spark: SparkSession, folder: str) -> DataFrame:
    orders = backend_orders(spark, folder, strict=True)
    codes = order_status_codes(spark, folder).select(F.col("status_id").alias("known_status")).distinct()
    # Ids held by two or more rows: counted per id (partial aggregation), then
    # joined back; a hot id only weighs on the join's probe side, which AQE
    # splits when it is skewed.
    repeated_ids = (
        orders.where(F.col("frontendOrderId").isNotNull())
        .groupBy(F.col("frontendOrderId").alias("rep_id"))
        .agg(F.count(F.lit(1)).alias("holders"))
        .where(F.col("holders") >= 2)
        .select("rep_id")
    )
    with_codes = orders.join(F.broadcast(codes), orders["status_id"] == codes["known_status"], "left")
    joined = left_join_spreading_nulls(with_codes, repeated_ids, "frontendOrderId", "rep_id", "backendOrderId")
    lon, lat = wkt_point_lon("geopointDropoff"), wkt_point_lat("geopointDropoff")
    return joined.withColumns(
        {
            "no_frontend_id": F.coalesce(strip_whitespace("frontendOrderId") == "", F.lit(True)),
            "no_status": F.col("status_id").isNull(),
            "unknown_status": F.col("status_id").isNotNull() & F.col("known_status").isNull(),
            "bad_dropoff": F.col("geopointDropoff").isNotNull() & ~valid_point(lon, lat),
            "repeated_frontend_id": F.col("rep_id").isNotNull(),
        }
    )


def backend_orders_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Backend rows breaking each rule: no frontend id, no or unknown status,
    a drop-off that is not a valid point, and a frontend id held by several rows."""
    flagged = _order_flags(spark, folder)
    order = F.array(*[F.lit(r) for r in ORDER_RULES])
    return _summary(flagged, ORDER_RULES).orderBy(F.array_position(order, F.col("rule")))


def write_backend_orders_validation(
    spark: SparkSession, folder: str, clean_path: str, quarantine_path: str, mode: str = "errorifexists"
) -> DataFrame:
    """Write clean and quarantined backend rows; return the rule summary."""
    flagged = _order_flags(spark, folder)
    columns = backend_orders(spark, folder).columns
    tagged = flagged.select(*columns, _rule_list({r: F.col(r) for r in ORDER_RULES}).alias("broken_rules"))
    write_table(tagged.where(F.size("broken_rules") == 0).select(*columns), clean_path, mode=mode)
    write_table(tagged.where(F.size("broken_rules") > 0), quarantine_path, mode=mode)
    return backend_orders_validation(spark, folder)


BACKEND_ORDERS_VALIDATION_SQL = f"""
WITH rep AS (SELECT frontendOrderId FROM backend_orders WHERE frontendOrderId IS NOT NULL
             GROUP BY 1 HAVING count(*) >= 2),
f AS (
  SELECT coalesce(regexp_replace(b.frontendOrderId, '^[ \\t\\n\\r\\f\\x0B]+|[ \\t\\n\\r\\f\\x0B]+$', '', 'g') = '', true) AS no_frontend_id,
         b.status_id IS NULL AS no_status,
         b.status_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM order_status_codes c WHERE c.status_id = b.status_id)
           AS unknown_status,
         b.geopointDropoff IS NOT NULL AND NOT coalesce(
           regexp_matches(b.geopointDropoff, '{{P}}')
           AND abs(TRY_CAST(regexp_extract(b.geopointDropoff, '{{P}}', 1) AS DOUBLE)) <= 180
           AND abs(TRY_CAST(regexp_extract(b.geopointDropoff, '{{P}}', 4) AS DOUBLE)) <= 90, false) AS bad_dropoff,
         b.frontendOrderId IN (SELECT frontendOrderId FROM rep) AS repeated_frontend_id
  FROM backend_orders b)
SELECT 'no_frontend_id' AS rule, CAST(count(*) FILTER (WHERE no_frontend_id) AS BIGINT) AS rows FROM f
UNION ALL SELECT 'no_status', CAST(count(*) FILTER (WHERE no_status) AS BIGINT) FROM f
UNION ALL SELECT 'unknown_status', CAST(count(*) FILTER (WHERE unknown_status) AS BIGINT) FROM f
UNION ALL SELECT 'bad_dropoff', CAST(count(*) FILTER (WHERE bad_dropoff) AS BIGINT) FROM f
UNION ALL SELECT 'repeated_frontend_id', CAST(count(*) FILTER (WHERE coalesce(repeated_frontend_id, false)) AS BIGINT) FROM f
""".replace("{P}", DROPOFF_POINT_SQL_PATTERN)


def deduplicate_export(spark: SparkSession, folder: str) -> DataFrame:
    """The distinct rows of the export, every column unchanged (NULL equals NULL)."""
    return session_export(spark, folder).dropDuplicates()


def write_deduplicated_export(spark: SparkSession, folder: str, out_path: str) -> None:
    """Write the distinct rows partitioned by ``date``, replacing only the dates present.

    Re-running on the same input gives the same table; dates not in the input
    keep their files. Within each task the rows are sorted by date and
    visitor id, so every file covers one date and its row groups carry narrow
    visitor-id ranges: a later single-visitor read skips most of them by
    their statistics.
    """
    rows = deduplicate_export(spark, folder).hint("rebalance", "date").sortWithinPartitions("date", "fullvisitorid")
    overwrite_partitions(rows, out_path, ["date"])


DEDUPLICATE_EXPORT_SQL = "SELECT DISTINCT * FROM session_export"

"""Session-grain reports over the export: counts, per-day and per-platform views.

Each job takes ``(spark, folder)`` and returns a lazy DataFrame. Distinct
counts are exact; Spark expands them into a partial aggregation on
``(group, session)`` before the exchange, so a visitor with a huge number of
rows (a monitoring bot) is reduced map-side and never lands whole in one task.

The ``*_SQL`` constants state the same results in DuckDB SQL over views named
after the tables; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from journeys.functions.columns import epoch_micros, session_key, utc_date_from_epoch_seconds
from journeys.operators.pivot import pivot_dimensions
from journeys.operators import sessions as ops
from journeys.operators.sessions import filter_visitor, hit_fields
from journeys.sources.sinks import stored
from journeys.sources.tables import session_export, visitor_requests

SESSION_KEY_SQL = "(fullvisitorid || CAST(visitStartTime AS VARCHAR))"
SESSION_DATE_SQL = "(DATE '1970-01-01' + CAST(floor(visitStartTime / 86400) AS INTEGER))"


def session_count(spark: SparkSession, folder: str) -> DataFrame:
    """Number of distinct sessions; midnight splits and repeated rows count once."""
    return ops.count_sessions(session_export(spark, folder))


SESSION_COUNT_SQL = f"""
SELECT CAST(count(DISTINCT {SESSION_KEY_SQL}) AS BIGINT) AS sessions FROM session_export
"""


def sessions_per_visitor(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct sessions per visitor, ordered by visitor id as text (NULL first)."""
    return ops.sessions_per_visitor(session_export(spark, folder))


SESSIONS_PER_VISITOR_SQL = f"""
SELECT fullvisitorid, CAST(count(DISTINCT {SESSION_KEY_SQL}) AS BIGINT) AS sessions
FROM session_export GROUP BY fullvisitorid ORDER BY fullvisitorid NULLS FIRST
"""


def top_visitors_by_sessions(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    """The ``k`` visitors with most sessions, ties broken by id; a top-k report.

    ``orderBy(...).limit(k)`` plans as a per-partition top-k followed by a
    single merge of ``k`` rows per partition, never a full sort.
    """
    per_visitor = session_export(spark, folder).groupBy("fullvisitorid").agg(
        F.count_distinct(session_key()).alias("sessions")
    )
    top = per_visitor.orderBy(
        F.col("sessions").desc(), F.col("fullvisitorid").asc_nulls_first()
    ).limit(k)
    rank = F.row_number().over(
        Window.orderBy(F.col("sessions").desc(), F.col("fullvisitorid").asc_nulls_first())
    )
    return top.select(rank.cast("long").alias("rank"), "fullvisitorid", "sessions")


TOP_VISITORS_BY_SESSIONS_SQL = f"""
WITH v AS (
  SELECT fullvisitorid, CAST(count(DISTINCT {SESSION_KEY_SQL}) AS BIGINT) AS sessions
  FROM session_export GROUP BY fullvisitorid)
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY sessions DESC, fullvisitorid ASC NULLS FIRST) AS BIGINT) AS rank,
         fullvisitorid, sessions FROM v) WHERE rank <= 100
"""


def _per_session(sessions: DataFrame) -> DataFrame:
    """One row per session key, combining all of its rows (NULL keys dropped)."""
    has_tx = F.exists(F.col("hit.transactionId"), lambda t: t.isNotNull())
    return (
        sessions.select(
            session_key().alias("session"),
            "fullvisitorid",
            "visitStartTime",
            "operatingSystem",
            "timeOnSite",
            has_tx.alias("has_tx"),
        )
        .where(F.col("session").isNotNull())
        .groupBy("session")
        .agg(
            F.max("fullvisitorid").alias("fullvisitorid"),
            F.max("visitStartTime").alias("visitStartTime"),
            F.max("operatingSystem").alias("application_type"),
            F.max("timeOnSite").alias("duration"),
            F.max(F.coalesce("has_tx", F.lit(False))).alias("has_tx"),
        )
    )


def daily_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC date of the visit start: sessions, visitors and sessions with a transaction."""
    per_session = _per_session(session_export(spark, folder))
    return per_session.groupBy(utc_date_from_epoch_seconds("visitStartTime").alias("session_date")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_distinct("fullvisitorid").alias("visitors"),
        F.count(F.when(F.col("has_tx"), 1)).alias("ordering_sessions"),
    )


DAILY_SESSIONS_SQL = f"""
WITH s AS (
  SELECT {SESSION_KEY_SQL} AS session, max(fullvisitorid) AS fullvisitorid,
         max(visitStartTime) AS visitStartTime,
         bool_or(coalesce(list_bool_or([h.transactionId IS NOT NULL FOR h IN hit]), false)) AS has_tx
  FROM session_export WHERE {SESSION_KEY_SQL} IS NOT NULL GROUP BY 1)
SELECT {SESSION_DATE_SQL} AS session_date, CAST(count(*) AS BIGINT) AS sessions,
       CAST(count(DISTINCT fullvisitorid) AS BIGINT) AS visitors,
       CAST(count(*) FILTER (WHERE has_tx) AS BIGINT) AS ordering_sessions
FROM s GROUP BY 1
"""


def hits_per_session_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions by their number of distinct non-NULL hit numbers (0 for sessions without hits).

    The outer explode gives every row at least one (possibly NULL) hit
    number, so sessions without hits are counted with 0 and no join is needed.
    """
    sessions = session_export(spark, folder)
    hit_numbers = sessions.select(
        session_key().alias("session"), F.explode_outer("hit.hitNumber").alias("hitNumber")
    ).where(F.col("session").isNotNull())
    per_session = hit_numbers.groupBy("session").agg(F.count_distinct("hitNumber").alias("hits"))
    return per_session.groupBy("hits").agg(F.count(F.lit(1)).alias("sessions"))


HITS_PER_SESSION_HISTOGRAM_SQL = f"""
WITH k AS (SELECT DISTINCT {SESSION_KEY_SQL} AS session FROM session_export
           WHERE {SESSION_KEY_SQL} IS NOT NULL),
h AS (SELECT {SESSION_KEY_SQL} AS session, count(DISTINCT u.h.hitNumber) AS hits
      FROM session_export, unnest(hit) AS u(h) GROUP BY 1)
SELECT CAST(coalesce(h.hits, 0) AS BIGINT) AS hits, CAST(count(*) AS BIGINT) AS sessions
FROM k LEFT JOIN h USING (session) GROUP BY 1
"""


def row_screens():
    """All index-11 values (screens) of a row's hits, as stored, in one array."""
    dims = F.flatten(F.filter(F.col("hit.customDimensions"), lambda d: d.isNotNull()))
    return F.transform(F.filter(dims, lambda d: d["index"] == 11), lambda d: d["value"])


def funnel_reach_by_platform(spark: SparkSession, folder: str) -> DataFrame:
    """Per platform: sessions, sessions reaching each funnel screen, and with a transaction.

    Screens are compared exactly as stored; the per-row flags are computed with
    array functions inside each row, so only one row per session row travels.
    """
    sessions = session_export(spark, folder)

    def reached(screen: str):
        return F.array_contains(F.col("screens"), F.lit(screen))

    sessions = sessions.withColumn("screens", row_screens())
    flags = sessions.select(
        session_key().alias("session"),
        "operatingSystem",
        reached("home").alias("home"),
        reached("shop_list").alias("shop_list"),
        reached("checkout").alias("checkout"),
        reached("order_confirmation").alias("confirmation"),
        F.exists(F.col("hit.transactionId"), lambda t: t.isNotNull()).alias("tx"),
    ).where(F.col("session").isNotNull())
    per_session = flags.groupBy("session").agg(
        F.max("operatingSystem").alias("application_type"),
        *[
            F.max(F.coalesce(c, F.lit(False))).alias(c)
            for c in ("home", "shop_list", "checkout", "confirmation", "tx")
        ],
    )
    return per_session.groupBy("application_type").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count(F.when(F.col("home"), 1)).alias("reached_home"),
        F.count(F.when(F.col("shop_list"), 1)).alias("reached_shop_list"),
        F.count(F.when(F.col("checkout"), 1)).alias("reached_checkout"),
        F.count(F.when(F.col("confirmation"), 1)).alias("reached_confirmation"),
        F.count(F.when(F.col("tx"), 1)).alias("with_transaction"),
    )


_SESSION_SCREENS_SQL = f"""
s AS (
  SELECT {SESSION_KEY_SQL} AS session, max(operatingSystem) AS application_type,
    bool_or(EXISTS (SELECT 1 FROM unnest(hit) u(h), unnest(h.customDimensions) c(d)
                    WHERE d.index = 11 AND d.value = 'home')) AS home,
    bool_or(EXISTS (SELECT 1 FROM unnest(hit) u(h), unnest(h.customDimensions) c(d)
                    WHERE d.index = 11 AND d.value = 'shop_list')) AS shop_list,
    bool_or(EXISTS (SELECT 1 FROM unnest(hit) u(h), unnest(h.customDimensions) c(d)
                    WHERE d.index = 11 AND d.value = 'checkout')) AS checkout,
    bool_or(EXISTS (SELECT 1 FROM unnest(hit) u(h), unnest(h.customDimensions) c(d)
                    WHERE d.index = 11 AND d.value = 'order_confirmation')) AS confirmation,
    bool_or(EXISTS (SELECT 1 FROM unnest(hit) u(h) WHERE h.transactionId IS NOT NULL)) AS tx
  FROM session_export WHERE {SESSION_KEY_SQL} IS NOT NULL GROUP BY 1)
"""

FUNNEL_REACH_BY_PLATFORM_SQL = f"""
WITH {_SESSION_SCREENS_SQL}
SELECT application_type, CAST(count(*) AS BIGINT) AS sessions,
  CAST(count(*) FILTER (WHERE home) AS BIGINT) AS reached_home,
  CAST(count(*) FILTER (WHERE shop_list) AS BIGINT) AS reached_shop_list,
  CAST(count(*) FILTER (WHERE checkout) AS BIGINT) AS reached_checkout,
  CAST(count(*) FILTER (WHERE confirmation) AS BIGINT) AS reached_confirmation,
  CAST(count(*) FILTER (WHERE tx) AS BIGINT) AS with_transaction
FROM s GROUP BY 1
"""


def checkout_abandonment(spark: SparkSession, folder: str) -> DataFrame:
    """Per platform, sessions that reached checkout and those of them with no transaction."""
    sessions = session_export(spark, folder)
    flags = sessions.select(
        session_key().alias("session"),
        "operatingSystem",
        F.array_contains(row_screens(), F.lit("checkout")).alias("checkout"),
        F.exists(F.col("hit.transactionId"), lambda t: t.isNotNull()).alias("tx"),
    ).where(F.col("session").isNotNull())
    per_session = flags.groupBy("session").agg(
        F.max("operatingSystem").alias("application_type"),
        F.max(F.coalesce("checkout", F.lit(False))).alias("checkout"),
        F.max(F.coalesce("tx", F.lit(False))).alias("tx"),
    )
    reached = per_session.where("checkout").groupBy("application_type").agg(
        F.count(F.lit(1)).alias("reached"),
        F.count(F.when(~F.col("tx"), 1)).alias("abandoned"),
    )
    return reached.select(
        "application_type",
        "reached",
        "abandoned",
        (F.col("abandoned") / F.col("reached")).alias("abandonment_rate"),
    )


CHECKOUT_ABANDONMENT_SQL = f"""
WITH {_SESSION_SCREENS_SQL}
SELECT application_type, CAST(count(*) AS BIGINT) AS reached,
  CAST(count(*) FILTER (WHERE NOT tx) AS BIGINT) AS abandoned,
  count(*) FILTER (WHERE NOT tx) / count(*) AS abandonment_rate
FROM s WHERE checkout GROUP BY 1
"""


def session_duration_by_platform(spark: SparkSession, folder: str) -> DataFrame:
    """Per platform: sessions, timed sessions, mean and max duration in minutes."""
    per_session = _per_session(session_export(spark, folder))
    return per_session.groupBy("application_type").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count("duration").alias("timed"),
        (F.avg("duration") / 60.0).alias("avg_minutes"),
        (F.max("duration") / 60.0).alias("max_minutes"),
    )


SESSION_DURATION_BY_PLATFORM_SQL = f"""
WITH s AS (
  SELECT {SESSION_KEY_SQL} AS session, max(operatingSystem) AS application_type,
         max(timeOnSite) AS duration
  FROM session_export WHERE {SESSION_KEY_SQL} IS NOT NULL GROUP BY 1)
SELECT application_type, CAST(count(*) AS BIGINT) AS sessions, CAST(count(duration) AS BIGINT) AS timed,
       avg(duration) / 60.0 AS avg_minutes, max(duration) / 60.0 AS max_minutes
FROM s GROUP BY 1
"""


def time_to_first_order(spark: SparkSession, folder: str) -> DataFrame:
    """Minutes from visit start to the earliest hit carrying a real transaction id."""
    sessions = session_export(spark, folder)
    ordering = F.filter(
        hit_fields(sessions, "transactionId", "time"),
        lambda h: h["transactionId"].isNotNull() & (F.trim(h["transactionId"]) != F.lit("")),
    )
    rows = sessions.select(
        session_key().alias("session"),
        "fullvisitorid",
        (F.size(ordering) > 0).alias("orders"),
        F.array_min(F.transform(ordering, lambda h: h["time"])).alias("first_ms"),
    ).where(F.col("orders") & F.col("session").isNotNull())
    return rows.groupBy("session").agg(
        F.max("fullvisitorid").alias("fullvisitorid"),
        (F.min("first_ms") / 60000.0).alias("minutes_to_order"),
    )


TIME_TO_FIRST_ORDER_SQL = f"""
SELECT {SESSION_KEY_SQL} AS session, max(fullvisitorid) AS fullvisitorid,
       min(u.h.time) / 60000.0 AS minutes_to_order
FROM session_export, unnest(hit) AS u(h)
WHERE u.h.transactionId IS NOT NULL AND trim(u.h.transactionId) <> ''
  AND {SESSION_KEY_SQL} IS NOT NULL
GROUP BY 1
"""


def high_frequency_visitors(spark: SparkSession, folder: str, min_sessions: int = 50) -> DataFrame:
    """Visitors with at least ``min_sessions`` sessions on one UTC day, and their hits.

    Qualifying (visitor, day) groups are found first from narrow columns (a
    distinct count, reduced on the map side). Only their export rows are then
    made distinct, by grouping on the whole row, and their hit arrays summed.
    The groups are stored, so that Spark knows how few they are before it plans
    the join and broadcasts them; otherwise it would shuffle the whole export.
    """
    sessions = session_export(spark, folder).where(session_key().isNotNull())
    day = utc_date_from_epoch_seconds("visitStartTime")
    counted = sessions.groupBy("fullvisitorid", day.alias("session_date")).agg(F.count_distinct(session_key()).alias("sessions"))
    heavy = stored(counted.where(F.col("sessions") >= min_sessions))
    rows = sessions.join(
        heavy.select(F.col("fullvisitorid").alias("heavy_id"), F.col("session_date").alias("heavy_date")),
        (sessions["fullvisitorid"] == F.col("heavy_id")) & (day == F.col("heavy_date")),
        "left_semi",
    )
    hits = (
        rows.dropDuplicates()
        .select(
            "fullvisitorid",
            day.alias("session_date"),
            F.greatest(F.coalesce(F.size("hit"), F.lit(0)), F.lit(0)).alias("n_hits"),
        )
        .groupBy("fullvisitorid", "session_date")
        .agg(F.sum("n_hits").cast("long").alias("hits"))
    )
    return heavy.join(hits, ["fullvisitorid", "session_date"], "left").select(
        "fullvisitorid", "session_date", "sessions", F.coalesce("hits", F.lit(0)).cast("long").alias("hits")
    )


HIGH_FREQUENCY_VISITORS_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM session_export)
SELECT fullvisitorid, {SESSION_DATE_SQL} AS session_date,
       CAST(count(DISTINCT {SESSION_KEY_SQL}) AS BIGINT) AS sessions,
       CAST(sum(coalesce(len(hit), 0)) AS BIGINT) AS hits
FROM d WHERE {SESSION_KEY_SQL} IS NOT NULL
GROUP BY 1, 2 HAVING count(DISTINCT {SESSION_KEY_SQL}) >= 50
"""


def midnight_split_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions stored as two or more distinct rows, with their dates and hit total."""
    distinct_rows = session_export(spark, folder).dropDuplicates()
    per_row = distinct_rows.select(
        session_key().alias("session"),
        "fullvisitorid",
        "date",
        F.coalesce(F.size("hit"), F.lit(0)).alias("n_hits"),
    ).where(F.col("session").isNotNull())
    grouped = per_row.groupBy("session").agg(
        F.max("fullvisitorid").alias("fullvisitorid"),
        F.count(F.lit(1)).alias("rows"),
        F.array_sort(F.collect_set("date")).alias("dates"),
        F.sum(F.greatest("n_hits", F.lit(0))).cast("long").alias("hits"),
    )
    return grouped.where(F.col("rows") >= 2)


MIDNIGHT_SPLIT_SESSIONS_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM session_export)
SELECT {SESSION_KEY_SQL} AS session, max(fullvisitorid) AS fullvisitorid,
       CAST(count(*) AS BIGINT) AS rows,
       list_sort(list_distinct(list(date))) AS dates,
       CAST(sum(coalesce(len(hit), 0)) AS BIGINT) AS hits
FROM d WHERE {SESSION_KEY_SQL} IS NOT NULL GROUP BY 1 HAVING count(*) >= 2
"""


def late_export_rows(spark: SparkSession, folder: str, max_delay_hours: float = 24.0) -> DataFrame:
    """Rows that landed more than ``max_delay_hours`` after their visit ended."""
    sessions = session_export(spark, folder)
    return with_delay_hours(sessions).where(F.col("delay_hours") > F.lit(float(max_delay_hours))).select(
        "session", "fullvisitorid", "date", "exportTime", "delay_hours"
    )


def with_delay_hours(sessions: DataFrame) -> DataFrame:
    """Add ``session`` and ``delay_hours``: export time minus visit end (start + timeOnSite), in hours."""
    end_us = (F.col("visitStartTime") + F.coalesce(F.col("timeOnSite"), F.lit(0))) * F.lit(1_000_000)
    return sessions.withColumns(
        {
            "session": session_key(),
            "delay_hours": (epoch_micros("exportTime") - end_us) / F.lit(3_600_000_000.0),
        }
    )


LATE_EXPORT_ROWS_SQL = f"""
SELECT * FROM (
  SELECT {SESSION_KEY_SQL} AS session, fullvisitorid, date, exportTime,
         (epoch_us(exportTime) - (visitStartTime + coalesce(timeOnSite, 0)) * 1000000) / 3600000000.0 AS delay_hours
  FROM session_export) WHERE delay_hours > 24
"""


def visitor_sessions(spark: SparkSession, folder: str, visitor_id: str | None = None) -> DataFrame:
    """Every raw export row of one visitor, unchanged, repeats kept.

    The id is compared as a value. Given as a literal, the predicate is pushed
    into the Parquet scan. Without one, the job answers the earliest logged
    lookup request (lowest ``request_id``), so it runs on the given tables.
    """
    wanted = first_requested_visitor(spark, folder) if visitor_id is None else visitor_id
    return filter_visitor(session_export(spark, folder), wanted)


def first_requested_visitor(spark: SparkSession, folder: str) -> str | None:
    """The id in the earliest logged request: one value, read first so that it can be pushed into the scan."""
    first = visitor_requests(spark, folder).orderBy("request_id").select("fullvisitorid").first()
    return first[0] if first else None


VISITOR_SESSIONS_SQL = """
SELECT s.* FROM session_export s
WHERE s.fullvisitorid = (SELECT fullvisitorid FROM visitor_requests ORDER BY request_id LIMIT 1)
"""


def screen_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of moves between consecutive screens (by hitNumber) within sessions.

    Uses the text pivot with hits without dimensions. Each (session, hitNumber)
    row is paired with the next one by a window partitioned by session; the
    partition holds one visit's distinct hits, so it stays small.
    """
    pivoted = pivot_dimensions(
        session_export(spark, folder), {"screen": (11, None)}, keep_hits_without_dimensions=True
    ).where(F.col("hitNumber").isNotNull())
    nxt = F.lead("screen").over(Window.partitionBy("session").orderBy("hitNumber"))
    has_next = F.lead("hitNumber").over(Window.partitionBy("session").orderBy("hitNumber")).isNotNull()
    pairs = pivoted.select(
        F.col("screen").alias("from_screen"), nxt.alias("to_screen"), has_next.alias("has_next")
    ).where("has_next")
    return pairs.groupBy("from_screen", "to_screen").agg(F.count(F.lit(1)).alias("transitions"))


SCREEN_TRANSITIONS_SQL = f"""
WITH p AS (
  SELECT {SESSION_KEY_SQL} AS session, u.h.hitNumber AS hitNumber,
         max(CASE WHEN c.d.index = 11 THEN c.d.value END) AS screen
  FROM session_export, unnest(hit) AS u(h) LEFT JOIN unnest(u.h.customDimensions) AS c(d) ON true
  WHERE u.h.hitNumber IS NOT NULL
  GROUP BY 1, 2),
t AS (SELECT screen AS from_screen,
             lead(screen) OVER (PARTITION BY session ORDER BY hitNumber) AS to_screen,
             lead(hitNumber) OVER (PARTITION BY session ORDER BY hitNumber) AS nxt FROM p)
SELECT from_screen, to_screen, CAST(count(*) AS BIGINT) AS transitions
FROM t WHERE nxt IS NOT NULL GROUP BY 1, 2
"""


FUNNEL_SCREENS = ("home", "shop_list", "checkout", "order_confirmation")


def normalised_screen(value):
    """Lower case, surrounding white space (no-break spaces too) removed, '-' read as '_'."""
    return F.regexp_replace(F.lower(F.btrim(value, F.lit(" \t\n\r\f\x0b\u00a0"))), "-", "_")


def screen_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Raw screen texts that differ from a funnel screen only by case, spacing or hyphens.

    The funnel compares screens exactly, so such hits (``Home``, `` home``,
    ``shop-list``, ``CHECKOUT``) never count as funnel screens. One row per
    raw text: the funnel screen it resembles, dimension entries holding it,
    and distinct sessions. Counting is a partial aggregation on the text.
    """
    screens = session_export(spark, folder).select(
        session_key().alias("session"), F.explode(row_screens()).alias("value")
    )
    variants = screens.select(
        "session", "value", normalised_screen(F.col("value")).alias("resembles")
    ).where(F.col("resembles").isin(*FUNNEL_SCREENS) & (F.col("value") != F.col("resembles")))
    return variants.groupBy("value", "resembles").agg(
        F.count(F.lit(1)).alias("entries"), F.count_distinct("session").alias("sessions")
    )


SCREEN_NAME_VARIANTS_SQL = f"""
WITH v AS (
  SELECT {SESSION_KEY_SQL} AS session, c.d.value AS value,
         replace(lower(trim(c.d.value, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11) || chr(160))), '-', '_')
           AS resembles
  FROM session_export, unnest(hit) AS u(h), unnest(u.h.customDimensions) AS c(d)
  WHERE c.d.index = 11)
SELECT value, resembles, CAST(count(*) AS BIGINT) AS entries, CAST(count(DISTINCT session) AS BIGINT) AS sessions
FROM v WHERE resembles IN ('home', 'shop_list', 'checkout', 'order_confirmation') AND value <> resembles
GROUP BY 1, 2
"""


def ambiguous_platform_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions whose rows name two or more platforms, and the one the reports pick.

    Outcome reports take a session's platform as the ``max`` of
    ``operatingSystem`` over its rows. This lists the sessions where that
    choice matters: ``platforms`` is the sorted set of distinct non-NULL
    values (bounded by the handful of platform names), ``reported`` the
    ``max``.
    """
    rows = session_export(spark, folder).select(
        session_key().alias("session"), "fullvisitorid", "operatingSystem"
    ).where(F.col("session").isNotNull())
    grouped = rows.groupBy("session").agg(
        F.max("fullvisitorid").alias("fullvisitorid"),
        F.array_sort(F.collect_set("operatingSystem")).alias("platforms"),
        F.max("operatingSystem").alias("reported"),
    )
    return grouped.where(F.size("platforms") >= 2)


AMBIGUOUS_PLATFORM_SESSIONS_SQL = f"""
SELECT {SESSION_KEY_SQL} AS session, max(fullvisitorid) AS fullvisitorid,
       list_sort(list_distinct(list(operatingSystem) FILTER (WHERE operatingSystem IS NOT NULL))) AS platforms,
       max(operatingSystem) AS reported
FROM session_export WHERE {SESSION_KEY_SQL} IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT operatingSystem) >= 2
"""

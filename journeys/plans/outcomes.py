"""Outcome jobs: funnel, rollup, the two outcome reports, lookups and their summaries.

The outcome pipeline is unnest -> per-hit pivot -> funnel filter -> session
rollup -> left join to backend orders -> flags (see
:mod:`journeys.operators.outcomes`). ``warehouse`` and ``lookup`` are the
two definitions described in :mod:`journeys.profiles`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from journeys.functions.columns import (
    delivered_with_dropoff,
    great_circle_km,
    order_placed,
    utc_date_from_epoch_seconds,
    valid_point,
    wkt_point_lat,
    wkt_point_lon,
)
from journeys.operators import funnel as fn
from journeys.operators import outcomes as oc
from journeys.operators.orders import left_join_orders, left_join_spreading_nulls
from journeys.operators.pivot import pivot_hits
from journeys.operators.sessions import filter_visitor
from journeys.profiles import LOOKUP, WAREHOUSE
from journeys.sources.sinks import stored, write_json_lines, write_table
from journeys.sources.tables import (
    backend_orders,
    order_status_codes,
    session_export,
    visitor_requests,
)

from journeys.plans.nested import parse_number_sql
from journeys.plans.sessions import SESSION_KEY_SQL, first_requested_visitor


def funnel_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Geolocated funnel hits (warehouse rules) with start and end point fields."""
    return fn.funnel_hits(pivot_hits(session_export(spark, folder), WAREHOUSE), WAREHOUSE)


def session_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """One row per session with a funnel hit: endpoints, distance and address change."""
    return oc.rollup_for(session_export(spark, folder), WAREHOUSE)


def session_points(spark: SparkSession, folder: str) -> DataFrame:
    """Per funnel session, its located screens as a path ordered by hitNumber."""
    return fn.session_points(funnel_hits(spark, folder))


def session_outcomes_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Flagship report: outcome flags for every qualifying session (warehouse definition)."""
    return oc.warehouse_outcomes(session_export(spark, folder), backend_orders(spark, folder))


def session_outcomes_lookup_all(spark: SparkSession, folder: str) -> DataFrame:
    """The lookup definition of the outcomes, with order details, for all visitors at once."""
    return oc.lookup_outcomes(session_export(spark, folder), backend_orders(spark, folder))


def visitor_outcomes_lookup(spark: SparkSession, folder: str, visitor_id: str | None = None) -> DataFrame:
    """Lookup outcome rows of one visitor.

    The visitor filter is applied to the raw export first (and pushed into
    the scan for a literal id), so only that visitor's rows are read and no
    other visitor can influence the answer. Without an id, the earliest logged
    request is answered. :func:`visitor_response` turns the rows into the
    JSON array the endpoint returns.
    """
    wanted = first_requested_visitor(spark, folder) if visitor_id is None else visitor_id
    mine = filter_visitor(session_export(spark, folder), wanted)
    return oc.lookup_outcomes(mine, backend_orders(spark, folder))


def visitor_response(spark: SparkSession, folder: str, visitor_id: str) -> str:
    """The JSON array text for one visitor (``[]`` when unknown), as the lookup endpoint serves it."""
    rows = oc.visitor_json_arrays(visitor_outcomes_lookup(spark, folder, visitor_id)).collect()
    return rows[0]["json"] if rows else "[]"


def visitor_outcomes_json(spark: SparkSession, folder: str) -> DataFrame:
    """One JSON array of lookup outcome objects per visitor, ready to serve lookups."""
    return oc.visitor_json_arrays(session_outcomes_lookup_all(spark, folder))


def visitor_outcome_pages(spark: SparkSession, folder: str, page_size: int = 1000) -> DataFrame:
    """Per visitor, the lookup outcome objects as JSON pages of at most ``page_size`` objects.

    Serves the same answers as :func:`visitor_outcomes_json` with every row
    bounded, however many sessions a visitor (such as a monitoring bot) has.
    """
    return oc.visitor_json_pages(session_outcomes_lookup_all(spark, folder), page_size)


def visitor_request_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Answer every logged request with the visitor's JSON array, or ``[]``.

    Requests repeat a few heavy visitors (and the bot) very often; see
    :func:`journeys.operators.outcomes.answer_requests` for how their answers are spread.
    """
    return oc.answer_requests(visitor_requests(spark, folder), stored(visitor_outcomes_json(spark, folder)))


def outcome_json_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Every warehouse outcome row as one compact JSON object, NULL fields left out."""
    return oc.outcome_json_rows(session_outcomes_warehouse(spark, folder))


def write_session_outcomes(spark: SparkSession, folder: str, path: str, mode: str = "errorifexists") -> None:
    """Write the warehouse outcome rows as a Parquet table (inputs read with declared schemas)."""
    write_table(session_outcomes_warehouse(spark, folder), path, mode=mode)


def write_outcome_json_rows(spark: SparkSession, folder: str, path: str, mode: str = "errorifexists") -> None:
    """Write one JSON object per line, one line per warehouse outcome row, into the folder ``path``."""
    write_json_lines(outcome_json_rows(spark, folder), path, text_column="json", mode=mode)


def write_visitor_outcomes_json(
    spark: SparkSession, folder: str, path: str, files: int | None = None, mode: str = "errorifexists"
) -> None:
    """Write the per-visitor JSON table laid out for lookups by visitor id.

    Rows are range-partitioned and sorted by ``fullvisitorid``, so each file
    (and each row group) covers one narrow id range and a lookup's pushed
    filter skips all others by their min/max statistics.
    """
    table = visitor_outcomes_json(spark, folder)
    if files:
        table = table.repartitionByRange(files, "fullvisitorid")
    else:
        table = table.repartitionByRange("fullvisitorid")
    write_table(table.sortWithinPartitions("fullvisitorid"), path, mode=mode)


def lookup_visitor_json(spark: SparkSession, path: str, visitor_id: str) -> str:
    """Serve one visitor from a table written by :func:`write_visitor_outcomes_json` (``[]`` if absent)."""
    rows = spark.read.parquet(path).where(F.col("fullvisitorid") == F.lit(visitor_id)).select("json").collect()
    return rows[0]["json"] if rows else "[]"


def _sessions_delivered(spark: SparkSession, folder: str) -> DataFrame:
    """Warehouse rollup with placed, changed and one ``delivered`` flag per session.

    Backend rows are first reduced to one flag per frontend id (any row with
    status 24 and a drop-off), so the join is unique on both sides and each
    session counts once however many backend rows it has.
    """
    rollup = oc.rollup_for(session_export(spark, folder), WAREHOUSE)
    delivered_ids = (
        backend_orders(spark, folder)
        .where(F.col("frontendOrderId").isNotNull())
        .groupBy("frontendOrderId")
        .agg(F.max(delivered_with_dropoff()).alias("delivered"))
    )
    joined = left_join_spreading_nulls(rollup, delivered_ids, "transactionId", "frontendOrderId", "session")
    return joined.select(
        "session",
        "fullvisitorid",
        order_placed().alias("placed"),
        F.col("address_changed").alias("changed"),
        F.coalesce(F.col("delivered"), F.lit(False)).alias("delivered"),
    )


def outcome_daily_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC day of the visit start: qualifying sessions, placed, changed, delivered."""
    per_session = _sessions_delivered(spark, folder)
    start = F.substring("session", F.length("fullvisitorid") + 1, F.length("session")).cast("long")
    return per_session.groupBy(utc_date_from_epoch_seconds(start).alias("session_date")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count(F.when(F.col("placed"), 1)).alias("placed"),
        F.count(F.when(F.col("changed"), 1)).alias("changed"),
        F.count(F.when(F.col("delivered"), 1)).alias("delivered"),
    )


def visitor_outcome_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per visitor: qualifying sessions, and how many changed address, ordered, got delivered."""
    per_session = _sessions_delivered(spark, folder)
    return per_session.groupBy("fullvisitorid").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count(F.when(F.col("changed"), 1)).alias("changed"),
        F.count(F.when(F.col("placed"), 1)).alias("placed"),
        F.count(F.when(F.col("delivered"), 1)).alias("delivered"),
    )


def outcome_rates_by_platform(spark: SparkSession, folder: str) -> DataFrame:
    """Per platform, counts of warehouse outcome rows by flag and flag pairs."""
    rows = session_outcomes_warehouse(spark, folder)
    changed, placed, delivered = F.col("address_changed"), F.col("order_placed"), F.col("order_delivered")
    return rows.groupBy("application_type").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(placed, 1)).alias("placed"),
        F.count(F.when(delivered, 1)).alias("delivered"),
        F.count(F.when(changed, 1)).alias("changed"),
        F.count(F.when(changed & placed, 1)).alias("changed_placed"),
        F.count(F.when(changed & delivered, 1)).alias("changed_delivered"),
    )


def outcome_status_report(spark: SparkSession, folder: str) -> DataFrame:
    """Lookup outcome rows by platform and backend status name (a fixed, broadcast lookup)."""
    rows = session_outcomes_lookup_all(spark, folder)
    codes = order_status_codes(spark, folder).select(
        F.col("status_id").alias("code"), "status_name"
    )
    named = rows.join(F.broadcast(codes), rows["status_id"] == codes["code"], "left").select(
        "application_type",
        F.when(F.col("status_id").isNull(), F.lit("no_order"))
        .otherwise(F.coalesce("status_name", F.lit("unknown")))
        .alias("status_name"),
        "order_placed",
        "order_delivered",
        "address_changed",
    )
    return named.groupBy("application_type", "status_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("order_placed"), 1)).alias("placed"),
        F.count(F.when(F.col("order_delivered"), 1)).alias("delivered"),
        F.count(F.when(F.col("address_changed"), 1)).alias("changed"),
    )


def profile_disagreement(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions where the warehouse and lookup definitions disagree on qualifying, placed or changed.

    Both rollups come from one read of the export; they are joined full outer
    on the session key, which is unique on each side.
    """
    sessions = session_export(spark, folder)
    wh = oc.rollup_for(sessions, WAREHOUSE).select(
        "session",
        F.col("fullvisitorid").alias("w_visitor"),
        F.col("transactionId").isNotNull().alias("warehouse_placed"),
        F.col("address_changed").alias("warehouse_changed"),
    )
    lk = oc.rollup_for(sessions, LOOKUP).select(
        F.col("session").alias("l_session"),
        F.col("fullvisitorid").alias("l_visitor"),
        F.col("transactionId").isNotNull().alias("lookup_placed"),
        F.col("address_changed").alias("lookup_changed"),
    )
    both = wh.join(lk, wh["session"] == lk["l_session"], "full_outer")
    in_w = F.col("session").isNotNull()
    in_l = F.col("l_session").isNotNull()
    differs = (in_w != in_l) | (F.col("warehouse_placed") != F.col("lookup_placed")) | (
        F.col("warehouse_changed") != F.col("lookup_changed")
    )
    return both.where(differs).select(
        F.coalesce("session", "l_session").alias("session"),
        F.coalesce("w_visitor", "l_visitor").alias("fullvisitorid"),
        in_w.alias("in_warehouse"),
        in_l.alias("in_lookup"),
        "warehouse_placed",
        "lookup_placed",
        "warehouse_changed",
        "lookup_changed",
    )


def sessions_to_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Rolled-up sessions with every matching backend row; sessions without one keep a NULL row."""
    rollup = oc.rollup_for(session_export(spark, folder), WAREHOUSE)
    joined = left_join_orders(rollup, backend_orders(spark, folder))
    return joined.select(
        "session", "fullvisitorid", "transactionId", "distance_km", "backendOrderId", "status_id", "geopointDropoff"
    )


def delivered_dropoffs(orders: DataFrame) -> DataFrame:
    """Backend rows with status 24 and a valid drop-off point, parsed in the same pass."""
    lon, lat = wkt_point_lon("geopointDropoff"), wkt_point_lat("geopointDropoff")
    return (
        orders.where((F.col("status_id") == 24) & F.col("frontendOrderId").isNotNull())
        .select("frontendOrderId", "backendOrderId", lon.alias("dropoff_lon"), lat.alias("dropoff_lat"))
        .where(valid_point("dropoff_lon", "dropoff_lat"))
    )


def destination_matches(rollup: DataFrame, orders: DataFrame, threshold_km: float = 2.0) -> DataFrame:
    """Rolled-up sessions joined to their delivered orders with a valid drop-off, and the distance.

    Keeps ``application_type`` so reports can group by platform without
    rebuilding the rollup.
    """
    delivered = delivered_dropoffs(orders)
    keyed = rollup.where(F.col("transactionId").isNotNull())
    matched = keyed.join(delivered, keyed["transactionId"] == delivered["frontendOrderId"], "inner")
    km = great_circle_km("end_lon", "end_lat", "dropoff_lon", "dropoff_lat")
    return matched.select(
        "session",
        "fullvisitorid",
        "application_type",
        "backendOrderId",
        "end_lon",
        "end_lat",
        "dropoff_lon",
        "dropoff_lat",
        km.alias("dropoff_km"),
        F.coalesce(km <= F.lit(float(threshold_km)), F.lit(False)).alias("matched"),
        "address_changed",
    )


def delivery_destination_match(
    spark: SparkSession, folder: str, threshold_km: float = 2.0
) -> DataFrame:
    """For delivered orders with a valid drop-off, distance from the checkout point to it."""
    rollup = oc.rollup_for(session_export(spark, folder), WAREHOUSE)
    return destination_matches(rollup, backend_orders(spark, folder), threshold_km).drop("application_type")


def approx_shift_quantiles(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of the browse-to-checkout distance, per platform.

    ``percentile_approx`` keeps a bounded sketch per group and merges partial
    sketches, so no group is ever gathered; accuracy 10,000 bounds the rank
    error at 1/10,000 of the group size.
    """
    rollup = oc.rollup_for(session_export(spark, folder), WAREHOUSE).where(
        F.col("distance_km").isNotNull()
    )
    return rollup.groupBy("application_type").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.percentile_approx("distance_km", 0.5, accuracy).alias("p50_km"),
        F.percentile_approx("distance_km", 0.9, accuracy).alias("p90_km"),
    )


def location_change_by_stage(spark: SparkSession, folder: str) -> DataFrame:
    """How far visitors move early in the journey versus at checkout and at the delivery.

    Per platform, over warehouse funnel sessions: the browsing stage compares
    the first and last browsing points (home / shop_list), the checkout stage
    compares the first browsing point with the checkout point, and the
    delivery stage compares the checkout point with the drop-off of a
    delivered backend order. For each stage: how many sessions can be
    measured, how many moved more than 2 km, and the mean and maximum move.
    """
    sessions = session_export(spark, folder)
    funnel = fn.funnel_hits(pivot_hits(sessions, WAREHOUSE), WAREHOUSE)
    ordered = F.struct(F.col("hitNumber").isNull().alias("n"), F.col("hitNumber").alias("h"))
    starts = funnel.where(F.col("start_lon").isNotNull())
    browse = starts.groupBy("session").agg(
        F.min_by(F.struct("start_lon", "start_lat"), ordered).alias("first"),
        F.max_by(F.struct("start_lon", "start_lat"), ordered).alias("last"),
    )
    rollup = fn.session_rollup(funnel, WAREHOUSE)
    delivered = (
        delivered_dropoffs(backend_orders(spark, folder))
        .groupBy("frontendOrderId")
        .agg(F.min(F.struct("backendOrderId", "dropoff_lon", "dropoff_lat")).alias("drop"))
    )
    per_session = (
        left_join_spreading_nulls(rollup.join(browse, "session", "left"), delivered, "transactionId", "frontendOrderId", "session")
        .select(
            "session",
            "application_type",
            great_circle_km("first.start_lon", "first.start_lat", "last.start_lon", "last.start_lat").alias(
                "browse_km"
            ),
            F.col("distance_km").alias("checkout_km"),
            great_circle_km("end_lon", "end_lat", "drop.dropoff_lon", "drop.dropoff_lat").alias("delivery_km"),
        )
    )
    stages = per_session.select(
        "application_type",
        F.explode(
            F.array(
                F.struct(F.lit("browsing").alias("stage"), F.col("browse_km").alias("km")),
                F.struct(F.lit("checkout").alias("stage"), F.col("checkout_km").alias("km")),
                F.struct(F.lit("delivery").alias("stage"), F.col("delivery_km").alias("km")),
            )
        ).alias("s"),
    ).select("application_type", "s.stage", "s.km")
    return stages.groupBy("application_type", "stage").agg(
        F.count("km").alias("measured"),
        F.count(F.when(F.col("km") > 2.0, 1)).alias("moved"),
        F.avg("km").alias("mean_km"),
        F.max("km").alias("max_km"),
    )


def delivery_match_rates(spark: SparkSession, folder: str, threshold_km: float = 2.0) -> DataFrame:
    """Per platform and address-change flag: delivered orders, and how many reached the checkout point.

    Over the rows of :func:`delivery_destination_match`: ``orders`` counts
    them, ``measured`` those with a checkout point, ``matched`` those whose
    drop-off lies within ``threshold_km`` of it, and ``match_rate`` is matched
    over measured (NULL when nothing could be measured).
    """
    rollup = oc.rollup_for(session_export(spark, folder), WAREHOUSE)
    matches = destination_matches(rollup, backend_orders(spark, folder), threshold_km)
    counts = matches.groupBy("application_type", "address_changed").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count("dropoff_km").alias("measured"),
        F.count(F.when(F.col("matched"), 1)).alias("matched"),
    )
    return counts.withColumn(
        "match_rate", F.when(F.col("measured") > 0, F.col("matched") / F.col("measured"))
    )


def coordinate_shift_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per platform, how the checkout point deviates from the first browsing point.

    Over warehouse rollup sessions with both points: mean signed and mean
    absolute change of latitude and longitude (degrees, end minus start),
    mean and maximum great-circle distance, and how many moved more than the
    2 km threshold.
    """
    rollup = session_rollup(spark, folder).where(
        F.col("start_lon").isNotNull() & F.col("end_lon").isNotNull()
    )
    d_lat = F.col("end_lat") - F.col("start_lat")
    d_lon = F.col("end_lon") - F.col("start_lon")
    return rollup.groupBy("application_type").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.avg(d_lat).alias("mean_dlat"),
        F.avg(d_lon).alias("mean_dlon"),
        F.avg(F.abs(d_lat)).alias("mean_abs_dlat"),
        F.avg(F.abs(d_lon)).alias("mean_abs_dlon"),
        F.avg("distance_km").alias("mean_km"),
        F.max("distance_km").alias("max_km"),
        F.count(F.when(F.col("address_changed"), 1)).alias("changed"),
    )


# --- DuckDB statements of the same results ----------------------------------

_PIVOT_WAREHOUSE_SQL = f"""
hitpivot AS (
  SELECT {SESSION_KEY_SQL} AS session, u.h.hitNumber AS hitNumber,
         max(fullvisitorid) AS fullvisitorid, max(u.h.transactionId) AS transactionId,
         max(operatingSystem) AS application_type,
         max(CASE WHEN c.d.index = 11 THEN c.d.value END) AS screen,
         max(CASE WHEN c.d.index = 18 THEN {parse_number_sql('c.d.value')} END) AS lon,
         max(CASE WHEN c.d.index = 19 THEN {parse_number_sql('c.d.value')} END) AS lat
  FROM session_export, unnest(hit) AS u(h), unnest(u.h.customDimensions) AS c(d)
  GROUP BY 1, 2)"""

_FUNNEL_WAREHOUSE_SQL = """
relabel AS (
  SELECT *, CASE WHEN transactionId IS NOT NULL THEN 'checkout' ELSE screen END AS scr
  FROM hitpivot WHERE lon IS NOT NULL AND lat IS NOT NULL),
funnel AS (
  SELECT session, hitNumber, fullvisitorid, transactionId, application_type, scr AS screen,
    CASE WHEN scr IN ('home', 'shop_list') AND abs(lat) <= 90 AND abs(lon) <= 180 THEN lon END AS start_lon,
    CASE WHEN scr IN ('home', 'shop_list') AND abs(lat) <= 90 AND abs(lon) <= 180 THEN lat END AS start_lat,
    CASE WHEN scr = 'checkout' AND abs(lat) <= 90 AND abs(lon) <= 180 THEN lon END AS end_lon,
    CASE WHEN scr = 'checkout' AND abs(lat) <= 90 AND abs(lon) <= 180 THEN lat END AS end_lat
  FROM relabel WHERE scr IN ('home', 'shop_list', 'checkout'))"""


def haversine_sql(lon1: str, lat1: str, lon2: str, lat2: str) -> str:
    a = (
        f"(pow(sin((radians({lat2}) - radians({lat1})) / 2), 2) + "
        f"cos(radians({lat1})) * cos(radians({lat2})) * pow(sin((radians({lon2}) - radians({lon1})) / 2), 2))"
    )
    # CASE, not least/greatest: DuckDB's greatest skips NULL, which would turn a
    # missing point into distance 0.
    clamped = f"(CASE WHEN {a} > 1 THEN 1.0 WHEN {a} < 0 THEN 0.0 ELSE {a} END)"
    return f"(2 * 6371.0 * asin(sqrt({clamped})))"


_ROLLUP_SQL = f"""
ends AS (
  SELECT session, max(fullvisitorid) AS fullvisitorid, max(application_type) AS application_type,
         max(transactionId) AS transactionId,
         arg_min(struct_pack(lon := start_lon, lat := start_lat), coalesce(hitNumber, 9223372036854775807))
           FILTER (WHERE start_lon IS NOT NULL) AS s,
         arg_min(struct_pack(lon := end_lon, lat := end_lat), coalesce(hitNumber, 9223372036854775807))
           FILTER (WHERE end_lon IS NOT NULL) AS e
  FROM funnel GROUP BY session),
srollup AS (
  SELECT session, fullvisitorid, application_type, transactionId,
         s.lon AS start_lon, s.lat AS start_lat, e.lon AS end_lon, e.lat AS end_lat,
         {haversine_sql('s.lon', 's.lat', 'e.lon', 'e.lat')} AS distance_km
  FROM ends)"""

WAREHOUSE_CTES_SQL = f"WITH {_PIVOT_WAREHOUSE_SQL},{_FUNNEL_WAREHOUSE_SQL},{_ROLLUP_SQL}"

FUNNEL_HITS_SQL = f"WITH {_PIVOT_WAREHOUSE_SQL},{_FUNNEL_WAREHOUSE_SQL} SELECT * FROM funnel"

SESSION_ROLLUP_SQL = f"""{WAREHOUSE_CTES_SQL}
SELECT *, coalesce(distance_km > 2, false) AS address_changed FROM srollup
"""

SESSION_OUTCOMES_WAREHOUSE_SQL = f"""{WAREHOUSE_CTES_SQL}
SELECT r.fullvisitorid, r.transactionId IS NOT NULL AS order_placed,
       coalesce(b.status_id = 24 AND b.geopointDropoff IS NOT NULL, false) AS order_delivered,
       r.application_type, coalesce(r.distance_km > 2, false) AS address_changed
FROM srollup r LEFT JOIN backend_orders b ON b.frontendOrderId = r.transactionId
"""

SESSIONS_TO_ORDERS_SQL = f"""{WAREHOUSE_CTES_SQL}
SELECT r.session, r.fullvisitorid, r.transactionId, r.distance_km,
       b.backendOrderId, b.status_id, b.geopointDropoff
FROM srollup r LEFT JOIN backend_orders b ON b.frontendOrderId = r.transactionId
"""

_JSON_WAREHOUSE_SQL = """
'{' || concat_ws(',',
  '"fullvisitorid":' || to_json(fullvisitorid),
  '"order_placed":' || CASE WHEN order_placed THEN 'true' ELSE 'false' END,
  '"order_delivered":' || CASE WHEN order_delivered THEN 'true' ELSE 'false' END,
  '"application_type":' || to_json(application_type),
  '"address_changed":' || CASE WHEN address_changed THEN 'true' ELSE 'false' END) || '}'"""

OUTCOME_JSON_ROWS_SQL = f"""
SELECT {_JSON_WAREHOUSE_SQL} AS json FROM ({SESSION_OUTCOMES_WAREHOUSE_SQL})
"""

_SESSION_FLAGS_SQL = f"""{WAREHOUSE_CTES_SQL},
flags AS (
  SELECT r.session, r.fullvisitorid, r.transactionId IS NOT NULL AS placed,
         coalesce(r.distance_km > 2, false) AS changed,
         EXISTS (SELECT 1 FROM backend_orders b WHERE b.frontendOrderId = r.transactionId
                 AND b.status_id = 24 AND b.geopointDropoff IS NOT NULL) AS delivered
  FROM srollup r)"""

OUTCOME_DAILY_REPORT_SQL = f"""{_SESSION_FLAGS_SQL}
SELECT DATE '1970-01-01' + CAST(floor(CAST(substr(session, length(fullvisitorid) + 1) AS BIGINT) / 86400) AS INTEGER)
         AS session_date,
       CAST(count(*) AS BIGINT) AS sessions, CAST(count(*) FILTER (WHERE placed) AS BIGINT) AS placed,
       CAST(count(*) FILTER (WHERE changed) AS BIGINT) AS changed,
       CAST(count(*) FILTER (WHERE delivered) AS BIGINT) AS delivered
FROM flags GROUP BY 1
"""

VISITOR_OUTCOME_SUMMARY_SQL = f"""{_SESSION_FLAGS_SQL}
SELECT fullvisitorid, CAST(count(*) AS BIGINT) AS sessions,
       CAST(count(*) FILTER (WHERE changed) AS BIGINT) AS changed,
       CAST(count(*) FILTER (WHERE placed) AS BIGINT) AS placed,
       CAST(count(*) FILTER (WHERE delivered) AS BIGINT) AS delivered
FROM flags GROUP BY 1
"""

OUTCOME_RATES_BY_PLATFORM_SQL = f"""
SELECT application_type, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE order_placed) AS BIGINT) AS placed,
       CAST(count(*) FILTER (WHERE order_delivered) AS BIGINT) AS delivered,
       CAST(count(*) FILTER (WHERE address_changed) AS BIGINT) AS changed,
       CAST(count(*) FILTER (WHERE address_changed AND order_placed) AS BIGINT) AS changed_placed,
       CAST(count(*) FILTER (WHERE address_changed AND order_delivered) AS BIGINT) AS changed_delivered
FROM ({SESSION_OUTCOMES_WAREHOUSE_SQL}) GROUP BY 1
"""

SESSION_POINTS_SQL = f"""WITH {_PIVOT_WAREHOUSE_SQL},{_FUNNEL_WAREHOUSE_SQL},
p AS (SELECT session, fullvisitorid, hitNumber, screen,
             coalesce(start_lon, end_lon) AS lon, coalesce(start_lat, end_lat) AS lat
      FROM funnel WHERE coalesce(start_lon, end_lon) IS NOT NULL)
SELECT session, max(fullvisitorid) AS fullvisitorid,
       list(struct_pack(hitNumber := hitNumber, screen := screen, lon := lon, lat := lat)
            ORDER BY hitNumber ASC NULLS LAST) AS path,
       CAST(count(*) AS BIGINT) AS points
FROM p GROUP BY session
"""

_WS = r"[ \t\n\r\f\x0B]"
_NUM = r"[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?"
#: DuckDB form of the drop-off point rule; group 1 is x, group 4 is y.
DROPOFF_POINT_SQL_PATTERN = f"(?i)^{_WS}*POINT{_WS}*\\({_WS}*({_NUM}){_WS}+({_NUM}){_WS}*\\){_WS}*$"

_DROPOFF_SQL = f"""
dp AS (
  SELECT backendOrderId, frontendOrderId, status_id,
    CASE WHEN regexp_matches(geopointDropoff, '{DROPOFF_POINT_SQL_PATTERN}')
         THEN TRY_CAST(regexp_extract(geopointDropoff, '{DROPOFF_POINT_SQL_PATTERN}', 1) AS DOUBLE) END AS x,
    CASE WHEN regexp_matches(geopointDropoff, '{DROPOFF_POINT_SQL_PATTERN}')
         THEN TRY_CAST(regexp_extract(geopointDropoff, '{DROPOFF_POINT_SQL_PATTERN}', 4) AS DOUBLE) END AS y
  FROM backend_orders)"""

DELIVERY_DESTINATION_MATCH_SQL = f"""{WAREHOUSE_CTES_SQL},{_DROPOFF_SQL}
SELECT r.session, r.fullvisitorid, dp.backendOrderId, r.end_lon, r.end_lat,
       dp.x AS dropoff_lon, dp.y AS dropoff_lat,
       {haversine_sql('r.end_lon', 'r.end_lat', 'dp.x', 'dp.y')} AS dropoff_km,
       coalesce({haversine_sql('r.end_lon', 'r.end_lat', 'dp.x', 'dp.y')} <= 2, false) AS matched,
       coalesce(r.distance_km > 2, false) AS address_changed
FROM srollup r JOIN dp ON dp.frontendOrderId = r.transactionId
WHERE dp.status_id = 24 AND dp.x IS NOT NULL AND dp.y IS NOT NULL AND abs(dp.y) <= 90 AND abs(dp.x) <= 180
"""

# Lookup definition: outer unnest of dimensions, 18 = lat and 19 = lon as text.
_LOOKUP_CTES_SQL = f"""WITH
hitpivot AS (
  SELECT {SESSION_KEY_SQL} AS session, u.h.hitNumber AS hitNumber,
         max(fullvisitorid) AS fullvisitorid, max(u.h.transactionId) AS transactionId,
         max(operatingSystem) AS application_type,
         max(CASE WHEN c.d.index = 11 THEN c.d.value END) AS screen,
         max(CASE WHEN c.d.index = 18 THEN c.d.value END) AS lat,
         max(CASE WHEN c.d.index = 19 THEN c.d.value END) AS lon
  FROM session_export, unnest(hit) AS u(h) LEFT JOIN unnest(u.h.customDimensions) AS c(d) ON true
  GROUP BY 1, 2),
relabel AS (
  SELECT *, CASE WHEN transactionId IS NOT NULL THEN 'checkout' ELSE screen END AS scr
  FROM hitpivot WHERE lon IS NOT NULL AND lat IS NOT NULL),
funnel AS (
  SELECT session, hitNumber, fullvisitorid, transactionId, application_type,
    CASE WHEN scr IN ('home', 'shop_list') THEN lon END AS start_lon,
    CASE WHEN scr IN ('home', 'shop_list') THEN lat END AS start_lat,
    CASE WHEN scr = 'checkout' THEN lon END AS end_lon,
    CASE WHEN scr = 'checkout' THEN lat END AS end_lat
  FROM relabel WHERE scr IN ('home', 'shop_list', 'checkout')),
ends AS (
  SELECT session, max(fullvisitorid) AS fullvisitorid, max(application_type) AS application_type,
         max(transactionId) AS transactionId,
         arg_min(struct_pack(lon := start_lon, lat := start_lat), coalesce(hitNumber, 9223372036854775807))
           FILTER (WHERE start_lon IS NOT NULL) AS s,
         arg_min(struct_pack(lon := end_lon, lat := end_lat), coalesce(hitNumber, 9223372036854775807))
           FILTER (WHERE end_lon IS NOT NULL) AS e
  FROM funnel GROUP BY session),
srollup AS (
  SELECT session, fullvisitorid, application_type, transactionId,
    {haversine_sql(parse_number_sql('s.lon'), parse_number_sql('s.lat'), parse_number_sql('e.lon'), parse_number_sql('e.lat'))}
      AS distance_km
  FROM ends),
lk AS (
  SELECT r.session, r.fullvisitorid, r.transactionId IS NOT NULL AS order_placed, b.status_id,
         b.frontendOrderId, r.transactionId, r.application_type,
         coalesce(r.distance_km > 2, false) AS address_changed,
         coalesce(b.status_id = 24 AND r.transactionId IS NOT NULL, false) AS order_delivered
  FROM srollup r LEFT JOIN backend_orders b ON b.frontendOrderId = r.transactionId)"""

SESSION_OUTCOMES_LOOKUP_ALL_SQL = f"""{_LOOKUP_CTES_SQL}
SELECT fullvisitorid, order_placed, status_id, frontendOrderId, transactionId, application_type,
       address_changed, order_delivered FROM lk
"""

_JSON_LOOKUP_SQL = """
'{' || concat_ws(',',
  '"fullvisitorid":' || to_json(fullvisitorid),
  '"order_placed":' || CASE WHEN order_placed THEN 'true' ELSE 'false' END,
  '"status_id":' || CAST(status_id AS VARCHAR),
  '"frontendOrderId":' || to_json(frontendOrderId),
  '"transactionId":' || to_json(transactionId),
  '"application_type":' || to_json(application_type),
  '"address_changed":' || CASE WHEN address_changed THEN 'true' ELSE 'false' END,
  '"order_delivered":' || CASE WHEN order_delivered THEN 'true' ELSE 'false' END) || '}'"""

VISITOR_OUTCOMES_JSON_SQL = f"""{_LOOKUP_CTES_SQL},
objs AS (SELECT fullvisitorid, {_JSON_LOOKUP_SQL} AS obj FROM lk)
SELECT fullvisitorid, '[' || string_agg(obj, ',' ORDER BY obj COLLATE "C") || ']' AS json
FROM objs GROUP BY fullvisitorid
"""

VISITOR_OUTCOMES_LOOKUP_SQL = f"""{_LOOKUP_CTES_SQL}
SELECT fullvisitorid, order_placed, status_id, frontendOrderId, transactionId, application_type,
       address_changed, order_delivered FROM lk
WHERE fullvisitorid = (SELECT fullvisitorid FROM visitor_requests ORDER BY request_id LIMIT 1)
"""

VISITOR_REQUEST_RESPONSES_SQL = f"""
WITH j AS ({VISITOR_OUTCOMES_JSON_SQL})
SELECT q.request_id, q.fullvisitorid, coalesce(j.json, '[]') AS response
FROM visitor_requests q LEFT JOIN j ON j.fullvisitorid = q.fullvisitorid
"""

OUTCOME_STATUS_REPORT_SQL = f"""{_LOOKUP_CTES_SQL}
SELECT application_type,
       CASE WHEN lk.status_id IS NULL THEN 'no_order' ELSE coalesce(c.status_name, 'unknown') END AS status_name,
       CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE order_placed) AS BIGINT) AS placed,
       CAST(count(*) FILTER (WHERE order_delivered) AS BIGINT) AS delivered,
       CAST(count(*) FILTER (WHERE address_changed) AS BIGINT) AS changed
FROM lk LEFT JOIN order_status_codes c ON c.status_id = lk.status_id
GROUP BY 1, 2
"""

PROFILE_DISAGREEMENT_SQL = f"""{WAREHOUSE_CTES_SQL},
w AS (SELECT session, fullvisitorid, transactionId IS NOT NULL AS placed,
             coalesce(distance_km > 2, false) AS changed FROM srollup),
l AS ({_LOOKUP_CTES_SQL}
       SELECT session, fullvisitorid, transactionId IS NOT NULL AS placed,
              coalesce(distance_km > 2, false) AS changed FROM srollup)
SELECT coalesce(w.session, l.session) AS session, coalesce(w.fullvisitorid, l.fullvisitorid) AS fullvisitorid,
       w.session IS NOT NULL AS in_warehouse, l.session IS NOT NULL AS in_lookup,
       w.placed AS warehouse_placed, l.placed AS lookup_placed,
       w.changed AS warehouse_changed, l.changed AS lookup_changed
FROM w FULL OUTER JOIN l ON w.session = l.session
WHERE w.session IS NULL OR l.session IS NULL OR w.placed <> l.placed OR w.changed <> l.changed
"""

LOCATION_CHANGE_BY_STAGE_SQL = f"""{WAREHOUSE_CTES_SQL},{_DROPOFF_SQL},
browse AS (
  SELECT session,
         arg_min(struct_pack(lon := start_lon, lat := start_lat), coalesce(hitNumber, 9223372036854775807)) AS f,
         arg_max(struct_pack(lon := start_lon, lat := start_lat), coalesce(hitNumber, 9223372036854775807)) AS l
  FROM funnel WHERE start_lon IS NOT NULL GROUP BY session),
delivered AS (
  SELECT frontendOrderId, arg_min(struct_pack(x := x, y := y), backendOrderId) AS d
  FROM dp WHERE status_id = 24 AND frontendOrderId IS NOT NULL
    AND x IS NOT NULL AND y IS NOT NULL AND abs(y) <= 90 AND abs(x) <= 180
  GROUP BY frontendOrderId),
per_session AS (
  SELECT r.application_type,
         {haversine_sql('b.f.lon', 'b.f.lat', 'b.l.lon', 'b.l.lat')} AS browse_km,
         r.distance_km AS checkout_km,
         {haversine_sql('r.end_lon', 'r.end_lat', 'dl.d.x', 'dl.d.y')} AS delivery_km
  FROM srollup r LEFT JOIN browse b ON b.session = r.session
  LEFT JOIN delivered dl ON dl.frontendOrderId = r.transactionId),
stages AS (
  SELECT application_type, 'browsing' AS stage, browse_km AS km FROM per_session
  UNION ALL SELECT application_type, 'checkout', checkout_km FROM per_session
  UNION ALL SELECT application_type, 'delivery', delivery_km FROM per_session)
SELECT application_type, stage, CAST(count(km) AS BIGINT) AS measured,
       CAST(count(*) FILTER (WHERE km > 2) AS BIGINT) AS moved, avg(km) AS mean_km, max(km) AS max_km
FROM stages GROUP BY 1, 2
"""

DELIVERY_MATCH_RATES_SQL = f"""
WITH m AS ({DELIVERY_DESTINATION_MATCH_SQL}),
r AS ({SESSION_ROLLUP_SQL})
SELECT r.application_type, m.address_changed, CAST(count(*) AS BIGINT) AS orders,
       CAST(count(m.dropoff_km) AS BIGINT) AS measured,
       CAST(count(*) FILTER (WHERE m.matched) AS BIGINT) AS matched,
       CASE WHEN count(m.dropoff_km) > 0
            THEN count(*) FILTER (WHERE m.matched) / count(m.dropoff_km) END AS match_rate
FROM m LEFT JOIN r ON r.session = m.session
GROUP BY 1, 2
"""

COORDINATE_SHIFT_SUMMARY_SQL = f"""{WAREHOUSE_CTES_SQL}
SELECT application_type, CAST(count(*) AS BIGINT) AS sessions,
       avg(end_lat - start_lat) AS mean_dlat, avg(end_lon - start_lon) AS mean_dlon,
       avg(abs(end_lat - start_lat)) AS mean_abs_dlat, avg(abs(end_lon - start_lon)) AS mean_abs_dlon,
       avg(distance_km) AS mean_km, max(distance_km) AS max_km,
       CAST(count(*) FILTER (WHERE distance_km > 2) AS BIGINT) AS changed
FROM srollup WHERE start_lon IS NOT NULL AND end_lon IS NOT NULL
GROUP BY 1
"""

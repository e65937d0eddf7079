"""Session outcomes: did the visitor change address, order, and get the order delivered.

One output row per qualifying session and matching backend row (a session
with no match gives one row with NULL order fields). Identical rows are
normal and kept. The flags are never NULL.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from journeys.functions.columns import delivered_by_status, delivered_with_dropoff, json_object, order_placed
from journeys.operators.funnel import funnel_hits, session_rollup
from journeys.operators.orders import left_join_orders, left_join_spreading_nulls
from journeys.operators.pivot import pivot_hits
from journeys.profiles import LOOKUP, WAREHOUSE, OutcomeProfile
from journeys.sources.sinks import stored

#: Characters of answers that one task gives out, about.
TEXT_PER_TASK = 32_000_000
#: A visitor's answers are not spread further than so many to a task.
ANSWERS_PER_TASK = 4

WAREHOUSE_COLUMNS = (
    "fullvisitorid",
    "order_placed",
    "order_delivered",
    "application_type",
    "address_changed",
)

LOOKUP_COLUMNS = (
    "fullvisitorid",
    "order_placed",
    "status_id",
    "frontendOrderId",
    "transactionId",
    "application_type",
    "address_changed",
    "order_delivered",
)


def rollup_for(sessions: DataFrame, profile: OutcomeProfile) -> DataFrame:
    """Pivot, funnel and roll up ``sessions`` under ``profile``: one row per qualifying session."""
    return session_rollup(funnel_hits(pivot_hits(sessions, profile), profile), profile)


def _delivered(profile: OutcomeProfile):
    if profile.delivered_rule == "dropoff":
        return delivered_with_dropoff(delivered_status=profile.delivered_status)
    if profile.delivered_rule == "transaction":
        return delivered_by_status(delivered_status=profile.delivered_status)
    raise ValueError(f"unknown delivered rule {profile.delivered_rule!r}")


def outcome_rows(rollup: DataFrame, orders: DataFrame, profile: OutcomeProfile) -> DataFrame:
    """Attach backend rows to rolled-up sessions and derive the three flags.

    Keeps ``session`` and all order fields so callers can project either
    profile's columns or report on the join itself.
    """
    joined = left_join_orders(rollup, orders)
    return joined.select(
        "session",
        "fullvisitorid",
        order_placed().alias("order_placed"),
        _delivered(profile).alias("order_delivered"),
        "application_type",
        F.coalesce(F.col("address_changed"), F.lit(False)).alias("address_changed"),
        "status_id",
        "frontendOrderId",
        "transactionId",
        "backendOrderId",
        "geopointDropoff",
        "distance_km",
    )


def session_outcomes(
    sessions: DataFrame, orders: DataFrame, profile: OutcomeProfile = WAREHOUSE
) -> DataFrame:
    """Outcome rows under ``profile``, with ``session`` and the profile's output columns."""
    rows = outcome_rows(rollup_for(sessions, profile), orders, profile)
    columns = LOOKUP_COLUMNS if profile.order_details else WAREHOUSE_COLUMNS
    return rows.select("session", *columns)


def warehouse_outcomes(sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """The all-visitors outcome report (warehouse definition)."""
    return session_outcomes(sessions, orders, WAREHOUSE).select(*WAREHOUSE_COLUMNS)


def lookup_outcomes(sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """The lookup definition of outcomes, with order details, for every visitor in ``sessions``."""
    return session_outcomes(sessions, orders, LOOKUP).select(*LOOKUP_COLUMNS)


def outcome_json_rows(
    outcomes: DataFrame, columns: tuple[str, ...] = WAREHOUSE_COLUMNS, ignore_null_fields: bool = True
) -> DataFrame:
    """Each outcome row as one compact JSON object, keys in column order, with or without NULL fields."""
    return outcomes.select(json_object(*columns, ignore_null_fields=ignore_null_fields).alias("json"))


def visitor_json_arrays(outcomes: DataFrame, columns: tuple[str, ...] = LOOKUP_COLUMNS) -> DataFrame:
    """One compact JSON array per visitor of its outcome objects, sorted by their JSON text.

    Identical objects are counted before grouping by visitor (a partial
    aggregation on the map side), so a visitor with very many identical rows,
    such as a monitoring bot, costs one entry per distinct object, not per
    row, until the final text is assembled.
    """
    objects = outcomes.select("fullvisitorid", json_object(*columns).alias("obj"))
    counted = objects.groupBy("fullvisitorid", "obj").agg(F.count(F.lit(1)).alias("n"))
    grouped = counted.groupBy("fullvisitorid").agg(
        F.array_sort(F.collect_list(F.struct("obj", "n"))).alias("objs")
    )
    pieces = F.transform(
        F.col("objs"), lambda x: F.array_join(F.array_repeat(x["obj"], x["n"].cast("int")), ",")
    )
    return grouped.select(
        "fullvisitorid", F.concat(F.lit("["), F.array_join(pieces, ","), F.lit("]")).alias("json")
    )


def visitor_json_pages(
    outcomes: DataFrame, page_size: int = 1000, columns: tuple[str, ...] = LOOKUP_COLUMNS
) -> DataFrame:
    """Each visitor's outcome objects as JSON arrays of at most ``page_size`` objects.

    The same objects in the same order as :func:`visitor_json_arrays`, cut
    into pages so no row grows with a visitor's activity. Concatenating a
    visitor's pages in page order gives that visitor's full array. Identical
    objects are counted first; a running sum over the visitor's distinct
    objects, in text order, gives each object's positions, and its copies
    are spread over the pages those positions fall in.

    Columns: fullvisitorid, page (from 0), objects, json.
    """
    size = int(page_size)
    objects = outcomes.select("fullvisitorid", json_object(*columns).alias("obj"))
    counted = objects.groupBy("fullvisitorid", "obj").agg(F.count(F.lit(1)).alias("n"))
    order = Window.partitionBy("fullvisitorid").orderBy("obj").rowsBetween(Window.unboundedPreceding, 0)
    placed = counted.withColumn("end", F.sum("n").over(order)).withColumn("start", F.col("end") - F.col("n"))
    pages = placed.select(
        "fullvisitorid",
        "obj",
        "start",
        "end",
        F.explode(
            F.sequence(F.floor(F.col("start") / size), F.floor((F.col("end") - 1) / size))
        ).alias("page"),
    )
    copies = F.least(F.col("end"), (F.col("page") + 1) * size) - F.greatest(F.col("start"), F.col("page") * size)
    pieces = pages.select(
        "fullvisitorid", "page", "obj", copies.alias("copies"), F.array_repeat("obj", copies.cast("int")).alias("rep")
    )
    grouped = pieces.groupBy("fullvisitorid", "page").agg(
        F.array_sort(F.collect_list(F.struct("obj", "rep"))).alias("parts"),
        F.sum("copies").cast("long").alias("objects"),
    )
    text = F.array_join(F.transform(F.col("parts"), lambda x: F.array_join(x["rep"], ",")), ",")
    return grouped.select(
        "fullvisitorid",
        F.col("page").cast("long").alias("page"),
        "objects",
        F.concat(F.lit("["), text, F.lit("]")).alias("json"),
    )


def answer_loads(requests: DataFrame, answers: DataFrame, text_per_task: int = TEXT_PER_TASK) -> DataFrame:
    """Per visitor id asked for (``asked_id``), how many tasks the text of its answers fills (``load``)."""
    counts = requests.groupBy(F.col("fullvisitorid").alias("asked_id")).agg(F.count(F.lit(1)).alias("requests"))
    sizes = answers.select(F.col("fullvisitorid").alias("sized_id"), F.length("json").alias("chars"))
    row = F.coalesce("chars", F.lit(0)) + 100
    together = F.greatest(F.lit(ANSWERS_PER_TASK), F.floor(F.lit(text_per_task) / row))
    sized = counts.join(sizes, F.col("asked_id") == F.col("sized_id"), "left")
    return sized.select("asked_id", (F.col("requests") / together).alias("load"))


def tasks_for(loads: DataFrame) -> int:
    """The number of tasks that the answers of :func:`answer_loads` fill."""
    return math.ceil(loads.agg(F.sum("load")).first()[0] or 1)


def answer_requests(
    requests: DataFrame, answers: DataFrame, text_per_task: int = TEXT_PER_TASK, expected: DataFrame | None = None
) -> DataFrame:
    """Each request with the ``json`` that ``answers`` has for its visitor id, or ``[]``.

    A monitoring bot's answer can have megabytes and be asked for thousands of times, which is more than
    one task can hold when it writes them. So the requests for such a visitor are dealt into shares, and each
    share gets its own copy of the answer. ``answers`` has one row per visitor and is read more than once.
    For a stream, ``expected`` is a table of requests like those to come; it decides only how they are dealt.
    """
    loads = stored(answer_loads(requests if expected is None else expected, answers, text_per_task))
    tasks = tasks_for(loads)
    shares = loads.where(F.col("asked_id").isNotNull()).select("asked_id", F.ceil("load").alias("shares"))
    asked = left_join_spreading_nulls(requests, shares, "fullvisitorid", "asked_id", "request_id").select(
        "request_id",
        "fullvisitorid",
        F.pmod(F.xxhash64("request_id"), F.when(F.isnull("fullvisitorid"), tasks).otherwise(F.coalesce("shares", F.lit(1)))).alias("share"),
    )
    known = answers.select(F.col("fullvisitorid").alias("known_id")).join(shares, F.col("known_id") == F.col("asked_id"), "left")
    last = F.coalesce("shares", F.lit(1)) - 1
    places = known.select("known_id", F.explode(F.sequence(F.lit(0).cast("bigint"), last)).alias("answer_share"))
    # Merged with the answers on the right, copies are made one at a time; there may be too many to hold or to broadcast.
    copies = places.join(answers.hint("merge"), F.col("known_id") == F.col("fullvisitorid")).select(
        F.col("fullvisitorid").alias("answered_id"), "answer_share", "json"
    )
    joined = asked.repartition(tasks, "fullvisitorid", "share").join(
        copies.repartition(tasks, "answered_id", "answer_share").hint("merge"),
        (F.col("fullvisitorid") == F.col("answered_id")) & (F.col("share") == F.col("answer_share")),
        "left",
    )
    return joined.select("request_id", "fullvisitorid", F.coalesce("json", F.lit("[]")).alias("response"))

"""Pivot custom dimensions to one row per (session, hitNumber).

The grouping is over the dimension rows of the unnest, but the work is done
in two steps so that only hit-grain rows are shuffled:

1. inside each session row, every hit's dimension array is reduced to one
   value per wanted index with higher-order array functions (no explode of
   dimensions, no shuffle);
2. the hit rows are grouped by (session, hitNumber) with ``max``, which Spark
   aggregates partially on the map side before the exchange, so repeated rows,
   repeated hits and midnight splits collapse before they travel.

``max`` is associative, so the result equals a ``max`` over the exploded
dimension rows.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from journeys.functions.columns import parse_number, session_key
from journeys.operators.sessions import hit_fields
from journeys.profiles import OutcomeProfile

ValueFn = Callable[[Column], Column]


def dimension_value(dims: Column, index: int, value_fn: ValueFn | None) -> Column:
    """This hit's value for dimension ``index``: the max over its entries with that index.

    ``value_fn`` (for example a number parser) is applied to each value
    first; NULL when the hit has no entry with ``index``.
    """
    matching = F.filter(dims, lambda d: d["index"] == F.lit(index))
    values = F.transform(matching, lambda d: value_fn(d["value"]) if value_fn else d["value"])
    return F.array_max(values)


def pivot_dimensions(
    sessions: DataFrame,
    columns: Mapping[str, tuple[int, ValueFn | None]],
    *,
    keep_hits_without_dimensions: bool = False,
) -> DataFrame:
    """One row per (session, hitNumber) with ``max`` of each wanted dimension.

    ``columns`` maps an output name to ``(index, value_fn)``; ``value_fn`` (for
    example a parser) is applied to each value before the ``max``. The row also
    carries ``max`` of fullvisitorid, transactionId and operatingSystem (as
    ``application_type``). NULL hitNumber forms one group per session.

    Hits whose dimension array is NULL or empty take part only with
    ``keep_hits_without_dimensions``; so do session rows without hits, each as one
    hit of which all is NULL.
    """
    explode = F.explode_outer if keep_hits_without_dimensions else F.explode
    hits = sessions.select(
        session_key().alias("session"),
        "fullvisitorid",
        "operatingSystem",
        explode(hit_fields(sessions, "hitNumber", "transactionId", "customDimensions")).alias("h"),
    )
    dims = F.col("h.customDimensions")
    if not keep_hits_without_dimensions:
        hits = hits.where(dims.isNotNull() & (F.size(dims) > 0))
    per_hit = hits.select(
        "session",
        F.col("h.hitNumber").alias("hitNumber"),
        "fullvisitorid",
        F.col("h.transactionId").alias("transactionId"),
        F.col("operatingSystem").alias("application_type"),
        *[dimension_value(dims, idx, fn).alias(name) for name, (idx, fn) in columns.items()],
    )
    return per_hit.groupBy("session", "hitNumber").agg(
        F.max("fullvisitorid").alias("fullvisitorid"),
        F.max("transactionId").alias("transactionId"),
        F.max("application_type").alias("application_type"),
        *[F.max(name).alias(name) for name in columns],
    )


def pivot_hits(sessions: DataFrame, profile: OutcomeProfile) -> DataFrame:
    """The per-hit pivot an outcome profile needs: screen, lon and lat.

    Numeric profiles parse coordinates before the ``max`` (junk becomes NULL);
    text profiles keep the raw text, so the ``max`` is by code point and
    ``'9.5'`` beats ``'13.4'``.
    """
    parse = parse_number if profile.numeric_coordinates else None
    if profile.numeric_coordinates:
        cols = {
            "screen": (profile.screen_index, None),
            "lon": (profile.lon_index, parse),
            "lat": (profile.lat_index, parse),
        }
    else:
        cols = {
            "screen": (profile.screen_index, None),
            "lat": (profile.lat_index, None),
            "lon": (profile.lon_index, None),
        }
    return pivot_dimensions(
        sessions, cols, keep_hits_without_dimensions=profile.keep_hits_without_dimensions
    )


def active_hit_dimensions(defs: DataFrame) -> list[tuple[str, int]]:
    """``(name, index)`` of active hit-scope definitions, by ascending index.

    The definitions table is a fixed, small lookup (a dozen rows), so bringing
    it to the driver to build the column list is bounded.
    """
    rows = (
        defs.where((F.col("scope") == "HIT") & F.col("active"))
        .select("index", "name")
        .orderBy("index")
        .collect()
    )
    return [(r["name"], int(r["index"])) for r in rows]


def pivot_by_definitions(sessions: DataFrame, definitions: list[tuple[str, int]]) -> DataFrame:
    """One named text column per defined dimension; values are untrimmed text ``max``."""
    pivoted = pivot_dimensions(sessions, {name: (idx, None) for name, idx in definitions})
    return pivoted.select("session", "hitNumber", *[name for name, _ in definitions])

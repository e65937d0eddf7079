"""Session-grain and hit-grain views of the nested export.

A session is the visitor id followed by the visit start time (see
:func:`journeys.functions.columns.session_key`); a visit split at midnight is
stored as two rows that share that key. Nothing here deduplicates: repeated
rows and repeated hits each produce their own output rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from journeys.functions.columns import session_key


_HIT_FIELD_TYPES = {
    "hitNumber": "bigint",
    "time": "bigint",
    "isInteractive": "boolean",
    "transactionId": "string",
    "customDimensions": "array<struct<index:bigint,value:string>>",
}


def _null_of(type_name: str):
    """A one-argument lambda giving a typed NULL (``transform`` reads two arguments as element, index)."""
    return lambda _element: F.lit(None).cast(type_name)


def hit_fields(sessions: DataFrame, *fields: str) -> Column:
    """The ``hit`` array narrowed to ``fields``: ``array<struct<fields...>>``.

    Built with ``arrays_zip`` over ``hit.<field>``, which Catalyst pushes into
    the Parquet read as a nested-field projection, so unused hit fields (such
    as the dimension arrays when only hit numbers are needed) are never read.
    Exploding the whole ``hit`` struct, or ``transform`` over it, reads
    every field. A NULL or empty ``hit`` stays NULL or empty. A field missing
    from a narrower export comes back as a typed NULL.
    """
    hit_type = sessions.schema["hit"].dataType.elementType
    present = set(hit_type.fieldNames())
    anchor = next((f for f in fields if f in present), hit_type.fieldNames()[0])
    parts = []
    for name in fields:
        if name in present:
            parts.append(F.col(f"hit.{name}").alias(name))
        else:
            parts.append(F.transform(F.col(f"hit.{anchor}"), _null_of(_HIT_FIELD_TYPES[name])).alias(name))
    return F.arrays_zip(*parts)


def filter_visitor(sessions: DataFrame, visitor_id: str | Column) -> DataFrame:
    """Rows of one visitor, compared exactly as a value (never spliced into SQL).

    With a literal id the predicate reaches the Parquet scan as a pushed filter.
    """
    target = visitor_id if isinstance(visitor_id, Column) else F.lit(visitor_id)
    return sessions.where(F.col("fullvisitorid") == target)


def unnest_hits(sessions: DataFrame) -> DataFrame:
    """One row per hit of every session row; rows with a NULL or empty hit array give none."""
    return sessions.select(
        session_key().alias("session"),
        "fullvisitorid",
        "visitStartTime",
        "timeOnSite",
        "operatingSystem",
        F.explode(hit_fields(sessions, "hitNumber", "time", "transactionId")).alias("h"),
    ).select(
        "session",
        "fullvisitorid",
        "visitStartTime",
        "timeOnSite",
        "operatingSystem",
        F.col("h.hitNumber").alias("hitNumber"),
        F.col("h.time").alias("time"),
        F.col("h.transactionId").alias("transactionId"),
    )


def explode_hits_keep_empty(sessions: DataFrame) -> DataFrame:
    """As :func:`unnest_hits`, but a row without hits still gives one row of NULL hit fields."""
    return sessions.select(
        session_key().alias("session"),
        "fullvisitorid",
        "visitStartTime",
        "timeOnSite",
        "operatingSystem",
        F.explode_outer(hit_fields(sessions, "hitNumber", "time", "transactionId")).alias("h"),
    ).select(
        "session",
        "fullvisitorid",
        "visitStartTime",
        "timeOnSite",
        "operatingSystem",
        F.col("h.hitNumber").alias("hitNumber"),
        F.col("h.time").alias("time"),
        F.col("h.transactionId").alias("transactionId"),
    )


def unnest_dimensions(sessions: DataFrame, keep_empty: bool = False) -> DataFrame:
    """One row per custom dimension of every hit, with session and hit fields.

    By default NULL or empty hit and dimension arrays give nothing (an inner
    lateral join). With ``keep_empty`` a hit without dimensions still gives
    one row, with NULL ``index`` and ``value``.
    """
    explode_dims = F.explode_outer if keep_empty else F.explode
    return (
        sessions.select(
            session_key().alias("session"),
            "fullvisitorid",
            "operatingSystem",
            F.explode(hit_fields(sessions, "hitNumber", "transactionId", "customDimensions")).alias("h"),
        )
        .select(
            "session",
            "fullvisitorid",
            "operatingSystem",
            F.col("h.hitNumber").alias("hitNumber"),
            F.col("h.transactionId").alias("transactionId"),
            explode_dims("h.customDimensions").alias("d"),
        )
        .select(
            "session",
            "fullvisitorid",
            "operatingSystem",
            "hitNumber",
            "transactionId",
            F.col("d.index").alias("index"),
            F.col("d.value").alias("value"),
        )
    )


def count_sessions(sessions: DataFrame) -> DataFrame:
    """One row: the number of distinct non-NULL session keys."""
    return sessions.agg(F.count_distinct(session_key()).alias("sessions"))


def sessions_per_visitor(sessions: DataFrame) -> DataFrame:
    """Distinct session keys per visitor id, ordered by the id as text (NULL first).

    The distinct count expands into a partial aggregation on (visitor,
    session) before the exchange, so a visitor with very many rows is reduced
    on the map side.
    """
    return (
        sessions.groupBy("fullvisitorid")
        .agg(F.count_distinct(session_key()).alias("sessions"))
        .orderBy(F.col("fullvisitorid").asc_nulls_first())
    )

"""One clean row per session, whatever rows the export stored it in."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from journeys.functions.columns import session_key


def merge_sessions(sessions: DataFrame) -> DataFrame:
    """One row per session key, with the distinct hits of all its rows in a defined order.

    Top-level fields are the greatest non-NULL value over the rows, ``dates`` all their dates. Hits are the same
    when all fields are, dimensions in stored order included; they are ordered by hitNumber, then time, isInteractive,
    transactionId and dimensions, with NULL first. A session without hits has an empty array.

    Hit arrays are collected as sets, which Spark reduces before the shuffle, so many copies
    of a row travel as one.
    """
    merged = sessions.groupBy(session_key().alias("session")).agg(
        *[F.max(c).alias(c) for c in ("fullvisitorid", "visitId", "visitNumber", "visitStartTime")],
        F.array_sort(F.collect_set("date")).alias("dates"),
        *[F.max(c).alias(c) for c in ("timeOnSite", "operatingSystem", "device", "geoNetwork")],
        F.collect_set("hit").alias("hit"),
        F.max("exportTime").alias("exportTime"),
    )
    # Structs compare field by field with NULL first, and hitNumber, time, ... is the order of a hit's fields.
    hits = F.sort_array(F.array_distinct(F.filter(F.flatten("hit"), lambda h: h.isNotNull())))
    return merged.withColumn("hit", hits)

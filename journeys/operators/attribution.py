"""As-of matching: the latest earlier event of the same visitor.

Looking back over all events of a visitor at once would put a monitoring bot's, a tenth of
everything, in one task. Events are therefore first matched within each hour
of a visitor. What an hour hands on to later ones is a single value, so the second step sees one row per hour.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from journeys.functions.columns import session_key
from journeys.operators.sessions import hit_fields

HOUR_MS = 3_600_000
REFERRER_INDEX = 25


def hit_moments(sessions: DataFrame, *fields: str) -> DataFrame:
    """One row per hit that has a time: visitor, session, ``moment`` (epoch milliseconds) and the wanted hit fields."""
    hits = sessions.select(
        "fullvisitorid", session_key().alias("session"), "visitStartTime", F.explode(hit_fields(sessions, "time", *fields)).alias("h")
    )
    moment = (F.col("visitStartTime") * 1000 + F.col("h.time")).alias("moment")
    return hits.where(F.col("h.time").isNotNull()).select("fullvisitorid", "session", moment, *[F.col(f"h.{f}").alias(f) for f in fields])


def referrer_host(url: Column) -> Column:
    """Lower-case host of an address with ``://``; empty if there is none."""
    return F.lower(F.regexp_extract(url, "://([^/?#:]*)", 1))


def referrer_touches(sessions: DataFrame) -> DataFrame:
    """Distinct (fullvisitorid, moment, referrer): the sites that hits came from."""
    hits = hit_moments(sessions, "customDimensions")
    values = F.transform(F.filter("customDimensions", lambda d: d["index"] == REFERRER_INDEX), lambda d: referrer_host(d["value"]))
    touches = hits.select("fullvisitorid", "moment", F.explode(F.array_distinct(values)).alias("referrer"))
    return touches.where(F.col("referrer") != "").distinct()


def visitor_transactions(sessions: DataFrame) -> DataFrame:
    """(fullvisitorid, transactionId) with the earliest ``moment`` of their hits."""
    hits = hit_moments(sessions, "transactionId").where(F.col("transactionId").isNotNull())
    return hits.groupBy("fullvisitorid", "transactionId").agg(F.min("moment").alias("moment"))


def with_latest(events: DataFrame, values: DataFrame, value: str) -> DataFrame:
    """``events`` with the ``value`` of the latest row of ``values`` for the same visitor, at or before the event's moment.

    Both have ``fullvisitorid`` and ``moment``; of values at the same moment, the least counts. NULL without an earlier one.
    Events without a visitor are left out.
    """
    hour = F.floor(F.col("moment") / HOUR_MS).alias("_hour")
    values = values.groupBy("fullvisitorid", "moment").agg(F.min(value).alias(value)).select("*", hour)
    events = events.select(F.struct("*").alias("_event"), "fullvisitorid", "moment", hour)
    both = events.unionByName(values, allowMissingColumns=True)
    # At the same moment, values come first.
    within = Window.partitionBy("fullvisitorid", "_hour").orderBy("moment", F.col("_event").isNotNull())
    matched = both.withColumn("_now", F.last(value, ignorenulls=True).over(within.rowsBetween(Window.unboundedPreceding, 0)))
    matched = matched.where(F.col("_event").isNotNull())
    hours = both.groupBy("fullvisitorid", "_hour").agg(F.max_by(value, F.when(F.col(value).isNotNull(), F.col("moment"))).alias(value))
    earlier = Window.partitionBy("fullvisitorid").orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.select("fullvisitorid", "_hour", F.last(value, ignorenulls=True).over(earlier).alias("_before"))
    joined = matched.select("_event", "fullvisitorid", "_hour", "_now").join(hours, ["fullvisitorid", "_hour"])
    return joined.select("_event.*", F.coalesce("_now", "_before").alias(value))


def with_totals(events: DataFrame, steps: DataFrame, amounts: tuple[str, ...]) -> DataFrame:
    """``events`` with the sum of each of the ``amounts`` over the same visitor's ``steps`` at or before the event's moment.

    Both have ``fullvisitorid`` and ``moment``, here in epoch microseconds. Sums are zero where there are no
    earlier steps, as for events without a visitor.
    """
    hour = F.floor(F.col("moment") / (HOUR_MS * 1000)).alias("_hour")
    steps = steps.groupBy("fullvisitorid", "moment").agg(*[F.sum(a).alias(a) for a in amounts]).select("*", hour)
    both = events.where(F.col("fullvisitorid").isNotNull()).select(F.struct("*").alias("_event"), "fullvisitorid", "moment", hour)
    both = both.unionByName(steps, allowMissingColumns=True)
    # At the same moment, steps come first.
    within = Window.partitionBy("fullvisitorid", "_hour").orderBy("moment", F.col("_event").isNotNull())
    within = within.rowsBetween(Window.unboundedPreceding, 0)
    matched = both.select("_event", "fullvisitorid", "_hour", *[F.sum(a).over(within).alias(a) for a in amounts])
    earlier = Window.partitionBy("fullvisitorid").orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = both.groupBy("fullvisitorid", "_hour").agg(*[F.sum(a).alias(a) for a in amounts])
    hours = hours.select("fullvisitorid", "_hour", *[F.sum(a).over(earlier).alias(f"_before_{a}") for a in amounts])
    joined = matched.where(F.col("_event").isNotNull()).join(hours, ["fullvisitorid", "_hour"])
    none = F.lit(0).cast("bigint")
    totals = [(F.coalesce(a, none) + F.coalesce(f"_before_{a}", none)).alias(a) for a in amounts]
    unnamed = events.where(F.col("fullvisitorid").isNull()).select("*", *[none.alias(a) for a in amounts])
    return joined.select("_event.*", *totals).unionByName(unnamed)

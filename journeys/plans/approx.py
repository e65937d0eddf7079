"""Approximate counts and sampling for quick dashboards over the full export.

Distinct counts use Apache DataSketches HLL sketches (``hll_sketch_agg``).
Each task keeps a compact, fixed-size binary sketch and sketches merge, so
memory does not grow with the data or with skew, and the same input always
gives the same estimate. With ``lg_k = 16`` the relative standard error is
about 0.4%, so a 2% bound is about five standard errors. The sketch is one
binary buffer, unlike ``approx_count_distinct``, whose registers become
thousands of aggregation-buffer fields at this precision and run several
times slower.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from journeys.functions.columns import session_key, utc_date_from_epoch_seconds
from journeys.sources.tables import session_export

#: log2 of the number of sketch buckets.
SKETCH_LG_K = 16


def distinct_estimate(column) -> F.Column:
    """Estimated number of distinct non-NULL values of ``column``."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(column, SKETCH_LG_K))


def approx_session_count(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated number of distinct sessions."""
    return session_export(spark, folder).agg(distinct_estimate(session_key()).alias("sessions"))


def approx_visitors_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct visitors and sessions per UTC day of the visit start."""
    sessions = session_export(spark, folder).where(session_key().isNotNull())
    return sessions.groupBy(utc_date_from_epoch_seconds("visitStartTime").alias("session_date")).agg(
        distinct_estimate(F.col("fullvisitorid")).alias("visitors"),
        distinct_estimate(session_key()).alias("sessions"),
    )


def session_sample(
    spark: SparkSession, folder: str, fraction: float = 0.01, seed: int = 42
) -> DataFrame:
    """A reproducible sample of whole sessions, every row of a chosen session kept.

    A session is chosen when a seeded 64-bit hash of its key, mapped to [0, 1),
    falls below ``fraction``. The choice depends only on the key and the seed,
    so it needs no shuffle, is the same on every run and every retry, and
    keeps or drops all rows of a session together.
    """
    sessions = session_export(spark, folder)
    unit = F.pmod(F.xxhash64(F.lit(seed), session_key()), F.lit(1 << 53)) / F.lit(float(1 << 53))
    return sessions.where(session_key().isNotNull() & (unit < F.lit(float(fraction))))

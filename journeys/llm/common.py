"""Helpers shared by the corpus operators."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from journeys.sources.sinks import shared_checkpoint_dir
from journeys.sources.tables import table_path

#: No more keys than this can each have over this fraction of all rows.
FREQUENT = 1000
#: Row numbers that are sent to every executor at most, at 8 bytes each.
BROADCAST_ROWS = 1_000_000


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table ``name`` of ``folder``, a Parquet file or a directory of them."""
    return spark.read.parquet(table_path(folder, name))


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder, so that its rows are computed once and stay as they are."""
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(shared_checkpoint_dir(df.sparkSession))
    return df.checkpoint()


def join_spread(large: DataFrame, small: DataFrame, key: str, how: str = "left", salts: int = 8) -> DataFrame:
    """Join on ``key`` when one key may hold a large share of ``large``.

    Rows of ``large`` are dealt over ``salts`` shares by their other columns
    (but ``row``), and ``small``, which has one row per key, is repeated for each share.
    """
    by = [c for c in large.columns if c not in (key, "row")]
    share = F.pmod(F.xxhash64(*by), F.lit(salts)).alias("_share")
    every = F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(salts - 1).cast("bigint"))).alias("_share")
    return large.select("*", share).join(small.select("*", every), [key, "_share"], how).drop("_share")


def join_frequent_apart(large: DataFrame, small: DataFrame, key: str, total: int) -> DataFrame:
    """Inner join on ``key`` when one key may hold a large share of ``large``.

    ``small`` has one row for each key of ``large``, and in ``n`` how many of its ``total``
    rows have that key. The few frequent keys are broadcast, so their rows are joined
    where they lie; all others are shuffled.
    """
    frequent = small.where(F.col("n") * FREQUENT > total)
    others = large.join(F.broadcast(frequent.select(key)), key, "left_anti")
    return large.join(F.broadcast(frequent), key).unionByName(others.join(small, key)).drop("n")


def numbered(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """Each row of ``docs`` whole, with ``columns`` and a ``row_id``, written as a table.

    So the columns are computed once, and can be read without the rest of the row.
    """
    path = f"{shared_checkpoint_dir(docs.sparkSession)}/rows-{uuid.uuid4().hex}"
    docs.select(whole_row(), F.monotonically_increasing_id().alias("row_id"), *columns).write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def without(rows: DataFrame, dropped: DataFrame) -> DataFrame:
    """The whole rows of a :func:`numbered` table but for those whose ``row_id`` is in ``dropped``.

    Few numbers are broadcast, which leaves the texts where they lie; more are joined by a shuffle.
    """
    dropped = checkpointed(dropped.select("row_id"))
    few = dropped.count() <= BROADCAST_ROWS
    return rows.join(F.broadcast(dropped) if few else dropped, "row_id", "left_anti").select("row.*")


def whole_row() -> Column:
    """All columns of a table as one struct, which keeps them apart from an operator's own."""
    return F.struct("*").alias("row")

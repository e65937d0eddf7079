"""Outcome objects laid out so that looking up one visitor opens very few files.

Files are ranges of visitor ids that meet at most at their ends. Their ranges are kept in a small
table beside them, so that a lookup opens only files that can hold its visitor. A visitor with very many
objects is dealt over several files, of at least ``OBJECTS`` objects each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from journeys.functions.columns import json_object
from journeys.operators.outcomes import LOOKUP_COLUMNS
from journeys.sources.sinks import write_table
from journeys.sources.versions import VersionedTable, computed_once

#: Objects up to which a visitor stays in one file.
OBJECTS = 10_000


def _laid_out(outcomes: DataFrame, most: int) -> DataFrame:
    """(fullvisitorid, json), each partition a range of ids, sorted by id and text.

    Rows with equal range keys stay together. So the keys of a visitor with n objects, n / ``most`` at most,
    bound the files that hold it, wherever Spark sets the borders of the ranges.
    """
    rows = outcomes.select(
        "fullvisitorid", json_object(*LOOKUP_COLUMNS).alias("json"), F.xxhash64("session", "frontendOrderId", "status_id").alias("own")
    )
    rows = computed_once(rows)
    heavy = rows.groupBy("fullvisitorid").agg(F.floor(F.count(F.lit(1)) / most).alias("shares")).where("shares > 1")
    heavy = heavy.withColumnRenamed("fullvisitorid", "heavy_id")
    dealt = rows.join(heavy, F.col("fullvisitorid") == F.col("heavy_id"), "left").withColumn(
        "share", F.coalesce(F.pmod("own", "shares"), F.lit(0))
    )
    ranges = dealt.repartitionByRange("fullvisitorid", "share")
    return ranges.sortWithinPartitions("fullvisitorid", "json").select("fullvisitorid", "json")


def write_lookup_table(table: VersionedTable, outcomes: DataFrame, most: int = OBJECTS) -> None:
    """Replace ``table`` by the objects of ``outcomes``, which has ``session`` and the lookup columns."""

    def write(folder: str) -> None:
        rows = _laid_out(outcomes, most)
        rows.write.option("maxRecordsPerFile", 0).parquet(f"{folder}/objects")
        ranges = read_objects(table.spark, folder).groupBy("file").agg(
            F.min("fullvisitorid").alias("lowest"), F.max("fullvisitorid").alias("highest")
        )
        write_table(ranges.coalesce(1), f"{folder}/ranges")  # one row per file

    table.publish(write)


def read_objects(spark: SparkSession, folder: str) -> DataFrame:
    """All objects of a version, with the name of the file that holds each."""
    rows = spark.read.schema("fullvisitorid string, json string").parquet(f"{folder}/objects")
    return rows.select("fullvisitorid", "json", F.col("_metadata.file_name").alias("file"))


def visitor_files(spark: SparkSession, folder: str, visitor_id: str) -> list[str]:
    """Paths of the files whose range holds the id: few, as ranges meet at their ends only."""
    holds = (F.col("lowest") <= F.lit(visitor_id)) & (F.col("highest") >= F.lit(visitor_id))
    return [f"{folder}/objects/{row.file}" for row in spark.read.parquet(f"{folder}/ranges").where(holds).collect()]


def visitor_objects(table: VersionedTable, visitor_id: str) -> DataFrame:
    """One visitor's objects in the order of their text, from the files that can hold them.

    Joined by commas in brackets, they are the visitor's JSON array. They stay rows here, as a very active
    visitor's array can outgrow a single value.
    """
    folder = table.current()
    files = visitor_files(table.spark, folder, visitor_id) if folder else []
    if not files:
        return table.spark.createDataFrame([], "json string")
    rows = table.spark.read.schema("fullvisitorid string, json string").parquet(*files)
    return rows.where(F.col("fullvisitorid") == F.lit(visitor_id)).select("json").orderBy("json")

"""Jobs that write a table for others to read: merged sessions, and answers to visitor lookups.

Both replace their table as a whole; see :mod:`journeys.sources.versions`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from journeys.operators import lookup_table
from journeys.operators.merging import merge_sessions
from journeys.operators.outcomes import session_outcomes
from journeys.profiles import LOOKUP
from journeys.sources.sinks import write_table
from journeys.sources.tables import backend_orders, session_export
from journeys.sources.versions import VersionedTable
from journeys.streaming.common import job_dir


def merged_session_table(spark: SparkSession, folder: str) -> VersionedTable:
    return VersionedTable(spark, job_dir(spark, "merged_sessions", folder))


def merged_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Write one clean row per session, joining split rows and dropping repeated hits; returns the written table."""
    merged = merge_sessions(session_export(spark, folder))
    return spark.read.parquet(merged_session_table(spark, folder).publish(lambda path: write_table(merged, path)))


def visitor_table(spark: SparkSession, folder: str) -> VersionedTable:
    return VersionedTable(spark, job_dir(spark, "visitor_lookup_table", folder))


def visitor_lookup_table(spark: SparkSession, folder: str) -> DataFrame:
    """Write every visitor's lookup outcomes as JSON objects, sorted by visitor id; returns the written rows and their files."""
    table = visitor_table(spark, folder)
    lookup_table.write_lookup_table(table, session_outcomes(session_export(spark, folder), backend_orders(spark, folder), LOOKUP))
    return lookup_table.read_objects(spark, table.current())


def answer_visitor(spark: SparkSession, folder: str, visitor_id: str) -> DataFrame:
    """One visitor's outcome objects from the table that :func:`visitor_lookup_table` wrote last."""
    return lookup_table.visitor_objects(visitor_table(spark, folder), visitor_id)

"""Streaming and incremental jobs: several batches, restarts, and the same final table as the batch jobs."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from journeys.functions.columns import utc_date_from_timestamp
from journeys.plans.outcomes import VISITOR_REQUEST_RESPONSES_SQL
from journeys.plans.sessions import LATE_EXPORT_ROWS_SQL
from journeys.sources.tables import read_table
from journeys.streaming import session_outcomes
from oracle import assert_same


@pytest.fixture(scope="module")
def split_input(spark, data_dir, scratch_dir):
    """The odd tables copied as folders, the export as one file per group of export days.

    Returns (folder with the first half of the export files, function adding the rest, source folder).
    """
    source = os.path.join(data_dir, "odd")
    target = tempfile.mkdtemp(prefix="split-", dir=scratch_dir)
    for name in ("backend_orders", "visitor_requests", "order_status_codes", "custom_dimension_defs"):
        read_table(spark, source, name).write.parquet(os.path.join(target, f"{name}.parquet"))
    export = read_table(spark, source, "session_export")
    day = utc_date_from_timestamp("exportTime")
    days = sorted(r[0] for r in export.select(day).distinct().collect())
    groups = [days[i : i + 15] for i in range(0, len(days), 15)]
    path = os.path.join(target, "session_export.parquet")

    def write_groups(selected):
        for group in selected:
            export.where(day.isin(group)).coalesce(1).write.mode("append").parquet(path)

    half = len(groups) // 2
    write_groups(groups[:half])
    return target, lambda: write_groups(groups[half:]), source


def test_streaming_outcomes_across_restart(spark, split_input, scratch_dir):
    folder, add_rest, source = split_input
    root = tempfile.mkdtemp(prefix="stream-", dir=scratch_dir)
    query, store = session_outcomes.start_streaming_outcomes(spark, folder, root, max_files_per_trigger=1)
    query.awaitTermination()
    first = store.current().count()
    assert first > 0
    add_rest()
    # A new query on the same checkpoint resumes after the committed batches.
    query, store = session_outcomes.start_streaming_outcomes(spark, folder, root, max_files_per_trigger=1)
    query.awaitTermination()
    assert_same(store.current(), source, session_outcomes.SESSION_OUTCOMES_INCREMENTAL_SQL)


def test_incremental_runs_and_resume(spark, data_dir, scratch_dir):
    source = os.path.join(data_dir, "odd")
    root = tempfile.mkdtemp(prefix="incremental-", dir=scratch_dir)
    for through in ("2026-03-20", "2026-04-15", "2026-05-10"):
        session_outcomes.run_incremental(spark, source, root, through_day=through)
    # Each run records its days under its own number.
    done = spark.read.parquet(f"{root}/days_done")
    last_run = done.agg(F.max("run")).first()[0]
    assert last_run == 3
    final = session_outcomes.run_incremental(spark, source, root)
    assert_same(final, source, session_outcomes.SESSION_OUTCOMES_INCREMENTAL_SQL)
    again = session_outcomes.run_incremental(spark, source, root)
    assert_same(again, source, session_outcomes.SESSION_OUTCOMES_INCREMENTAL_SQL)


def test_incremental_rerun_of_unrecorded_run(spark, data_dir, scratch_dir):
    source = os.path.join(data_dir, "odd")
    root = tempfile.mkdtemp(prefix="incremental-", dir=scratch_dir)
    session_outcomes.run_incremental(spark, source, root, through_day="2026-04-01")
    # Simulate a stop after the outcome rows of run 2 were written but before
    # its days were recorded: apply the batch directly, then run normally.
    store = session_outcomes.OutcomeStore(spark, root)
    rows = read_table(spark, source, "session_export").where(
        utc_date_from_timestamp("exportTime") > F.lit("2026-04-01").cast("date")
    )
    store.apply_batch(rows, 2, read_table(spark, source, "backend_orders"))
    final = session_outcomes.run_incremental(spark, source, root)
    assert_same(final, source, session_outcomes.SESSION_OUTCOMES_INCREMENTAL_SQL)


def test_incremental_backlog_in_bounded_runs(spark, data_dir, scratch_dir):
    source = os.path.join(data_dir, "odd")
    root = tempfile.mkdtemp(prefix="incremental-", dir=scratch_dir)
    runs = 0
    while True:
        before = spark.read.parquet(f"{root}/days_done").count() if os.path.exists(f"{root}/days_done") else 0
        table = session_outcomes.run_incremental(spark, source, root, days_per_run=30)
        after = spark.read.parquet(f"{root}/days_done").count()
        if after == before:
            break
        assert after - before <= 30
        runs += 1
    assert runs >= 3
    assert_same(table, source, session_outcomes.SESSION_OUTCOMES_INCREMENTAL_SQL)


def test_compaction_keeps_outcomes_and_bounds_what_is_read(spark, data_dir, scratch_dir):
    source = os.path.join(data_dir, "odd")
    rows, orders = read_table(spark, source, "session_export"), read_table(spark, source, "backend_orders")
    store = session_outcomes.OutcomeStore(spark, tempfile.mkdtemp(prefix="store-", dir=scratch_dir), batches_per_version=2)
    share = F.pmod(F.xxhash64("date", "exportTime"), F.lit(7))  # rows of a session come in several batches
    for batch in range(7):
        store.apply_batch(rows.where(share == batch), batch, orders)
        if batch in (3, 6):  # stopped before it was recorded, and done again
            store.apply_batch(rows.where(share == batch), batch, orders)
        files = store._partials(batch).select("visit_date", F.input_file_name()).distinct().groupBy("visit_date").count()
        assert files.agg(F.max("count")).first()[0] <= 2 * 4
    assert store.versions.current().endswith("/2")
    assert_same(store.current(), source, session_outcomes.SESSION_OUTCOMES_INCREMENTAL_SQL)


def test_a_day_that_still_grows_is_taken_again(spark, data_dir, scratch_dir):
    source = os.path.join(data_dir, "odd")
    target = tempfile.mkdtemp(prefix="growing-", dir=scratch_dir)
    read_table(spark, source, "backend_orders").write.parquet(os.path.join(target, "backend_orders.parquet"))
    export, root = read_table(spark, source, "session_export"), tempfile.mkdtemp(prefix="incremental-", dir=scratch_dir)
    for noon in ("2026-04-01 12:00:00", "2026-04-01 18:00:00", None):
        rows = export if noon is None else export.where(F.col("exportTime") < F.lit(noon).cast("timestamp_ntz"))
        rows.write.mode("overwrite").parquet(os.path.join(target, "session_export.parquet"))
        table = session_outcomes.run_incremental(spark, target, root)
    assert_same(table, source, session_outcomes.SESSION_OUTCOMES_INCREMENTAL_SQL)

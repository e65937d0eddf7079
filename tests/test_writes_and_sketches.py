"""Write steps, approximate answers, sampling, and what reaches the Parquet scan."""

from __future__ import annotations

import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from journeys.plans import approx, outcomes, quality, sessions
from journeys.sources.sinks import overwrite_partitions, write_json_lines
from journeys.sources.tables import SchemaMismatch, read_table


@pytest.fixture(scope="module")
def odd(data_dir):
    return os.path.join(data_dir, "odd")


def test_session_validation_writes_clean_and_quarantine(spark, odd, scratch_dir):
    out = tempfile.mkdtemp(prefix="validation-", dir=scratch_dir)
    summary = {
        r.rule: r.rows
        for r in quality.write_session_export_validation(spark, odd, f"{out}/clean", f"{out}/quarantine").collect()
    }
    assert list(summary) == list(quality.SESSION_RULES)
    clean = spark.read.parquet(f"{out}/clean")
    quarantine = spark.read.parquet(f"{out}/quarantine")
    total = read_table(spark, odd, "session_export").count()
    assert clean.count() + quarantine.count() == total
    assert clean.columns == read_table(spark, odd, "session_export").columns
    for rule, rows in summary.items():
        assert quarantine.where(F.array_contains("broken_rules", rule)).count() == rows, rule


def test_order_validation_writes_clean_and_quarantine(spark, odd, scratch_dir):
    out = tempfile.mkdtemp(prefix="validation-", dir=scratch_dir)
    summary = {
        r.rule: r.rows
        for r in quality.write_backend_orders_validation(spark, odd, f"{out}/clean", f"{out}/quarantine").collect()
    }
    assert list(summary) == list(quality.ORDER_RULES)
    clean = spark.read.parquet(f"{out}/clean")
    quarantine = spark.read.parquet(f"{out}/quarantine")
    assert clean.count() + quarantine.count() == read_table(spark, odd, "backend_orders").count()
    for rule, rows in summary.items():
        assert quarantine.where(F.array_contains("broken_rules", rule)).count() == rows, rule


def test_strict_read_fails_on_missing_column(spark, scratch_dir):
    folder = tempfile.mkdtemp(prefix="broken-", dir=scratch_dir)
    # A made-up backend table missing most of its declared columns.
    spark.createDataFrame([(1, "x")], "backendOrderId bigint, frontendOrderId string").write.parquet(
        os.path.join(folder, "backend_orders.parquet")
    )
    with pytest.raises(SchemaMismatch):
        read_table(spark, folder, "backend_orders", strict=True)


def test_deduplicated_export_by_date_is_idempotent(spark, odd, scratch_dir):
    out = os.path.join(tempfile.mkdtemp(prefix="dedup-", dir=scratch_dir), "export")
    quality.write_deduplicated_export(spark, odd, out)
    first = sorted(map(repr, spark.read.parquet(out).collect()))
    quality.write_deduplicated_export(spark, odd, out)
    assert sorted(map(repr, spark.read.parquet(out).collect())) == first
    distinct = quality.deduplicate_export(spark, odd)
    assert len(first) == distinct.count()
    assert any(name.startswith("date=") for name in os.listdir(out))


def test_partition_overwrite_keeps_other_dates(spark, scratch_dir):
    out = os.path.join(tempfile.mkdtemp(prefix="parts-", dir=scratch_dir), "t")
    overwrite_partitions(spark.createDataFrame([(1, "a"), (2, "b")], "v int, date string"), out, ["date"])
    overwrite_partitions(spark.createDataFrame([(3, "b")], "v int, date string"), out, ["date"])
    assert sorted(tuple(r) for r in spark.read.parquet(out).select("v", "date").collect()) == [(1, "a"), (3, "b")]


def test_outcome_json_lines_round_trip(spark, odd, scratch_dir):
    out = os.path.join(tempfile.mkdtemp(prefix="json-", dir=scratch_dir), "rows")
    rows = outcomes.outcome_json_rows(spark, odd)
    write_json_lines(rows, out, text_column="json")
    back = spark.read.text(out)
    assert sorted(r[0] for r in back.collect()) == sorted(r[0] for r in rows.collect())
    parsed = spark.read.json(out)
    assert parsed.count() == outcomes.session_outcomes_warehouse(spark, odd).count()


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_approx_counts_within_bounds(spark, data_dir, folder_name):
    folder = os.path.join(data_dir, folder_name)
    exact = sessions.session_count(spark, folder).first()[0]
    estimate = approx.approx_session_count(spark, folder).first()[0]
    assert abs(estimate - exact) <= 0.02 * exact
    assert approx.approx_session_count(spark, folder).first()[0] == estimate
    per_day = {r.session_date: (r.visitors, r.sessions) for r in sessions.daily_sessions(spark, folder).collect()}
    estimates = {r.session_date: (r.visitors, r.sessions) for r in approx.approx_visitors_per_day(spark, folder).collect()}
    assert set(estimates) == set(per_day)
    for day, values in per_day.items():
        for exact_value, guess in zip(values, estimates[day]):
            limit = 2 if exact_value < 100 else 0.02 * exact_value
            assert abs(guess - exact_value) <= limit, day


def test_shift_quantiles_rank_error(spark, odd):
    rollup = outcomes.session_rollup(spark, odd).where(F.col("distance_km").isNotNull())
    by_platform: dict = {}
    for r in rollup.select("application_type", "distance_km").collect():
        by_platform.setdefault(r[0], []).append(r[1])
    for r in outcomes.approx_shift_quantiles(spark, odd).collect():
        values = sorted(by_platform[r.application_type])
        assert r.sessions == len(values)
        for q, got in ((0.5, r.p50_km), (0.9, r.p90_km)):
            target = q * len(values)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks, "the estimate is one of the group's values"
            assert min(abs(k - target) for k in ranks) <= max(1.0, 0.01 * len(values))


def test_sample_keeps_whole_sessions_and_repeats(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    sample = approx.session_sample(spark, folder, fraction=0.05, seed=7)
    again = approx.session_sample(spark, folder, fraction=0.05, seed=7)
    key = F.concat("fullvisitorid", F.col("visitStartTime").cast("string"))
    chosen = {r[0] for r in sample.select(key).distinct().collect()}
    assert chosen == {r[0] for r in again.select(key).distinct().collect()}
    everything = read_table(spark, folder, "session_export")
    rows_of_chosen = everything.where(key.isin(list(chosen))).count()
    assert sample.count() == rows_of_chosen
    total = sessions.session_count(spark, folder).first()[0]
    sd = (total * 0.05 * 0.95) ** 0.5
    assert abs(len(chosen) - 0.05 * total) <= 4 * sd
    other = approx.session_sample(spark, folder, fraction=0.05, seed=8)
    assert {r[0] for r in other.select(key).distinct().collect()} != chosen


def _executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_visitor_filter_reaches_the_scan(spark, odd):
    df = outcomes.visitor_outcomes_lookup(spark, odd, "10000018610406241430")
    plan = _executed_plan(df)
    assert "PushedFilters: [IsNotNull(fullvisitorid), EqualTo(fullvisitorid,10000018610406241430)" in plan


def test_outcome_scan_reads_only_needed_columns(spark, odd):
    plan = _executed_plan(outcomes.session_outcomes_warehouse(spark, odd))
    scans = [line for line in plan.splitlines() if "session_export" in line and "ReadSchema" in line]
    assert scans
    for line in scans:
        read_schema = line.split("ReadSchema:")[1]
        for unused in ("device", "geoNetwork", "exportTime", "visitNumber", "timeOnSite"):
            assert unused not in read_schema


def test_outcome_table_and_visitor_lookup_table(spark, odd, scratch_dir):
    out = tempfile.mkdtemp(prefix="outcomes-", dir=scratch_dir)
    outcomes.write_session_outcomes(spark, odd, f"{out}/outcomes")
    assert spark.read.parquet(f"{out}/outcomes").count() == outcomes.session_outcomes_warehouse(spark, odd).count()
    outcomes.write_visitor_outcomes_json(spark, odd, f"{out}/by_visitor", files=4)
    table = outcomes.visitor_outcomes_json(spark, odd)
    some = table.orderBy("fullvisitorid").first()
    assert outcomes.lookup_visitor_json(spark, f"{out}/by_visitor", some.fullvisitorid) == some.json
    assert outcomes.lookup_visitor_json(spark, f"{out}/by_visitor", " " + some.fullvisitorid) == "[]"
    assert outcomes.visitor_response(spark, odd, some.fullvisitorid) == some.json
    assert outcomes.visitor_response(spark, odd, "no such visitor") == "[]"
    outcomes.write_outcome_json_rows(spark, odd, f"{out}/json")
    assert spark.read.text(f"{out}/json").count() == outcomes.session_outcomes_warehouse(spark, odd).count()


def test_catalog_tables_feed_the_same_operators(spark, odd):
    from journeys.operators.outcomes import warehouse_outcomes
    from journeys.sources.tables import read_catalog_table

    read_table(spark, odd, "session_export").createOrReplaceTempView("export_view")
    read_table(spark, odd, "backend_orders").createOrReplaceTempView("orders_view")
    by_name = warehouse_outcomes(read_catalog_table(spark, "export_view"), read_catalog_table(spark, "orders_view"))
    by_path = outcomes.session_outcomes_warehouse(spark, odd)
    assert Counter(map(tuple, by_name.collect())) == Counter(map(tuple, by_path.collect()))


@pytest.mark.parametrize("page_size", [1, 2, 7])
def test_visitor_pages_join_back_to_the_full_arrays(spark, odd, page_size):
    full = {r.fullvisitorid: r.json for r in outcomes.visitor_outcomes_json(spark, odd).collect()}
    pages: dict = {}
    for r in outcomes.visitor_outcome_pages(spark, odd, page_size).collect():
        assert 1 <= r.objects <= page_size
        pages.setdefault(r.fullvisitorid, []).append((r.page, r.json))
    assert set(pages) == set(full)
    for visitor, parts in pages.items():
        parts.sort()
        assert [p for p, _ in parts] == list(range(len(parts)))
        joined = ",".join(text[1:-1] for _, text in parts)
        assert "[" + joined + "]" == full[visitor], visitor


def test_flagship_plan_shape(spark, odd):
    plan = _executed_plan(outcomes.session_outcomes_warehouse(spark, odd))
    keyed = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    by_session = [line for line in keyed if "hashpartitioning(session" in line]
    # One exchange at hit grain, one at session grain; the order join may add
    # at most two more when it is not broadcast.
    assert len(by_session) == 2, by_session
    assert len(keyed) <= 4, keyed
    for unwanted in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert unwanted not in plan

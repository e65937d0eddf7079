"""Relations that must hold between jobs on the real tables, whatever the data."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from journeys.plans import nested, orders, outcomes, sessions
from journeys.sources.tables import read_table


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_sessions_per_visitor_sums_to_session_count_and_is_sorted(spark, folder):
    rows = sessions.sessions_per_visitor(spark, folder).collect()
    assert sum(r.sessions for r in rows) == sessions.session_count(spark, folder).first()[0]
    ids = [r.fullvisitorid for r in rows]
    assert ids == sorted(ids, key=lambda v: (v is not None, (v or "").encode("utf-8")))


def test_histogram_sums_to_session_count(spark, folder):
    total = sessions.hits_per_session_histogram(spark, folder).agg(F.sum("sessions")).first()[0]
    assert total == sessions.session_count(spark, folder).first()[0]


def test_unnest_row_counts(spark, folder):
    export = read_table(spark, folder, "session_export")
    lengths = export.select(F.coalesce(F.size("hit"), F.lit(0)).alias("n")).where("n >= 0")
    total_hits = lengths.agg(F.sum("n")).first()[0]
    kept = lengths.agg(F.sum(F.greatest("n", F.lit(1)))).first()[0]
    assert nested.unnest_hits(spark, folder).count() == total_hits
    assert nested.explode_hits_keep_empty(spark, folder).count() == kept


def test_flatten_nested_row_count(spark, folder):
    export = read_table(spark, folder, "session_export")
    per_hit = F.transform(
        F.coalesce(F.col("hit"), F.array()),
        lambda h: F.greatest(F.coalesce(F.size(h["customDimensions"]), F.lit(0)), F.lit(1)),
    )
    expected = export.select(
        F.greatest(F.aggregate(per_hit, F.lit(0), lambda acc, x: acc + x), F.lit(1)).alias("n")
    ).agg(F.sum("n")).first()[0]
    assert nested.flatten_nested(spark, folder).count() == expected


def test_outcomes_cover_rollup_sessions(spark, folder):
    rollup = outcomes.session_rollup(spark, folder)
    joined = outcomes.sessions_to_orders(spark, folder)
    assert joined.select("session").distinct().count() == rollup.count()
    assert outcomes.session_outcomes_warehouse(spark, folder).count() == joined.count()


def test_placed_counts_agree(spark, folder):
    report = outcomes.outcome_daily_report(spark, folder).agg(F.sum("sessions"), F.sum("placed")).first()
    rollup = outcomes.session_rollup(spark, folder)
    assert report[0] == rollup.count()
    assert report[1] == rollup.where(F.col("transactionId").isNotNull()).count()


def test_orders_without_session_and_hits_to_orders_partition_backend(spark, folder):
    backend = read_table(spark, folder, "backend_orders")
    matched_ids = orders.hits_to_orders(spark, folder).select("backendOrderId").distinct().count()
    unmatched = orders.orders_without_session(spark, folder).count()
    assert matched_ids + unmatched == backend.count()


def test_single_visitor_lookup_equals_its_share_of_all(spark, folder):
    from collections import Counter

    everyone = outcomes.session_outcomes_lookup_all(spark, folder)
    top = sessions.top_visitors_by_sessions(spark, folder, k=3).collect()
    visitors = [r.fullvisitorid for r in top] + [everyone.orderBy("fullvisitorid").first().fullvisitorid]
    for visitor in visitors + [" " + visitors[0]]:
        mine = outcomes.visitor_outcomes_lookup(spark, folder, visitor)
        share = everyone.where(F.col("fullvisitorid") == F.lit(visitor))
        assert Counter(map(tuple, mine.collect())) == Counter(map(tuple, share.collect())), visitor

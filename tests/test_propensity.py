"""The order propensity model: every session scored once, better than chance on held-out sessions."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from journeys.plans.propensity import early_session_features, held_out_auc, order_propensity_model
from journeys.plans.sessions import session_count
from journeys.sources.tables import session_export


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_held_out_auc(spark, data_dir, folder_name):
    folder = os.path.join(data_dir, folder_name)
    scored = order_propensity_model(spark, folder).cache()
    assert scored.count() == session_count(spark, folder).first()[0]
    assert scored.select("session").distinct().count() == scored.count()
    assert scored.where((F.col("probability") < 0) | (F.col("probability") > 1)).count() == 0
    visitors = scored.select("fullvisitorid", "held_out").distinct()
    assert visitors.count() == visitors.select("fullvisitorid").distinct().count()
    assert 0.1 * visitors.count() < visitors.where("held_out").count() < 0.3 * visitors.count()
    busiest = scored.groupBy("fullvisitorid").count().orderBy(F.desc("count")).first()[0]
    assert held_out_auc(scored) > 0.7
    # A monitoring bot is easy to tell; people are not.
    assert held_out_auc(scored.where(F.col("fullvisitorid") != busiest)) > 0.6
    scored.unpersist()


def test_features_ignore_order_fields(spark, data_dir):
    features = early_session_features(session_export(spark, os.path.join(data_dir, "odd")))
    assert not any("transaction" in c.lower() or "confirmation" in c.lower() for c in features.columns)


def test_saved_model_scores_the_same(spark, data_dir, scratch_dir):
    import tempfile

    from journeys.plans.propensity import fit_order_propensity, score_order_propensity

    folder = os.path.join(data_dir, "odd")
    path = os.path.join(tempfile.mkdtemp(prefix="model-", dir=scratch_dir), "propensity")
    fit_order_propensity(spark, folder, path)
    saved = {r.session: r.probability for r in score_order_propensity(spark, folder, path).collect()}
    fresh = {r.session: r.probability for r in order_propensity_model(spark, folder).collect()}
    assert saved.keys() == fresh.keys()
    assert all(abs(saved[k] - fresh[k]) < 1e-9 for k in saved)


def test_orders_among_the_first_hits_are_marked(spark):
    def session(visitor, *transactions):
        hits = [(n, 1000 * n, t, []) for n, t in enumerate(transactions, 1)]
        return visitor, 1_700_000_000, "Android", ("mobile", True), 1, hits

    # Sessions made up for the test.
    rows = [
        session("early", None, "t1", None, None),
        session("late", None, "(not set)", None, "t2"),
        session("never", None, " (not set) ", "", " "),
        session("empty"),
    ]
    hit = "struct<hitNumber: int, time: bigint, transactionId: string, customDimensions: array<struct<index: int, value: string>>>"
    schema = (
        "fullvisitorid string, visitStartTime bigint, operatingSystem string, "
        f"device struct<deviceCategory: string, isMobile: boolean>, visitNumber int, hit array<{hit}>"
    )
    found = early_session_features(spark.createDataFrame(rows, schema)).collect()
    assert {r.fullvisitorid: (r.ordered_early, r.label) for r in found} == {
        "early": (True, 1.0),
        "late": (False, 1.0),
        "never": (False, 0.0),
        "empty": (False, 0.0),
    }

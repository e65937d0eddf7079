"""Join and read helpers: exact left joins with spread NULL keys; reading; distances."""

from __future__ import annotations

import os
from collections import Counter

from pyspark.sql import functions as F

from journeys.functions.columns import great_circle_km
from journeys.operators.orders import left_join_spreading_nulls
from journeys.plans import outcomes, sessions
from journeys.sources.tables import session_export


def test_spread_nulls_equals_plain_left_join_even_against_stand_in_keys(spark):
    # Made-up rows. The right side holds a key equal to the stand-in a NULL
    # left key would get ("\0" followed by the session), which must not match.
    left = spark.createDataFrame(
        [("s1", "A"), ("s2", None), ("s3", "B"), ("s4", None), ("s5", "Z")],
        "session string, transactionId string",
    )
    right = spark.createDataFrame(
        [("A", 1), ("A", 2), ("B", 3), ("\u0000s2", 4), (None, 5)],
        "frontendOrderId string, backendOrderId int",
    )
    spread = left_join_spreading_nulls(left, right, "transactionId", "frontendOrderId", "session")
    plain = left.join(right, left["transactionId"] == right["frontendOrderId"], "left")
    assert spread.columns == plain.columns
    assert Counter(map(tuple, spread.collect())) == Counter(map(tuple, plain.collect()))
    assert spread.where("session = 's2'").first()["backendOrderId"] is None


def test_reading_the_export_does_not_shuffle_it(spark, data_dir):
    export = session_export(spark, os.path.join(data_dir, "sf0.001"))
    assert "Exchange" not in export._jdf.queryExecution().executedPlan().toString()


def test_distance_to_an_infinite_coordinate_is_null(spark):
    row = spark.range(1).select(great_circle_km(F.lit(float("inf")), F.lit(1.0), F.lit(2.0), F.lit(3.0))).first()
    assert row[0] is None


def test_lookup_without_an_id_still_filters_in_the_scan(spark, data_dir):
    for job in (sessions.visitor_sessions, outcomes.visitor_outcomes_lookup):
        plan = job(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().executedPlan().toString()
        assert "EqualTo(fullvisitorid," in plan


def test_only_the_rows_of_heavy_visitors_are_shuffled_whole(spark, data_dir):
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "32k")  # less than the export's narrow columns have, as with any large export
    try:
        plan = sessions.high_frequency_visitors(spark, f"{data_dir}/sf0.01")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(limit, before)
    joins = [line for line in plan.splitlines() if "LeftSemi" in line]
    assert joins and all("BroadcastHashJoin" in line for line in joins)

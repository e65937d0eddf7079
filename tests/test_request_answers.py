"""Answers to lookup requests: right for every request, and no task gives out very much text."""

from __future__ import annotations

from pyspark.sql import functions as F

from journeys.operators.outcomes import answer_requests


def test_answers_of_a_heavy_visitor_are_spread_over_tasks(spark):
    # Made-up visitors: a bot with a long answer that is asked for all the time, a shopper, unknown and NULL ids.
    answers = spark.createDataFrame([("bot", "[" + "x" * 9900 + "]"), ("shopper", "[1]"), ("silent", "[2]")], "fullvisitorid string, json string")
    ids = ["bot"] * 600 + ["shopper"] * 5 + ["unknown", " shopper"] + [None] * 30
    requests = spark.createDataFrame(list(enumerate(ids)), "request_id bigint, fullvisitorid string")
    answered = answer_requests(requests, answers, text_per_task=100_000)
    found = {r.request_id: (r.fullvisitorid, r.response) for r in answered.collect()}
    texts = {r.fullvisitorid: r.json for r in answers.collect()}
    assert answered.count() == len(ids)
    assert found == {i: (v, texts.get(v, "[]")) for i, v in enumerate(ids)}
    by_task = answered.groupBy(F.spark_partition_id()).agg(F.sum(F.length("response")).alias("chars"))
    assert by_task.agg(F.max("chars")).first()[0] < 1_000_000  # of 6,000,000 for the bot

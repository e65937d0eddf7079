"""Flattening operators and scalar expressions on small hand-built inputs."""

from __future__ import annotations

import json
import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from journeys.functions.columns import great_circle_km, over_threshold, parse_number, session_key
from journeys.operators.nested import NameCollision, explode_keep_empty, flatten_nested, flatten_structs, sanitize_names
from journeys.operators.outcomes import LOOKUP_COLUMNS, outcome_json_rows, visitor_json_arrays
from journeys.operators.pivot import pivot_hits
from journeys.operators.funnel import funnel_hits
from journeys.profiles import LOOKUP, WAREHOUSE
from cases import hit, session_row, sessions_df


def test_explode_keep_empty(spark):
    df = spark.createDataFrame([(1, [1, 2]), (2, []), (3, None)], "id int, xs array<int>")
    rows = sorted((r.id, r.xs) for r in explode_keep_empty(df, "xs").collect())
    assert rows == [(1, 1), (1, 2), (2, None), (3, None)]


def test_flatten_structs_lifts_leaves_in_schema_order(spark):
    df = spark.createDataFrame([(1, (2, ("x",))), (2, None)], "id int, a struct<b:int, c:struct<d:string>>")
    out = flatten_structs(df)
    assert out.columns == ["id", "a_b", "a_c_d"]
    assert sorted(tuple(r) for r in out.collect()) == [(1, 2, "x"), (2, None, None)]


def test_flatten_structs_keeps_arrays_and_maps(spark):
    df = spark.createDataFrame([(([1, 2],), {"k": 1})], "a struct<xs:array<int>>, m map<string,int>")
    out = flatten_structs(df)
    assert out.columns == ["a_xs", "m"]
    assert isinstance(out.schema["a_xs"].dataType, T.ArrayType)
    assert isinstance(out.schema["m"].dataType, T.MapType)


def test_flatten_structs_rejects_collisions(spark):
    df = spark.createDataFrame([((1,), 2)], "a struct<b:int>, a_b int")
    with pytest.raises(NameCollision):
        flatten_structs(df)


def test_flatten_nested_multiplies_sibling_arrays(spark):
    df = spark.createDataFrame([([1, 2], ["a", "b", "c"])], "xs array<int>, ys array<string>")
    assert flatten_nested(df).count() == 6


def test_flatten_nested_explodes_nested_arrays(spark):
    df = spark.createDataFrame([([[1, 2], [3]],)], "xs array<array<int>>")
    assert sorted(r.xs for r in flatten_nested(df).collect()) == [1, 2, 3]


def test_flatten_nested_without_top_level_array(spark):
    df = spark.createDataFrame([(([1, 2],),)], "a struct<xs:array<int>>")
    out = flatten_nested(df)
    assert out.columns == ["a_xs"]
    assert sorted(r.a_xs for r in out.collect()) == [1, 2]


def test_sanitize_names(spark):
    df = spark.createDataFrame([(1,)], "`app-version` int")
    assert sanitize_names(df).columns == ["app_version"]


def test_session_key(spark):
    df = spark.createDataFrame([("7", 1700000000), ("7", None)], "v string, s bigint")
    assert [r[0] for r in df.select(session_key("v", "s")).collect()] == ["71700000000", None]


@pytest.mark.parametrize(
    "text, expected",
    [(".5", 0.5), ("5.", 5.0), ("+5", 5.0), (" 1.5 ", 1.5), ("1e2", 100.0), ("\t13.4\n", 13.4), ("-0.25", -0.25)],
)
def test_parse_number_accepts_plain_decimals(spark, text, expected):
    assert spark.createDataFrame([(text,)], "t string").select(parse_number("t")).first()[0] == expected


@pytest.mark.parametrize("text", ["", "  ", "NA", "abc1", "1,5", "NaN", "Infinity", "1.5d", "1_0", "-", "null", None])
def test_parse_number_rejects_junk(spark, text):
    assert spark.createDataFrame([(text,)], "t string").select(parse_number("t")).first()[0] is None


def test_great_circle(spark):
    df = spark.createDataFrame([(0.0, 0.0, 180.0, 0.0), (1.0, None, 2.0, 3.0)], "a double, b double, c double, d double")
    got = [r[0] for r in df.select(great_circle_km("a", "b", "c", "d")).collect()]
    assert got[0] == pytest.approx(20015.087, abs=0.001)
    assert got[1] is None


@settings(max_examples=25, deadline=None)
@given(
    st.floats(-180, 180), st.floats(-90, 90), st.floats(-180, 180), st.floats(-90, 90),
)
def test_great_circle_properties(spark, lon1, lat1, lon2, lat2):
    df = spark.createDataFrame([(lon1, lat1, lon2, lat2)], "a double, b double, c double, d double")
    r = df.select(
        great_circle_km("a", "b", "c", "d").alias("ab"),
        great_circle_km("c", "d", "a", "b").alias("ba"),
        great_circle_km("a", "b", "a", "b").alias("aa"),
    ).first()
    assert not math.isnan(r.ab)
    assert r.ab == pytest.approx(r.ba, abs=1e-6)
    assert r.aa == 0.0
    assert 0.0 <= r.ab <= 20015.09


def test_threshold(spark):
    df = spark.createDataFrame([(2.0,), (2.001,), (None,)], "km double")
    assert [r[0] for r in df.select(over_threshold("km", 2.0)).collect()] == [False, True, False]


def test_out_of_range_latitude_gives_no_point(spark):
    sessions = sessions_df(spark, [session_row("V", [hit(1, "home", "13.4", "91"), hit(2, "checkout", "13.4", "52.5")])])
    rows = {r.hitNumber: r for r in funnel_hits(pivot_hits(sessions, WAREHOUSE), WAREHOUSE).collect()}
    assert rows[1].start_lon is None and rows[1].start_lat is None
    assert rows[2].end_lat == 52.5


def test_inner_and_outer_unnest_differ_on_split_hits(spark):
    # Hit 1 is stored twice: once with dimensions, once with a transaction and none.
    sessions = sessions_df(
        spark,
        [session_row("V", [hit(1, "home", "13.4", "52.5"), hit(1, dims=[], tx="A")])],
    )
    numeric = pivot_hits(sessions, WAREHOUSE).first()
    raw = pivot_hits(sessions, LOOKUP).first()
    assert numeric.transactionId is None
    assert raw.transactionId == "A"


def test_json_rows_leave_out_null_fields(spark):
    df = spark.createDataFrame(
        [("1", True, False, None, False)],
        "fullvisitorid string, order_placed boolean, order_delivered boolean, application_type string, address_changed boolean",
    )
    text = outcome_json_rows(df).first()[0]
    assert text == '{"fullvisitorid":"1","order_placed":true,"order_delivered":false,"address_changed":false}'


def test_visitor_json_arrays_sorted_and_complete(spark):
    schema = (
        "fullvisitorid string, order_placed boolean, status_id bigint, frontendOrderId string, "
        "transactionId string, application_type string, address_changed boolean, order_delivered boolean"
    )
    rows = [
        ("v", True, 31, "C", "C", "iOS", False, False),
        ("v", True, 24, "C", "C", "iOS", False, True),
        ("v", False, None, None, None, "iOS", False, False),
        ("v", False, None, None, None, "iOS", False, False),
        ("w", False, None, None, None, None, True, False),
    ]
    out = {r.fullvisitorid: r.json for r in visitor_json_arrays(spark.createDataFrame(rows, schema)).collect()}
    parsed = json.loads(out["v"])
    assert len(parsed) == 4
    texts = [json.dumps(o, separators=(",", ":")) for o in parsed]
    assert texts == sorted(texts)
    assert list(parsed[0].keys()) == [c for c in LOOKUP_COLUMNS if parsed[0].get(c) is not None]
    assert out["w"] == '[{"fullvisitorid":"w","order_placed":false,"address_changed":true,"order_delivered":false}]'


def test_no_python_evaluation_in_outcome_plan(spark):
    sessions = sessions_df(spark, [session_row("V", [hit(1, "home", "13.4", "52.5")])])
    from journeys.operators.outcomes import warehouse_outcomes
    from cases import orders_df

    plan = warehouse_outcomes(sessions, orders_df(spark, [("A", 24, None)]))._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_hit_operators_accept_a_narrower_export(spark):
    # An export whose hits lack the time field still unnests, with NULL times.
    narrow = spark.createDataFrame(
        [("V", 1700000000, 60, "iOS", [(1, "T1", [(11, "home")])])],
        "fullvisitorid string, visitStartTime bigint, timeOnSite bigint, operatingSystem string, "
        "hit array<struct<hitNumber:bigint, transactionId:string, customDimensions:array<struct<index:bigint,value:string>>>>",
    )
    from journeys.operators.sessions import unnest_hits

    rows = unnest_hits(narrow).collect()
    assert [(r.hitNumber, r.time, r.transactionId) for r in rows] == [(1, None, "T1")]


def test_geo_point_and_point_distance(spark):
    from journeys.functions.columns import geo_point, point_distance_km

    df = spark.createDataFrame(
        [(13.40, 52.50, 13.40, 52.55), (13.40, 91.0, 13.40, 52.55), (None, 52.5, 13.4, 52.5)],
        "a double, b double, c double, d double",
    )
    rows = df.select(
        geo_point("a", "b").alias("p"), point_distance_km(geo_point("a", "b"), geo_point("c", "d")).alias("km")
    ).collect()
    assert rows[0].p.lon == 13.40 and rows[0].p.lat == 52.50
    assert rows[0].km == pytest.approx(5.560, abs=0.001)
    assert rows[1].p is None and rows[1].km is None
    assert rows[2].p is None and rows[2].km is None


def test_only_chosen_arrays_are_exploded(spark):
    df = spark.sql("SELECT 1 AS id, array(named_struct('a', 1, 'b', array(7, 8)), named_struct('a', 2, 'b', array(9))) AS xs, array(5, 6) AS ys")
    rows = flatten_nested(df, arrays=["xs"]).collect()
    assert sorted((r.id, r.xs_a, r.xs_b, r.ys) for r in rows) == [(1, 1, [7, 8], [5, 6]), (1, 2, [9], [5, 6])]
    assert flatten_nested(df, arrays=["xs", "xs_b"]).count() == 3
    assert flatten_nested(df, arrays=[]).count() == 1


def test_null_fields_can_be_kept_in_json(spark):
    df = spark.sql("SELECT 1 AS a, CAST(NULL AS string) AS b")
    assert outcome_json_rows(df, ("a", "b")).first().json == '{"a":1}'
    assert outcome_json_rows(df, ("a", "b"), ignore_null_fields=False).first().json == '{"a":1,"b":null}'


def test_raw_pivot_keeps_rows_without_hits(spark):
    rows = [session_row("1", [hit(1, "home")]), session_row("1", None, os_name="zOS"), session_row("2", [])]
    found = {(r.fullvisitorid, r.hitNumber, r.application_type, r.screen) for r in pivot_hits(sessions_df(spark, rows), LOOKUP).collect()}
    assert found == {("1", 1, "iOS", "home"), ("1", None, "zOS", None), ("2", None, "iOS", None)}
    assert pivot_hits(sessions_df(spark, rows), WAREHOUSE).count() == 1

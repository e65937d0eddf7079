"""Hand-written sessions, one per case, through both outcome definitions.

Each case is one session; hits are ``screen(dimension 18, dimension 19,
transaction)`` and ``H`` is a home hit at (13.40, 52.50). The warehouse
definition reads 18 as longitude, the lookup definition reads it as latitude,
which is why the two disagree on several cases.
"""

from __future__ import annotations

import pytest

from journeys.operators.orders import avg_time_to_order, hits_to_orders
from journeys.operators.outcomes import lookup_outcomes, rollup_for, warehouse_outcomes
from journeys.operators.sessions import unnest_hits
from journeys.profiles import LOOKUP, WAREHOUSE
from cases import hit, orders_df, session_row, sessions_df


def H(n=1):
    return hit(n, "home", "13.40", "52.50")


CASES = {
    "E01": [H(), hit(2, "order_confirmation", "13.40", "52.55", "A")],
    "E02": [H(), hit(2, "checkout", "13.42", "52.50")],
    "E03": [hit(1, "home", "52.08", "52.08"), hit(2, "checkout", "52.08", "52.08")],
    "E04": [H()],
    "E05": [H(), hit(2, "checkout", "13.40", "52.50", "B")],
    "E06": [H(), hit(2, "checkout", "13.40", "52.50", "Z")],
    "E07": [H(), hit(2, "checkout", "13.40", "52.50", "C")],
    "E08": [H(), hit(2, "checkout", None, None, "A")],
    "E09": [H(), hit(2, "checkout", "NA", "NA", "A")],
    "E10": [hit(1, "other", "13.40", "52.50")],
    "E11": [],
    "E12": None,
    "E13": [H(), hit(2, "checkout", "13.40", "52.50", "T10"), hit(3, "checkout", "13.40", "52.55", "T9")],
    "E14": [
        hit(1, dims=[(11, "home"), (18, "9.5"), (18, "13.40"), (19, "52.50")]),
        hit(2, "checkout", "13.40", "52.50"),
    ],
    "E15": list(reversed([H(), hit(2, "shop_list", "13.40", "52.55"), hit(3, "checkout", "13.40", "52.55")])),
}

ORDERS = [("A", 24, "set"), ("B", 24, None), ("C", 24, "set"), ("C", 31, None), ("T10", 24, "set"), ("T9", 31, "set")]

# case -> (sorted list of (placed, delivered, changed) rows, distance km or None)
WAREHOUSE_EXPECTED = {
    "E01": ([(True, True, True)], 5.560),
    "E02": ([(False, False, False)], 1.354),
    "E03": ([(False, False, False)], 0.0),
    "E04": ([(False, False, False)], None),
    "E05": ([(True, False, False)], 0.0),
    "E06": ([(True, False, False)], 0.0),
    "E07": ([(True, False, False), (True, True, False)], 0.0),
    "E08": ([(False, False, False)], None),
    "E09": ([(False, False, False)], None),
    "E13": ([(True, False, False)], 0.0),
    "E14": ([(False, False, False)], 0.0),
    "E15": ([(False, False, True)], 5.560),
}
LOOKUP_EXPECTED = {
    "E01": ([(True, True, True)], 5.408),
    "E02": ([(False, False, True)], 2.224),
    "E03": ([(False, False, False)], 0.0),
    "E04": ([(False, False, False)], None),
    "E05": ([(True, True, False)], 0.0),
    "E06": ([(True, False, False)], 0.0),
    "E07": ([(True, False, False), (True, True, False)], 0.0),
    "E08": ([(False, False, False)], None),
    "E09": ([(True, True, False)], None),
    "E13": ([(True, False, False)], 0.0),
    "E14": ([(False, False, True)], 433.660),
    "E15": ([(False, False, True)], 5.408),
}


@pytest.fixture(scope="module")
def inputs(spark):
    rows = [
        session_row(name, hits, time_on_site=60 * int(name[1:]))
        for name, hits in CASES.items()
    ]
    return sessions_df(spark, rows), orders_df(spark, ORDERS)


def _flags(df):
    got: dict[str, list] = {}
    for r in df.collect():
        got.setdefault(r["fullvisitorid"], []).append(
            (r["order_placed"], r["order_delivered"], r["address_changed"])
        )
    return {k: sorted(v) for k, v in got.items()}


@pytest.mark.parametrize(
    "profile, outcomes, expected",
    [(WAREHOUSE, warehouse_outcomes, WAREHOUSE_EXPECTED), (LOOKUP, lookup_outcomes, LOOKUP_EXPECTED)],
    ids=["warehouse", "lookup"],
)
def test_cases(spark, inputs, profile, outcomes, expected):
    sessions, orders = inputs
    flags = _flags(outcomes(sessions, orders))
    assert set(flags) == set(expected), "E10, E11 and E12 must give no row"
    for case, (rows, _) in expected.items():
        assert flags[case] == sorted(rows), case
    distances = {r["fullvisitorid"]: r["distance_km"] for r in rollup_for(sessions, profile).collect()}
    for case, (_, km) in expected.items():
        if km is None:
            assert distances[case] is None, case
        else:
            assert distances[case] == pytest.approx(km, abs=0.001), case


def test_flags_never_null(spark, inputs):
    sessions, orders = inputs
    for df in (warehouse_outcomes(sessions, orders), lookup_outcomes(sessions, orders)):
        for r in df.collect():
            assert None not in (r["order_placed"], r["order_delivered"], r["address_changed"])


def test_delivered_implies_placed(spark, inputs):
    sessions, orders = inputs
    for r in warehouse_outcomes(sessions, orders).collect():
        assert r["order_placed"] or not r["order_delivered"]


def test_hit_matches_and_average(spark, inputs):
    sessions, orders = inputs
    assert hits_to_orders(unnest_hits(sessions), orders).count() == 8
    assert avg_time_to_order(unnest_hits(sessions), orders).first()[0] == pytest.approx(7.875)


def test_lookup_order_details(spark, inputs):
    sessions, orders = inputs
    e07 = lookup_outcomes(sessions, orders).where("fullvisitorid = 'E07'").collect()
    assert sorted((r["frontendOrderId"], r["status_id"], r["transactionId"]) for r in e07) == [
        ("C", 24, "C"),
        ("C", 31, "C"),
    ]
    e06 = lookup_outcomes(sessions, orders).where("fullvisitorid = 'E06'").first()
    assert e06["frontendOrderId"] is None and e06["status_id"] is None and e06["transactionId"] == "Z"


def test_result_survives_repartitioning(spark, inputs):
    sessions, orders = inputs
    a = sorted(tuple(r) for r in warehouse_outcomes(sessions, orders).collect())
    b = sorted(tuple(r) for r in warehouse_outcomes(sessions.repartition(7), orders.repartition(3)).collect())
    assert a == b


def test_ambiguous_platform_sessions(spark, scratch_dir):
    import os
    import tempfile

    from journeys.plans.sessions import ambiguous_platform_sessions

    folder = tempfile.mkdtemp(prefix="platforms-", dir=scratch_dir)
    rows = [
        session_row("V1", [H()], os_name="iOS"),
        session_row("V1", [H(2)], os_name="Android"),
        session_row("V2", [H()], os_name="iOS"),
        session_row("V2", [H()], os_name=None),
    ]
    sessions_df(spark, rows).write.parquet(os.path.join(folder, "session_export.parquet"))
    out = ambiguous_platform_sessions(spark, folder).collect()
    assert [(r.fullvisitorid, r.platforms, r.reported) for r in out] == [("V1", ["Android", "iOS"], "iOS")]

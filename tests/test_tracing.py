"""Missed orders, journeys to orders, outdated answers and frequent paths. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
import tempfile
from itertools import combinations

import pytest

from cases import START, hit, orders_df, session_row, sessions_df
from journeys.operators.attribution import with_totals
from journeys.operators.sequences import frequent_paths
from journeys.plans import tracing
from journeys.schemas import BACKEND_ORDERS

DROP = "POINT(10 50)"


@pytest.fixture
def folder_of(spark, scratch_dir):
    """Writes an export, backend orders and lookup requests to a new folder."""

    def write(sessions, orders, requests=()):
        folder = tempfile.mkdtemp(prefix="made-", dir=scratch_dir)
        sessions.write.parquet(f"{folder}/session_export.parquet")
        orders.write.parquet(f"{folder}/backend_orders.parquet")
        asked = spark.createDataFrame(list(requests), "request_id bigint, fullvisitorid string, requested_at timestamp_ntz")
        asked.write.parquet(f"{folder}/visitor_requests.parquet")
        return folder

    return write


def test_missed_orders_take_the_nearest_place(spark, folder_of):
    rows = [
        # Hits 3 and 7 are equally near to the order on hit 5; the lower one counts. It lies 0.1 degrees north of the start.
        session_row("1", [hit(1, "home", "10", "50"), hit(3, "search", "10", "50.1"), hit(5, tx="a"), hit(7, "search", "11", "51")]),
        # Of two orders in a session the reports take one.
        session_row("2", [hit(1, "checkout", "10", "50", tx="b"), hit(2, "checkout", "10", "50", tx="c")]),
        # No place at all, and one that isn't on the map.
        session_row("3", [hit(1, tx="d"), hit(2, "home", "10", "95")]),
        # An order without a hit number is near nothing.
        session_row("4", [hit(None, tx="e"), hit(2, "search", "10", "50")]),
        session_row("5", [hit(1, tx="unknown")]),
    ]
    orders = orders_df(spark, [("a", 24, DROP), ("a", 31, None), ("b", 24, None), ("c", 24, DROP), ("d", None, None), ("e", 24, None)])
    found = {r.transactionId: r for r in tracing.missed_order_outcomes(spark, folder_of(sessions_df(spark, rows + rows), orders)).collect()}
    assert set(found) == {"a", "b", "d", "e"}
    assert (found["a"].order_hit, found["a"].place_hit, found["a"].address_changed, found["a"].order_delivered) == (5, 3, True, True)
    assert found["a"].moved_km == pytest.approx(11.12, abs=0.01)
    assert (found["b"].place_hit, found["b"].moved_km, found["b"].order_delivered) == (1, None, False)
    assert (found["d"].place_hit, found["d"].lon, found["d"].address_changed) == (None, None, False)
    assert (found["e"].order_hit, found["e"].place_hit) == (None, None)


def test_journeys_reach_back_to_the_previous_order(spark, folder_of):
    hour = 3600
    rows = [
        session_row("1", [hit(1, "home", "10", "50")], start=0),
        session_row("1", None, start=10 * hour),
        session_row("1", [hit(1, "checkout", "10", "50.1", tx="a"), hit(2, tx="b")], start=30 * hour),
        # Seen again later, the order still belongs to the first session; this visit leads to the next order.
        session_row("1", [hit(1, tx="a")], start=31 * hour),
        session_row("1", [hit(1, tx="c")], start=32 * hour),
        session_row("1", [hit(1, "home", "10", "50")], start=33 * hour),
    ]
    # A visitor who comes back every minute, and orders on every hundredth visit.
    rows += [session_row("busy", [hit(1, tx=f"busy{n}" if n % 100 == 99 else None)], start=n * 60) for n in range(300)]
    orders = orders_df(spark, [("a", 24, DROP), ("b", 24, None), ("c", 5, DROP), *[(f"busy{n}", 24, DROP) for n in (99, 199, 299)]])
    found = tracing.order_journeys(spark, folder_of(sessions_df(spark, rows + rows[:5]), orders)).collect()
    one = {r.session: (r.orders, r.delivered_orders, r.sessions, r.hours_to_order, r.address_changed) for r in found if r.fullvisitorid == "1"}
    assert one == {f"1{30 * hour}": (2, 1, 3, 30.0, True), f"1{32 * hour}": (1, 0, 2, 1.0, False)}
    assert sorted(r.sessions for r in found if r.fullvisitorid == "busy") == [100, 100, 100]


def test_answers_are_outdated_until_everything_has_landed(spark, folder_of):
    begin = dt.datetime(2023, 11, 14, 22, 13, 20)
    assert (begin - dt.datetime(1970, 1, 1)).total_seconds() == START

    def after(hours):
        return begin + dt.timedelta(hours=hours)

    rows = [
        session_row("1", [hit(1, tx="a")], export=after(5)),
        # The same session's other half lands first, without the order.
        session_row("1", [hit(2)], export=after(3)),
        session_row("1", [], start=START + 7200, export=after(50)),
    ]
    orders = spark.createDataFrame([(1, "a", 24, None, after(1)), (2, "a", 31, None, after(90))], BACKEND_ORDERS)
    asked = [(0, "1", after(-1)), (1, "1", after(0)), (2, "1", after(1)), (3, "1", after(4)), (4, "1", after(5)), (5, "1", after(50)), (6, None, after(9)), (7, " 1", after(9))]
    found = {r.request_id: tuple(r)[2:] for r in tracing.outdated_answers(spark, folder_of(sessions_df(spark, rows + rows), orders, asked)).collect()}
    assert found == {
        0: (0, 0, 0, 0, False), 1: (1, 1, 0, 0, True), 2: (1, 1, 1, 1, True), 3: (2, 1, 1, 1, True), 4: (2, 1, 1, 0, True),
        5: (2, 0, 1, 0, False), 6: (0, 0, 0, 0, False), 7: (0, 0, 0, 0, False),
    }


def test_running_totals_match_brute_force(spark):
    chance = random.Random(5)
    hour = 3_600_000_000
    steps = [(chance.choice("ab"), chance.randrange(-3 * hour, 9 * hour, hour // 4), chance.randrange(5)) for _ in range(200)]
    events = [(n, chance.choice(["a", "b", "c", None]), chance.randrange(-4 * hour, 10 * hour, hour // 4)) for n in range(100)]
    found = with_totals(
        spark.createDataFrame(events, "id int, fullvisitorid string, moment bigint"),
        spark.createDataFrame(steps, "fullvisitorid string, moment bigint, amount bigint"),
        ("amount",),
    )
    expected = {n: sum(a for v, m, a in steps if v == who and m <= at) for n, who, at in events}
    assert {r.id: r.amount for r in found.collect()} == expected


def test_frequent_paths_match_brute_force(spark):
    chance = random.Random(3)
    sequences = [("".join(chance.choices("abcd", [5, 3, 2, 1], k=chance.randrange(1, 8))), chance.randrange(2)) for _ in range(80)]
    expected = {}
    for items, ordering in sequences:
        for path in {p for n in range(1, len(items) + 1) for p in combinations(items, n)}:
            count, orders = expected.get(path, (0, 0))
            expected[path] = (count + 1, orders + ordering)
    expected = {path: counts for path, counts in expected.items() if counts[0] >= 8}
    rows = spark.createDataFrame([(list(items), 1, ordering) for items, ordering in sequences], "items array<string>, n bigint, ordering bigint")
    found = frequent_paths(rows, ("n", "ordering"), 8).collect()
    assert len(found) == len(expected) and max(map(len, expected)) >= 4
    assert {tuple(r.path): (r.n, r.ordering) for r in found} == expected


def test_paths_count_sessions_once_and_skip_hits_without_number(spark, folder_of):
    rows = [
        session_row("1", [hit(2, "cart"), hit(1, "home"), hit(3, "home"), hit(None, "lost"), (4, None, True, "a", None)]),
        session_row("2", [hit(1, "home"), hit(2, "cart")]),
        session_row("3", [hit(1, tx="b")]),
    ]
    folder = folder_of(sessions_df(spark, rows + rows), orders_df(spark, []))
    found = {tuple(r.path): (r.sessions, r.ordering_sessions, r.order_share) for r in tracing.frequent_screen_paths(spark, folder).collect()}
    both, first = (2, 1, 0.5), (1, 1, 1.0)
    assert found == {
        ("home",): both, ("cart",): both, ("home", "cart"): both,
        ("home", "home"): first, ("cart", "home"): first, ("home", "cart", "home"): first,
    }
    empty = folder_of(sessions_df(spark, []), orders_df(spark, []))
    assert tracing.frequent_screen_paths(spark, empty).count() == 0

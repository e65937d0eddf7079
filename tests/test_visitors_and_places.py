"""Attribution, address history, retention, and joins by time and place. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import math
import random
import tempfile

import pytest

from cases import hit, orders_df, session_row, sessions_df
from journeys.operators import attribution
from journeys.operators.proximity import join_nearby
from journeys.plans import places, visitors
from journeys.schemas import BACKEND_ORDERS

HOUR = 3600


@pytest.fixture
def folder_of(spark, scratch_dir):
    """Writes an export and backend orders to a new folder, for jobs that read one."""

    def write(sessions, orders):
        folder = tempfile.mkdtemp(prefix="made-", dir=scratch_dir)
        sessions.write.parquet(f"{folder}/session_export.parquet")
        orders.write.parquet(f"{folder}/backend_orders.parquet")
        return folder

    return write


def came_from(url, second, tx=None):
    return hit(1, time=second * 1000, tx=tx, dims=[(25, url)] if url else None)


def test_orders_go_to_the_latest_referrer(spark, folder_of):
    rows = [
        # The latest touch counts, also one of the same moment; of two at that moment, the lower name.
        session_row("1", [came_from("http://old.example/a", 0), came_from("https://B.example?x", 9), came_from("http://a.example:80", 9)], start=0),
        session_row("1", [came_from(None, 9, "t1")], start=0),
        # A later touch, and one of another visitor, don't.
        session_row("1", [came_from("http://late.example", 10), came_from("http://", 3), came_from("nothing", 4)], start=0),
        # Found days before, in another session; the order is taken at its first hit.
        session_row("2", [came_from("http://far.example", 1)], start=0),
        session_row("2", [came_from(None, 5, "t2")], start=90 * HOUR),
        session_row("2", [came_from("http://reload.example", 6, "t2")], start=90 * HOUR),
        session_row("3", [came_from(None, 5, "t3"), hit(1, tx="t1", dims=[(25, "http://untimed.example")])], start=0),
    ]
    # A monitoring bot that comes back every minute.
    rows += [session_row("bot", [came_from("http://bot.example", 0)], start=n * 60) for n in range(500)]
    folder = folder_of(sessions_df(spark, rows + rows[:3]), orders_df(spark, [("t1", 24, None), ("t1", 31, None), ("t2", 5, None), ("t3", None, None)]))
    found = {r.referrer: (r.visitors, r.orders, r.delivered_orders) for r in visitors.referrer_attribution(spark, folder).collect()}
    assert found == {
        "a.example": (1, 1, 1), "b.example": (1, 0, 0), "old.example": (1, 0, 0), "late.example": (1, 0, 0), "far.example": (1, 1, 0),
        "reload.example": (1, 0, 0), "bot.example": (1, 0, 0), None: (0, 1, 0),
    }


def test_latest_value_matches_a_plain_search(spark):
    chance = random.Random(3)
    values = [(chance.choice("ab"), chance.randint(0, 40) * HOUR * 250, f"v{chance.randint(0, 5)}") for _ in range(60)]
    events = [(chance.choice("abc"), chance.randint(0, 40) * HOUR * 250, n) for n in range(80)]
    found = attribution.with_latest(
        spark.createDataFrame(events, "fullvisitorid string, moment bigint, n int"),
        spark.createDataFrame(values, "fullvisitorid string, moment bigint, value string"),
        "value",
    )
    for row in found.collect():
        earlier = [(-moment, value) for visitor, moment, value in values if visitor == row.fullvisitorid and moment <= row.moment]
        assert row.value == (min(earlier)[1] if earlier else None)
    assert found.count() == len(events)


def test_small_moves_continue_a_stay(spark, folder_of):
    day = dt.datetime(2024, 1, 1)
    # Each place is 1.1 km from the one before; the last is far away.
    places_lat = [0.0, 0.01, 0.02, 0.03, 0.5]
    orders = [(n, f"t{n}", 24, f"POINT(10 {lat})", day + dt.timedelta(days=n)) for n, lat in enumerate(places_lat)]
    orders += [(8, "t8", 24, "POINT EMPTY", day), (9, "t9", 5, "POINT(50 50)", day)]
    hits = [hit(n, tx=f"t{n}") for n in range(10)]
    folder = folder_of(sessions_df(spark, [session_row("1", hits), session_row("1", hits)]), spark.createDataFrame(orders, BACKEND_ORDERS))
    first, second = visitors.visitor_address_history(spark, folder).orderBy("stay").collect()
    assert (first.stay, first.deliveries, first.lat, first.moved_km) == (1, 4, 0.0, None)
    assert (first.first_order, first.last_order) == (day, day + dt.timedelta(days=3))
    assert (second.stay, second.deliveries, second.lat) == (2, 1, 0.5)
    assert second.moved_km == pytest.approx(math.radians(0.47) * 6371)


def test_weeks_start_on_monday(spark, folder_of):
    monday = 4 * 86400  # 1970-01-05
    rows = [session_row("1", [hit(1)], start=monday - 1), session_row("1", [hit(1, tx="t")], start=monday), session_row("2", None, start=monday)]
    folder = folder_of(sessions_df(spark, rows * 2), orders_df(spark, [("t", None, None)] * 2))
    found = {tuple(r) for r in visitors.visitor_retention(spark, folder).collect()}
    first, second = dt.date(1969, 12, 29), dt.date(1970, 1, 5)
    assert found == {(first, 0, 1, 0, 1.0), (first, 1, 1, 1, 1.0), (second, 0, 1, 0, 1.0)}


def km_between(a, b):
    (lon1, lat1), (lon2, lat2) = (map(math.radians, p) for p in (a, b))
    part = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(min(1, part)))


def test_nearby_pairs_match_brute_force(spark):
    chance = random.Random(4)
    centres = [(13.4, 52.5), (180.0, 0.01), (-179.999, 0.0), (77.0, 90.0), (-20.0, -89.99), (0.0, 0.0)]

    def points(n):
        rows = []
        for at in range(n):
            lon, lat = chance.choice(centres)
            lon, lat = lon + chance.uniform(-0.03, 0.03), lat + chance.uniform(-0.03, 0.03)
            rows.append((at, (lon + 180) % 360 - 180, max(-90.0, min(90.0, lat)), chance.randint(-5000, 5000)))
        return rows

    left, right = points(200) + [(900, None, 1.0, 5)], points(200) + [(901, 0.0, 0.0, None)]
    schema = "id int, lon double, lat double, us bigint"
    pairs = join_nearby(spark.createDataFrame(left, schema), spark.createDataFrame(right, schema), 2.0, 1800)
    expected = {
        (a[0], b[0]) for a in left[:-1] for b in right[:-1] if 0 <= a[3] - b[3] <= 1800 and km_between(a[1:3], b[1:3]) <= 2.0
    }
    found = [(r.left.id, r.right.id) for r in pairs.collect()]
    assert set(found) == expected and len(found) == len(expected) > 100
    plan = pairs._jdf.queryExecution().executedPlan().toString()
    assert "Cartesian" not in plan and "NestedLoop" not in plan


def test_demand_map_counts_each_point_once(spark, folder_of):
    rows = [
        session_row("1", [hit(1, "home", "-0.001", "-0.001"), hit(2, "checkout", "0.001", "0.001", tx="t")]),
        session_row("2", [hit(1, "checkout", "-0.001", "0.001")]),
        session_row("3", [hit(1, "home", "200", "1")]),
    ]
    orders = orders_df(spark, [("t", 24, "POINT(-180 -90)"), (None, 24, "POINT(0.001 0.001)"), ("x", 5, "POINT(1 1)"), ("y", 24, "junk")])
    found = {tuple(r) for r in places.demand_map(spark, folder_of(sessions_df(spark, rows * 2), orders)).collect()}
    assert found == {(-1, -1, 1, 0, 0, 0), (0, 0, 0, 1, 1, 1), (-1, 0, 0, 1, 0, 0), (-11520, -5760, 0, 0, 0, 1)}

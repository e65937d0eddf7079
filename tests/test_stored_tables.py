"""Tables that jobs write for others: merged sessions and visitor lookups. All rows are made up for the tests."""

from __future__ import annotations

import os
import random
import tempfile
from collections import Counter, defaultdict

import pytest

from cases import START, hit, session_row, sessions_df
from journeys.operators import lookup_table
from journeys.operators.merging import merge_sessions
from journeys.plans import outcomes, stored
from journeys.sources.tables import session_export
from journeys.sources.versions import VersionedTable


def test_readers_see_complete_versions_only(spark, scratch_dir):
    table = VersionedTable(spark, tempfile.mkdtemp(prefix="versions-", dir=scratch_dir))
    assert table.current() is None
    table.publish(lambda path: spark.range(3).write.parquet(path))

    def stops(path):
        spark.range(9).write.parquet(path)
        raise InterruptedError

    with pytest.raises(InterruptedError):
        table.publish(stops)
    assert spark.read.parquet(table.current()).count() == 3
    table.publish(lambda path: spark.range(5).write.parquet(path))
    assert spark.read.parquet(table.current()).count() == 5


def outcome_rows(spark, sizes):
    rows = [(f"{v}-{n}", v, False, 24, f"o{n % 3}", None, "iOS", False, False) for v, size in sizes.items() for n in range(size)]
    columns = (
        "session string, fullvisitorid string, order_placed boolean, status_id bigint, frontendOrderId string, "
        "transactionId string, application_type string, address_changed boolean, order_delivered boolean"
    )
    return spark.createDataFrame(rows, columns)


def test_heavy_visitor_is_split_within_the_bound(spark, scratch_dir):
    sizes = {f"{n:03}": 1 + n % 5 for n in range(0, 300, 2)} | {"100": 4000, "200": 90}
    table = VersionedTable(spark, tempfile.mkdtemp(prefix="lookup-", dir=scratch_dir))
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # small partitions would be joined
    try:
        lookup_table.write_lookup_table(table, outcome_rows(spark, sizes), most=100)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    rows = lookup_table.read_objects(spark, table.current()).collect()
    files, ids = defaultdict(set), defaultdict(list)
    for row in rows:
        files[row.fullvisitorid].add(row.file)
        ids[row.file].append(row.fullvisitorid)
    assert Counter(r.fullvisitorid for r in rows) == sizes
    assert len(files["100"]) > 2
    assert all(len(files[v]) <= 2 + n / 100 for v, n in sizes.items())
    ranges = sorted((min(own), max(own)) for own in ids.values())
    assert all(high <= low for (_, high), (low, _) in zip(ranges, ranges[1:]))
    assert lookup_table.visitor_objects(table, "100").count() == 4000
    assert set(lookup_table.visitor_files(spark, table.current(), "100")) == {f"{table.current()}/objects/{f}" for f in files["100"]}
    assert len(lookup_table.visitor_files(spark, table.current(), "101")) <= 1
    assert lookup_table.visitor_objects(table, "101").count() == 0


def test_lookup_table_holds_the_arrays(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    for _ in range(2):  # the second run replaces the first
        rows = stored.visitor_lookup_table(spark, folder).collect()
    found = defaultdict(list)
    for row in rows:
        found[row.fullvisitorid].append(row.json)
    arrays = {row.fullvisitorid: row.json for row in outcomes.visitor_outcomes_json(spark, folder).collect()}
    assert {v: f"[{','.join(sorted(own))}]" for v, own in found.items()} == arrays
    visitor = max(found, key=lambda v: len(found[v]))
    assert [r.json for r in stored.answer_visitor(spark, folder, visitor).collect()] == sorted(found[visitor])


def plain(value):
    return tuple(map(plain, value)) if isinstance(value, (tuple, list)) else value


def order(value):
    """NULL lowest, false before true, lists by their elements."""
    return (0,) if value is None else (1, [order(v) for v in value] if isinstance(value, tuple) else value)


def test_merged_sessions_match_a_plain_merge(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    groups = defaultdict(list)
    for row in session_export(spark, folder).collect():
        groups[f"{row.fullvisitorid}{row.visitStartTime}"].append(row)
    found = stored.merged_sessions(spark, folder).collect()
    assert len(found) == len(groups)
    for row in found:
        rows = groups[row.session]
        hits = {plain(h) for r in rows for h in r.hit or () if h is not None}
        assert [plain(h) for h in row.hit] == sorted(hits, key=order)
        assert row.dates == sorted({r.date for r in rows})
        for name in ("visitNumber", "timeOnSite", "operatingSystem", "exportTime"):
            assert row[name] == max((r[name] for r in rows if r[name] is not None), default=None)
        assert row.device in [r.device for r in rows] and row.geoNetwork in [r.geoNetwork for r in rows]


def test_spreading_hits_over_rows_changes_no_session(spark):
    chance = random.Random(2)
    hits = [hit(n % 7 or None, "home", str(n % 3), time=n % 4, tx=None if n % 2 else f"t{n % 5}") for n in range(40)]
    hits += [hit(1, dims=None), hit(1, dims=[]), (1, None, True, None, None), (1, None, None, None, [(None, None)])]
    whole = merge_sessions(sessions_df(spark, [session_row("1", hits)])).first()
    for _ in range(3):
        chance.shuffle(hits)
        cut = chance.randint(0, len(hits))
        rows = [session_row("1", hits[:cut]), session_row("1", hits[cut:]), session_row("1", None), session_row("1", hits[:9])]
        assert merge_sessions(sessions_df(spark, rows)).first().hit == whole.hit
    empty = merge_sessions(sessions_df(spark, [session_row("2", None), session_row("2", [])])).first()
    assert (empty.session, empty.hit) == (f"2{START}", [])
    assert merge_sessions(sessions_df(spark, [])).count() == 0

"""Exact and near duplicates against brute-force versions. All texts are made up for the tests."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from journeys.llm import exact_duplicates, near_duplicates
from journeys.llm.components import connected_components

SCHEMA = "doc_id bigint, text string, digest string, fingerprint int"  # two columns clash with the operators' own


def documents(spark, texts):
    return spark.createDataFrame([(i, t, "own", 7) for i, t in texts], SCHEMA)


def test_exact_duplicates_keep_the_largest_id_of_each_text(spark):
    texts = [(1, "A b"), (2, "a B"), (3, "É"), (4, "é"), (5, None), (6, ""), (7, "x"), (7, "x"), (None, "a b")]
    rows = exact_duplicates.mark_duplicates(documents(spark, texts), counters=2).collect()
    assert sorted((r.doc_id or 0, r.keep_id, r.group_size) for r in rows) == [
        (0, 2, 3), (1, 2, 3), (2, 2, 3), (3, 3, 1), (4, 4, 1), (5, 6, 2), (6, 6, 2), (7, 7, 2), (7, 7, 2)
    ]
    assert sorted(r.doc_id for r in rows if r.kept) == [2, 3, 4, 6, 7]
    left = exact_duplicates.drop_duplicates(documents(spark, texts), counters=2)
    assert left.columns == ["doc_id", "text", "digest", "fingerprint"]
    assert sorted(r.doc_id for r in left.collect()) == [2, 3, 4, 6, 7]


def test_frequent_values_survive_the_summary():
    values = ["a"] * 40 + ["b"] * 30 + [str(n) for n in range(60)]
    random.Random(1).shuffle(values)
    found = exact_duplicates.misra_gries((values[at : at + 7] for at in range(0, len(values), 7)), 5)
    assert {"a", "b"} <= set(found) and len(found) <= 5 and found["a"] <= 40


@pytest.mark.parametrize("crowded", [4, 0.001])
def test_links_connect_all_close_fingerprints(spark, monkeypatch, crowded):
    monkeypatch.setattr(near_duplicates, "CROWDED", crowded)
    chance = random.Random(2)
    prints = {chance.getrandbits(64) for _ in range(300)} | {0}
    for x in list(prints)[:150]:
        for _ in range(3):
            for bit in chance.sample(range(64), chance.randint(1, 6)):
                x ^= 1 << bit
            prints.add(x)
    prints = sorted(prints)
    signed = [x - (1 << 64) if x >> 63 else x for x in prints]
    links = near_duplicates.link_fingerprints(spark.createDataFrame([(x,) for x in signed], "fingerprint bigint"), 4)

    def classes(pairs):
        root = {x: x for x in signed}
        for a, b in pairs:
            old, new = root[a], root[b]
            root = {x: new if r == old else r for x, r in root.items()}
        return {frozenset(x for x in signed if root[x] == r) for r in set(root.values())}

    near = [(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= 4]
    assert near and classes([(r.a, r.b) for r in links.collect()]) == classes(near)


def test_an_odd_distance_is_refused(spark):
    with pytest.raises(ValueError):
        near_duplicates.link_fingerprints(spark.createDataFrame([(1,)], "fingerprint bigint"), 3)


def test_small_blocks_find_the_same_meetings(monkeypatch):
    import numpy as np

    prints = np.array([0, 1, 3, 15, 1 << 60, (1 << 60) + 1], np.uint64)
    spare = np.full(6, 2)
    whole = {tuple(p) for pairs in near_duplicates._meetings(prints, spare, 64) for p in pairs.tolist()}
    monkeypatch.setattr(near_duplicates, "VARIANT_BLOCK", 50)
    cut = [tuple(p) for pairs in near_duplicates._meetings(prints, spare, 64) for p in pairs.tolist()]
    assert set(cut) == whole
    for meetings in ([np.array([pair], np.uint64) for pair in cut], [np.array(sorted(whole), np.uint64)], near_duplicates._meetings(prints, spare, 64)):
        links = near_duplicates._spanning(prints, meetings).tolist()
        assert len(links) == 5 and {x for p in links for x in p} == set(prints.tolist()) and {tuple(sorted(p)) for p in links} <= whole


def test_near_duplicates_keep_the_smallest_id_of_each_group(spark):
    long = " ".join(f"word{n}" for n in range(400))
    texts = [(5, long), (2, long + " more"), (3, None), (4, " \n"), (9, "other words here"), (9, "other words here")]
    groups = near_duplicates.near_duplicate_groups(documents(spark, texts)).collect()
    assert sorted((r.doc_id, r.component_id) for r in groups) == [(2, 2), (3, 3), (4, 3), (5, 2), (9, 9), (9, 9)]
    left = near_duplicates.drop_near_duplicates(documents(spark, texts))
    assert sorted(r.doc_id for r in left.collect()) == [2, 3, 9]


def test_empty_tables(spark):
    none = documents(spark, [(1, "x")]).where("doc_id > 1")
    assert exact_duplicates.mark_duplicates(none).count() == exact_duplicates.drop_duplicates(none).count() == 0
    assert near_duplicates.near_duplicate_groups(none).count() == near_duplicates.drop_near_duplicates(none).count() == 0


def test_a_long_chain_is_one_component(spark):
    links = spark.range(1, 60).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert {(r.node, r.root) for r in connected_components(links).collect()} == {(n, 1) for n in range(1, 61)}

"""Packing and top-k search against their definitions. All rows are made up for the tests."""

from __future__ import annotations

import os
import random
from collections import defaultdict

from journeys.llm import packing, top_k


def test_pieces_fill_few_sequences_without_gaps(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    chance = random.Random(5)
    texts = [(n, " ".join(["word"] * chance.randint(0, 60))) for n in range(150)] + [(7, None), (None, ""), (900, "a b " * 100)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in texts], "doc_id bigint, text string, length int")
    rows = packing.pack_documents(docs, path, capacity=64).collect()
    sequences, pieces = defaultdict(list), defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
        pieces[r.doc_id].append((r.piece, r.start, r.length))
    for places in sequences.values():
        ends = [0]
        for offset, length in sorted(places):
            assert offset == ends[-1]
            ends.append(offset + length)
        assert ends[-1] <= 64
    assert len(sequences) <= 1 + -(-sum(r.length for r in rows) // 64)
    at = 0
    for piece, start, length in sorted(pieces[900]):
        assert start == at and (length == 64 or piece == 0)
        at += length
    assert sorted(pieces[7])[0] == (0, 0, 1)
    assert packing.pack_documents(docs.where("doc_id < 0"), path).count() == 0


def test_crossover_keeps_every_piece():
    chance = random.Random(6)
    lengths = [chance.randint(1, 60) for _ in range(200)]
    parents = [packing.best_fit([], chance.sample(range(200), 200), lengths, 100) for _ in range(2)]
    child = packing.crossover(*parents, lengths, 100, chance)
    assert sorted(p for s in child for p in s) == list(range(200))
    assert all(sum(lengths[p] for p in s) <= 100 for s in child)


def test_top_k_is_exact_with_ties(spark):
    chance = random.Random(7)
    rows = [(n, [chance.randint(-3, 3) for _ in range(20)]) for n in range(400)] + [(401, None), (402, [None]), (403, [3])]
    rows += [rows[5]]
    vectors = spark.createDataFrame(rows, "vec_id bigint, vector array<bigint>")
    found = top_k.top_k(vectors.where("vec_id % 100 = 0"), vectors, 7).collect()
    expected = set()
    usable = [(i, v) for i, v in rows if v and None not in v]
    for query, own in (r for r in usable if r[0] % 100 == 0):
        scores = sorted((-sum(a * b for a, b in zip(own, v)), i) for i, v in usable if i != query)[:7]
        expected |= {(query, rank, i, -s) for rank, (s, i) in enumerate(scores, 1)}
    assert {tuple(r) for r in found} == expected and len(found) == 28
    assert top_k.top_k(vectors.where("vec_id < 0"), vectors).count() == 0

"""Periodic runs against a plain search. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from fractions import Fraction

from journeys.llm import queries, repetition


def plain_runs(words):
    """(start, end, period) of every run, trying each period at each place."""
    found = {}
    for period in range(1, len(words) // 3 + 1):
        at = 0
        while at + period < len(words):
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            if at + period - start >= max(24, 3 * period):
                found.setdefault((start, at + period), period)
            at += 1
    return sorted((start, end, period) for (start, end), period in found.items())


def made_up_words(chance, most):
    words = []
    while len(words) < most:
        phrase = [chance.choice([b"a", b"b", b"c"][: chance.randint(1, 3)]) for _ in range(chance.randint(1, 12))]
        words += phrase * chance.choice([1, 1, 1, 3, 4, 9]) + phrase[: chance.randint(0, 3)]
    return words


def test_finds_every_run():
    chance = random.Random(1)
    for _ in range(60):
        texts = [made_up_words(chance, chance.choice([0, 5, 30, 100, 300])) for _ in range(chance.randint(1, 12))]
        found = repetition.runs_of(texts)
        for at, words in enumerate(texts):
            assert [tuple(r) for r in found.get(at, repetition.np.zeros((0, 3))).tolist()] == plain_runs(words)


def test_points_in_parts_and_long_texts(monkeypatch):
    texts = [[b"a"] * 5000 + [b"b"] + [b"c", b"d"] * 700, made_up_words(random.Random(2), 900)]
    whole = repetition.runs_of(texts)
    monkeypatch.setattr(repetition, "POINTS", 50)
    assert {k: v.tolist() for k, v in repetition.runs_of(texts).items()} == {k: v.tolist() for k, v in whole.items()}
    assert whole[0].tolist() == [[0, 5000, 1], [5001, 6401, 2]]


def test_common_extensions():
    chance = random.Random(4)
    words = repetition.np.array([chance.randint(0, 1) for _ in range(400)] * 2 + [2])
    extensions = repetition.Extensions(words)
    pairs = [(a, b) for a in range(0, 801, 7) for b in range(0, 801, 5) if a != b]
    found = extensions(*map(repetition.np.array, zip(*pairs))).tolist()
    for (a, b), n in zip(pairs, found):
        assert (words[a : a + n] == words[b : b + n]).all() and words[a + n] != words[b + n]


def test_report(spark):
    chance = random.Random(5)
    texts = [None, "", " \t\n", "x  y\nz", "é é " * 30, "a b " * 12 + "c", "a b " * 11]
    texts += [b" ".join(made_up_words(chance, 200)).decode() for _ in range(60)]
    rows = [(n, t, 1, "x") for n, t in enumerate(texts)] + [(5, texts[5], 1, "x"), (None, texts[4], 1, "x")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, runs int, collapsed string")
    expected = []
    for doc_id, text, *_ in rows:
        words = (text or "").encode().split()
        runs = plain_runs(words)
        kept = [w for at, w in enumerate(words) if not any(s + q <= at < e for s, e, q in runs)]
        top = [None] * 4
        if runs:
            start, end, period = min(runs, key=lambda r: (-Fraction(r[1] - r[0], r[2]), r[0], r[2]))
            top = [start, end - start, period, 1000 * (end - start) // period]
        lines = "".join(f"{s},{e - s},{q}\n" for s, e, q in runs)
        expected.append((doc_id, len(runs), *top, hashlib.sha256(lines.encode()).hexdigest(), hashlib.sha256(b" ".join(kept)).hexdigest()))
    found = [tuple(r) for r in queries.repetition_report(docs).collect()]
    assert sorted(found, key=str) == sorted(expected, key=str)
    assert sum(r[1] > 1 for r in found) > 10
    assert queries.repetition_report(docs.where("doc_id < 0")).count() == 0

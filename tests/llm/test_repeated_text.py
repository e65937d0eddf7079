"""Removal of repeated text against a plain search. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from journeys.llm import queries, repeated_text


def plain_removal(docs):
    """(doc_id, bytes, removed, spans, digest of the rest) by looking at every window."""
    seen, rows = set(), []
    for doc_id, text in sorted(docs, key=lambda d: d[0]):
        data = (text or "").encode()
        covered = bytearray(len(data) + 1)
        for at in range(len(data) - 99):
            window = data[at : at + 100]
            if window in seen:
                covered[at : at + 100] = b"\1" * 100
            seen.add(window)
        spans = sum(covered[at] and not covered[at + 1] for at in range(len(data)))
        kept = bytes(b for b, gone in zip(data, covered) if not gone)
        rows.append((doc_id, len(data), sum(covered), spans, hashlib.sha256(kept).hexdigest()))
    return sorted(rows)


def made_up_docs():
    chance = random.Random(8)

    def prose(n):
        return "".join(chance.choice("abcdefghijk é\n ") for _ in range(n))

    passages = [prose(n) for n in (90, 99, 100, 101, 130, 250, 900)]
    docs = [None, "", "short", passages[4], "=" * 450, "-=" * 120, prose(99)]
    for _ in range(80):
        docs.append("".join(chance.choice([prose(chance.randint(0, 200)), chance.choice(passages)]) for _ in range(5)))
    changed = docs[20][:200] + "X" + docs[20][201:]
    docs += [docs[20], changed, docs[21] + docs[22], passages[6] * 3]
    ids = chance.sample(range(-50, 1000), len(docs))
    return list(zip(ids, docs))


@pytest.mark.parametrize("counters", [1000, 3, 60])
def test_removes_what_a_plain_search_removes(spark, counters):
    docs = made_up_docs()
    frame = spark.createDataFrame([(i, t, 1, 2) for i, t in docs], "doc_id bigint, text string, n bigint, gram int").repartition(4)
    found = queries.removal_digests(repeated_text.remove_repeated_text(frame, counters)).collect()
    assert sorted(map(tuple, found)) == plain_removal(docs)


def test_long_texts_are_cut_without_loss(monkeypatch, spark):
    monkeypatch.setattr(repeated_text, "BLOCK", 64)
    text = "".join(random.Random(2).choice("ab c") for _ in range(700))
    rows = repeated_text.anchors([text.encode(), b"x", text[50:].encode()])
    for number, length in ((0, 700), (2, 650)):
        own = rows[rows[:, 0] == number]
        windows = np.concatenate([np.arange(start, start + n) for start, n in own[:, 1:3].tolist()])
        assert windows.tolist() == list(range(length - 99))


def test_suffix_sort():
    chance = random.Random(9)
    text = b"".join(chance.choice([b"a" * 150, b"ab" * 70, bytes(chance.choices(b"abc", k=120))]) for _ in range(30))
    starts = np.array(chance.sample(range(len(text) - 100), 1500))
    groups = np.sort(np.array([chance.randint(0, 9) ** 2 for _ in starts]))
    order = repeated_text.Suffixes(text, repeated_text.BASES[0]).sort(starts, groups)
    expected = sorted(range(len(starts)), key=lambda at: (groups[at], text[starts[at] :][:100]))
    assert order.tolist() == expected


def test_colliding_hashes_are_noticed():
    text = bytes(random.Random(1).choices(b"ab", k=5000))
    starts, groups = np.arange(4900), np.zeros(4900, int)
    weak = repeated_text.Suffixes(text, 1)  # equal for all strings with the same letters
    placed = starts[weak.sort(starts, groups)]
    assert not weak.proven(placed, weak.common(placed[:-1], placed[1:]))
    assert not repeated_text.repeats(text, starts, groups).any()


def test_odd_ids_and_empty_tables(spark):
    text = "0123456789" * 9 + "abcdefghijklmnop"
    rows = [(None, text), (1, text + "!"), (2, text), (2, text), (3, "z" + text), (3, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = queries.removal_digests(repeated_text.remove_repeated_text(docs)).collect()
    # The row without an id comes first; those that repeat id and text are treated alike.
    assert sorted((r.doc_id or 0, r.n_removed) for r in found) == [(0, 0), (1, 106), (2, 106), (2, 106), (3, 0), (3, 106)]
    assert repeated_text.remove_repeated_text(docs.where("doc_id > 5")).count() == 0

"""Importance resampling against its definition. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
from zlib import crc32

from journeys.llm import queries, resampling

ODD = [None, "", "...", "Aé ÖÄ aé", "one", "a\x00b c\x7fd", "日本 語 x1"]


def plain_features(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return words, words + [" ".join(pair) for pair in zip(words, words[1:])]


def expected(docs, target, percent=25, least_words=20, buckets=10_000):
    def counts(texts):
        found = [0] * buckets
        for text in texts:
            for feature in plain_features(text)[1]:
                found[crc32(feature.encode()) % buckets] += 1
        return found

    s, t = counts(text for _, text in docs), counts(target)
    gains = [math.floor(1000 * math.log((b + 1) * (sum(s) + buckets) / ((a + 1) * (sum(t) + buckets)))) for a, b in zip(s, t)]
    rows = []
    for doc_id, text in docs:
        words, found = plain_features(text)
        weight = sum(gains[crc32(f.encode()) % buckets] for f in found) // max(1, len(found))
        h = int(hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows.append([doc_id, len(found), weight, score, None, len(words) >= least_words])
    order = sorted((r for r in rows if r[5]), key=lambda r: (-r[3], r[0]))
    for rank, row in enumerate(order[: percent * len(order) // 100], 1):
        row[4] = rank
    return {tuple(r[:5]) for r in rows}


def made_up_docs():
    chance = random.Random(3)
    letters = ["the", "House", "of", "x", "naïve", "12", "Rain,", "tree\n", "--"]
    return list(enumerate(ODD)) + [(n, " ".join(chance.choices(letters, k=chance.randint(0, 80)))) for n in range(10, 130)]


def test_draws_what_the_definition_draws(spark, scratch_dir):
    docs, target = made_up_docs(), ["the tree of rain", None, "rain of the tree, House"]
    frame = spark.createDataFrame([(i, t, "x", 1) for i, t in docs], "doc_id bigint, text string, score string, position int")
    frame.repartition(5).write.parquet(f"{scratch_dir}/resampled/documents.parquet")
    spark.createDataFrame([(t,) for t in target], "text string").write.parquet(f"{scratch_dir}/resampled/benchmark.parquet")
    found = queries.resampled_documents(spark, f"{scratch_dir}/resampled").collect()
    assert {tuple(r) for r in found} == expected(docs, target) and len(found) == len(docs)


def test_blocks_change_no_feature(monkeypatch):
    texts = [(t or "").encode().lower() for _, t in made_up_docs()]

    def found():
        rows = []
        for words, of_word, pairs, of_pair in resampling.features(texts, 1000):
            rows += [(0, *r) for r in zip(words.tolist(), of_word.tolist())] + [(1, *r) for r in zip(pairs.tolist(), of_pair.tolist())]
        return sorted(rows)

    whole = found()
    monkeypatch.setattr(resampling, "BLOCK", 7)
    assert found() == whole and len(whole) > 5000


def test_empty_tables_and_repeated_rows(spark):
    docs = spark.createDataFrame([(1, "word " * 30), (1, "word " * 30), (None, "word " * 30), (None, None)], "doc_id bigint, text string")
    nothing = docs.where("doc_id < 0")
    assert resampling.resample(nothing, docs).count() == 0
    found = resampling.resample(docs, nothing, percent=100).collect()
    assert sorted(r["rank"] or 0 for r in found) == [0, 1, 2, 3]

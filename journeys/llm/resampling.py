"""Choosing documents so that they resemble a target collection (importance resampling).

A document's weight says how much more common its words and word pairs are in
the target than in the documents at large. Features are hashed into
buckets, so both sides are described by a fixed number of counts. Adding Gumbel noise to the weights
and taking the highest sums draws without replacement, in proportion to the weights.

Tasks look at many texts at a time: they are joined with separators, one pass of a
regular expression finds all words, and their offsets tell which text each is from.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import accumulate, repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from journeys.llm.common import checkpointed

BUCKETS = 10_000
#: Letters, digits and all that isn't ASCII, in lower-cased UTF-8.
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
GAP = re.compile(rb"[^0-9a-z\x80-\xff]")
SEPARATOR = b"\0"
#: Bytes that are joined at a time; longer texts are cut between words.
BLOCK = 1 << 20


def joined_blocks(texts: Iterable[bytes]) -> Iterator[tuple[bytes, np.ndarray, np.ndarray]]:
    """Texts joined with separators, the offset of each part, and the number of the text that it is from."""
    parts, numbers, size = [], [], 0
    for number, text in enumerate(texts):
        start = 0
        while start < len(text):
            cut = GAP.search(text, start + BLOCK)
            end = cut.start() if cut else len(text)
            parts.append(text[start:end])
            numbers.append(number)
            size += end - start + 1
            start = end
            if size >= BLOCK:
                yield _joined(parts, numbers)
                parts, numbers, size = [], [], 0
    if parts:
        yield _joined(parts, numbers)


def _joined(parts: list[bytes], numbers: list[int]) -> tuple[bytes, np.ndarray, np.ndarray]:
    offsets = np.cumsum([0, *(len(part) + 1 for part in parts[:-1])])
    return SEPARATOR.join(parts), offsets, np.array(numbers)


def features(texts: Iterable[bytes], buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Buckets of all words and the number of their text, then the same of all pairs of consecutive words.

    A pair's checksum goes on from that of its first word, so no pair is ever
    put together. The last word of a block is carried over, as its text may go on.
    """
    carried, carried_text = 0, -1
    for block, offsets, numbers in joined_blocks(texts):
        found = [(match[0], match.start()) for match in WORD.finditer(block)]
        if not found:
            continue
        words, starts = zip(*found)
        text = numbers[np.searchsorted(offsets, starts, "right") - 1]
        sums = list(map(crc32, words))
        spaced = [carried, *map(crc32, repeat(b" "), sums)]
        pairs = np.fromiter(map(crc32, words, spaced), np.int64, len(words))
        same_text = text == np.concatenate(([carried_text], text[:-1]))
        yield np.array(sums) % buckets, text, pairs[same_text] % buckets, text[same_text]
        carried, carried_text = spaced[-1], text[-1]


def _lowered(texts: pa.Array) -> Iterator[bytes]:
    return ((text.as_py() or b"").lower() for text in texts.cast(pa.binary()))


def feature_counts(texts: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of the column ``text`` fall in each bucket. Each task sends one count per bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for words, _, pairs, _ in features(_lowered(batch.column(0)), buckets):
                total += np.bincount(words, minlength=buckets) + np.bincount(pairs, minlength=buckets)
        yield pa.record_batch({"bucket": pa.array(np.arange(buckets)), "n": pa.array(total)})

    counts = texts.select("text").mapInArrow(count, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n"))
    found = np.zeros(buckets, np.int64)
    for bucket, n in counts.collect():  # no more rows than buckets
        found[bucket] = n
    return found


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share in the target to that in the source, smoothed by one, floored."""
    source, target = source.astype(float), target.astype(float)
    n = len(source)
    return np.floor(1000 * np.log((target + 1) * (source.sum() + n) / ((source + 1) * (target.sum() + n)))).astype(np.int64)


def weigh(text: Column, gains: np.ndarray) -> Column:
    """Struct of a text's words (``n_words``), features (``n_features``) and the floored mean of their gains (``weight``)."""

    @F.arrow_udf("n_words bigint, n_features bigint, weight bigint")
    def weights(texts: pa.Array) -> pa.Array:
        n_words, n_features, total = (np.zeros(len(texts), np.int64) for _ in range(3))
        for words, of_word, pairs, of_pair in features(_lowered(texts), len(gains)):
            singles = np.bincount(of_word, minlength=len(texts))
            n_words += singles
            n_features += singles + np.bincount(of_pair, minlength=len(texts))
            np.add.at(total, of_word, gains[words])
            np.add.at(total, of_pair, gains[pairs])
        columns = [n_words, n_features, total // np.maximum(n_features, 1)]
        return pa.StructArray.from_arrays(list(map(pa.array, columns)), ["n_words", "n_features", "weight"])

    return weights(text)


def with_position(rows: DataFrame, *order: Column) -> DataFrame:
    """``rows`` in this order with their ``position`` in it, from 0.

    Spark sorts them into ranges that follow each other, and counts the rows
    of each; only these counts, one per partition, meet on the driver.
    """
    own = F.monotonically_increasing_id()  # the partition's number in front of the row's
    rows = checkpointed(rows.orderBy(*order)).withColumns({"_part": F.shiftright(own, 33), "_row": own.bitwiseAND((1 << 33) - 1)})
    sizes = sorted(map(tuple, rows.groupBy("_part").count().collect()))
    before = [(part, n) for (part, _), n in zip(sizes, accumulate((n for _, n in sizes), initial=0))]
    before = rows.sparkSession.createDataFrame(before, "_part bigint, _before bigint")
    return rows.join(F.broadcast(before), "_part").withColumn("position", F.col("_before") + F.col("_row")).drop("_part", "_row", "_before")


def resample(docs: DataFrame, target: DataFrame, percent: int = 25, least_words: int = 20, seed: int = 7) -> DataFrame:
    """Draws ``percent`` of the documents that have ``least_words`` words, likelier the more they resemble ``target``.

    Reads ``doc_id`` and ``text`` of ``docs`` and ``text`` of ``target``; other columns are ignored. Gives every
    row's ``doc_id``, ``n_features``, ``weight``, ``score`` (weight and noise, which depends on ``seed`` and
    ``doc_id`` alone) and ``rank`` among the drawn, NULL for the rest. Ties go to the smaller
    doc_id. A NULL text has no words and is never drawn unless ``least_words`` is 0. A NULL doc_id has the noise of an empty one.
    """
    gains = bucket_gains(feature_counts(docs), feature_counts(target))
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    uniform = (F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("bigint") + 0.5) / 4294967296
    noise = F.floor(-1000 * F.log(-F.log(uniform)))
    found = docs.select("doc_id", weigh(F.col("text"), gains).alias("found")).select("doc_id", "found.*")
    found = found.withColumns({"score": F.col("weight") + noise, "long_enough": F.col("n_words") >= least_words})
    placed = with_position(found, F.desc("long_enough"), F.desc("score"), F.asc("doc_id"))
    drawn = placed.where("long_enough").count() * percent // 100
    rank = F.when(F.col("position") < drawn, F.col("position") + 1).alias("rank")
    return placed.select("doc_id", "n_features", "weight", "score", rank)

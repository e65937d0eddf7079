"""Exact duplicates, with very frequent texts kept out of the shuffle.

A Misra-Gries summary of each partition finds the digests that hold a large
share of all rows. Their exact sizes and surviving rows are few, so they are
broadcast, and their copies are settled where they lie. All other digests,
none of which is frequent, are shuffled as usual.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from journeys.llm.common import checkpointed, numbered, without

#: Counters in each summary, and the most digests that can count as frequent.
COUNTERS = 1000


def text_digest(text):
    """Column with the SHA-256 (32 bytes) of a text column, A to Z lower-cased and NULL taken as empty."""

    @F.arrow_udf("binary")
    def digests(texts: pa.Array) -> pa.Array:
        lowered = ((t.as_py() or b"").lower() for t in texts.cast(pa.binary()))
        return pa.array([hashlib.sha256(t).digest() for t in lowered], pa.binary())

    return digests(text)


def misra_gries(values: Iterator[list], counters: int) -> dict:
    """At most ``counters`` values with lower bounds of their counts.

    A bound is short by at most n / (counters + 1) for n values in all, so
    every value more frequent than that is in the result.
    """
    counts: Counter = Counter()
    for batch in values:
        counts.update(batch)
        if len(counts) > counters:
            cut = sorted(counts.values(), reverse=True)[counters]
            counts = Counter({v: n - cut for v, n in counts.items() if n > cut})
    return counts


def frequent_digests(digests: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """At most ``counters`` digests of the column ``digest``, among them each that over 2 / counters of all rows have.

    The summaries' lower bounds add up to no more than the number of rows, so
    no more than ``counters`` digests can reach a share of 1 / counters.
    """

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = misra_gries((b.column(0).to_pylist() for b in batches), counters)
        yield pa.record_batch({"digest": pa.array(found.keys(), pa.binary()), "n": pa.array(found.values(), pa.int64())})

    least = digests.count() / counters
    summaries = digests.select("digest").mapInArrow(summarise, "digest binary, n bigint")
    return summaries.groupBy("digest").agg(F.sum("n").alias("n")).where(F.col("n") >= least).select("digest")


def _settled(rows: DataFrame, counters: int) -> DataFrame:
    """Adds to (doc_id, row_id, digest) the ``group_size`` of each digest and the row that ``stays``."""
    size = F.count("*").alias("group_size")
    winner = F.max_by(F.struct("doc_id", "row_id"), F.struct("doc_id", "row_id")).alias("stays")
    frequent = F.broadcast(frequent_digests(rows, counters))
    settled = checkpointed(rows.join(frequent, "digest").groupBy("digest").agg(size, winner))
    others = rows.join(F.broadcast(settled), "digest", "left_anti")
    return rows.join(F.broadcast(settled), "digest").unionByName(
        others.join(others.groupBy("digest").agg(size, winner), "digest")
    )


def mark_duplicates(docs: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """Per document: its text's digest, how many rows share it, which doc_id stays, and whether this row does.

    Reads ``doc_id`` and ``text``; other columns are ignored. The row with
    the largest doc_id stays; of rows that repeat both, one does. NULL doc_ids stay
    only where a text has no other.
    """
    own = F.monotonically_increasing_id().alias("row_id")
    rows = checkpointed(docs.select("doc_id", own, text_digest(F.col("text")).alias("digest")))
    return _settled(rows, counters).select(
        "doc_id",
        "digest",
        "group_size",
        F.col("stays.doc_id").alias("keep_id"),
        (F.col("row_id") == F.col("stays.row_id")).alias("kept"),
    )


def drop_duplicates(docs: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """The rows that stay when equal texts are reduced to one row, with all their columns."""
    rows = numbered(docs, "doc_id", text_digest(F.col("text")).alias("digest"))
    settled = _settled(rows.select("doc_id", "row_id", "digest"), counters)
    return without(rows, settled.where("row_id <> stays.row_id"))

"""Exact top-k search over integer vectors by MaxScore.

Each component is a term, and a shard keeps its vectors term by term, like
postings. What a term can add to a query's scores in a shard has an upper bound. Terms
with large bounds are essential: their postings are traversed in full. The rest are
probed only for vectors that can still reach the k-th best score found so far. The
shards' results are merged at the end.

Scores are integers, so nothing is rounded and ties are exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from journeys.llm.common import join_spread

#: Queries that are searched together.
QUERY_BLOCK = 4096
#: Shares that the shards are dealt over, each with its own copy of the queries.
SHARES = 64
#: Terms added between two looks at which vectors are still competitive.
STEP = 8
PACKED = "ids binary, width int, terms binary"
SHARD = pa.schema({"ids": pa.binary(), "width": pa.int32(), "terms": pa.binary()})


def pack(ids: pa.Array, vectors: pa.Array) -> dict[str, list]:
    """Vectors as one row: their ids, and a matrix of 64-bit integers with a row for each term.

    Shorter vectors are filled up with zeros.
    """
    lengths = np.diff(vectors.offsets.to_numpy())
    width = int(lengths.max(initial=0))
    matrix = np.zeros((len(ids), width), np.int64)
    matrix[np.arange(width) < lengths[:, None]] = vectors.flatten().to_numpy()
    return {"ids": [ids.to_numpy().astype(np.int64).tobytes()], "width": [width], "terms": [matrix.T.tobytes()]}


def unpack(ids: bytes, width: int, terms: bytes) -> tuple[np.ndarray, np.ndarray]:
    numbers = np.frombuffer(ids, np.int64)
    return numbers, np.frombuffer(terms, np.int64).reshape(width, len(numbers))


def search(
    query: np.ndarray, own: int, ids: np.ndarray, terms: np.ndarray, bounds: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the k best vectors for one query, without its own; ties go to smaller ids.

    ``bounds`` has the least and the greatest value of each term in the shard.
    """
    most = np.maximum(query * bounds[0], query * bounds[1])
    order = np.argsort(-most, kind="stable")
    rest = np.append(np.cumsum(most[order][::-1])[::-1], 0)
    left = np.flatnonzero(ids != own)
    scores, done = np.zeros(len(left), np.int64), 0
    while done < len(order) and len(left):
        now = order[done : done + STEP]
        part = terms[now] if len(left) == len(ids) else terms[np.ix_(now, left)]
        scores = scores + query[now] @ part
        done += len(now)
        if len(left) > k and done < len(order):
            # The vectors that lead so far are scored in full; the k-th of them is to be beaten.
            leading = np.argpartition(-scores, k - 1)[:k]
            full = scores[leading] + query[order[done:]] @ terms[np.ix_(order[done:], left[leading])]
            able = scores + rest[done] >= full.min()
            left, scores = left[able], scores[able]
    best = np.lexsort((ids[left], -scores))[:k]
    return ids[left[best]], scores[best]


def top_k(queries: DataFrame, candidates: DataFrame, k: int = 10) -> DataFrame:
    """(query_id, rank, vec_id, score) of the k candidates with the greatest inner product with each query.

    Both tables have ``vec_id`` and ``vector``, an array of 64-bit integers. A
    query is never its own result: candidates with its id are left out. Ties go to the
    smaller id. Of queries that repeat an id, the one with the smallest vector counts;
    repeated candidates are each ranked. Rows with a NULL id or vector, or a NULL
    in the vector, take no part. Vectors of different lengths count as if filled up with zeros.

    Queries are packed into blocks and candidates into shards, and each block meets
    each shard once.
    """
    usable = "vec_id IS NOT NULL AND vector IS NOT NULL AND NOT exists(vector, x -> x IS NULL)"
    queries = queries.where(usable).groupBy(F.col("vec_id").cast("bigint").alias("vec_id")).agg(F.min("vector").alias("vector"))
    blocks = max(1, math.ceil(queries.count() / QUERY_BLOCK))

    def pack_block(table: pa.Table) -> pa.Table:
        vectors = table.column("vector").combine_chunks()
        packed = pa.Table.from_pydict(pack(table.column("vec_id").combine_chunks(), vectors), SHARD)
        return packed.add_column(0, "block", table.column("block")[:1])

    def pack_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                yield pa.RecordBatch.from_pydict(pack(batch.column("vec_id"), batch.column("vector")), SHARD)

    def search_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, terms = unpack(row["ids"], row["width"], row["terms"])
                asked, wanted = unpack(row["query_ids"], row["query_width"], row["query_terms"])
                width = min(row["width"], row["query_width"])
                terms = terms[:width]
                bounds = np.stack((terms.min(axis=1), terms.max(axis=1)))
                found = [search(wanted[:width, n], own, ids, terms, bounds, k) for n, own in enumerate(asked)]
                yield pa.record_batch(
                    {
                        "query_id": np.repeat(asked, [len(f[0]) for f in found]),
                        "vec_id": np.concatenate([f[0] for f in found]),
                        "score": np.concatenate([f[1] for f in found]),
                    }
                )

    by_block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block")
    packed = queries.select("vec_id", "vector", by_block).groupBy("block").applyInArrow(pack_block, f"block int, {PACKED}")
    packed = packed.toDF("block", "query_ids", "query_width", "query_terms")
    shards = candidates.where(usable).select(F.col("vec_id").cast("bigint").alias("vec_id"), "vector")
    shards = shards.mapInArrow(pack_shards, PACKED)
    every = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block")
    found = join_spread(shards.select("*", every), packed, "block", "inner", salts=SHARES)
    found = found.select("ids", "width", "terms", "query_ids", "query_width", "query_terms")
    found = found.mapInArrow(search_shards, "query_id bigint, vec_id bigint, score bigint")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.select("query_id", F.row_number().over(best).alias("rank"), "vec_id", "score")
    return ranked.where(F.col("rank") <= k)

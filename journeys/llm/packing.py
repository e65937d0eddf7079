"""Packing documents into training sequences with a grouping genetic algorithm.

Documents are cut only where they exceed a sequence. Full pieces are sequences of
their own; the rest is a bin-packing problem. It is dealt into districts of bounded
size. In each district, several islands evolve packings apart from each other, and after
every epoch the best packing of an island migrates to the next.

Crossover works on whole sequences (Falkenauer, 1996): well-filled ones of one parent
are injected into the other, sequences that now repeat a piece are dissolved, and
their other pieces go where they fit best.
"""

from __future__ import annotations

import random
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from journeys.llm.byte_bpe import SPLIT, read_ranks
from journeys.llm.common import checkpointed

CAPACITY = 2048
#: Pieces aimed at in a district.
DISTRICT = 8192
ISLANDS, EPOCHS, POPULATION, GENERATIONS = 2, 2, 6, 12
#: Crossover injects sequences filled to this share at least.
WELL_FILLED = 0.98
PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"

Packing = list[list[int]]


@lru_cache(2)
def _encoding(ranks_path: str) -> tiktoken.Encoding:
    return tiktoken.Encoding("packing", pat_str=SPLIT, mergeable_ranks=read_ranks(ranks_path), special_tokens={})


def cut_documents(docs: DataFrame, ranks_path: str, capacity: int, end_id: int) -> DataFrame:
    """The pieces of each document's token ids, which end with ``end_id``.

    All pieces but the first have ``capacity`` ids.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(ranks_path)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = np.array([*encoding.encode_ordinary(text.as_py() or ""), end_id], "<u4")
                first = len(ids) % capacity or capacity
                for piece, end in enumerate(range(first, len(ids) + 1, capacity)):
                    start = max(0, end - capacity)
                    rows.append((doc_id, piece, start, end - start, zlib.crc32(ids[start:end].tobytes())))
            columns = zip(*rows) if rows else [()] * 5
            kinds = pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, kinds)], ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(cut, PIECES)


def best_fit(packing: Packing, pieces: list[int], lengths: list[int], capacity: int) -> Packing:
    """Adds each piece, the longest first, to the sequence that it fills best."""
    by_room: dict[int, list[int]] = {}
    rooms = 0  # bit n is set if a sequence has room for n more ids
    for at, sequence in enumerate(packing):
        room = capacity - sum(lengths[p] for p in sequence)
        by_room.setdefault(room, []).append(at)
        rooms |= 1 << room
    for piece in sorted(pieces, key=lengths.__getitem__, reverse=True):
        if able := rooms >> lengths[piece]:
            room = lengths[piece] + (able & -able).bit_length() - 1
            at = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
            packing[at].append(piece)
        else:
            room, at = capacity, len(packing)
            packing.append([piece])
        room -= lengths[piece]
        by_room.setdefault(room, []).append(at)
        rooms |= 1 << room
    return packing


def fitness(packing: Packing, lengths: list[int]) -> tuple[int, int]:
    """Fewer sequences are better; of as many, those with the room gathered in few of them."""
    return -len(packing), sum(sum(lengths[p] for p in sequence) ** 2 for sequence in packing)


def crossover(mother: Packing, father: Packing, lengths: list[int], capacity: int, chance: random.Random) -> Packing:
    good = [s for s in father if sum(lengths[p] for p in s) >= WELL_FILLED * capacity and chance.random() < 0.5]
    injected = {p for sequence in good for p in sequence}
    kept, displaced = [list(s) for s in good], []
    for sequence in mother:
        if injected.isdisjoint(sequence):
            kept.append(list(sequence))
        else:
            displaced += [p for p in sequence if p not in injected]
    return best_fit(kept, displaced, lengths, capacity)


def mutate(packing: Packing, lengths: list[int], capacity: int, chance: random.Random) -> Packing:
    """Dissolves the emptiest sequence and a few others."""
    emptiest = min(range(len(packing)), key=lambda at: sum(lengths[p] for p in packing[at]))
    gone = {emptiest, *chance.sample(range(len(packing)), min(len(packing), 1 + len(packing) // 50))}
    kept = [list(s) for at, s in enumerate(packing) if at not in gone]
    return best_fit(kept, [p for at in gone for p in packing[at]], lengths, capacity)


def evolve(population: list[Packing], lengths: list[int], capacity: int, chance: random.Random) -> Packing:
    """The best packing after some generations, or the first that cannot be improved."""
    fewest = -(-sum(lengths) // capacity)
    pieces = list(range(len(lengths)))
    population = [*population, best_fit([], pieces, lengths, capacity)]

    def rank(packing: Packing) -> tuple[int, int]:
        return fitness(packing, lengths)

    for _ in range(GENERATIONS):
        best = max(population, key=rank)
        if len(best) == fewest:
            return best
        while len(population) < POPULATION:
            population.append(mutate(best, lengths, capacity, chance))
        mother, father = chance.sample(population, 2)
        child = mutate(crossover(mother, father, lengths, capacity, chance), lengths, capacity, chance)
        population = sorted([*population, child], key=rank, reverse=True)[:POPULATION]
    return population[0]


def _from_column(numbers: pd.Series) -> Packing:
    return [list(at) for at in numbers.reset_index(drop=True).groupby(numbers.to_numpy()).indices.values()]


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces``, which have a ``length``, with the number of a sequence (``sequence_id``) and their ``offset`` in it."""
    pieces = checkpointed(pieces.withColumn("slot", F.monotonically_increasing_id()))
    full = pieces.where(F.col("length") == capacity)
    full = full.select("*", (-1 - F.col("slot")).alias("sequence_id"), F.lit(0).cast("bigint").alias("offset"))
    rest = pieces.where(F.col("length") < capacity)
    districts = max(1, round(rest.count() / DISTRICT))

    def epoch(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        """Evolves the packings that have come to an island; ``origin`` tells them apart."""
        groups = [g.sort_values("slot") for _, g in rows.groupby("origin")]
        population = [_from_column(g["packed"]) for g in groups if (g["packed"] >= 0).all()]
        best = evolve(population, groups[0]["length"].tolist(), capacity, random.Random(f"{key} {len(population)}"))
        packed = np.empty(len(groups[0]), np.int64)
        for number, sequence in enumerate(best):
            packed[sequence] = number
        return groups[0].assign(packed=packed, origin=key[1], island=key[1])

    def choose(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        """The best island's packing, with each piece's place in its sequence."""
        best = min((g for _, g in rows.groupby("island")), key=lambda g: g["packed"].nunique())
        best = best.sort_values(["packed", "slot"])
        offset = best.groupby("packed")["length"].cumsum() - best["length"]
        return pd.DataFrame({"slot": best["slot"], "sequence_id": (key[0] << 32) + best["packed"], "offset": offset})

    district = F.pmod(F.xxhash64("slot"), F.lit(districts)).alias("district")
    islands = F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1))).alias("island")
    state = rest.select("slot", "length", district, islands).selectExpr("*", "-1L AS packed", "0 AS origin")
    for turn in range(EPOCHS):
        if turn:
            reached = F.explode(F.array("origin", F.pmod(F.col("origin") + 1, F.lit(ISLANDS)))).alias("island")
            state = state.drop("island").select("*", reached)
        kinds = "slot bigint, length bigint, district bigint, packed bigint, origin int, island int"
        state = state.select("slot", "length", "district", "packed", "origin", "island")
        state = state.groupBy("district", "island").applyInPandas(epoch, kinds)
    placed = state.groupBy("district").applyInPandas(choose, "slot bigint, sequence_id bigint, offset bigint")
    return rest.join(placed, "slot").unionByName(full).drop("slot")


def pack_documents(docs: DataFrame, ranks_path: str, capacity: int = CAPACITY, end_id: int = 0) -> DataFrame:
    """All pieces of the documents with their places in as few sequences as can be found.

    Reads ``doc_id`` and ``text`` and returns (doc_id, piece, start, length,
    ids_crc32, sequence_id, offset). A document's ids end with ``end_id``, so a NULL or
    empty text has one. Repeated rows are packed each.
    """
    return pack_pieces(cut_documents(docs, ranks_path, capacity, end_id), capacity)

"""Near-duplicate documents by SimHash fingerprints.

Two fingerprints within ``max_bits`` bits of each other have a common variant
within half that distance of both. So every fingerprint emits all variants
within that radius, and fingerprints meet where their variants collide.

A fingerprint has about 2,000 variants at radius 2. They are not shuffled one
by one: a fingerprint is sent once to every group of variants that start with
the same bits, and its variants with that start are expanded there. Crowded
starts are split by further bits. Exact
copies share one fingerprint and are sent once. What a colliding group yields
is a chain of links, not all its pairs, so a large group of copies costs no more
than its size.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from journeys.llm.common import checkpointed, join_frequent_apart, numbered, without
from journeys.llm.components import connected_components

#: Shingles hashed at a time, so that a very long text needs little memory.
SHINGLE_BLOCK = 1 << 16
#: Variants held at a time where fingerprints meet.
VARIANT_BLOCK = 1 << 19
#: Distinct fingerprints aimed at in each group of variants.
GROUP_SIZE = 4096
#: A group of so many times the size aimed at is split further.
CROWDED = 4


def simhash(text: bytes | None, shingle_words: int) -> int:
    """The 64-bit SimHash of the text's word shingles, zero for a text without words.

    Letters A to Z are lower-cased and words are split at ASCII white space.
    Repeated shingles count each time; a text shorter than a shingle is one.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    count = max(1, len(words) - shingle_words + 1)
    spans = np.column_stack(((ends - lengths)[:count], ends[-count:]))
    ones = np.zeros(64, np.int64)
    for at in range(0, count, SHINGLE_BLOCK):
        hashes = [xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in spans[at : at + SHINGLE_BLOCK].tolist()]
        octets = np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<u8")[0])


def fingerprint(text, shingle_words: int):
    """Column of signed 64-bit fingerprints of a text column."""

    @F.arrow_udf("bigint")
    def fingerprints(texts: pa.Array) -> pa.Array:
        found = [simhash(t.as_py(), shingle_words) for t in texts.cast(pa.binary())]
        return pa.array(np.array(found, np.uint64).view(np.int64))

    return fingerprints(text)


def _flips(bits: int, count: int) -> np.ndarray:
    """All masks that flip exactly ``count`` of the lowest ``bits`` bits."""
    return np.array([sum(1 << b for b in chosen) for chosen in combinations(range(bits), count)], np.uint64)


def _meetings(prints: np.ndarray, spare: np.ndarray, bits: int) -> Iterator[np.ndarray]:
    """Pairs of fingerprints with a common variant, enough to connect all that have one.

    The variants in question agree above the lowest ``bits`` bits; each
    fingerprint may still flip ``spare`` of those. Too many variants for one
    block are dealt by their next bit, and so on, so memory stays bounded.
    """
    if len(prints) < 2:
        return
    flips = [_flips(bits, n) for n in range(min(int(spare.max()), bits) + 1)]
    if bits and len(prints) * sum(map(len, flips)) > VARIANT_BLOCK:
        bit = (prints >> np.uint64(bits - 1)) & np.uint64(1)
        for side in (0, 1):
            left = spare - (bit != side)
            yield from _meetings(prints[left >= 0], left[left >= 0], bits - 1)
        return
    low = prints & np.uint64((1 << bits) - 1)
    variants, owners = [], []
    for n, masks in enumerate(flips):
        able = np.flatnonzero(spare >= n)
        variants.append((low[able, None] ^ masks).ravel())
        owners.append(np.repeat(able, len(masks)))
    variants, owners = np.concatenate(variants), np.concatenate(owners)
    order = np.argsort(variants)
    variants, owners = variants[order], owners[order]
    meet = np.flatnonzero(variants[1:] == variants[:-1])
    one, other = owners[meet], owners[meet + 1]
    pairs = np.unique(np.minimum(one, other) * len(prints) + np.maximum(one, other))
    yield prints[np.column_stack(np.divmod(pairs, len(prints)))]


def _spanning(prints: np.ndarray, meetings: Iterable[np.ndarray]) -> np.ndarray:
    """Those of the pairs that connect something not yet connected, so fewer than there are ``prints``.

    ``prints`` are sorted. Similar fingerprints meet in very many pairs, of which one block is held at a time.
    """
    roots = np.arange(len(prints))
    kept = [np.empty((0, 2), np.int64)]
    for pairs in meetings:
        ends = np.searchsorted(prints, pairs)
        while len(ends := ends[roots[ends[:, 0]] != roots[ends[:, 1]]]):
            # Each root with a lower one beside it joins the first of those.
            around = np.sort(roots[ends], axis=1)
            higher, first = np.unique(around[:, 1], return_index=True)
            kept.append(ends[first])
            roots[higher] = around[first, 0]
            while not np.array_equal(above := roots[roots], roots):
                roots = above
    return prints[np.concatenate(kept)]


def _signed(bits: int) -> int:
    """64 bits as the signed number that Spark has for them."""
    return bits - (1 << 64) if bits >> 63 else bits


def _dealt(rows: DataFrame, lead: int, more: int, radius: int) -> DataFrame:
    """Extends the ``start`` of variants, now their first ``lead`` bits, by the next ``more`` bits.

    Each (fingerprint, start) is returned with every longer start that variants within ``radius`` have.
    """
    below = 64 - lead - more
    masks = [_signed(int(m) << below) for n in range(radius + 1) for m in _flips(more, n)]
    spent = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("start")).bitwiseAND(F.lit(_signed((1 << 64) - (1 << 64 - lead)))))
    able = F.filter(F.array(*map(F.lit, masks)).cast("array<bigint>"), lambda mask: F.bit_count(mask) + spent <= radius)
    following = F.lit(_signed((1 << below + more) - (1 << below)))
    longer = F.transform(
        able, lambda mask: F.col("start").bitwiseOR(F.col("fingerprint").bitwiseXOR(mask).bitwiseAND(following))
    )
    return rows.select("fingerprint", F.explode(longer).alias("start"))


def _meeting_places(prints: DataFrame, radius: int) -> DataFrame:
    """Each fingerprint with the starts (``start``, of ``lead`` bits) of its variants, no start having very many.

    Starts that get far more fingerprints than the average are extended until they don't. At
    64 bits a start is a variant, which no more distinct fingerprints can have than there are variants of one.
    """
    lead = min(32, max(1, math.ceil(math.log2(max(1, prints.count()) / GROUP_SIZE + 1))))
    most = CROWDED * GROUP_SIZE * sum(math.comb(lead, n) for n in range(radius + 1))
    rows = _dealt(prints.select("fingerprint", F.lit(0).cast("bigint").alias("start")), 0, lead, radius)
    places = []
    while lead < 64:
        sizes = checkpointed(rows.groupBy("start").agg(F.count("*").alias("n")).withColumn("crowded", F.col("n") > most))
        total, crowded = sizes.agg(F.sum("n"), F.max("crowded")).first()
        if not crowded:
            break
        split = checkpointed(join_frequent_apart(rows, sizes, "start", total))
        places.append(split.where("NOT crowded").select("fingerprint", "start", F.lit(lead).alias("lead")))
        more = min(8, 64 - lead)
        rows = _dealt(split.where("crowded"), lead, more, radius)
        lead += more
    return reduce(DataFrame.unionByName, places, rows.withColumn("lead", F.lit(lead)))


def link_fingerprints(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within ``max_bits`` bits of each other.

    ``prints`` has one column ``fingerprint`` without repeats. Not every close
    pair is returned, but each is connected through links that are. The
    distance must be even: then all fingerprints that meet in a variant are close.
    """
    if max_bits % 2:
        raise ValueError("max_bits must be even")
    radius = max_bits // 2

    def meet(table: pa.Table) -> pa.Table:
        lead = table.column("lead")[0].as_py()
        start = np.uint64(table.column("start")[0].as_py() % (1 << 64))
        own = np.sort(table.column("fingerprint").to_numpy().view(np.uint64))
        spent = np.bitwise_count((own ^ start) >> np.uint64(64 - lead)).astype(np.int64)
        links = _spanning(own, _meetings(own, radius - spent, 64 - lead)).view(np.int64)
        return pa.table({"a": links[:, 0], "b": links[:, 1]})

    return (
        _meeting_places(prints, radius)
        .groupBy("lead", "start")
        .applyInArrow(meet, "a bigint, b bigint")
        .distinct()
        .where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)
    )


def fingerprint_groups(prints: DataFrame, max_bits: int) -> DataFrame:
    """Per distinct ``fingerprint``, the smallest ``member`` of its component and the number ``n`` of its own members."""
    own = prints.groupBy("fingerprint").agg(F.min("member").alias("own_first"), F.count("*").alias("n"))
    each = checkpointed(own)
    roots = connected_components(link_fingerprints(each.select("fingerprint"), max_bits))
    linked = each.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint")
    sizes = linked.groupBy("root").agg(F.min("own_first").alias("first"), F.count("*").alias("n"))
    groups = join_frequent_apart(linked.select("fingerprint", "root"), sizes, "root", each.count())
    alone = F.col("root").isNull()
    first = F.when(alone, F.col("own_first")).otherwise(F.col("first")).alias("first")
    return each.join(groups, "fingerprint", "left").select("fingerprint", first, "n")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """Each document's fingerprint (signed 64-bit) and the smallest doc_id that a chain of links reaches.

    Reads ``doc_id`` and ``text``; other columns are ignored. Rows that
    repeat stay repeated. NULL and empty texts have fingerprint zero and link
    like any other. A NULL doc_id is never a group's smallest unless all are NULL.
    """
    prints = checkpointed(docs.select("doc_id", fingerprint(F.col("text"), shingle_words).alias("fingerprint")))
    groups = checkpointed(fingerprint_groups(prints.withColumnRenamed("doc_id", "member"), max_bits))
    found = join_frequent_apart(prints, groups, "fingerprint", prints.count())
    return found.select("doc_id", "fingerprint", F.col("first").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """The row with the smallest doc_id of each group of near duplicates, with all its columns.

    Of rows that repeat that doc_id within a group, one stays. A NULL doc_id stays only where a group has no other.
    """
    rows = numbered(docs, "doc_id", fingerprint(F.col("text"), shingle_words).alias("fingerprint"))
    member = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "row_id").alias("member")
    firsts = fingerprint_groups(rows.select(member, "fingerprint"), max_bits).select("first.row_id").distinct()
    return without(rows, rows.select("row_id").join(firsts, "row_id", "left_anti"))

"""Removing long stretches of text that occurred before, in any document.

Whether a window of LENGTH bytes has an earlier copy is asked of all windows of a corpus, far too
many to sort together. So windows that may be equal are brought together first:

1. Each window is represented by the least hash among the grams (GRAM bytes) in it, its anchor. Equal windows have equal
   anchors, and neighbouring windows mostly share one, so there are few.
2. Windows whose anchor occurs once in the corpus have no copy.
3. The text around all other anchors is sorted by a suffix sort, one anchor's gram apart from the other. Of
   windows that prove equal, the first stays.

The suffix sort merges sorted runs. It compares two suffixes by a binary search for the length
of what they have in common, with hashes of prefixes, and proves the order byte by byte at the end.

Anchors that are very frequent are told in advance by a Misra-Gries summary. Their windows are brought
together one by one, by all their bytes, so no task has to hold all that surrounds a common phrase.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from journeys.llm.exact_duplicates import COUNTERS, misra_gries

#: Bytes that must be equal.
LENGTH = 100
GRAM = 20
#: Grams in a window.
GRAMS = LENGTH - GRAM + 1
#: Windows that are looked at together.
BLOCK = 1 << 18
#: Pieces of text around anchors that are sorted together; all of one gram are.
PIECES = 1 << 13
PIECE = "gram bigint, context binary, anchor bigint, doc_id bigint, version bigint, start bigint"
FIRST = "doc_id bigint, version bigint, start bigint, n bigint"
MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)
BASES = (0x5851F42D4C957F2D, 0x2545F4914F6CDD1D, 0xD1342543DE82EF95, 0x369DEA0F31A53F85)


def _parts(texts: Iterable[bytes]) -> Iterator[tuple[bytes, np.ndarray]]:
    """Texts put together in blocks; rows of (text number, its first window, its place in the block, windows).

    Long texts are cut at fixed windows, so that their anchors don't depend on other texts.
    """
    parts, rows, size = [], [], 0
    for number, text in enumerate(texts):
        for start in range(0, len(text) - LENGTH + 1, BLOCK):
            part = text[start : start + BLOCK + LENGTH - 1]
            parts.append(part)
            rows.append((number, start, size, len(part) - LENGTH + 1))
            size += len(part)
            if size >= BLOCK:
                yield b"".join(parts), np.array(rows)
                parts, rows, size = [], [], 0
    if parts:
        yield b"".join(parts), np.array(rows)


def anchors(texts: Iterable[bytes]) -> np.ndarray:
    """Rows of (text number, first window, windows, place of the anchor after it, hash of its gram).

    Each row has neighbouring windows that share an anchor: the first of the grams with the least hash.
    """
    found = [np.zeros((0, 5), np.int64)]
    for block, parts in _parts(texts):
        eight = np.ndarray(len(block) - 7, "<u8", block, strides=(1,))
        grams = eight[: len(block) - GRAM + 1] * MIX[0]
        for at, mix in ((8, MIX[1]), (GRAM - 8, MIX[2])):
            grams ^= grams >> np.uint64(31)
            grams += eight[at : at + len(grams)]
            grams *= mix
        grams ^= grams >> np.uint64(32)
        # The place in the low bits settles ties and is read from the least value.
        low = np.uint64((1 << 20) - 1)
        least = (grams & ~low) | np.arange(len(grams), dtype=np.uint64)
        width = 1
        while 2 * width <= GRAMS:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        if width < GRAMS:
            least = np.minimum(least[: width - GRAMS], least[GRAMS - width :])
        number, start, at, windows = parts.T
        shift = np.repeat(at - np.cumsum(windows) + windows, windows)
        place = np.arange(windows.sum()) + shift
        chosen = (least[place] & low).astype(np.int64)
        first = np.flatnonzero(np.concatenate(([True], chosen[1:] != chosen[:-1])))
        part = np.repeat(np.arange(len(parts)), windows)[first]
        sizes = np.diff(np.append(first, len(place)))
        place, chosen = place[first], chosen[first]
        found.append(np.stack((number[part], start[part] + place - at[part], sizes, chosen - place, grams[chosen].view(np.int64)), axis=1))
    return np.concatenate(found)


class Suffixes:
    """Sorts suffixes of a text by their first LENGTH bytes."""

    def __init__(self, text: bytes, base: int) -> None:
        self.text = np.frombuffer(text, np.uint8)
        powers = np.full(len(text) + 1, base, np.uint64)
        powers[0] = 1
        inverse = np.full(len(text) + 1, pow(base, -1, 1 << 64), np.uint64)
        inverse[0] = 1
        self.inverse = np.cumprod(inverse)
        self.prefix = np.concatenate((np.zeros(1, np.uint64), np.cumsum((self.text + np.uint64(1)) * np.cumprod(powers)[:-1])))

    def common(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """How many of LENGTH bytes two suffixes have in common, by binary search."""
        found = np.zeros(len(left), np.int64)
        step = 1 << LENGTH.bit_length() - 1
        from_left, from_right = self.inverse[left], self.inverse[right]
        before_left, before_right = self.prefix[left], self.prefix[right]
        while step:
            longer = np.minimum(found + step, LENGTH)
            same = (self.prefix[left + longer] - before_left) * from_left == (self.prefix[right + longer] - before_right) * from_right
            found = np.where(same, longer, found)
            step //= 2
        return found

    def less(self, left: np.ndarray, right: np.ndarray, or_equal: np.ndarray) -> np.ndarray:
        common = self.common(left, right)
        at = np.minimum(common, LENGTH - 1)
        return np.where(common == LENGTH, or_equal, self.text[left + at] < self.text[right + at])

    def sort(self, starts: np.ndarray, groups: np.ndarray) -> np.ndarray:
        """Order of ``starts`` within each group; equal ones stay as they are. Equal ``groups`` must be neighbours.

        Merges all pairs of sorted runs at once: a suffix moves by the number
        of suffixes in the other run that come before it.
        """
        first = np.searchsorted(groups, groups)
        end = np.searchsorted(groups, groups, "right")
        order, width = np.arange(len(starts)), 1
        while len(place := np.flatnonzero(end - first > width)):
            inside = place - first[place]
            run = inside // width
            low = first[place] + (run ^ 1) * width
            high = np.minimum(low + width, end[place])
            low = np.minimum(low, high)
            to = first[place] + run // 2 * 2 * width + inside % width - low
            own, second = starts[order[place]], run % 2 == 1
            while len(open_ := np.flatnonzero(low < high)):
                middle = (low[open_] + high[open_]) // 2
                before = self.less(starts[order[middle]], own[open_], second[open_])
                low[open_] = np.where(before, middle + 1, low[open_])
                high[open_] = np.where(before, high[open_], middle)
            moved = order[place]
            order[to + low] = moved
            width *= 2
        return order

    def proven(self, starts: np.ndarray, common: np.ndarray) -> bool:
        """Whether each suffix and the next really have so many bytes in common, and are in order."""
        for at in range(0, len(common), PIECES):
            n = common[at : at + PIECES]
            pairs = starts[at : at + len(n) + 1, None] + np.arange(LENGTH)
            left, right = self.text[pairs[:-1]], self.text[pairs[1:]]
            differs = left != right
            real = np.where(differs.any(axis=1), differs.argmax(axis=1), LENGTH)
            last = np.minimum(real, LENGTH - 1)[:, None]
            ordered = np.take_along_axis(left, last, 1) <= np.take_along_axis(right, last, 1)
            if (np.where(n < 0, n, real) != n).any() or not (ordered[:, 0] | (n < 0)).all():
                return False
        return True


def repeats(text: bytes, starts: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """Which of the suffixes at ``starts`` have the same first LENGTH bytes as an earlier one of their group."""
    for base in BASES:
        suffixes = Suffixes(text, base)
        order = suffixes.sort(starts, groups)
        placed = starts[order]
        common = np.where(groups[1:] == groups[:-1], suffixes.common(placed[:-1], placed[1:]), -1)
        if suffixes.proven(placed, common):  # else two prefixes had the same hash
            found = np.zeros(len(starts), bool)
            found[order[1:]] = common == LENGTH
            return found
    raise ArithmeticError("hashes of different prefixes were equal with every base")


def first_windows(pieces: list[dict]) -> list[dict]:
    """Stretches of windows that have no earlier copy, from all pieces around some grams, sorted by gram and context."""
    firsts = [next(same) for _, same in groupby(pieces, lambda p: (p["gram"], p["context"]))]
    firsts.sort(key=lambda p: (p["gram"], p["doc_id"] is not None, p["doc_id"], p["version"], p["start"]))
    sizes = np.array([len(p["context"]) for p in firsts])
    windows = sizes - LENGTH + 1
    piece = np.repeat(np.arange(len(firsts)), windows)
    inside = np.arange(len(piece)) - np.repeat(np.cumsum(windows) - windows, windows)
    starts = np.repeat(np.cumsum(sizes) - sizes, windows) + inside
    # Only windows at the same distance from the same gram can be equal.
    grams = np.unique([p["gram"] for p in firsts], return_inverse=True)[1]
    groups = grams[piece] * GRAMS + np.array([p["anchor"] for p in firsts])[piece] - inside
    order = np.argsort(groups, kind="stable")
    repeated = np.zeros(len(piece), bool)
    repeated[order] = repeats(b"".join(p["context"] for p in firsts), starts[order], groups[order])
    left = np.flatnonzero(~repeated)
    new = np.flatnonzero(np.concatenate(([True], (np.diff(left) != 1) | (np.diff(piece[left]) != 0)))[: len(left)])
    found = zip(piece[left[new]].tolist(), inside[left[new]].tolist(), np.diff(np.append(new, len(left))).tolist())
    names = ("doc_id", "version")
    return [{name: firsts[at][name] for name in names} | {"start": firsts[at]["start"] + start, "n": n} for at, start, n in found]


def _records(rows: list[dict], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(rows, schema)


def _schema(text: str) -> pa.Schema:
    kinds = {"bigint": pa.int64(), "binary": pa.binary()}
    return pa.schema([(name, kinds[kind]) for name, kind in map(str.split, text.split(", "))])


def _texts(batch: pa.RecordBatch) -> list[bytes]:
    return [text or b"" for text in batch.column("text").to_pylist()]


def anchor_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(gram, doc_id, place) of every anchor; the place has the text's version in front of the window."""
    for batch in batches:
        number, start, _, _, gram = anchors(_texts(batch)).T
        version = batch.column("version").to_numpy()[number]
        columns = [pa.array(gram), batch.column("doc_id").take(pa.array(number)), pa.array((version << 31) + start)]
        yield pa.RecordBatch.from_arrays(columns, ["gram", "doc_id", "place"])


def common_grams(rows: DataFrame, counters: int) -> set[int]:
    """At most ``counters`` grams, among them those of over 2 / counters of all anchors."""

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes = []

        def grams() -> Iterator[list[int]]:
            for batch in batches:
                found = anchors(_texts(batch))[:, 4].tolist()
                sizes.append(len(found))
                yield found

        found = misra_gries(grams(), counters)
        columns = {"gram": [None, *found], "n": [sum(sizes), *found.values()]}  # NULL stands for all anchors
        yield pa.record_batch({name: pa.array(values, pa.int64()) for name, values in columns.items()})

    sums = rows.select("text").mapInArrow(summarise, "gram bigint, n bigint").groupBy("gram").agg(F.sum("n").alias("n"))
    found = dict(map(tuple, sums.orderBy(F.desc("n"), "gram").limit(counters + 1).collect()))
    total = found.pop(None, 0)
    return {gram for gram, n in found.items() if n * counters >= total}


def open_pieces(common: set[int]):
    """Task that gives the text around each anchor whose gram occurs again. Equal pieces of a batch count once."""

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = _schema(PIECE)
        for batch in batches:
            texts = _texts(batch)
            ids, versions = (batch.column(name).to_pylist() for name in ("doc_id", "version"))
            rows = _open(anchors(texts), batch.column("alone"))
            found: dict[bytes, tuple] = {}
            for number, start, n, anchor, gram in rows.tolist():
                text = texts[number]
                if gram in common:  # each window by itself, by all its bytes
                    split = [(hash_window(text[at : at + LENGTH]), at, 1, 0) for at in range(start, start + n)]
                else:
                    split = [(gram, start, n, anchor)]
                for gram, start, n, anchor in split:
                    context = text[start : start + n + LENGTH - 1]
                    place = (ids[number] is not None, ids[number], versions[number], start)
                    if (before := found.get(context)) is None or place < before[0]:
                        found[context] = place, gram, anchor
            names = schema.names
            yield _records(
                [dict(zip(names, (gram, context, anchor, *place[1:]))) for context, (place, gram, anchor) in found.items()], schema
            )

    return pieces


def hash_window(window: bytes) -> int:
    return int.from_bytes(hashlib.blake2b(window, digest_size=8).digest(), "little", signed=True)


def _open(rows: np.ndarray, alone: pa.Array) -> np.ndarray:
    """Those of the anchors whose first window is not in the text's list ``alone``."""
    known = (pc.list_parent_indices(alone).to_numpy().astype(np.int64) << 31) + pc.list_flatten(alone).to_numpy()
    return rows[~np.isin((rows[:, 0] << 31) + rows[:, 1], known)]


def sorted_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """First windows of all pieces of a partition, which are sorted by gram and context."""
    schema, held = _schema(FIRST), []
    for batch in batches:
        for piece in batch.to_pylist():
            if len(held) >= PIECES and piece["gram"] != held[-1]["gram"]:
                yield _records(first_windows(held), schema)
                held = []
            held.append(piece)
    if held:
        yield _records(first_windows(held), schema)


def without_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts without the windows that have an earlier copy."""
    for batch in batches:
        texts = _texts(batch)
        rows = _open(anchors(texts), batch.column("alone"))
        kept, removed = list(texts), [[] for _ in texts]
        firsts = batch.column("firsts")
        for number, own in groupby(rows[:, :3].tolist(), lambda row: row[0]):
            text = texts[number]
            repeated = np.zeros(len(text) + 1, np.int8)
            for _, start, n in own:
                repeated[start : start + n] = 1
            for first in firsts[number].as_py() or ():
                repeated[first["start"] : first["start"] + first["n"]] = 0
            edges = np.flatnonzero(np.diff(repeated, prepend=0)).reshape(-1, 2) + [0, LENGTH - 1]
            spans = []
            for start, end in edges.tolist():
                if spans and start <= spans[-1][1]:
                    spans[-1][1] = end
                else:
                    spans.append([start, end])
            borders = [0, *(border for span in spans for border in span), len(text)]
            kept[number] = b"".join(text[a:b] for a, b in zip(borders[::2], borders[1::2]))
            removed[number] = [{"start": start, "length": end - start} for start, end in spans]
        span = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())]))
        columns = [batch.column("doc_id"), pa.array(kept, pa.binary()), pa.array(removed, span)]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "kept", "removed"])


def remove_repeated_text(docs: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """Per document, its bytes without any stretch of LENGTH bytes that also starts earlier, and where those were.

    Earlier means in a document with a smaller doc_id, NULL being the smallest, or further to the front of the same one. Copies are looked
    for in the texts as given, not in what is left of them, and may overlap. Columns: ``doc_id``,
    ``kept`` (UTF-8, which a cut can leave in the middle of a character) and ``removed`` (array of start and length in bytes).

    Reads ``doc_id`` (bigint) and ``text``; other columns are ignored. A NULL text counts as empty. Different texts with the same
    doc_id are in the order of their checksums; rows that repeat both count as one and are treated alike.
    """
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.crc32(text).alias("version"), text.alias("text"))
    found = rows.mapInArrow(anchor_grams, "gram bigint, doc_id bigint, place bigint")
    common = common_grams(rows, counters)
    by_gram = found.groupBy("gram").agg(F.count("*").alias("n"), F.min("doc_id").alias("doc_id"), F.min("place").alias("place"))
    start = F.col("place").bitwiseAND((1 << 31) - 1).alias("start")
    alone = by_gram.where("n = 1").select("doc_id", F.shiftright("place", 31).alias("version"), start)
    rows = _with_list(rows, alone.groupBy("doc_id", "version").agg(F.collect_list("start").alias("alone")))
    pieces = rows.mapInArrow(open_pieces(common), PIECE).repartition("gram")
    firsts = pieces.sortWithinPartitions("gram", "context", "doc_id", "version", "start").mapInArrow(sorted_pieces, FIRST)
    firsts = firsts.groupBy("doc_id", "version").agg(F.collect_list(F.struct("start", "n")).alias("firsts"))
    return _with_list(rows, firsts).mapInArrow(
        without_repeats, "doc_id bigint, kept binary, removed array<struct<start bigint, length bigint>>"
    )


def _with_list(rows: DataFrame, lists: DataFrame) -> DataFrame:
    """``rows`` with the list that ``lists`` has for their doc_id and version."""
    lists = lists.withColumnsRenamed({"doc_id": "_doc_id", "version": "_version"})
    same = F.col("doc_id").eqNullSafe(F.col("_doc_id")) & (F.col("version") == F.col("_version"))
    return rows.join(lists, same, "left").drop("_doc_id", "_version")

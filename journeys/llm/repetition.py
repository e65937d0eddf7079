"""Periodic runs: stretches of words that repeat themselves three times or more.

A run of period q and its shift by q agree on at least 2 q words, so they agree at
two neighbouring points of a grid of step q, and in all words between. Each period therefore tries its own
grid, n ln n points in all, and keeps those from which some words agree. From there,
longest common extensions to both sides give the whole run.

Extensions are found without sorting all suffixes. A difference cover is a set of
residues such that any two positions reach sampled ones together within a few
words. Only sampled suffixes are sorted; a range minimum over what neighbours have in common
tells how many whole blocks two of them share, and a few words more are compared one by one.

Texts are looked at many at a time. Words that occur nowhere else keep them apart.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, compress, count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Differences of these residues give every residue modulo MODULUS.
COVER = (0, 1, 3, 9)
MODULUS = 13
#: Fewest words, and repetitions, of a run.
LEAST_WORDS = 24
LEAST_REPEATS = 3
#: Largest step of a grid at which each run of LEAST_WORDS still has two points.
STEP = LEAST_WORDS // LEAST_REPEATS
#: Words that are looked at together, and grid points whose runs are found together.
BATCH = 1 << 18
POINTS = 1 << 20
RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _named(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The same number for equal pairs, in their order."""
    return np.unique(left * (right.max() + 1) + right, return_inverse=True)[1]


class Extensions:
    """How many words two suffixes of ``words`` have in common. The last word must occur nowhere else."""

    def __init__(self, words: np.ndarray) -> None:
        top, self.size = int(words.max()) + 1, len(words)
        # New words at the end, so that no two suffixes agree to their ends.
        self.words = words = np.concatenate((words, np.arange(top, top + 3 * MODULUS)))
        residues = np.arange(MODULUS)
        covered = np.isin((residues[:, None] + residues) % MODULUS, COVER)
        #: Steps from two residues to the next pair in the cover.
        self.steps = (covered[:, None] & covered[None]).argmax(axis=2)
        # Blocks of MODULUS words at sampled positions, named by pairs of shorter ones.
        names = words
        for width in (1, 2, 4, MODULUS - 8):
            names = _named(names[:-width], names[width:])
        self.blocks = (self.size + MODULUS - 1) // MODULUS + 1
        names = np.concatenate([names[c :: MODULUS][: self.blocks] for c in COVER])
        names = np.unique(names, return_inverse=True)[1]
        self.slots = np.zeros(MODULUS, np.int64)
        self.slots[list(COVER)] = np.arange(len(COVER)) * self.blocks
        # Suffixes of blocks, sorted by twice as many blocks each time.
        levels, width = [names], 1
        while names.max() + 1 < len(names):
            after = np.concatenate((names[width:] + 1, np.zeros(min(width, len(names)), np.int64)))
            names = _named(names, after[: len(names)])
            levels.append(names)
            width *= 2
        self.rank = names
        order = np.argsort(names)
        left, right, common = order[:-1].copy(), order[1:].copy(), np.zeros(len(order) - 1, np.int32)
        for level in range(len(levels) - 1, -1, -1):
            width, names = 1 << level, levels[level]
            inside = np.flatnonzero(np.maximum(left, right) < len(names))
            same = inside[names[left[inside]] == names[right[inside]]]
            for part in (left, right, common):
                part[same] += width
        self.least = [common]  # the least of 1, 2, 4, ... neighbours
        while 2 * (width := 1 << len(self.least) - 1) <= len(common):
            self.least.append(np.minimum(self.least[-1][:-width], self.least[-1][width:]))

    def _compare(self, left: np.ndarray, right: np.ndarray, most: np.ndarray | int) -> np.ndarray:
        """Words in common, up to ``most`` (less than MODULUS)."""
        found, going, most = np.zeros(len(left), np.int64), np.arange(len(left)), np.broadcast_to(most, left.shape)
        for step in range(MODULUS):
            same = self.words[left[going] + step] == self.words[right[going] + step]
            going = going[same & (step < most[going])]
            if not len(going):
                break
            found[going] += 1
        return found

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Words in common from each of the positions ``left`` and ``right``, which differ."""
        steps = self.steps[left % MODULUS, right % MODULUS]
        found = self._compare(left, right, steps)
        on = np.flatnonzero(found == steps)
        a, b = left[on] + steps[on], right[on] + steps[on]
        ranks = self.rank[self.slots[a % MODULUS] + a // MODULUS], self.rank[self.slots[b % MODULUS] + b // MODULUS]
        low, high = np.minimum(*ranks), np.maximum(*ranks)
        level = np.frexp(high - low)[1] - 1
        shared = np.zeros(len(on), np.int64)
        for k in np.unique(level):
            own = np.flatnonzero(level == k)
            shared[own] = np.minimum(self.least[k][low[own]], self.least[k][high[own] - (1 << k)])
        shared *= MODULUS
        found[on] += shared + self._compare(a + shared, b + shared, MODULUS)
        return found


def grid_points(words: np.ndarray, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions and periods from which STEP words agree with those a period later; every run has one at least."""
    ahead = np.concatenate((words, np.arange(-1, -1 - STEP, -1)))
    found, size = [], 0
    last = longest // LEAST_REPEATS
    for period in range(1, last + 1):
        step = max(period, STEP)
        at = np.flatnonzero(words[:-period:step] == words[period::step]) * step
        found.append((at, np.full(len(at), period)))
        size += len(at)
        if size > POINTS or period == last:
            at, periods = map(np.concatenate, zip(*found))
            for step in range(1, STEP):
                same = ahead[at + step] == ahead[np.minimum(at + periods + step, len(ahead) - 1)]
                at, periods = at[same], periods[same]
            if len(at):
                yield at, periods
            found, size = [], 0


def find_runs(words: np.ndarray, longest: int) -> np.ndarray:
    """Rows of (start, end, period) of all runs, in this order.

    ``words`` are numbers; the first and last, and those between texts, occur nowhere else. No text has more than ``longest``.
    """
    forward = backward = None
    runs = np.zeros((0, 3), np.int64)
    for at, periods in grid_points(words, longest):
        if forward is None:
            forward, backward = Extensions(words), Extensions(words[::-1])
        mirrored = len(words) - at
        start = at - backward(mirrored, mirrored - periods)
        end = at + periods + forward(at, at + periods)
        whole = end - start >= np.maximum(LEAST_WORDS, LEAST_REPEATS * periods)
        runs = np.concatenate((runs, np.stack((start, end, periods), axis=1)[whole]))
        # A run also has all multiples of its period; the smallest comes first.
        runs = runs[np.lexsort(runs.T[::-1])]
        runs = runs[np.concatenate(([True], (runs[1:, :2] != runs[:-1, :2]).any(axis=1)))[: len(runs)]]
    return runs


def _repeating(numbers: list[np.ndarray], longest: int) -> np.ndarray:
    """Which of the texts have a grid point, so that only their suffixes are sorted."""
    words, starts = _separated(numbers)
    texts = [np.searchsorted(starts, at, "right") - 1 for at, _ in grid_points(words, longest)]
    return np.unique(np.concatenate(texts)) if texts else np.zeros(0, np.int64)


def _separated(numbers: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Texts in one array, with words between them that occur nowhere else, and where each starts."""
    top = max((int(n.max()) + 1 for n in numbers if len(n)), default=0)
    marks = [np.array([top + at]) for at in range(len(numbers) + 1)]
    starts = np.cumsum([1, *(len(n) + 1 for n in numbers[:-1])])
    return np.concatenate([*chain(*zip(marks, numbers)), marks[-1]]), starts


def runs_of(texts: list[list[bytes]]) -> dict[int, np.ndarray]:
    """The runs of each text that has any, by its number."""
    known: defaultdict[bytes, int] = defaultdict(count().__next__)
    numbers = [np.fromiter(map(known.__getitem__, words), np.int64, len(words)) for words in texts]
    longest = max(map(len, texts), default=0)
    found = {}
    repeating = _repeating(numbers, longest) if longest >= LEAST_WORDS else []
    if len(repeating):
        words, starts = _separated([numbers[at] for at in repeating])
        runs = find_runs(words, longest)
        owners = np.searchsorted(starts, runs[:, 0], "right") - 1
        for own in np.unique(owners):
            found[int(repeating[own])] = runs[owners == own] - [starts[own], starts[own], 0]
    return found


def collapse(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words, without those in a run but for its first period, joined by one space."""
    changes = np.zeros(len(words) + 1, np.int64)
    np.add.at(changes, runs[:, 0] + runs[:, 2], 1)
    np.add.at(changes, runs[:, 1], -1)
    return b" ".join(compress(words, changes[:-1].cumsum() == 0))


def repeated_runs(text: Column) -> Column:
    """Column with a text's ``runs`` and the text without their repetitions, ``collapsed``.

    Words are what white space of ASCII separates. A run is a stretch of at least LEAST_WORDS words and LEAST_REPEATS
    times its smallest period that goes on as far as the period does; it is given by ``start``,
    ``length`` and ``period``, in words, ordered by start and period. ``collapsed`` keeps a run's first
    period only, and one space between words. A NULL text counts as empty.
    """

    @F.arrow_udf("runs array<struct<start bigint, length bigint, period bigint>>, collapsed string")
    def found(texts: pa.Array) -> pa.Array:
        texts = texts.cast(pa.binary())
        runs, collapsed = [[] for _ in texts], [b""] * len(texts)
        # Texts of similar length go together, as the longest decides how many periods are tried.
        sizes = np.array([len(t.as_py() or b"") for t in texts])
        group, size = {}, 0
        for n, at in enumerate(np.argsort(sizes, kind="stable").tolist(), 1):
            group[at] = (texts[at].as_py() or b"").split()
            size += len(group[at])
            if size >= BATCH or n == len(texts):
                found = runs_of(list(group.values()))
                for number, (at, words) in enumerate(group.items()):
                    if (own := found.get(number)) is None:
                        collapsed[at] = b" ".join(words)
                    else:
                        runs[at] = [{"start": s, "length": e - s, "period": q} for s, e, q in own.tolist()]
                        collapsed[at] = collapse(words, own)
                group, size = {}, 0
        columns = [pa.array(runs, pa.list_(RUN)), pa.array(collapsed, pa.binary()).cast(pa.string())]
        return pa.StructArray.from_arrays(columns, ["runs", "collapsed"])

    return found(text)

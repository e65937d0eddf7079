"""Byte-level BPE as a finite-state transducer, and streaming decoding.

Merging pairs by rank looks at a whole word at once. The same tokens can be had
from left to right: the last token of every prefix of a word is unique, and a token can
follow another if merging the two alone leaves them apart. A state therefore
holds only the bytes from which a token may still grow, and the tokens that
end between them. As soon as all ways to go on agree on a token, it is emitted,
which happens within a bounded number of bytes.

The transducer is determinised while it runs: a state and its transitions are
made when a text first needs them. All states are dropped when there are
too many, so memory is bounded and any text takes linear time.
"""

from __future__ import annotations

import base64
import codecs
import gc
import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Words, numbers and other runs that are encoded apart from each other.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Spaces before which a text can be cut without changing how it splits.
SPACE = re.compile(r" (?=\S)")
#: States, and encoded pieces, that each Python worker keeps.
MAX_STATES = 150_000
MAX_PIECES = 400_000
#: Characters, or ids, of a text that are taken at a time, so that a very long one needs little memory.
BLOCK = 1 << 16
BYTES = [bytes((byte,)) for byte in range(256)]
#: Above every rank.
NEVER = 1 << 62


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and their ranks from a file with a base64 token and its rank in each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class State(dict):
    """A state of the transducer: maps a byte to the next state and the ids emitted on the way.

    ``tail`` holds the bytes since the last emitted token, ``ends[k]`` the last token of what
    precedes ``tail[k:]``, and ``live`` the positions in ``tail`` where a token may have begun that isn't complete.
    """

    __slots__ = ("machine", "tail", "ends", "live")

    def __missing__(self, byte: int) -> tuple[State, bytes]:
        self[byte] = step = self.machine.step(self, byte)
        return step

    def finish(self, byte: bytes) -> bytes:
        """Ids of ``tail`` and a last byte. Needs no further state, as nothing can grow beyond it."""
        tail, ends, machine = self.tail + byte, self.ends, self.machine
        for k in self.live:
            part = tail[k:]
            if part in machine.packed and machine.apart(ends[k], part):
                return machine.ids(ends, k) + machine.packed[part]
        raise ValueError(f"no token for the byte {byte!r}")


class Transducer:
    """Encodes single words; gives the same ids as merging by rank."""

    def __init__(self, ranks: dict[bytes, int], max_states: int = MAX_STATES) -> None:
        self.ranks = ranks
        self.packed = {token: rank.to_bytes(4, "little") for token, rank in ranks.items()}
        self.max_states = max_states
        #: For each token and each start of a longer one, whether it is a token, and whether it is a start.
        starts = {token[:n] for token in ranks for n in range(1, len(token))}
        self.parts = {part: (part in ranks, part in starts) for part in starts.union(ranks)}
        self.apart = lru_cache(1 << 17)(self._apart)
        self.edges = lru_cache(None)(self._edges)
        self.states: dict[tuple[bytes, bytes], State] = {}
        self.reset()

    def reset(self) -> None:
        for state in self.states.values():  # they refer to each other, which would keep them in memory
            state.clear()
        self.states.clear()
        self.initial = self.state(b"", [b""], [0])

    def _edges(self, token: bytes) -> tuple[list[bytes], list[bytes]] | None:
        """The parts at a token's start and at its end, in the order in which merging makes them.

        None for a token that merging never makes from its bytes.
        """
        parts = [token[i : i + 1] for i in range(len(token))]
        first, final = parts[:1], parts[-1:]
        while len(parts) > 1:
            rank, at = min((self.ranks.get(a + b, NEVER), at) for at, (a, b) in enumerate(pairwise(parts)))
            if rank == NEVER:
                return None
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
            if at == 0:
                first.append(parts[0])
            if at == len(parts) - 1:
                final.append(parts[-1])
        return first, final

    def _apart(self, left: bytes, right: bytes) -> bool:
        """Whether merging leaves the two tokens as they are when one follows the other.

        Follows the parts on both sides of the border while they grow: they
        join if their union has a lower rank than what either grows into next. Of equal
        ranks, the pair further left is joined first.
        """
        if not (parts := self.edges(right)):
            return False
        if not left:
            return True
        before, after = self.edges(left)[1], parts[0]
        i = j = 0
        while True:
            grow_left = self.ranks[before[i + 1]] if i + 1 < len(before) else NEVER
            grow_right = self.ranks[after[j + 1]] if j + 1 < len(after) else NEVER
            joined = self.ranks.get(before[i] + after[j], NEVER)
            if joined < grow_left and joined <= grow_right and joined != NEVER:
                return False
            if grow_left == grow_right == NEVER:
                return True
            if grow_left <= grow_right:
                i += 1
            else:
                j += 1

    def state(self, tail: bytes, ends: list[bytes], live: list[int]) -> State:
        """The state for these bytes after this token, which settle all the rest."""
        if (found := self.states.get((ends[0], tail))) is None:
            found = self.states[ends[0], tail] = State()
            found.machine, found.tail, found.ends, found.live = self, tail, ends, live
        return found

    def ids(self, ends: list[bytes], to: int) -> bytes:
        """Ids of the tokens up to a position, found by walking back from it."""
        ids = []
        while to:
            ids.append(self.packed[ends[to]])
            to -= len(ends[to])
        return b"".join(reversed(ids))

    def step(self, state: State, byte: int) -> tuple[State, bytes]:
        tail, ends = state.tail + BYTES[byte], state.ends
        parts, last, live = self.parts, None, []
        for k in state.live:
            if (part := tail[k:]) in parts:
                token, start = parts[part]
                if token and last is None and self.apart(ends[k], part):
                    last = part
                if start:
                    live.append(k)
        ends = [*ends, last]
        live.append(len(tail))
        if not live[0]:
            return self.state(tail, ends, live), b""
        # Walk back from all live positions to the one that their tokens have in common.
        base = live[0]
        for k in live:
            while k != base:
                if k > base:
                    k -= len(ends[k])
                else:
                    base -= len(ends[base])
        emitted = self.ids(ends, base) if base else b""
        return self.state(tail[base:], ends[base:], [k - base for k in live]), emitted

    def encode(self, word: bytes) -> bytes:
        """Ids of one word as little-endian unsigned 32-bit integers."""
        if len(self.states) > self.max_states:
            self.reset()
        state, out = self.initial, []
        for byte in word[:-1]:
            state, emitted = state[byte]
            if emitted:
                out.append(emitted)
        out.append(state.finish(word[-1:]))
        return b"".join(out)


class Encoder(dict):
    """Encodes texts; remembers the ids of the pieces that they are split into."""

    def __init__(self, ranks: dict[bytes, int], split: str = SPLIT) -> None:
        self.split = regex.compile(split)
        self.transducer = Transducer(ranks)
        self.older: dict[str, bytes] = {}

    def __missing__(self, piece: str) -> bytes:
        ids = self.older.get(piece) or self.transducer.encode(piece.encode())
        if len(piece) < 100:
            self[piece] = ids
        return ids

    def blocks(self, text: str) -> Iterator[bytes]:
        """Ids of one part of the text after the other, as little-endian unsigned 32-bit integers."""
        start = 0
        while start < len(text):
            if len(self) > MAX_PIECES:  # pieces still in use come back from the older ones
                self.older = dict(self)
                self.clear()
            cut = SPACE.search(text, start + BLOCK)
            end = cut.start() if cut else len(text)
            yield b"".join(map(self.__getitem__, self.split.findall(text[start:end])))
            start = end

    def encode(self, text: str) -> bytes:
        """Ids of the whole text."""
        return b"".join(self.blocks(text))


class Utf8Stream:
    """Text from tokens that may end within a character: an incremental UTF-8 state machine keeps the open bytes."""

    def __init__(self, tokens: list[bytes]) -> None:
        self.tokens = tokens
        self.machine = codecs.getincrementaldecoder("utf-8")("replace")

    def feed(self, ids: list[int], last: bool = False) -> str:
        return self.machine.decode(b"".join(map(self.tokens.__getitem__, ids)), last)


@lru_cache(2)
def _encoder(path: str) -> Encoder:
    return Encoder(read_ranks(path))


@lru_cache(2)
def _tokens(path: str) -> list[bytes]:
    return sorted(ranks := read_ranks(path), key=ranks.__getitem__)


def encode(text: Column, ranks_path: str) -> Column:
    """Column with the token ids (array of int) of a text column; NULL gives an empty array.

    ``ranks_path`` is a file that every executor can read; see :func:`read_ranks`.
    Special tokens' strings are ordinary text.
    """

    @F.arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        encoder, found, offsets = _encoder(ranks_path), bytearray(), [0]
        gc.disable()  # it would scan all states again and again
        try:
            for text in texts:
                found += encoder.encode(text.as_py() or "")
                offsets.append(len(found) // 4)
        finally:
            gc.enable()
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.frombuffer(found, "<i4")))

    # Not to be repeated for each use of the column.
    return ids.asNondeterministic()(text)


def decode(ids: Column, ranks_path: str, block: int = BLOCK) -> Column:
    """Column with the text of a column of token ids, decoded in blocks of ids."""

    @F.arrow_udf("string")
    def texts(lists: pa.Array) -> pa.Array:
        found = []
        for ids in lists:
            ids, stream = ids.values.to_numpy() if ids.is_valid else np.empty(0), Utf8Stream(_tokens(ranks_path))
            parts = [stream.feed(ids[at : at + block].tolist()) for at in range(0, len(ids), block)]
            found.append("".join([*parts, stream.feed([], last=True)]))
        return pa.array(found, pa.string())

    return texts(ids)


def round_trip(text: Column, ranks_path: str) -> Column:
    """Encodes and decodes a text column to prove that nothing is lost.

    Gives a struct of the number of ids (``n_tokens``), the lowercase hex SHA-256 of the ids as
    little-endian unsigned 32-bit integers (``ids_sha256``) and that of the decoded text in UTF-8
    (``decoded_sha256``). Each part of a text is decoded as soon as it is encoded, so its ids are never
    held together nor moved between processes. NULL counts as empty.
    """

    @F.arrow_udf("n_tokens bigint, ids_sha256 string, decoded_sha256 string")
    def digests(texts: pa.Array) -> pa.Array:
        encoder, tokens, found = _encoder(ranks_path), _tokens(ranks_path), []
        gc.disable()  # it would scan all states again and again
        try:
            for text in texts:
                n, of_ids, of_text, stream = 0, hashlib.sha256(), hashlib.sha256(), Utf8Stream(tokens)
                for ids in encoder.blocks(text.as_py() or ""):
                    n += len(ids) // 4
                    of_ids.update(ids)
                    of_text.update(stream.feed(np.frombuffer(ids, "<u4").tolist()).encode())
                of_text.update(stream.feed([], last=True).encode())
                found.append((n, of_ids.hexdigest(), of_text.hexdigest()))
        finally:
            gc.enable()
        names, kinds = ("n_tokens", "ids_sha256", "decoded_sha256"), (pa.int64(), pa.string(), pa.string())
        return pa.StructArray.from_arrays([pa.array([f[at] for f in found], t) for at, t in enumerate(kinds)], names)

    return digests(text)

"""Byte-level BPE encoding and decoding with a given rank file."""

from __future__ import annotations

import base64
import sys
from collections.abc import Iterator
from heapq import heappop, heappush
from itertools import batched
from types import ModuleType

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from touchline.llm.columns import arrow_function_in_parts

#: How texts split into pieces that are encoded separately.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                 r"|\s+(?!\S)|\s+")

#: Encoded pieces a Python worker remembers before it starts over, about 20 MB. An executor has up to two workers a core.
REMEMBERED_PIECES = 100_000

#: Characters from which a text is split piece by piece instead of all at once.
LONG_TEXT = 1 << 20

#: Pieces up to so many bytes are merged together, those of about so many characters at a time.
SHORT_PIECE, CHARACTERS_AT_ONCE = 96, 1 << 18

#: Rank of pairs that do not merge.
NO_RANK = (1 << 31) - 1


def load_ranks(path: str) -> dict[bytes, int]:
    """Read a rank file: one base64 token and its rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def encode_piece(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one piece: merge the pair of lowest rank, leftmost first, until none is left.

    Tokens form a linked list over byte positions. Pairs wait in a queue with a
    bucket of positions for each merge rank. Two levels of bitmaps mark the ranks
    that have any, so two find-first-set steps give the next rank however many
    pairs wait. An entry is stale if the pair at its position has changed since,
    and is skipped then. Each merge files two pairs, so a piece of n bytes takes
    O(n log n) steps. Meant for long pieces; ``encode_pieces`` takes many short ones together.
    """
    if piece in ranks:
        return [ranks[piece]]
    n, rank_of = len(piece), ranks.get
    after, before = list(range(1, n + 2)), list(range(-1, n))
    pair_rank: list[int | None] = [None] * n
    buckets: dict[int, list[int]] = {}
    marks: dict[int, int] = {}
    blocks = 0
    changed = range(n - 1)
    while True:
        for i in changed:
            rank = pair_rank[i] = rank_of(piece[i:after[after[i]]]) if after[i] < n else None
            if rank is None:
                continue
            if bucket := buckets.get(rank):
                heappush(bucket, i)
            else:
                buckets[rank] = [i]
                block = rank >> 8
                marks[block] = marks.get(block, 0) | 1 << (rank & 255)
                blocks |= 1 << block
        if not blocks:
            break
        block = (blocks & -blocks).bit_length() - 1
        lowest = marks[block] & -marks[block]
        rank = block << 8 | lowest.bit_length() - 1
        bucket = buckets[rank]
        i = heappop(bucket)
        if not bucket:
            marks[block] ^= lowest
            if not marks[block]:
                blocks ^= 1 << block
        changed = ()
        if pair_rank[i] == rank:
            gone = after[i]
            after[i] = after[gone]
            before[after[i]] = i
            pair_rank[gone] = None
            changed = (i, before[i]) if i else (i,)
    ids, i = [], 0
    while i < n:
        ids.append(ranks[piece[i:after[i]]])
        i = after[i]
    return ids


class Merges:
    """The rank of every pair of tokens that merge, for many pairs at once.

    A hash table in arrays: a pair stands in the first free slot from that of its hash on.
    """

    def __init__(self, ranks: dict[bytes, int]) -> None:
        of = ranks.get
        #: The token of each single byte.
        self.of_byte = np.array([of(bytes([b]), NO_RANK) for b in range(256)], np.int64)
        found = np.array([(left << 32 | right, rank) for token, rank in ranks.items() for i in range(1, len(token))
                          if (left := of(token[:i])) is not None and (right := of(token[i:])) is not None],
                         np.int64).reshape(-1, 2)
        self.bits = max(2 * len(found), 1).bit_length() + 1
        self.pairs = np.full(1 << self.bits, -1, np.int64)
        self.ranks = np.full(1 << self.bits, NO_RANK, np.int64)
        slot = self._slots(found[:, 0])
        while len(found):
            free = self.pairs[slot] < 0
            self.pairs[slot[free]] = found[free, 0]
            placed = self.pairs[slot] == found[:, 0]
            self.ranks[slot[placed]] = found[placed, 1]
            found, slot = found[~placed], self._next(slot[~placed])

    def _slots(self, pairs: np.ndarray) -> np.ndarray:
        return (pairs.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - self.bits)).view(np.int64)

    def _next(self, slots: np.ndarray) -> np.ndarray:
        return slots + 1 & (1 << self.bits) - 1

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the token that each pair merges into, or ``NO_RANK``."""
        pairs = left << 32 | right
        slots = self._slots(pairs)
        there = self.pairs[slots]
        ranks = np.where(there == pairs, self.ranks[slots], NO_RANK)
        on = np.flatnonzero((there != pairs) & (there >= 0))
        slots = slots[on]
        while len(on):
            slots = self._next(slots)
            there = self.pairs[slots]
            ranks[on] = np.where(there == pairs[on], self.ranks[slots], NO_RANK)
            more = (there != pairs[on]) & (there >= 0)
            on, slots = on[more], slots[more]
        return ranks


def encode_pieces(pieces: list[bytes], merges: Merges) -> list[bytes]:
    """Token ids of pieces that are no tokens themselves, as little-endian 32-bit integers.

    Each step merges one pair in every piece: that of lowest rank, leftmost first. Pieces without such a pair are done.
    """
    counts = np.fromiter(map(len, pieces), np.int64, len(pieces))
    ends = np.cumsum(counts)
    token = merges.of_byte[np.frombuffer(b"".join(pieces), np.uint8)]
    if (token == NO_RANK).any():
        raise KeyError("a byte is no token")
    ids, used = np.zeros(len(token), "<u4"), np.zeros(len(token), bool)
    place = np.arange(len(token))
    last = np.zeros(len(token), bool)
    last[ends - 1] = True
    # The rank of each token with the next one.
    rank = np.append(merges.rank(token[:-1], token[1:]), NO_RANK)
    rank[last] = NO_RANK
    while len(token):
        starts = np.cumsum(counts) - counts
        best = np.minimum.reduceat(rank << 32 | np.arange(len(token)), starts)
        merged = best >> 32 < NO_RANK
        keep = np.repeat(merged, counts)
        if not merged.all():
            done = place[~keep]
            ids[done], used[done] = token[~keep], True
        best = best[merged]
        at = best & 0xFFFFFFFF
        token[at], last[at] = best >> 32, last[at + 1]
        keep[at + 1] = False
        first = at == starts[merged]
        at = (np.cumsum(keep) - 1)[at]
        token, place, last, rank = token[keep], place[keep], last[keep], rank[keep]
        counts = counts[merged] - 1
        ended = last[at]
        rank[at[ended]] = NO_RANK
        changed = np.concatenate([at[~ended], at[~first] - 1])
        rank[changed] = merges.rank(token[changed], token[changed + 1])
    edges = np.append(0, np.cumsum(used))[np.append(0, ends)] * 4
    found = ids[used].tobytes()
    edges = edges.tolist()
    return [found[a:b] for a, b in zip(edges[:-1], edges[1:], strict=True)]


class _Pieces(dict):
    """Ids of pieces as little-endian 32-bit integers, encoded on first use."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks
        self.merges: Merges | None = None

    def __missing__(self, piece: str) -> bytes:
        ids = np.array(encode_piece(piece.encode(), self.ranks), "<u4").tobytes()
        if len(ids) <= 256 and len(self) < REMEMBERED_PIECES:
            self[piece] = ids
        return ids

    def joined(self, texts: list[list[str]]) -> list[bytes]:
        """Ids of texts that are given as their pieces. New short pieces are encoded together."""
        pieces = set().union(*texts)
        new = pieces.difference(self)
        if len(self) + len(new) > REMEMBERED_PIECES:
            self.clear()
            new = pieces
        self.merges = self.merges or Merges(self.ranks)
        short, encoded = [], []
        for piece in new:
            code = piece.encode()
            if code not in self.ranks and len(code) <= SHORT_PIECE:
                short.append(piece)
                encoded.append(code)
        if short:
            self.update(zip(short, encode_pieces(encoded, self.merges), strict=True))
        return [b"".join(map(self.__getitem__, text)) for text in texts]


def _worker_pieces(ranks: dict[bytes, int]) -> _Pieces:
    """The pieces this Python worker has encoded so far.

    A worker runs many tasks, each with its own copy of these functions, so
    what outlives a task is kept in a module that the tasks share.
    """
    shared = sys.modules.setdefault("touchline_worker_pieces", ModuleType("touchline_worker_pieces"))
    of = hash(frozenset(ranks.items()))
    if getattr(shared, "of", None) != of:
        shared.of, shared.pieces = of, _Pieces(ranks)
    return shared.pieces


def encode(text: Column | str, ranks: dict[bytes, int]) -> Column:
    """Token ids of each text as BINARY, little-endian unsigned 32-bit integers.

    Special tokens are ordinary text. NULL and empty texts give no ids.
    """
    def prepare():
        pieces = _worker_pieces(ranks)
        pattern = regex.compile(SPLIT_PATTERN)

        def long(text: str) -> bytes:
            found = (m[0] for m in pattern.finditer(text))
            return b"".join(pieces.joined([some])[0] for some in batched(found, CHARACTERS_AT_ONCE // 8))

        def evaluate(texts: pa.Array) -> Iterator[pa.Array]:
            waiting, characters = [], 0
            # One by one, since a list of all texts would double their memory.
            for text in (value.as_py() for value in texts):
                if text and len(text) >= LONG_TEXT:
                    yield pa.array([*pieces.joined(waiting), long(text)], pa.binary())
                    waiting, characters = [], 0
                    continue
                waiting.append(pattern.findall(text or ""))
                characters += len(text or "")
                if characters >= CHARACTERS_AT_ONCE:
                    yield pa.array(pieces.joined(waiting), pa.binary())
                    waiting, characters = [], 0
            if waiting:
                yield pa.array(pieces.joined(waiting), pa.binary())
        return evaluate

    return arrow_function_in_parts("binary", prepare)(text)


def decode(ids: Column | str, ranks: dict[bytes, int]) -> Column:
    """The bytes that ids as given by ``encode`` stand for; NULL gives none."""
    def prepare():
        tokens = {rank: token for token, rank in ranks.items()}

        def evaluate(batch: pa.Array) -> Iterator[pa.Array]:
            texts, size = [], 0
            for x in (value.as_py() for value in batch):
                texts.append(b"".join(map(tokens.__getitem__, np.frombuffer(x, "<u4").tolist())) if x else b"")
                size += len(texts[-1])
                if size >= CHARACTERS_AT_ONCE:
                    yield pa.array(texts, pa.binary())
                    texts, size = [], 0
            if texts:
                yield pa.array(texts, pa.binary())
        return evaluate

    return arrow_function_in_parts("binary", prepare)(ids)


def token_count(ids: Column | str) -> Column:
    """Number of ids in a column given by ``encode``."""
    return (F.octet_length(ids) / 4).cast("bigint")

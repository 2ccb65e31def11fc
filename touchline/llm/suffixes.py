"""Suffix arrays by induced sorting, in whole-array steps of numpy."""

from __future__ import annotations

import numpy as np

#: Places at which common prefixes are worked out at least; between two of them they follow from the last.
SAMPLED = 64


class Text:
    """Bytes whose suffixes are to be sorted; the end counts as smaller than any byte.

    A suffix is small-type if it is smaller than the one after it. ``leftmost`` are the places where such a
    run of small-type suffixes begins.
    """

    def __init__(self, data: np.ndarray):
        self.data, self.n = data, len(data)
        place = np.arange(self.n, dtype=np.int32)
        change = np.ones(self.n + 1, bool)
        change[1:-1] = data[1:] != data[:-1]
        #: Equal bytes directly before each place.
        self.run = place - np.maximum.accumulate(np.where(change[:-1], place, 0))
        last = np.minimum.accumulate(np.where(change[1:], place, self.n)[::-1])[::-1]
        rises = np.zeros(self.n, bool)
        rises[:-1] = data[1:] > data[:-1]
        small = rises[last]
        self.leftmost = (np.flatnonzero(small[1:] & ~small[:-1]) + 1).astype(np.int32)
        padded = np.zeros(self.n + 16, np.uint8)
        padded[:self.n] = data
        #: The eight bytes from each place on.
        self.words = np.ndarray(self.n + 8, "<u8", padded, strides=(1,))


def suffix_array(text: Text) -> np.ndarray:
    """Places of all suffixes in sorted order.

    The leftmost small-type suffixes are sorted first. One induction sorts the substrings between them, which
    get names; pairs of neighbouring names are sorted and named again until all names
    differ. A second induction puts all other suffixes in their places.
    """
    if not text.n:
        return np.empty(0, np.int32)
    if len(text.leftmost) < 2:
        return _induce(text, text.leftmost)
    number = np.full(text.n, -1, np.int32)
    number[text.leftmost] = np.arange(len(text.leftmost), dtype=np.int32)
    order = number[_induce(text, text.leftmost)]
    return _induce(text, text.leftmost[_sorted_by_names(order[order >= 0], text)])


def common_prefixes(text: Text, suffixes: np.ndarray, longest: int) -> np.ndarray:
    """Length that each suffix, in text order, shares with the one sorted before it.

    Lengths from ``longest`` on are right only in being so. Where the byte before both suffixes is the same,
    the length is one less than at the place before; it is worked out at the other places.
    """
    place = np.arange(text.n, dtype=np.int32)
    before = np.full(text.n, -1, np.int32)
    before[suffixes[1:]] = suffixes[:-1]
    start = (place % SAMPLED == 0) | (before <= 0)
    start[1:] |= text.data[:-1] != text.data[before[1:] - 1]
    shared = np.zeros(text.n, np.int32)
    at = np.flatnonzero(start & (before >= 0))
    offset = 0
    while len(at) and offset < longest + SAMPLED:
        a, b = at + offset, before[at] + offset
        inside = np.maximum(a, b) < text.n
        at, a, b = at[inside], a[inside], b[inside]
        differ = text.words[a] ^ text.words[b]
        lowest = differ & (~differ + np.uint64(1))
        equal = np.where(differ == 0, 8, np.log2(np.maximum(lowest, 1).astype(float)).astype(np.int32) // 8)
        shared[at] += np.minimum(equal, text.n - np.maximum(a, b)).astype(np.int32)
        at = at[equal == 8]
        offset += 8
    last = np.maximum.accumulate(np.where(start, place, 0))
    return shared[last] - (place - last)


def _induce(text: Text, leftmost: np.ndarray) -> np.ndarray:
    """All suffixes in order, given the leftmost small-type ones in order.

    A suffix's place follows from that of the suffix after it, so the first bytes are taken one by one: upwards
    for large-type suffixes, downwards for small-type ones.
    """
    large: list[list[np.ndarray]] = [[] for _ in range(256)]
    small: list[list[np.ndarray]] = [[] for _ in range(256)]
    seeds = [[] for _ in range(256)]
    _deal(text.data[leftmost], leftmost, seeds)
    large[text.data[-1]].append(np.array([text.n - 1], np.int32))
    done_large, done_small = [None] * 256, [None] * 256
    for byte in range(256):
        done_large[byte] = _with_runs(text, large[byte])
        found = np.concatenate([done_large[byte], *seeds[byte]])
        found = found[found > 0] - 1
        first = text.data[found]
        _deal(first[first > byte], found[first > byte], large)
    for byte in range(255, -1, -1):
        done_small[byte] = _with_runs(text, small[byte])
        found = np.concatenate([done_small[byte], done_large[byte][::-1]])
        found = found[found > 0] - 1
        first = text.data[found]
        _deal(first[first < byte], found[first < byte], small)
    return np.concatenate([part for byte in range(256) for part in (done_large[byte], done_small[byte][::-1])])


def _deal(first: np.ndarray, places: np.ndarray, lists: list[list[np.ndarray]]) -> None:
    """Append places to the list of their first byte, in order."""
    if not len(places):
        return
    places = places[np.argsort(first, kind="stable")]
    counts = np.bincount(first, minlength=256)
    ends = np.cumsum(counts)
    for byte in np.flatnonzero(counts):
        lists[byte].append(places[ends[byte] - counts[byte]:ends[byte]])


def _with_runs(text: Text, parts: list[np.ndarray]) -> np.ndarray:
    """Places of one first byte, followed by those that equal bytes directly before them add."""
    if not parts:
        return np.empty(0, np.int32)
    places = np.concatenate(parts)
    runs = text.run[places]
    total = int(runs.sum())
    if not total:
        return places
    back = np.arange(1, total + 1, dtype=np.int64) - np.repeat(np.cumsum(runs, dtype=np.int64) - runs, runs)
    added = (np.repeat(places, runs) - back).astype(np.int32)
    return np.concatenate([places, added[np.argsort(back, kind="stable")]])


def _sorted_by_names(order: np.ndarray, text: Text) -> np.ndarray:
    """Sort the leftmost small-type suffixes (by number), given their order up to the next one."""
    m = len(order)
    starts = text.leftmost
    lengths = np.diff(starts, append=text.n) + 1
    a, b = order[1:], order[:-1]
    same = (lengths[a] == lengths[b]) & (a < m - 1) & (b < m - 1)
    left, offset = np.flatnonzero(same), 0
    while len(left):
        rest = lengths[a[left]] - offset
        differ = text.words[starts[a[left]] + offset] ^ text.words[starts[b[left]] + offset]
        differ <<= (8 * np.maximum(8 - rest, 0)).astype(np.uint64)
        same[left[differ != 0]] = False
        left = left[(differ == 0) & (rest > 8)]
        offset += 8
    new = np.ones(m, bool)
    new[1:] = ~same
    slots = np.arange(m)
    rank = np.empty(m, np.int64)
    order = order.copy()
    rank[order] = np.maximum.accumulate(np.where(new, slots, 0))
    step = 1
    while True:
        # Suffixes whose names still equal a neighbour's.
        alone = new & np.append(new[1:], True)
        slots, new = slots[~alone], new[~alone]
        if not len(slots):
            return order
        members = order[slots]
        following = members + step
        key = rank[members] << 32 | np.where(following < m, rank[np.minimum(following, m - 1)] + 1, 0)
        by_key = np.argsort(key)
        members, key = members[by_key], key[by_key]
        order[slots] = members
        new = np.append(True, key[1:] != key[:-1])
        rank[members] = slots[np.maximum.accumulate(np.where(new, np.arange(len(slots)), 0))]
        step *= 2

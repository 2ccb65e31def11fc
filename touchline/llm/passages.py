"""Removal of passages that an earlier document has, found with suffix arrays."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.suffixes import Text, common_prefixes, suffix_array

#: Bytes of text that are taken together, on average, and bytes sorted in one suffix array.
BLOCK_BYTES, SORTED_BYTES = 16 << 20, 2 << 20

#: Bytes hashed at a time.
HASHED_BYTES = 1 << 16

#: An anchor with more pieces than this is frequent: its strings are dealt out one by one.
MOST_PIECES = 1 << 14

SPAN = "array<struct<start: bigint, stop: bigint>>"

ODD = np.uint64(0x9E3779B97F4A7C15)


def drop_repeated_passages(docs: DataFrame, length: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document without the bytes that an earlier one repeats.

    A byte goes if it lies in a string of ``length`` bytes that also starts in a document with a smaller id. Texts
    count as UTF-8 and NULL as empty; strings are judged on the input, not on what is left. Returns the id,
    ``n_bytes``, ``removed`` (array of ``start``, ``stop``: runs of removed bytes in order) and ``kept``, the other
    bytes. Ids are whole numbers and unique; rows with a NULL id are left out. Other columns are not returned.

    Equal strings meet in one shard: each string goes with its anchor, the short substring of least
    hash, and neighbouring strings with one anchor travel as one piece of text. Blocks of documents first list
    their anchors, and only pieces whose anchor occurs again are sent. Shards sort the suffixes of their
    pieces. A copy of a piece within one block is decided on the spot, and strings around a frequent anchor are dealt
    out singly, so neither many copies nor a frequent phrase fill a shard.
    """
    texts = docs.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("bigint").alias("id"), F.coalesce(text_col, F.lit("")).cast("binary").alias("text"))
    blocks = int((texts.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_BYTES) + 1
    # The three uses of this grouping share one shuffle of the texts.
    by_block = texts.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")).groupBy("block")
    # Anchors take about a byte for each of text, the pieces that are left about as much.
    anchors = by_block.applyInArrow(lambda group: _listed(group, length, blocks), "shard int, block int, anchors binary")
    again = anchors.groupBy("shard").applyInArrow(_occurring_again, "block int, anchors binary")
    pieces = by_block.cogroup(again.groupBy("block")).applyInArrow(
        lambda group, anchors: _sent(group, anchors, length, blocks), "shard int, pieces binary, decided binary")
    spans = pieces.groupBy("shard").applyInArrow(lambda group: _settled(group, length), "block int, spans binary")
    return by_block.cogroup(spans.groupBy("block")).applyInArrow(
        _cut, f"id bigint, n_bytes bigint, removed {SPAN}, kept binary").select(
        F.col("id").cast(docs.schema[id_col].dataType).alias(id_col), "n_bytes", "removed", "kept")


def removed_bytes(spans: Column | str = "removed") -> Column:
    """Number of bytes in an array of spans."""
    return F.aggregate(spans, F.lit(0).cast("bigint"), lambda n, s: n + s["stop"] - s["start"])


def _listed(group: pa.Table, length: int, shards: int) -> pa.Table:
    """The anchors of a block with their number of pieces, dealt to shards."""
    anchor, n = np.unique(_runs(*_bytes(group["text"]), length)[2], return_counts=True)
    block = group["block"][0].as_py() if group.num_rows else 0
    rows = _dealt(pa.table({"anchor": anchor, "n": n.astype(np.uint32)}), anchor % shards, shards)
    return pa.table({"shard": pa.array([s for s, _ in rows], pa.int32()), "block": pa.array([block] * len(rows), pa.int32()),
                     "anchors": pa.array([_packed(part) for _, part in rows], pa.binary())})


def _occurring_again(group: pa.Table) -> pa.Table:
    """For each block, those of its anchors that have several pieces in all, and which are frequent."""
    parts = [_unpacked(part) for part in group["anchors"]]
    table = pa.concat_tables(parts)
    anchor, of = np.unique(table["anchor"].to_numpy(), return_inverse=True)
    total = np.bincount(of, table["n"].to_numpy(), len(anchor))[of]
    edges = np.cumsum([0, *(part.num_rows for part in parts)])
    found = []
    for part, first, last in zip(parts, edges[:-1], edges[1:], strict=True):
        n = total[first:last]
        found.append(_packed(pa.table({"anchor": part["anchor"], "frequent": n > MOST_PIECES}).filter(pa.array(n > 1))))
    return pa.table({"block": group["block"], "anchors": pa.array(found, pa.binary())})


def _sent(group: pa.Table, anchors: pa.Table, length: int, shards: int) -> pa.Table:
    """The pieces of a block whose anchor occurs again, dealt to shards, and the spans decided within the block."""
    if not group.num_rows or not anchors.num_rows:
        return pa.table({"shard": pa.array([], pa.int32()), "pieces": pa.array([], pa.binary()), "decided": pa.array([], pa.binary())})
    again = pa.concat_tables(_unpacked(part) for part in anchors["anchors"])
    known = again["anchor"].to_numpy()
    frequent = known[again["frequent"].to_numpy()]
    data, edges = _bytes(group["text"])
    start, count, anchor = _runs(data, edges, length)
    keep = np.isin(anchor, known)
    start, count, anchor = _singled_out(data, start[keep], count[keep], anchor[keep], frequent, length)
    shard, pieces, spans = [], [], []
    # Parts of a block of about its usual size, so a very long text takes no more memory.
    part = np.cumsum(count + length - 1) // BLOCK_BYTES
    for p in np.unique(part):
        of = slice(*np.searchsorted(part, [p, p + 1]))
        table, decided = _first_copies(_pieces(group, data, edges, start[of], count[of], anchor[of], length))
        share = np.linspace(0, decided.num_rows, shards + 1).astype(int)
        rows = dict(_dealt(table, table["anchor"].to_numpy() % shards, shards))
        for s in range(shards):
            if s in rows or share[s + 1] > share[s]:
                shard.append(s)
                pieces.append(_packed(rows.get(s, table.slice(0, 0))))
                spans.append(_packed(decided.slice(share[s], share[s + 1] - share[s])))
    return pa.table({"shard": pa.array(shard, pa.int32()), "pieces": pa.array(pieces, pa.binary()), "decided": pa.array(spans, pa.binary())})


def _settled(group: pa.Table, length: int) -> pa.Table:
    """All spans that a shard finds or was told of, packed by block."""
    table, copies = _first_copies(_shared(pa.concat_tables(_unpacked(part) for part in group["pieces"])))
    table = pa.concat_tables([table.slice(0, 0), *(_alike_beside_anchor(part, length) for part in _parts(table))])
    spans = pa.concat_tables([*(_unpacked(part) for part in group["decided"]), copies,
                              *(_repeated(part, length) for part in _parts(table))])
    block = spans["block"].to_numpy()
    rows = _dealt(spans, block, int(block.max(initial=-1)) + 1)
    return pa.table({"block": pa.array([b for b, _ in rows], pa.int32()), "spans": pa.array([_packed(part) for _, part in rows], pa.binary())})


def _cut(group: pa.Table, spans: pa.Table) -> pa.Table:
    """Each text of a block without its spans."""
    ids = group["id"].to_pylist()
    removed = {i: [] for i in ids}
    if spans.num_rows:
        found = pa.concat_tables(_unpacked(part) for part in spans["spans"]).sort_by([("id", "ascending"), ("start", "ascending")])
        for i, start, stop in zip(*(found[c].to_pylist() for c in ("id", "start", "stop")), strict=True):
            own = removed[i]
            if own and start <= own[-1]["stop"]:
                own[-1]["stop"] = max(own[-1]["stop"], stop)
            else:
                own.append({"start": start, "stop": stop})
    kept, sizes = [], []
    for i, text in zip(ids, group["text"], strict=True):
        text = text.as_buffer()
        edges = [0, *(edge for s in removed[i] for edge in (s["start"], s["stop"])), len(text)]
        kept.append(b"".join(memoryview(text)[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)))
        sizes.append(len(text))
    return pa.table({"id": group["id"], "n_bytes": pa.array(sizes, pa.int64()),
                     "removed": pa.array([removed[i] for i in ids], pa.list_(pa.struct({"start": pa.int64(), "stop": pa.int64()}))),
                     "kept": pa.array(kept, pa.binary())})


def _dealt(table: pa.Table, to: np.ndarray, n: int) -> list[tuple[int, pa.Table]]:
    """Rows of a table by the number each goes to."""
    table = table.take(pa.array(np.argsort(to, kind="stable")))
    ends = np.cumsum(np.bincount(to, minlength=n)) if len(to) else np.zeros(n, int)
    return [(int(s), table.slice(first, last - first)) for s, (first, last) in enumerate(zip([0, *ends[:-1]], ends)) if last > first]


def _packed(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 3))) as out:
        out.write_table(table.combine_chunks())
    return sink.getvalue().to_pybytes()


def _unpacked(value: pa.Scalar) -> pa.Table:
    return pa.ipc.open_stream(value.as_buffer()).read_all()


def _anchor_bytes(length: int) -> int:
    """Bytes of an anchor. Longer ones are shared by fewer documents, shorter ones by more strings."""
    return max(length // 3, 1)


def _places(length: int) -> int:
    """Places that an anchor can have in a string."""
    return length - _anchor_bytes(length) + 1


def _hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hash of the anchor that starts at each byte, for strings of ``length`` bytes."""
    part = (data.astype(np.uint64) + np.uint64(1)) * ODD
    part ^= part >> np.uint64(29)
    size = 1
    while size < _anchor_bytes(length):
        step = min(size, _anchor_bytes(length) - size)
        part = part[:-step] * ODD ^ part[step:]
        part ^= part >> np.uint64(31)
        size += step
    part *= ODD
    part ^= part >> np.uint64(29)
    return part


def _anchors(data: np.ndarray, length: int) -> np.ndarray:
    """Least hash of an anchor's bytes within each string of ``length`` bytes."""
    places, part = _places(length), _hashes(data, length)
    size = 1
    while 2 * size <= places:
        part = np.minimum(part[:-size], part[size:])
        size *= 2
    return np.minimum(part[:size - places], part[places - size:]) if size < places else part


def _bytes(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All values of a column as one array, and where each begins and the last ends."""
    values = column.combine_chunks().cast(pa.large_binary())
    if not len(values):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    edges = np.frombuffer(values.buffers()[1], np.int64)[values.offset:values.offset + len(values) + 1]
    data = np.frombuffer(values.buffers()[2] or b"", np.uint8)[edges[0]:edges[-1]]
    return data, edges - edges[0]


def _runs(data: np.ndarray, edges: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of strings with one anchor within texts: start, number of strings, anchor."""
    starts, anchors = [np.empty(0, np.int64)], [np.empty(0, np.uint32)]
    # Strings across the end of a text do not count, so runs end before them.
    breaks = np.unique(np.concatenate([edges, edges - length + 1]))
    strings = max(len(data) - length + 1, 0)
    for first in range(0, strings, HASHED_BYTES):
        anchor = _anchors(data[first:first + HASHED_BYTES + length - 1], length)
        new = np.ones(len(anchor), bool)
        new[1:] = anchor[1:] != anchor[:-1]
        new[breaks[slice(*np.searchsorted(breaks, [first, first + len(anchor)]))] - first] = True
        start = np.flatnonzero(new)
        starts.append(start + first)
        anchors.append((anchor[start] >> np.uint64(32)).astype(np.uint32))
    start = np.concatenate(starts)
    count = np.diff(start, append=strings)
    inside = edges[np.minimum(np.searchsorted(edges, start, "right"), len(edges) - 1)] - start >= length
    return start[inside], count[inside], np.concatenate(anchors)[inside]


def _singled_out(data: np.ndarray, start: np.ndarray, count: np.ndarray, anchor: np.ndarray, frequent: np.ndarray,
                 length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Replace runs around frequent anchors by their single strings, each an anchor of its own."""
    often = np.isin(anchor, frequent)
    if not often.any():
        return start, count, anchor
    n = count[often]
    each = np.repeat(start[often] - np.cumsum(n) + n, n) + np.arange(n.sum())
    own = np.zeros(len(each), np.uint64)
    for i in range(length):
        own = (own ^ data[each + i]) * ODD
        own ^= own >> np.uint64(31)
    return (np.append(start[~often], each), np.append(count[~often], np.ones(len(each), np.int64)),
            np.append(anchor[~often], (own >> np.uint64(32)).astype(np.uint32)))


def _pieces(group: pa.Table, data: np.ndarray, edges: np.ndarray, start: np.ndarray, count: np.ndarray, anchor: np.ndarray,
            length: int) -> pa.Table:
    """Pieces of text with their block, document, place and anchor."""
    doc = np.searchsorted(edges, start, "right") - 1
    sizes = count + length - 1
    ends = np.append(0, np.cumsum(sizes))
    return pa.table({
        "anchor": anchor, "block": group["block"].take(pa.array(doc)), "id": group["id"].take(pa.array(doc)), "start": start - edges[doc],
        "text": _binary(data[np.repeat(start - ends[:-1], sizes) + np.arange(ends[-1])], ends)})


def _binary(data: np.ndarray, edges: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(pa.large_binary(), len(edges) - 1, [None, pa.py_buffer(edges.astype(np.int64)), pa.py_buffer(data)])


def _sizes(table: pa.Table) -> np.ndarray:
    return pa.compute.binary_length(table["text"]).to_numpy()


def _spans(pieces: pa.Table, start: np.ndarray, stop: np.ndarray) -> pa.Table:
    """Spans in the documents of these pieces."""
    return pa.table({"block": pieces["block"], "id": pieces["id"], "start": pa.array(start, pa.int64()), "stop": pa.array(stop, pa.int64())})


def _first_copies(table: pa.Table) -> tuple[pa.Table, pa.Table]:
    """Pieces less those that a document with a smaller id has as well, and the spans of the latter."""
    if not table.num_rows:
        return table, _spans(table, [], [])
    same = table["text"].combine_chunks().dictionary_encode().indices.to_numpy()
    ids = table["id"].to_numpy()
    smallest = np.full(same.max() + 1, np.iinfo(np.int64).max)
    np.minimum.at(smallest, same, ids)
    copy = ids > smallest[same]
    copies = table.filter(pa.array(copy))
    start = copies["start"].to_numpy()
    return table.filter(pa.array(~copy)), _spans(copies, start, start + _sizes(copies))


def _shared(table: pa.Table) -> pa.Table:
    """Pieces whose anchor more than one document has, in order of anchor."""
    table = table.take(pa.array(np.argsort(table["anchor"].to_numpy(), kind="stable")))
    anchor, ids = table["anchor"].to_numpy(), table["id"].to_numpy()
    new = np.flatnonzero(np.append(True, anchor[1:] != anchor[:-1])[:len(anchor)])
    if not len(new):
        return table
    several = np.minimum.reduceat(ids, new) < np.maximum.reduceat(ids, new)
    return table.filter(pa.array(np.repeat(several, np.diff(new, append=len(anchor)))))


def _alike_beside_anchor(table: pa.Table, length: int) -> pa.Table:
    """Pieces that may share a string with another document: those with the same bytes before or after their anchor.

    A string is longer than its anchor, and at least half of its other bytes are on one side. ``table`` has
    all pieces of its anchors.
    """
    data, edges = _bytes(table["text"])
    ids, anchor, size = table["id"].to_numpy(), table["anchor"].to_numpy(), _anchor_bytes(length)
    half = (length - size + 1) // 2
    hashes = (_hashes(data, length) >> np.uint64(32)).astype(np.uint32)
    at = np.flatnonzero(hashes == np.repeat(anchor, np.diff(edges))[:len(hashes)])
    piece = np.searchsorted(edges, at, "right") - 1
    inside = at + size <= edges[piece + 1]
    at, piece = at[inside], piece[inside]
    # Strings that were dealt out singly have another anchor than one of their parts, and stay.
    alike = np.ones(table.num_rows, bool)
    alike[piece] = False
    for start in (at - half, at + size):
        fits = (start >= edges[piece]) & (start + half <= edges[piece + 1])
        near, of = start[fits], piece[fits]
        if not len(of):
            continue
        key = anchor[of].astype(np.uint64)
        for i in range(half):
            key = (key ^ data[near + i]) * ODD
            key ^= key >> np.uint64(31)
        order = np.argsort(key)
        key, of = key[order], of[order]
        new = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
        several = np.minimum.reduceat(ids[of], new) < np.maximum.reduceat(ids[of], new)
        alike[of[np.repeat(several, np.diff(new, append=len(of)))]] = True
    return table.filter(pa.array(alike))


def _parts(table: pa.Table) -> Iterator[pa.Table]:
    """Slices of about ``SORTED_BYTES``; pieces with one anchor stay together."""
    anchor = table["anchor"].to_numpy()
    size = np.cumsum(_sizes(table))
    new = np.append(np.flatnonzero(anchor[1:] != anchor[:-1]) + 1, len(anchor))
    first = 0
    while first < len(anchor):
        before = size[first - 1] if first else 0
        fits = new[(new > first) & (size[new - 1] - before <= SORTED_BYTES)]
        last = fits[-1] if len(fits) else new[np.searchsorted(new, first, "right")]
        yield table.slice(first, last - first)
        first = last


def _repeated(table: pa.Table, length: int) -> pa.Table:
    """Spans of the strings in these pieces that a document with a smaller id has as well."""
    data, edges = _bytes(table["text"])
    sizes = np.diff(edges)
    whole = Text(data)
    order = suffix_array(whole)
    new = common_prefixes(whole, order, length)[order] < length
    new[0] = True
    # Suffixes with less than a string left in their piece do not count.
    last = np.iinfo(np.int64).max
    ids = np.repeat(table["id"].to_numpy(), sizes)
    inside = np.arange(len(data)) <= np.repeat(edges[1:] - length, sizes)
    group = np.flatnonzero(new)
    smallest = np.minimum.reduceat(np.where(inside, ids, last)[order], group)
    repeated = np.empty(len(data), bool)
    repeated[order] = ids[order] > np.repeat(smallest, np.diff(group, append=len(data)))
    repeated &= inside
    # Runs of repeated strings, each within one piece.
    border = np.zeros(len(data) + 1, bool)
    border[edges] = True
    border[1:-1] |= repeated[1:] != repeated[:-1]
    first = np.flatnonzero(border)
    first, end = first[:-1], first[1:]
    first, end = first[repeated[first]], end[repeated[first]]
    piece = np.searchsorted(edges, first, "right") - 1
    start = table["start"].to_numpy()[piece] + first - edges[piece]
    return _spans(table.take(pa.array(piece)), start, start + end - first + length - 1)

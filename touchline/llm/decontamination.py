"""Benchmark passages in training documents: find them, and remove them."""

from __future__ import annotations

import re
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.columns import arrow_function
from touchline.session import checkpoint_root

#: Words of lower-cased UTF-8: digits, a-z and every character beyond ASCII.
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")

#: Benchmark text sent to the tasks at a time.
BLOCK_BYTES = 32 << 20

HITS = "array<struct<item:string, first:int, last:int>>"


class BenchmarkWindows:
    """The windows of some benchmark items, looked up by their words' numbers."""

    def __init__(self, items: list[tuple[str | None, str | None]], window: int) -> None:
        self.numbers: dict[bytes, int] = {}
        self.items: dict[bytes, set[str | None]] = {}
        self.sizes: set[int] = set()
        for item, text in items:
            words = WORD.findall((text or "").encode().lower())
            if not words:
                continue
            ids = np.array([self.numbers.setdefault(w, len(self.numbers) + 1) for w in words], np.int32)
            size = min(window, len(words))
            self.sizes.add(size)
            for i in range(len(words) - size + 1):
                self.items.setdefault(ids[i:i + size].tobytes(), set()).add(item)

    def hits(self, words: list[bytes]) -> list[tuple[str | None, int, int]]:
        """Item, first and last word of every window of ``words`` that occurs in an item."""
        ids = np.fromiter(map(self.numbers.get, words, repeat(0)), np.int32, len(words))
        known = np.concatenate([[0], np.cumsum(ids > 0)])
        found = []
        for size in sorted(self.sizes):
            # Only windows made of benchmark words alone can be one of an item.
            for i in np.flatnonzero(known[size:] - known[:-size] == size).tolist():
                for item in self.items.get(ids[i:i + size].tobytes(), ()):
                    found.append((item, i, i + size - 1))
        return found


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, window: int = 10,
                   text_col: str = "text", item_col: str = "item_id",
                   item_text_col: str = "text") -> DataFrame:
    """Add ``n_words`` and ``hits``: each place where a benchmark window occurs.

    They take the place of columns of the same names; all others stay.

    A window is ``window`` consecutive words of an item, or a whole shorter item;
    words are compared with A-Z lower-cased. A hit names the item and the first
    and last word, counted from 0. NULL texts have no words and no hits, and an
    empty benchmark gives no hits. The benchmark goes to every task as a hash
    set; one beyond ``BLOCK_BYTES`` is sent in blocks, each scan adding its hits.
    """
    items = benchmark.select(F.col(item_col).cast("string").alias("item"),
                             F.col(item_text_col).alias("text"))
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = total // BLOCK_BYTES + 1
    kept = [F.col(f"`{c}`") for c in docs.columns if c not in ("n_words", "hits")]
    text = F.col(f"`{text_col}`")
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).collect()
        scanned = _scan(text, BenchmarkWindows([tuple(r) for r in rows], window))
        if block:
            # Cutting the plan here keeps one block of the benchmark in a task's memory.
            checkpoint_root(docs.sparkSession)
            docs = docs.checkpoint()
        docs = docs.select(F.struct(*kept).alias("row"), scanned.alias("scan"), *(["hits"] if block else []))
        new = F.col("scan.hits")
        docs = docs.select("row.*", F.col("scan.n_words").alias("n_words"),
                           (F.concat("hits", new) if block else new).alias("hits"))
    return docs


def _scan(text: Column, windows: BenchmarkWindows) -> Column:
    hit = pa.struct([("item", pa.string()), ("first", pa.int32()), ("last", pa.int32())])

    def prepare():
        def evaluate(texts: pa.Array) -> pa.Array:
            counts, hits = [], []
            for value in texts.cast(pa.binary()).to_pylist():
                words = WORD.findall(value.lower()) if value else []
                counts.append(len(words))
                hits.append([{"item": i, "first": a, "last": b} for i, a, b in windows.hits(words)]
                            if words else [])
            return pa.StructArray.from_arrays([pa.array(counts, pa.int64()), pa.array(hits, pa.list_(hit))],
                                              names=["n_words", "hits"])
        return evaluate

    return arrow_function(f"n_words bigint, hits {HITS}", prepare)(text)


def hit_words(hits: Column | str = "hits") -> Column:
    """Number of words that lie inside any hit."""
    hits = F.col(hits) if isinstance(hits, str) else hits
    places = F.flatten(F.transform(hits, lambda h: F.sequence(h["first"], h["last"])))
    return F.when(F.size(hits) == 0, F.lit(0)).otherwise(F.size(F.array_distinct(places))).cast("bigint")


def hit_items(hits: Column | str = "hits") -> Column:
    """Distinct ids of the items that occur, sorted as strings; items without id are left out."""
    hits = F.col(hits) if isinstance(hits, str) else hits
    return F.array_sort(F.array_distinct(F.array_compact(F.transform(hits, lambda h: h["item"]))))


def remove_hit_spans(text: Column | str, hits: Column | str) -> Column:
    """The text without the words of its hits and what stands between them.

    Overlapping and touching hits form one span. A NULL text stays NULL.
    """
    def cut(value: bytes, hits: list[dict]) -> bytes:
        words = [m.span() for m in WORD.finditer(value.lower())]
        parts, at = [], 0
        covered = np.zeros(len(words) + 2, bool)
        for h in hits:
            covered[h["first"] + 1:h["last"] + 2] = True
        edges = np.flatnonzero(covered[1:] != covered[:-1])
        for first, end in zip(edges[::2].tolist(), edges[1::2].tolist(), strict=True):
            parts.append(value[at:words[first][0]])
            at = words[end - 1][1]
        return b"".join([*parts, value[at:]])

    def evaluate(texts: pa.Array, hits: pa.Array) -> pa.Array:
        return pa.array([cut(t, h) if t and h else t for t, h in
                         zip(texts.cast(pa.binary()).to_pylist(), hits.to_pylist(), strict=True)],
                        pa.binary()).cast(pa.string())

    return F.arrow_udf(evaluate, "string")(text, hits)


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 10,
                        spans_only: bool = False, text_col: str = "text") -> DataFrame:
    """Drop documents with a benchmark hit or, with ``spans_only``, just the hit words.

    Columns stay as they are.
    """
    # As fields of one column, the documents' own columns meet no column added here.
    found = benchmark_hits(docs.select(F.struct("*").alias("row"), F.col(f"`{text_col}`").alias("text")), benchmark, window)
    if not spans_only:
        return found.where(F.size("hits") == 0).select("row.*")
    cleaned = F.when(F.size("hits") == 0, F.col("text")).otherwise(remove_hit_spans("text", "hits"))
    return found.select(*[(cleaned if c == text_col else F.col("row")[c]).alias(c) for c in docs.columns])

"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits, one majority vote per bit over the hashes of the
document's word shingles. Documents link when their fingerprints differ in few
bits, and every group of linked documents gets one id.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.columns import arrow_function
from touchline.llm.graph import connected_components
from touchline.llm.hamming import fingerprint_links
from touchline.session import checkpoint_root

#: Shingle hashes voted on at a time, which bounds the memory for long texts.
VOTES_AT_ONCE = 8192


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """The fingerprint of one UTF-8 text as a signed 64-bit integer.

    Only A-Z are lower-cased and only ASCII white space separates words. A text
    of fewer words than a shingle is one shingle; without words it is 0.
    """
    words = text.lower().split() if text else []
    if not words:
        return 0
    size = min(shingle_words, len(words))
    n = len(words) - size + 1
    shingles = map(b" ".join, zip(*(words[i:] for i in range(size)), strict=False))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), np.uint64, n)
    votes = np.zeros(64, np.int64)
    for i in range(0, n, VOTES_AT_ONCE):
        octets = hashes[i:i + VOTES_AT_ONCE].view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > n, bitorder="little").view(np.int64)[0])


def simhash(text: Column | str, shingle_words: int = 3) -> Column:
    """Fingerprints of a text column as BIGINT; NULL counts as no words."""
    def prepare():
        def evaluate(texts: pa.Array) -> pa.Array:
            return pa.array([fingerprint(t, shingle_words)
                             for t in texts.cast(pa.binary()).to_pylist()], pa.int64())
        return evaluate

    return arrow_function("bigint", prepare)(text)


def group_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2,
                          id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, ``fingerprint`` and ``component_id``.

    Fingerprints link at ``max_bits`` (0 to 2) or fewer differing bits;
    ``component_id`` is the smallest id reachable over links, the document's
    own included. Equal texts share one fingerprint, so copies are compared
    once whatever their number. Texts without words share the fingerprint 0.
    Rows repeated under one id count as one document, and a row without id
    gets its group's id. An empty table gives no rows.
    """
    checkpoint_root(docs.sparkSession)
    prints = docs.select(F.col(id_col), simhash(F.col(text_col), shingle_words)
                         .alias("fingerprint")).checkpoint()
    classes = prints.groupBy("fingerprint").agg(F.min(id_col).alias("_first"))
    links = fingerprint_links(classes.select("fingerprint"), max_bits)
    groups = connected_components(links, "a", "b").withColumnRenamed("node", "fingerprint")
    named = groups.join(classes, "fingerprint").groupBy("component").agg(F.min("_first").alias("_group"))
    named = classes.join(groups.join(named, "component"), "fingerprint", "left").select(
        "fingerprint", F.coalesce("_group", "_first").alias("component_id"))
    return prints.join(named, "fingerprint").select(id_col, "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2,
                         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without those that have a near duplicate of smaller id.

    Columns stay as they are. Of each group the document with the smallest id
    stays; rows without an id stay too.
    """
    extra = group_near_duplicates(docs, shingle_words, max_bits, id_col, text_col).where(
        F.col(id_col) != F.col("component_id")).select(id_col)
    return docs.join(extra, id_col, "left_anti").select(*docs.columns)

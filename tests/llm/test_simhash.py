from itertools import combinations

import pytest
import xxhash
from pyspark.sql import functions as F
from rows import TEXTS, documents, empty

from touchline.llm import hamming
from touchline.llm.simhash import drop_near_duplicates, group_near_duplicates


def plain_fingerprint(text):
    words = [w for w in __import__("re").findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())]
    grams = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints, bits):
    group = {i: i for i in prints}

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for a, b in combinations(sorted(prints), 2):
        if (prints[a] ^ prints[b]).bit_count() <= bits:
            group[max(root(a), root(b))] = min(root(a), root(b))
    return {i: root(i) for i in prints}


def test_fingerprints_and_groups_equal_a_plain_computation(spark):
    found = {r.doc_id: r for r in group_near_duplicates(documents(spark)).collect()}
    prints = {i: plain_fingerprint(t) for i, t in enumerate(TEXTS)}
    assert {i: r.fingerprint & (1 << 64) - 1 for i, r in found.items()} == prints
    assert {i: r.component_id for i, r in found.items()} == plain_groups(prints, 2)


@pytest.mark.parametrize("bits", [0, 1, 2])
@pytest.mark.parametrize("paired", [64, 2])
def test_links_connect_what_a_comparison_of_all_pairs_connects(spark, monkeypatch, bits, paired):
    monkeypatch.setattr(hamming, "PAIRED_POSTINGS", paired)
    base = 0x9D3FA1C5E7024B68
    values = {base} | {base ^ 1 << i for i in (0, 9, 33, 63)} | {base ^ 3 << i for i in range(0, 62, 7)}
    values |= {base ^ 7 << i for i in (2, 30, 50)} | {base ^ 0xFF << 20, 0, 1, 5, 21, 85}
    prints = dict(enumerate(sorted(values)))
    rows = [(v - (1 << 64) * (v >> 63),) for v in prints.values()]
    links = hamming.fingerprint_links(spark.createDataFrame(rows, "fingerprint bigint"), bits).collect()
    number = {v: i for i, v in prints.items()}
    group = {i: i for i in prints}
    for a, b in [(number[a & (1 << 64) - 1], number[b & (1 << 64) - 1]) for a, b in links]:
        assert (prints[a] ^ prints[b]).bit_count() <= bits
        low, high = sorted((group[a], group[b]))
        group = {i: low if g == high else g for i, g in group.items()}
    assert group == plain_groups(prints, bits)


def test_one_document_of_each_group_stays_with_all_its_columns(spark):
    docs = documents(spark).withColumn("fingerprint", F.lit("mine")).withColumn("component_id", F.lit(None))
    left = drop_near_duplicates(docs)
    assert left.columns == docs.columns
    prints = {i: plain_fingerprint(t) for i, t in enumerate(TEXTS)}
    groups = plain_groups(prints, 2)
    assert {r.doc_id for r in left.collect()} == {i for i, g in groups.items() if i == g}


def test_empty_table_and_rows_without_id(spark):
    assert group_near_duplicates(empty(spark)).count() == 0
    rows = [(None, "a b c d"), (7, "a b c d"), (7, "a b c d"), (None, "x y z w")]
    found = group_near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted((r.doc_id or -1, r.component_id or -1) for r in found) == [(-1, -1), (-1, 7), (7, 7), (7, 7)]

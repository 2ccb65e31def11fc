import random

import pyarrow as pa
import pytest
from rows import documents, empty

from touchline.llm import passages


def plain(texts, length):
    """Removed runs and kept bytes of each document, by listing every string."""
    first = {}
    for doc, text in sorted(texts.items()):
        for i in range(len(text) - length + 1):
            first.setdefault(text[i:i + length], doc)
    result = {}
    for doc, text in texts.items():
        gone = [False] * len(text)
        for i in range(len(text) - length + 1):
            if first[text[i:i + length]] < doc:
                gone[i:i + length] = [True] * length
        spans = [i for i in range(len(text) + 1) if (i > 0 and gone[i - 1]) != (i < len(text) and gone[i])]
        result[doc] = (len(text), list(zip(spans[::2], spans[1::2])), bytes(b for b, g in zip(text, gone) if not g))
    return result


def found(df):
    return {r.doc_id: (r.n_bytes, [tuple(s) for s in r.removed], bytes(r.kept)) for r in df.collect()}


def made_up(seed, docs):
    pick = random.Random(seed)
    words = ["".join(pick.choice("abcdeé") for _ in range(pick.randint(1, 9))) for _ in range(300)]
    shared = [" ".join(pick.choices(words, k=25)) for _ in range(6)]
    texts = []
    for _ in range(docs):
        parts = [pick.choice(shared)[pick.randint(0, 30):pick.randint(40, 200)] if pick.random() < 0.4
                 else " ".join(pick.choices(words, k=pick.randint(0, 30))) for _ in range(pick.randint(0, 8))]
        texts.append(pick.choice(texts) if texts and pick.random() < 0.1 else pick.choice(["", " ", "\n"]).join(parts))
    return texts


@pytest.mark.parametrize("length", [50, 8, 1])
def test_removed_bytes_equal_a_list_of_all_strings(spark, monkeypatch, length):
    texts = made_up(length, 250) + [None, "", "x" * 400, "x" * 49, "x" * 50, "0123456789" * 60, "y" + "0123456789" * 30]
    rows = documents(spark, texts).repartition(5)
    want = plain({i: (t or "").encode() for i, t in enumerate(texts)}, length)
    assert found(passages.drop_repeated_passages(rows, length)) == want


def test_frequent_anchors_and_many_shards_change_nothing(spark, monkeypatch):
    for name, value in {"BLOCK_BYTES": 10_000, "SORTED_BYTES": 3_000, "MOST_PIECES": 20, "HASHED_BYTES": 700}.items():
        monkeypatch.setattr(passages, name, value)
    line = "This line stands in a great many documents and always says the same thing. "
    texts = made_up(9, 200) + [f"{i * 7919} {line}{i * 104729}" for i in range(150)]
    rows = documents(spark, texts).repartition(7)
    assert found(passages.drop_repeated_passages(rows)) == plain({i: t.encode() for i, t in enumerate(texts)}, 50)


def test_texts_that_share_a_phrase_shorter_than_a_string_are_not_sorted():
    pick = random.Random(2)
    own = lambda: bytes(pick.choices(b"abcdefghijklmnopqrstuvwxyz", k=60))
    texts = [own() + b"this phrase is in every text" + own() for _ in range(50)]
    texts.append(texts[0][20:])
    group = pa.table({"id": range(51), "block": [0] * 51, "text": pa.array(texts, pa.binary())})
    data, edges = passages._bytes(group["text"])
    shared = passages._shared(passages._pieces(group, data, edges, *passages._runs(data, edges, 50), 50))
    assert len(set(shared["id"].to_pylist())) > 10
    assert set(passages._alike_beside_anchor(shared, 50)["id"].to_pylist()) == {0, 50}


def test_odd_texts_other_columns_and_an_empty_table(spark):
    rows = documents(spark)
    want = plain({r.doc_id: (r.text or "").encode() for r in rows.collect()}, 50)
    clashing = rows.selectExpr("*", "1 AS id", "'mine' AS removed", "2 AS start", "3 AS spans", "4 AS kept")
    assert found(passages.drop_repeated_passages(clashing)) == want
    assert passages.drop_repeated_passages(empty(spark)).collect() == []

import os
import random
from collections import Counter
from itertools import combinations

import pyarrow as pa
from pyspark.sql import functions as F
from rows import PASSAGE, TEXTS, documents, empty

from touchline.llm import lines as operator
from touchline.llm.lines import drop_repeated_lines

LONG = " ".join(f"word{i}" for i in range(400))
LINES = [f"{LONG}\nshort line\n{PASSAGE}", f"first\n  SHORT line \n{LONG.replace('word77', 'word78')}\n\nlast",
         f"{PASSAGE}\n{PASSAGE}\n\n", "short line", " ".join(reversed(LONG.split())), LONG.replace("word5 ", "")]


def distance(a, b):
    # Equal ends do not change the distance.
    start = len(os.path.commonprefix([a, b]))
    a, b = a[start:], b[start:]
    end = len(os.path.commonprefix([a[::-1], b[::-1]]))
    a, b = a[:len(a) - end], b[:len(b) - end]
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def similar(x, y):
    most = 0.2 * max(len(x), len(y))
    # Each edit mends one surplus character of either line at most.
    surplus = max((Counter(x) - Counter(y)).total(), (Counter(y) - Counter(x)).total())
    return x == y or surplus <= most and distance(x, y) <= most


def plain(texts):
    """Compare all lines in pairs and keep the first of each connected group."""
    lines = {(i, n): line.lower().strip(" ") for i, t in enumerate(texts) for n, line in enumerate((t or "").split("\n"))
             if line.strip(" ")}
    group = {x: x for x in lines}
    for a, b in combinations(sorted(lines), 2):
        if similar(lines[a], lines[b]):
            low, high = sorted((group[a], group[b]))
            group = {k: low if g == high else g for k, g in group.items()}
    return {i: t if t is None else "\n".join(line for n, line in enumerate(t.split("\n"))
                                             if group.get((i, n), (i, n)) == (i, n)) for i, t in enumerate(texts)}


def test_kept_lines_equal_a_comparison_of_all_pairs(spark, monkeypatch):
    texts = [*LINES, *[t for t in TEXTS if len(t or "") < 1000]]
    docs = documents(spark, texts)
    want = plain(texts)
    assert want[5] == "" and want[4] == texts[4]
    for paired in (64, 1):
        monkeypatch.setattr(operator, "PAIRED_LINES", paired)
        assert {r.doc_id: r.text for r in drop_repeated_lines(docs).collect()} == want


def test_lines_that_differ_in_a_word_date_or_number_are_found(spark):
    pick = random.Random(5)
    word = lambda: "".join(pick.choices("abcdefghijklmnopqrstuvwxyz", k=pick.randint(3, 9)))
    texts = []
    for i in range(200):
        words = [word() for _ in range(pick.randint(8, 40))]
        texts.append(" ".join(words))
        words[pick.randrange(len(words))] = ("2024-05-17", str(i), word())[i % 3]
        texts.append(" ".join(words))
    pairs = [i for i in range(1, len(texts), 2) if similar(texts[i - 1], texts[i])]
    removed = {r.doc_id for r in drop_repeated_lines(documents(spark, texts)).where("n_removed = 1").collect()}
    assert len(pairs) > 180 and removed <= set(pairs) and len(removed) >= 0.97 * len(pairs)


def test_similar_lines_are_found_beside_an_unlike_first_line(spark):
    texts = ["| a | b |", "| quarterly-revenue | 10 |", "| quarterly-revenue | 11 |"]
    assert [r.n_removed for r in drop_repeated_lines(documents(spark, texts)).orderBy("doc_id").collect()] == [0, 0, 1]


def test_pairs_are_found_among_many_lines_that_share_most_words(spark):
    pick = random.Random(7)
    shared = " ".join(f"common{i}" for i in range(12))
    texts = []
    for _ in range(80):
        own = "".join(pick.choices("abcdefghijklmnopqrstuvwxyz", k=70))
        texts += [f"{shared} {own}", f"{shared} {own[:-1]}"]
    left = drop_repeated_lines(documents(spark, texts)).orderBy("doc_id").collect()
    assert [r.n_removed for r in left] == [0, 1] * 80


def test_unlike_lines_that_end_in_a_sign_share_no_key():
    # Made-up table rows; the last sign leaves an empty word.
    rows = [" | ".join(f"{name}{i}" for i in range(12)) + " |" for name in ("red", "green", "blue")]
    keys = [set(x) for x in operator.line_keys(pa.array(rows + ["\0\0\0 first", "\0\0\0 other text"])).to_pylist()]
    assert all(a.isdisjoint(b) for a, b in combinations(keys, 2))


def test_distance_within_a_limit_equals_the_whole_table():
    pick = random.Random(3)
    for _ in range(300):
        x = "".join(pick.choices("abc", k=pick.randint(0, 90)))
        y = x[4:40] + "b" + x[44:] if pick.random() < 0.6 else "".join(pick.choices("abc", k=pick.randint(0, 90)))
        found = distance(x, y)
        assert [operator.within_distance(x, y, most) for most in (found - 1, found, found + 1)] == [False, True, True]


def test_counts_columns_and_missing_ids(spark):
    rows = [(1, "a b\na b\n", 5), (None, "a b\nc d", 6), (3, None, 7), (4, LONG * 60, 8), (5, "x y\nz z", 0), (5, "x y\nz z", 0),
            (6, "z z\nx", 0)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, n_removed int").withColumn("words", F.lit("mine"))
    found = {r.doc_id: (r.n_lines, r.n_removed) for r in drop_repeated_lines(docs).collect()}
    assert found == {1: (3, 1), None: (2, 0), 3: (0, 0), 4: (1, 0), 5: (2, 0), 6: (2, 1)}
    assert drop_repeated_lines(empty(spark)).count() == 0

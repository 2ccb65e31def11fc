import math
import random

import pytest
from pyspark.sql import functions as F

from touchline.llm import topk


def plain(vectors, every, k):
    found = set()
    for q, x in vectors.items():
        if q % every == 0:
            best = sorted((-sum(a * b for a, b in zip(x, y, strict=True)), i)
                          for i, y in vectors.items() if i != q and len(x) == len(y))
            found |= {(q, n, i, -s) for n, (s, i) in enumerate(best[:k], 1)}
    return found


@pytest.mark.parametrize("bins, at_once", [(1024, 2048), (4, 3)])
def test_results_equal_a_full_sort_with_ties_in_order_of_id(spark, monkeypatch, bins, at_once):
    monkeypatch.setattr(topk, "BINS", bins)
    monkeypatch.setattr(topk, "QUERIES_AT_ONCE", at_once)
    pick = random.Random(4)
    rows = {i: [pick.uniform(-1.5, 1.5) for _ in range(6)] for i in range(150)}
    rows |= {i: rows[9] for i in range(150, 190)} | {190: [0.0] * 6, 191: [9.0] * 3, 200: [1.0] * 3}
    odd = {300: None, 310: [None, *[1.0] * 5], 320: [math.nan] * 6, 330: [math.inf, *[1.0] * 5]}
    vectors = spark.createDataFrame(list((rows | odd).items()), "vec_id bigint, embedding array<double>").select(
        "vec_id", topk.whole_components("embedding").alias("vector"))
    found = topk.top_k(vectors, vectors.where("vec_id % 10 = 0"), 5)
    whole = {i: [math.floor(256 * x) for x in v] for i, v in rows.items()}
    assert {tuple(r) for r in found.collect()} == plain(whole, 10, 5)


def test_no_vectors_and_a_lone_query(spark):
    one = spark.createDataFrame([(0, [1, 2])], "vec_id bigint, vector array<bigint>")
    assert topk.top_k(one, one).count() == 0
    assert topk.top_k(one.where(F.lit(False)), one).count() == 0

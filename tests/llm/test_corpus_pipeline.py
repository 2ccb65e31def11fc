import hashlib
import os

import pytest
from pyspark.sql import functions as F
from touchline.llm.topk import top_k

#: Names that the operators give to columns of their own.
CLASHING = ["toxic", "low_quality", "_p", "hits", "n_words", "scan", "_scan", "id", "_id", "_removed", "row", "line",
            "n_lines", "n_removed", "fingerprint", "component_id"]


@pytest.fixture(scope="module")
def root():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def test_empty_vectors_take_no_part_in_a_search(spark):
    vectors = spark.createDataFrame([(1, [1, 2]), (2, []), (3, [3, 1]), (4, None)], "vec_id bigint, vector array<bigint>")
    assert [tuple(r) for r in top_k(vectors, vectors, 2).orderBy("query_id").collect()] == [(1, 1, 3, 5), (3, 1, 1, 5)]

"""Exact top-k search by inner product, with thresholds found from score histograms."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.session import work_dir

#: Queries scored in one pass over the vectors, and vectors scored at a time.
QUERIES_AT_ONCE, VECTORS_AT_ONCE = 2048, 1024

#: Bins into which a pass divides each query's remaining range of scores.
BINS = 1 << 10


def whole_components(vector: Column | str, scale: int = 256) -> Column:
    """Each component times ``scale``, rounded down, as an array of BIGINT.

    NULL if the vector is NULL or has a component that is NULL or not finite.
    """
    vector = F.col(vector) if isinstance(vector, str) else vector
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.when(sound, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5, id_col: str = "vec_id",
          vector_col: str = "vector") -> DataFrame:
    """The ``k`` vectors of highest inner product for each query, itself excluded.

    Vectors are arrays of whole numbers, so scores are exact; sums must stay
    below 2**53. Returns ``query_id``, ``rank`` from 1, the vector's id and
    ``score``; ties go to the smaller id, and a query with fewer than ``k``
    candidates gets all of them. NULL and empty vectors take no part; a vector of another
    length than the query is no candidate. Queries are taken in blocks, each sent
    to all tasks. Passes over the vectors count scores in ever finer bins until
    the k-th score of every query is known. A last pass fetches what reaches it.
    """
    spark = vectors.sparkSession
    vectors = vectors.select(F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).alias("v")).dropna()
    queries = queries.select(F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).alias("v")).dropna().where(
        F.size("v") > 0)
    longest, lengths = vectors.agg(
        F.max(F.aggregate("v", F.lit(0.0), lambda n, x: n + x.cast("double") * x)),
        F.collect_set(F.size("v"))).first()
    out = work_dir(spark, "top_k")
    schema = f"query_id bigint, rank int, {id_col} bigint, score bigint"
    blocks = queries.count() // QUERIES_AT_ONCE + 1
    spark.createDataFrame([], schema).write.parquet(out)
    for size in sorted(lengths):
        same = vectors.where(F.size("v") == size)
        for block in range(blocks):
            rows = queries.where((F.size("v") == size) & (
                F.pmod(F.xxhash64("id"), F.lit(blocks)) == block)).toArrow()
            if rows.num_rows:
                _search(same, rows, float(longest), k).toDF("query_id", "rank", id_col, "score") \
                    .write.mode("append").parquet(out)
    return spark.read.schema(schema).parquet(out)


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)


def _scores(batches: Iterator[pa.RecordBatch], ids: np.ndarray, matrix: np.ndarray) \
        -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Vector ids and their scores under each query (columns); the query itself gets -inf."""
    for batch in batches:
        for start in range(0, batch.num_rows, VECTORS_AT_ONCE):
            part = batch.slice(start, VECTORS_AT_ONCE)
            own = part.column(0).to_numpy()
            scores = _matrix(part.column(1), matrix.shape[1]) @ matrix.T
            scores[own[:, None] == ids[None, :]] = -np.inf
            yield own, scores


def _search(vectors: DataFrame, queries: pa.Table, longest: float, k: int) -> DataFrame:
    ids = queries["id"].to_numpy()
    size = len(queries["v"][0])
    matrix = _matrix(queries["v"].combine_chunks(), size)
    # No score is beyond the product of the vectors' lengths.
    reach = np.ceil(np.sqrt((matrix ** 2).sum(axis=1) * longest)) + 1
    low, width = -reach, 2 * reach
    above = np.zeros(len(ids), np.int64)
    few = np.zeros(len(ids), bool)
    while True:
        step = np.maximum(1, np.ceil(width / BINS))
        counts = _histogram(vectors, ids, matrix, low, width, step, k)
        for q, (bins, n) in counts.items():
            order = np.argsort(-bins)
            total = above[q] + np.cumsum(n[order])
            reached = np.flatnonzero(total >= k)
            if not len(reached):
                few[q] = True
                continue
            at = reached[0]
            above[q] = total[at] - n[order][at]
            low[q] += bins[order][at] * step[q]
        few |= ~np.isin(np.arange(len(ids)), list(counts))
        if (step == 1).all():
            break
        width = step
    return _fetch(vectors, ids, matrix, np.where(few, -reach, low), k)


def _histogram(vectors: DataFrame, ids: np.ndarray, matrix: np.ndarray, low: np.ndarray, width: np.ndarray,
               step: np.ndarray, k: int) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Scores by bin for each query, from the top down to where any task has seen k.

    The k-th score of all tasks together is not below that of one task, so lower
    bins need no count and a task reports at most k bins for a query.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(ids), BINS + 1), np.int32)
        for _, scores in _scores(batches, ids, matrix):
            inside = (scores >= low) & (scores < low + width)
            row, q = np.nonzero(inside)
            bins = ((scores[row, q] - low[q]) // step[q]).astype(np.int64)
            np.add.at(counts.reshape(-1), q * (BINS + 1) + bins, 1)
        from_top = np.cumsum(counts[:, ::-1], axis=1)[:, ::-1]
        q, bins = np.nonzero((counts > 0) & (from_top - counts < k))
        yield pa.RecordBatch.from_arrays([pa.array(q, pa.int64()), pa.array(bins, pa.int64()),
                                          pa.array(counts[q, bins], pa.int64())], names=["q", "bin", "n"])

    found = vectors.mapInArrow(count, "q bigint, bin bigint, n bigint").groupBy("q", "bin").agg(
        F.sum("n").alias("n")).toArrow().sort_by("q")
    q, bins, n = (found[c].to_numpy() for c in ("q", "bin", "n"))
    starts = np.flatnonzero(np.diff(q, prepend=-1))
    ends = np.append(starts[1:], len(q))[:len(starts)]
    return {int(q[s]): (bins[s:e], n[s:e]) for s, e in zip(starts, ends, strict=True)}


def _fetch(vectors: DataFrame, ids: np.ndarray, matrix: np.ndarray, least: np.ndarray, k: int) -> DataFrame:
    """Rank what scores at least the k-th score; each task offers k per query at most."""
    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)]
        for own, scores in _scores(batches, ids, matrix):
            row, q = np.nonzero(scores >= least)
            kept = [np.concatenate(x) for x in zip(
                kept, (q, scores[row, q].astype(np.int64), own[row]), strict=True)]
            order = np.lexsort((kept[2], -kept[1], kept[0]))
            kept = [x[order] for x in kept]
            first = np.searchsorted(kept[0], kept[0])
            kept = [x[np.arange(len(x)) - first < k] for x in kept]
        yield pa.RecordBatch.from_arrays([pa.array(ids[kept[0]], pa.int64()), pa.array(kept[1], pa.int64()),
                                          pa.array(kept[2], pa.int64())], names=["query", "score", "id"])

    offered = vectors.mapInArrow(best, "query bigint, score bigint, id bigint")
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "id"))
    return offered.withColumn("place", place).where(F.col("place") <= k).select("query", "place", "id", "score")

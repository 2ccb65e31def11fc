"""Whitening of embedding vectors with an eigendecomposition that is built up row by row."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.session import checkpoint_root

#: Spectra that one task combines into one.
SPECTRA_AT_ONCE = 16

#: Vectors multiplied at a time.
VECTORS_AT_ONCE = 4096

#: Eigenvalues below this share of the largest count as zero.
FLAT = 1e-12

EPS = np.finfo(float).eps


@dataclass
class Spectrum:
    """Rows seen, their mean, and the eigenpairs of their centred scatter matrix (values ascending)."""

    n: int
    mean: np.ndarray
    values: np.ndarray
    vectors: np.ndarray

    @staticmethod
    def empty(size: int) -> Spectrum:
        return Spectrum(0, np.zeros(size), np.zeros(size), np.eye(size))

    def add(self, row: np.ndarray) -> None:
        """Take in one row: a rank-one update along its distance from the mean."""
        away = row - self.mean
        self.values, self.vectors = rank_one_update(self.values, self.vectors, away, self.n / (self.n + 1))
        self.n += 1
        self.mean = self.mean + away / self.n

    def merge(self, other: Spectrum) -> None:
        """Take in the rows of another spectrum, one of its eigenpairs after the other."""
        if not other.n:
            return
        for value, vector in zip(other.values, other.vectors.T, strict=True):
            self.values, self.vectors = rank_one_update(self.values, self.vectors, vector, value)
        away = other.mean - self.mean
        n = self.n + other.n
        self.values, self.vectors = rank_one_update(self.values, self.vectors, away, self.n * other.n / n)
        self.mean = self.mean + away * (other.n / n)
        self.n = n


def rank_one_update(values: np.ndarray, vectors: np.ndarray, along: np.ndarray, weight: float) \
        -> tuple[np.ndarray, np.ndarray]:
    """Eigenpairs of ``vectors diag(values) vectors.T + weight * along along.T``, values ascending.

    Eigenpairs that the update leaves as they are (no share in it, or an equal
    eigenvalue whose share a rotation has moved to its neighbour) are set
    aside. The other eigenvalues are the roots of the secular equation.
    """
    z = along @ vectors
    size = weight * (z @ z)
    if size <= 0:
        return values, vectors
    scale = max(values[-1], size)
    vectors = vectors.copy()
    # Deflation: of two equal eigenvalues, one can be turned out of the update's way.
    for i in np.flatnonzero(np.diff(values) <= 8 * EPS * scale):
        length = np.hypot(z[i], z[i + 1])
        if length:
            cos, sin = z[i + 1] / length, z[i] / length
            pair = vectors[:, [i, i + 1]]
            vectors[:, i], vectors[:, i + 1] = cos * pair[:, 0] - sin * pair[:, 1], sin * pair[:, 0] + cos * pair[:, 1]
            z[i], z[i + 1] = 0.0, length
    active = weight * np.abs(z) * np.abs(z).max() > 8 * EPS * scale
    if not active.any():
        return values, vectors
    poles, z = values[active], z[active]
    origin, offset = secular_roots(poles, weight * z * z)
    # Distances of each pole (rows) to each root (columns), without cancellation.
    gaps = (poles[:, None] - poles[origin][None, :]) - offset[None, :]
    # The update for which these roots are exact gives orthogonal vectors.
    ratio = -gaps / np.where(np.eye(len(poles), dtype=bool), 1.0, poles[None, :] - poles[:, None])
    z = np.copysign(np.sqrt(np.abs(np.prod(ratio, axis=1))), z)
    inner = z[:, None] / gaps
    inner /= np.linalg.norm(inner, axis=0)
    values = values.copy()
    values[active] = poles[origin] + offset
    vectors[:, active] = vectors[:, active] @ inner
    order = np.argsort(values, kind="stable")
    return values[order], vectors[:, order]


def secular_roots(poles: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Roots of ``1 + sum(weights / (poles - x)) = 0``, one above each pole.

    ``poles`` ascend and differ, ``weights`` are positive. Each root is given as the
    index of the pole nearest to it and its distance from there. Every step
    replaces the sums over the poles on either side of a root by one pole each, and
    falls back to halving the interval where that leaves it.
    """
    k = len(poles)
    index = np.arange(k)
    width = np.append(np.diff(poles), weights.sum())
    upper = np.minimum(index + 1, k - 1)
    middle = 1 + (weights[:, None] / (poles[:, None] - poles[None, :] - width / 2)).sum(axis=0)
    right = (middle < 0) & (index < k - 1)
    origin = np.where(right, upper, index)
    distance = poles[:, None] - poles[origin][None, :]
    low = np.where(right, -width / 2, np.where((middle < 0) & (index == k - 1), width / 2, 0.0))
    high = np.where(right, 0.0, np.where((middle < 0) & (index == k - 1), width, width / 2))
    near, next_one = distance[index, index], distance[upper, index]
    lower = (index[:, None] <= index[None, :]).astype(float)
    inner = index < k - 1
    x = (low + high) / 2
    with np.errstate(divide="ignore", invalid="ignore", over="ignore"):
        for _ in range(100):
            gap = distance - x
            term = weights[:, None] / gap
            # Terms are negative for the poles below a root and positive for those above.
            size, total = np.abs(term).sum(axis=0), term.sum(axis=0)
            value = 1 + total
            settled = np.abs(value) <= EPS * k * (1 + size)
            if settled.all():
                break
            low, high = np.where(value < 0, x, low), np.where(value >= 0, x, high)
            slope = term / gap
            left_slope = np.einsum("ij,ij->j", slope, lower)
            far_slope = slope.sum(axis=0) - left_slope
            # The root of c + s / (near - x) + r / (next_one - x), which has the same value and slopes here.
            s, r = left_slope * (near - x) ** 2, np.where(inner, far_slope * (next_one - x) ** 2, 0.0)
            c = value - left_slope * (near - x) - np.where(inner, far_slope * (next_one - x), 0.0)
            b = c * (near + next_one) + s + r
            q = c * near * next_one + s * next_one + r * near
            root = np.sqrt(np.maximum(b * b - 4 * c * q, 0.0))
            new = np.where(inner, np.where(b > 0, 2 * q / (b + root), (b - root) / (2 * c)), near + s / c)
            x = np.where(settled, x, np.where((new > low) & (new < high), new, (low + high) / 2))
    return origin, x


def usable(vector: Column | str) -> Column:
    """Whether a vector has components, all of them finite numbers."""
    vector = F.col(vector) if isinstance(vector, str) else vector
    return F.coalesce((F.size(vector) > 0) & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))),
                      F.lit(False))


def whiten(vectors: DataFrame, components: int = 16, id_col: str = "vec_id", vector_col: str = "vector") -> DataFrame:
    """Each vector's whitened coordinates along the components of greatest variance.

    ``vector_col`` holds whole numbers (arrays of BIGINT). Mean and covariance
    (divisor n) are those of the distinct vectors, each counted once. Returns a row per
    vector and component: the id, ``component`` from 1, ``n`` distinct vectors, ``deviation``, the sum of
    (n * x - sum)**2 over dimensions (exact; NULL if it exceeds a BIGINT), ``whitened``, ``explained`` (share
    of the variance) and ``identity_error``, the largest difference between the covariance of the whitened
    distinct vectors and the identity. NULL and empty vectors are left out, and so are those of another length
    than most (of equally frequent lengths, the greatest). A direction without variance has 0 for
    ``whitened`` and ``explained`` and no part in ``identity_error``.

    Every task builds up the eigenpairs of its own rows, groups of tasks are
    merged until one spectrum is left, and two more passes over the distinct vectors settle it.
    """
    spark = vectors.sparkSession
    checkpoint_root(spark)
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<bigint>").alias("x")).where(F.size("x") > 0)
    lengths = rows.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    out = f"`{id_col}` {vectors.schema[id_col].dataType.simpleString()}, component int, n bigint, deviation bigint, " \
          "whitened double, explained double, identity_error double"
    if lengths is None:
        return spark.createDataFrame([], out)
    size = lengths["size"]
    rows = rows.where(F.size("x") == size)
    # Updates take far longer than reading their rows, so even a small table is spread over all tasks.
    distinct = rows.select("x").distinct().repartition(int(spark.conf.get("spark.sql.shuffle.partitions"))).checkpoint()
    n, *sums = distinct.agg(F.count(F.lit(1)), *[F.sum(F.col("x")[i].cast("decimal(38,0)")) for i in range(size)]).first()
    sums = [int(s) for s in sums]
    spectrum = _spectrum(distinct, size, n, sums)
    basis, values = _refined(distinct, spectrum.vectors[:, ::-1], n, sums)
    trace = values.sum()
    live = values > FLAT * max(values[0], 0.0)
    kept = min(components, size)
    scaled = np.where(live, basis / np.sqrt(np.where(live, values, 1.0)), 0.0)[:, :kept]
    explained = np.where(live, values, 0.0)[:kept] / (trace or 1.0)
    covariance = _second_moments(distinct, scaled, n, sums) / n
    error = float(np.abs(covariance - np.diag(live[:kept].astype(float))).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, VECTORS_AT_ONCE):
                part = batch.slice(start, VECTORS_AT_ONCE)
                x = _matrix(part.column(1), size)
                coordinates = _centred(x, n, sums) @ scaled
                of = np.repeat(np.arange(len(x)), kept)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(of)), pa.array(np.tile(np.arange(1, kept + 1, dtype=np.int32), len(x))),
                     pa.array(np.full(len(of), n)), pa.array(_deviations(x, n, sums), pa.int64()).take(pa.array(of)),
                     pa.array(coordinates.reshape(-1)), pa.array(np.tile(explained, len(x))), pa.array(np.full(len(of), error))],
                    names=[id_col, "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(project, out)


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def _centred(x: np.ndarray, n: int, sums: list[int]) -> np.ndarray:
    """x less the mean; the mean's whole part goes first, so no digits of a small difference are lost."""
    whole = np.array([s // n for s in sums], np.int64)
    return (x - whole).astype(float) - np.array([s % n / n for s in sums])


def _deviations(x: np.ndarray, n: int, sums: list[int]) -> list[int | None] | np.ndarray:
    limit = max(n * max(abs(int(x.max(initial=0))), abs(int(x.min(initial=0)))), max(map(abs, sums)))
    away = None
    if limit < 1 << 62:
        away = n * x - np.array(sums, np.int64)
        if (float(np.abs(away).max(initial=0)) + 1) ** 2 * x.shape[1] < 2.0 ** 63:
            return (away * away).sum(axis=1)
    exact = [sum((n * int(v) - s) ** 2 for v, s in zip(row, sums, strict=True)) for row in x]
    return [v if v < 1 << 63 else None for v in exact]


def _spectrum(distinct: DataFrame, size: int, n: int, sums: list[int]) -> Spectrum:
    """Spectrum of all rows: one for each task's rows, merged in groups until one is left."""
    def packed(spectrum: Spectrum, group: int) -> pa.RecordBatch:
        values = np.concatenate([[spectrum.n], spectrum.mean, spectrum.values, spectrum.vectors.reshape(-1)])
        return pa.RecordBatch.from_pydict({"part": [group], "spectrum": pa.array([values])})

    def unpacked(values: np.ndarray) -> Spectrum:
        return Spectrum(int(values[0]), values[1:1 + size], values[1 + size:1 + 2 * size], values[1 + 2 * size:].reshape(size, size))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spectrum, part = Spectrum.empty(size), 0
        for batch in batches:
            part = batch.column(1)[0].as_py() if batch.num_rows else part
            for row in _centred(_matrix(batch.column(0), size), n, sums):
                spectrum.add(row)
        if spectrum.n:
            yield packed(spectrum, part)

    def combine(group: pa.Table) -> pa.Table:
        group = group.sort_by("part")
        spectrum = Spectrum.empty(size)
        for values in group["spectrum"]:
            spectrum.merge(unpacked(values.values.to_numpy()))
        return pa.Table.from_batches([packed(spectrum, group["part"][0].as_py() // SPECTRA_AT_ONCE)])

    schema = "part bigint, spectrum array<double>"
    parts = distinct.select("x", F.spark_partition_id().cast("bigint")).mapInArrow(build, schema).checkpoint()
    while parts.count() > 1:
        parts = parts.groupBy(F.floor(F.col("part") / SPECTRA_AT_ONCE)).applyInArrow(combine, schema).checkpoint()
    return unpacked(np.array(parts.first()["spectrum"]))


def _second_moments(distinct: DataFrame, basis: np.ndarray, n: int, sums: list[int]) -> np.ndarray:
    """Sum of y y.T over all rows, y being a centred row in terms of ``basis``."""
    size, width = basis.shape

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            for start in range(0, batch.num_rows, VECTORS_AT_ONCE):
                y = _centred(_matrix(batch.column(0).slice(start, VECTORS_AT_ONCE), size), n, sums) @ basis
                total += y.T @ y
        yield pa.RecordBatch.from_pydict({"i": np.arange(width * width), "v": total.reshape(-1)})

    found = distinct.select("x").mapInArrow(multiply, "i bigint, v double").groupBy("i").agg(F.sum("v").alias("v")).toArrow().sort_by("i")
    total = found["v"].to_numpy().reshape(width, width)
    return (total + total.T) / 2


def _refined(distinct: DataFrame, basis: np.ndarray, n: int, sums: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvectors and eigenvalues of the covariance, falling, from the covariance within ``basis``."""
    basis, _ = np.linalg.qr(basis)
    values, inner = np.linalg.eigh(_second_moments(distinct, basis, n, sums) / n)
    return basis @ inner[:, ::-1], values[::-1]

import math
import random

import numpy as np
import pytest

from touchline.llm import whitening
from touchline.llm.whitening import Spectrum, whiten

SCHEMA = "vec_id bigint, vector array<bigint>, n string"


def decomposed(x):
    centred = x - x.mean(axis=0)
    return np.linalg.eigh(centred.T @ centred)


@pytest.mark.parametrize("rows", [
    lambda pick, d: pick.normal(size=d) * 10, lambda pick, d: np.round(pick.normal(size=d)),
    lambda pick, d: np.eye(d)[pick.integers(d)] * pick.integers(3), lambda pick, d: pick.normal() * np.ones(d),
    lambda pick, d: pick.normal(size=d) * np.logspace(0, -8, d)], ids=["plain", "whole", "axes", "line", "uneven"])
@pytest.mark.parametrize("size", [1, 2, 64])
def test_a_spectrum_built_up_and_merged_equals_a_direct_decomposition(rows, size):
    pick = np.random.default_rng(size)
    x = np.array([rows(pick, size) for _ in range(1500)])
    whole, other = Spectrum.empty(size), Spectrum.empty(size)
    for i, row in enumerate(x):
        (whole if i < 1000 else other).add(row)
    whole.merge(other)
    values, _ = decomposed(x)
    scatter = (whole.vectors * whole.values) @ whole.vectors.T
    centred = x - x.mean(axis=0)
    assert whole.n == 1500 and np.allclose(whole.mean, x.mean(axis=0))
    assert np.allclose(whole.values, values, atol=1e-11 * values[-1])
    assert np.allclose(whole.vectors.T @ whole.vectors, np.eye(size), atol=1e-11)
    assert np.allclose(scatter, centred.T @ centred, atol=1e-11 * values[-1])


def test_coordinates_equal_a_direct_computation(spark, monkeypatch):
    monkeypatch.setattr(whitening, "SPECTRA_AT_ONCE", 2)
    pick = random.Random(3)
    rows = [(i, [1_000_000 + round(pick.gauss(0, 3 * d + 1)) for d in range(6)], "mine") for i in range(200)]
    rows += [(1000 + i, rows[7][1], "copy") for i in range(300)]
    odd = [(5000, None, ""), (5001, [], ""), (5002, [1, 2], "")]
    found = whiten(spark.createDataFrame(rows + odd, SCHEMA), components=4).collect()
    assert len(found) == 4 * len(rows)
    x = np.array(sorted({tuple(v) for _, v, _ in rows}))
    values, vectors = decomposed(x)
    values, vectors, n = values[::-1] / len(x), vectors[:, ::-1], len(x)
    by_id = {i: np.array(v) for i, v, _ in rows}
    signs = {}
    for r in found:
        c = r.component - 1
        want = (by_id[r.vec_id] - x.mean(axis=0)) @ vectors[:, c] / math.sqrt(values[c])
        if abs(want) > 1e-6:
            assert signs.setdefault(c, np.sign(want * r.whitened)) == np.sign(want * r.whitened)
        assert abs(abs(want) - abs(r.whitened)) < 1e-9
        assert r.n == n and r.deviation == sum((n * int(v) - int(s)) ** 2 for v, s in zip(by_id[r.vec_id], x.sum(axis=0)))
        assert abs(r.explained - values[c] / values.sum()) < 1e-12 and r.identity_error < 1e-9


def test_flat_directions_lone_vectors_and_empty_tables(spark):
    flat = whiten(spark.createDataFrame([(i, [i, 7, 2 * i], "") for i in range(5)], SCHEMA)).collect()
    assert {r.whitened for r in flat if r.component > 1} == {0.0} and {r.component for r in flat} == {1, 2, 3}
    assert max(r.identity_error for r in flat) < 1e-12
    one = whiten(spark.createDataFrame([(1, [3, 4], "")], SCHEMA)).collect()
    assert [(r.n, r.deviation, r.whitened, r.explained, r.identity_error) for r in one] == [(1, 0, 0.0, 0.0, 0.0)] * 2
    assert whiten(spark.createDataFrame([], SCHEMA)).collect() == []
    vast = whiten(spark.createDataFrame([(1, [1 << 61], ""), (2, [0], ""), (3, [5], "")], SCHEMA)).collect()
    assert {r.deviation for r in vast} == {None}

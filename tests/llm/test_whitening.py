"""Whitening against numpy's eigenvectors, on small vectors made up for the test."""

from __future__ import annotations

import numpy as np
import pytest

from tidewire.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, whitened string"


def test_factor_and_components_of_a_singular_matrix():
    rows = np.random.default_rng(1).normal(size=(5, 9)) * 10.0 ** -np.arange(9)
    scatter = rows.T @ rows
    factor = whitening.pivoted_cholesky(scatter)
    assert factor.shape == (9, 5) and np.allclose(factor @ factor.T, scatter, atol=1e-12)
    values, components = whitening.jacobi_components(factor)
    assert np.allclose(values, np.linalg.svd(rows, compute_uv=False) ** 2, rtol=1e-6)
    assert np.allclose(components.T @ components, np.eye(5), atol=1e-12)


def test_whitened_rows_equal_numpy(spark):
    rng = np.random.default_rng(2)
    good = (rng.normal(size=(300, 12)) @ rng.normal(size=(12, 12)) / 5 + 3).astype(np.float32)
    good[7] = good[8]
    odd = [None, [], [1.0] * 3, [float("nan")] * 12, [float("inf")] + [0.0] * 11, [None] + [0.0] * 11]
    rows = [(k, v.tolist(), "old") for k, v in enumerate(good)] + [(1000 + k, v, None) for k, v in enumerate(odd)]
    found = whitening.whitened_components(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    x = np.floor(1024 * good.astype(float)).astype(np.int64) + 100_000
    n, sums = len(x), x.sum(0)
    centred = x - sums / n
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    values, vectors = values[::-1], vectors[:, ::-1]
    white = centred @ vectors[:, :8] / np.sqrt(values[:8])
    assert len(found) == 8 * n
    got = np.zeros((n, 8))
    for r in found:
        got[r.vec_id, r.component - 1] = r.whitened
        assert r.n == n and r.deviation == int(((n * x[r.vec_id] - sums) ** 2).sum())
        assert r.explained == pytest.approx(values[r.component - 1] / values.sum(), rel=1e-9) and r.identity_error < 1e-9
    signs = np.sign((got * white).sum(0))
    assert np.allclose(got * signs, white, atol=1e-8)


def test_equal_vectors_and_empty_tables_have_no_components(spark):
    for rows in ([], [(1, None, None)], [(1, [1.0, 2.0], None)] * 3):
        assert whitening.whitened_components(spark.createDataFrame(rows, SCHEMA)).count() == 0
    line = whitening.whitened_components(spark.createDataFrame([(k, [float(k), 0.0], None) for k in range(4)], SCHEMA)).collect()
    assert {r.component for r in line} == {1} and len(line) == 4

"""Whitening: the spectral solver, exact statistics and odd vectors."""

from __future__ import annotations

import numpy as np
import pytest

from lakeaudit.llm import whitening


@pytest.mark.parametrize("values", [[3.0], [5.0, 5.0, 5.0, 1.0, 1.0], [0.0, 0.0, 2.0], 10.0 ** -np.arange(12.0), np.arange(1.0, 41.0)])
def test_components_are_eigenvectors(values):
    n = len(values)
    basis, _ = np.linalg.qr(np.random.default_rng(n).normal(size=(n, n)))
    matrix = basis @ np.diag(values) @ basis.T
    matrix = (matrix + matrix.T) / 2
    found, vectors = whitening.spectral_components(matrix)
    assert np.allclose(found, sorted(values, reverse=True), atol=1e-12 * max(values))
    assert np.allclose(vectors.T @ vectors, np.eye(n), atol=1e-12)
    assert np.allclose(matrix @ vectors, vectors * found, atol=1e-12 * max(values))


def test_whitened_vectors_have_unit_covariance(spark):
    r = np.random.default_rng(0)
    rows = (r.normal(size=(300, 6)) @ r.normal(size=(6, 6)) * 50 + 10 ** 6).astype(int).tolist()
    odd = [None, [], [1, 2], [None] * 6]
    table = spark.createDataFrame(list(enumerate(rows + rows[:50] * 3 + odd)), "vec_id bigint, v array<bigint>")
    model = whitening.fit_whitening(table, "v", 4)
    assert (model.n, model.sums) == (300, np.sum(rows, 0).tolist())
    out = table.withColumn("vector", whitening.whitened("v", model)).orderBy("vec_id").collect()
    assert [x["vector"] for x in out[-4:]] == [None] * 4
    got = np.array([x["vector"] for x in out[:300]])
    assert np.abs(got.T @ got / 300 - np.eye(4)).max() < 1e-12 and whitening.identity_error(table, "v", model) < 1e-12
    values = np.linalg.eigvalsh(np.cov(np.array(rows).T, bias=True))[::-1]
    assert np.allclose(model.values, values[:4]) and np.isclose(model.trace, values.sum())


def test_tables_without_variance(spark):
    table = spark.createDataFrame([(1, [5, 7]), (2, [5, 7])], "vec_id bigint, v array<bigint>")
    model = whitening.fit_whitening(table, "v", 16)
    assert model.n == 1 and len(model.values) == 0
    assert table.select(whitening.whitened("v", model).alias("w")).first()["w"] == []
    assert whitening.fit_whitening(table.limit(0), "v", 16) is None

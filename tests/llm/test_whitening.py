"""Whitened embeddings against a dense solution of the whole covariance."""

from __future__ import annotations

import numpy as np
import pytest

from crawlscope.llm.whitening import whitened_embeddings

SCHEMA = "vec_id long, embedding array<float>, id string, x int, whitened string"


def table(spark, vectors):
    return spark.createDataFrame([(i, v, "a", 1, "b") for i, v in enumerate(vectors)], SCHEMA)


@pytest.mark.parametrize("size,rows,fall", [(100, 500, 0.9), (5, 300, 0.5), (40, 20, 1.0)])
def test_components_equal_a_dense_solution(spark, size, rows, fall):
    draw = np.random.default_rng(size)
    vectors = (draw.normal(size=(rows, size)) * 3 * fall ** np.arange(size)) @ np.linalg.qr(draw.normal(size=(size, size)))[0] + 50
    vectors = vectors.astype(np.float32)
    found, model = whitened_embeddings(table(spark, vectors.tolist()), 12)
    x = np.floor(vectors.astype(float) * 64).astype(np.int64)
    far = rows * x - x.sum(axis=0)
    values, directions = np.linalg.eigh((far / rows).T @ (far / rows) / rows)
    values, directions = values[::-1][:12], directions[:, ::-1][:, :12]
    assert np.allclose(model.variances, values[:len(model.variances)], rtol=1e-9)
    assert np.allclose(model.explained, values / (far / rows / np.sqrt(rows)).ravel().dot((far / rows / np.sqrt(rows)).ravel()), rtol=1e-9)
    assert len(model.variances) == min(12, size) and model.identity_error < 1e-9
    got = {r.vec_id: r for r in found.collect()}
    assert [int(got[i].deviation) for i in range(rows)] == [sum(int(v) ** 2 for v in row) for row in far.tolist()]
    white = np.array([got[i].whitened for i in range(rows)])
    want = (far / rows) @ directions / np.sqrt(values)
    assert np.allclose(white * np.sign((white * want).sum(axis=0)), want, atol=1e-7)


def test_deviations_beyond_64_bits_are_exact(spark):
    vectors = [[float(2 ** 30), 1.0], [-float(2 ** 30), 1.0], [0.0, 1.0]]
    found, _ = whitened_embeddings(table(spark, vectors))
    assert sorted(int(r.deviation) for r in found.collect()) == [0, (3 << 36) ** 2, (3 << 36) ** 2]


def test_vectors_that_are_left_out_and_tables_without_variance(spark):
    odd = [None, [], [1.0], [1.0, None], [float("nan"), 1.0], [float("inf"), 1.0], [1.0, 2.0], [1.0, 2.0], [3.0, 2.0]]
    found, model = whitened_embeddings(table(spark, odd))
    assert sorted(r.vec_id for r in found.collect()) == [6, 7, 8] and len(model.variances) == 1
    for vectors, rows in (([[1.0, 2.0]] * 3, 3), ([[1.0, 2.0]], 1), ([None], 0), ([], 0)):
        found, model = whitened_embeddings(table(spark, vectors))
        assert [r.whitened for r in found.collect()] == [[]] * rows and model.identity_error == 0

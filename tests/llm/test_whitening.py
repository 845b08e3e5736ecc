"""Whitened embeddings against a full decomposition, over small vectors made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from starledger.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, x string, whitened int"


def table(spark, vectors):
    return spark.createDataFrame([(i, v, "kept out", 1) for i, v in enumerate(vectors)], SCHEMA)


def test_equals_a_full_decomposition(spark):
    draw = np.random.default_rng(1)
    vectors = (draw.normal(size=(300, 12)) * np.linspace(3, 1, 12)).astype(np.float32).tolist()
    vectors += [vectors[0]] * 200 + [None, [], [float("nan")] * 12, [float("inf")] + [0.0] * 11, [None] + [0.0] * 11, [1.0, 2.0]]
    grid = whitening.on_grid(table(spark, vectors))
    fitted = whitening.fit_whitening(grid, components=3, spare=3)
    found = {r["vec_id"]: r for r in whitening.whiten(grid, fitted).collect()}
    assert sorted(found) == list(range(500))

    x = np.floor(256 * np.array(vectors[:300]))
    centred = x - x.mean(axis=0)
    values, directions = np.linalg.eigh(centred.T @ centred / 300)
    expected = centred @ directions[:, :-4:-1] / np.sqrt(values[:-4:-1])
    got = np.array([found[i]["whitened"] for i in range(300)])
    assert np.allclose(got * np.sign((got * expected).sum(axis=0)), expected, atol=1e-9)
    assert np.allclose(fitted.variances / fitted.total_variance, values[:-4:-1] / values.sum())
    assert fitted.n == 300 and fitted.identity_error < 1e-9 and found[0]["whitened"] == found[400]["whitened"]
    whole = x.astype(int)
    assert found[7]["deviation"] == ((300 * whole[7] - whole.sum(axis=0)) ** 2).sum()


@pytest.mark.parametrize(("vectors", "components"), [([], 0), ([[1.0, 2.0]] * 3, 0), ([[1.0, 2.0], [3.0, 2.0]], 1), ([[0.0, 1.0], [1.0, 0.0], [0.0, -1.0], [-1.0, 0.0]], 2)])
def test_few_or_equal_vectors(spark, vectors, components):
    grid = whitening.on_grid(table(spark, vectors))
    fitted = whitening.fit_whitening(grid)
    rows = whitening.whiten(grid, fitted).collect()
    assert [len(r["whitened"]) for r in rows] == [components] * len(vectors)
    assert fitted.variances.shape == (components,) and fitted.identity_error < 1e-9


def test_distances_beyond_64_bits_are_null(spark):
    grid = whitening.on_grid(table(spark, [[2.0**40, 0.0], [0.0, 1.0]]))
    rows = whitening.whiten(grid, whitening.fit_whitening(grid)).collect()
    assert [r["deviation"] for r in rows] == [None, None]

"""Whitened components against a full eigendecomposition.  All vectors are made up for the tests."""

import math

import numpy as np
import pytest

from registrar.llm.whitening import eigenvalues_below, largest_components, whiten_embeddings

SCHEMA = "vec_id long, embedding array<float>, n string, x string"


def frame(spark, vectors):
    rows = [(i, None if v is None else [None if c is None else float(c) for c in v], "n", "x") for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.mark.parametrize("size", [1, 2, 5, 40])
def test_components_are_the_largest_eigenpairs(size):
    rng = np.random.default_rng(size)
    for rank in (size, max(1, size // 2)):
        factor = rng.standard_normal((size, rank))
        matrix = factor @ factor.T
        expected = np.linalg.eigvalsh(matrix)[::-1]
        values, vectors = largest_components(matrix, 4)
        assert len(values) == min(4, rank) and np.allclose(values, expected[: len(values)], rtol=1e-10)
        assert np.abs(matrix @ vectors - vectors * values).max() < 1e-12 * expected[0]
        for shift in rng.uniform(0, expected[0], 5):
            assert eigenvalues_below(matrix, shift) == (expected < shift).sum()


def test_tied_eigenvalues_are_not_missed():
    assert np.allclose(largest_components(np.diag([5.0, 1, 1, 1, 1, 0]), 3)[0], [5, 1, 1])
    assert np.allclose(largest_components(np.eye(6), 4)[0], 1)


def test_whitened_vectors_match_a_full_decomposition(spark):
    rng = np.random.default_rng(3)
    good = rng.normal(size=(60, 6)) * [5, 4, 3, 2, 1, 0.5] + 100
    vectors = [*good, *[good[0]] * 30, None, [], [math.nan] * 6, [math.inf, 0, 0, 0, 0, 0], [None, 0, 0, 0, 0, 0], [1e30] * 6, [1, 2]]
    rows = whiten_embeddings(frame(spark, vectors)).orderBy("vec_id", "component").collect()
    x = np.floor(np.array(vectors[:90], np.float32).astype(float) * 256).astype(int)
    fit = np.unique(x, axis=0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    expected = (x - fit.mean(axis=0)) @ axes[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    assert [(r.vec_id, r.component) for r in rows] == [(i, c) for i in range(90) for c in (1, 2, 3, 4)]
    assert np.allclose(np.abs([r.whitened for r in rows]), np.abs(expected).ravel(), atol=1e-9)
    assert [r.deviation for r in rows[::4]] == ((len(fit) * x - fit.sum(axis=0)) ** 2).sum(axis=1).tolist()
    assert np.allclose([r.explained for r in rows[:4]], values[::-1][:4] / values.sum()) and rows[0].n == len(fit)
    assert rows[0].identity_error < 1e-9


def test_vectors_without_variance_have_no_whitened_value(spark):
    rows = whiten_embeddings(frame(spark, [[1, 2], [1, 2]])).collect()
    assert len(rows) == 4 and {(r.n, r.deviation, r.whitened, r.explained) for r in rows} == {(1, 0, None, 0.0)}
    partly = whiten_embeddings(frame(spark, [[1, 2], [3, 2]])).collect()
    assert {(r.component, r.whitened and abs(round(r.whitened, 9))) for r in partly} == {(1, 1.0), (2, None)}


def test_empty_embedding_table(spark):
    assert whiten_embeddings(frame(spark, [])).isEmpty() and whiten_embeddings(frame(spark, [None])).isEmpty()

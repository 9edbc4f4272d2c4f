"""Whitening equals a plain computation over all distinct vectors."""

import math

import numpy as np

from credlake.llm import whitening


def vectors(spark, rows):
    return spark.createDataFrame([(i, v, "x") for i, v in rows], "vec_id long, embedding array<double>, whitened string")


def test_whitened_vectors_have_unit_covariance_and_exact_deviations(spark):
    rng = np.random.default_rng(1)
    data = (rng.standard_normal((400, 6)) * [3, 2, 1, 0.5, 0.2, 0.1] + 5).tolist()
    data += data[:50] * 3
    odd = [None, [1.0, None, 0.0, 0.0, 0.0, 0.0], [math.nan] * 6, [math.inf] * 6, []]
    frame = vectors(spark, list(enumerate(data + odd))).repartition(7)
    models = whitening.fit(frame)
    found = {r.vec_id: r for r in whitening.whiten(frame, models).collect()}
    assert sorted(found) == list(range(len(data)))

    steps = np.floor(np.array(data) * 256).astype(np.int64)
    distinct = np.unique(steps, axis=0)
    n, sums = len(distinct), distinct.sum(axis=0)
    assert models[6].rows == n and models[6].sums == sums.tolist()
    assert [found[i].deviation for i in range(len(data))] == ((n * steps - sums) ** 2).sum(axis=1).tolist()
    centred = distinct - distinct.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    assert np.allclose(models[6].explained, values[::-1][:4] / values.sum(), rtol=1e-10)
    expected = (steps - sums / n) @ axes[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    white = np.array([found[i].whitened for i in range(len(data))])
    assert np.allclose(np.abs(white), np.abs(expected), atol=1e-9)
    first = [np.flatnonzero((steps == row).all(axis=1))[0] for row in distinct]
    assert np.allclose(white[first].T @ white[first] / n, np.eye(4), atol=1e-9)
    assert models[6].identity_error < 1e-9


def test_axes_match_an_eigen_solver():
    rng = np.random.default_rng(2)
    for size in (1, 2, 5, 40):
        for kind in range(4):
            root = rng.standard_normal((3 * size, size)) * 0.6 ** (kind * np.arange(size))
            matrix = np.diag(rng.integers(0, 3, size).astype(float)) if kind == 3 else root.T @ root
            values, axes = whitening.main_axes(matrix, 4)
            assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1][:4], atol=1e-12 * np.abs(matrix).max())
            assert np.allclose(axes @ matrix, values[:, None] * axes, atol=1e-11 * np.abs(matrix).max())


def test_directions_without_variance_give_null(spark):
    rows = vectors(spark, [(1, [1.0, 2.0]), (2, [2.0, 2.0]), (3, [7.0]), (4, [7.0]), (None, [1.0, 2.0])])
    models = whitening.fit(rows)
    found = {r.vec_id: r.whitened for r in whitening.whiten(rows, models).collect()}
    assert [round(abs(found[1][0]), 9), found[1][1]] == [1.0, None]
    assert found[3] == found[4] == [None]
    assert found[None] == found[1]
    assert models[1].identity_error is None and models[1].explained == [None]


def test_huge_entries_and_empty_tables(spark):
    rows = vectors(spark, [(1, [1e300, 1.0]), (2, [-1e300, 2.0]), (3, [0.0, 3.0])])
    found = {r.vec_id: r for r in whitening.whiten(rows, whitening.fit(rows)).collect()}
    assert found[1].deviation is None and math.isclose(abs(found[1].whitened[0]), math.sqrt(1.5))
    assert whitening.fit(rows.limit(0)) == {}
    assert whitening.whiten(rows, {}).count() == 0

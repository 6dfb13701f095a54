"""Whitened vectors against a plain eigendecomposition."""

import numpy as np
import pytest

from orderlake.llm import whitening


@pytest.mark.parametrize("values", [np.arange(20, 0, -1.0), [5, 5, 5 - 1e-9, 3, 3 - 1e-12, 1, 1, 1], [1e6] + [1e-3] * 9, [2, 1, 0, 0, 0], [0.0] * 4])
def test_eigenvectors_reach_double_precision(values):
    values = np.array(values, float)
    turned = np.linalg.qr(np.random.default_rng(2).normal(size=(len(values),) * 2))[0]
    matrix = (turned * values) @ turned.T
    matrix = (matrix + matrix.T) / 2
    found, vectors = whitening.refined_eigenvectors(matrix)
    near = 1e-14 * max(values.max(), 1e-300)
    assert np.abs(found - np.linalg.eigvalsh(matrix)[::-1]).max() <= near
    assert np.abs(vectors.T @ vectors - np.eye(len(values))).max() < 1e-14
    assert np.abs(matrix @ vectors - vectors * found).max() <= near


def test_whitened_vectors_have_unit_covariance(spark):
    random = np.random.default_rng(5)
    plain = (random.normal(size=(300, 6)) * [5, 3, 2, 1, 0.5, 0.1] + 2).tolist()
    # Odd rows: copies of one vector, null, a null entry, entries that are not finite, no entries, another length.
    odd = [*[plain[0]] * 50, None, [None] * 6, [float("nan")] * 6, [float("-inf")] * 6, [], [1.0, 2.0], [3.0, 5.0]]
    rows = list(enumerate([*plain, *odd]))
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>").selectExpr("*", "'old' AS n", "vec_id AS kept")
    found = whitening.whiten(vectors.repartition(5)).collect()

    x = {i: np.floor(256 * np.array(v)).astype(int) for i, v in rows if v and len(v) == 6 and all(c is not None and np.isfinite(c) for c in v)}
    distinct = np.unique(list(x.values()), axis=0)
    count, sums = len(distinct), distinct.sum(0)
    values, axes = np.linalg.eigh(np.cov(distinct.T, bias=True))
    own = {(r.vec_id, r.component): r for r in found if r.n == count}
    assert len(own) == 4 * len(x) and {r.vec_id for r in found if r.n == 2} == {355, 356}
    for (i, k), r in own.items():
        expected = (x[i] - sums / count) @ axes[:, -k] / np.sqrt(values[-k])
        assert abs(abs(r.whitened) - abs(expected)) < 1e-9 and r.kept == i
        assert int(r.deviation) == ((count * x[i] - sums) ** 2).sum()
        assert abs(r.explained - values[-k] / values.sum()) < 1e-12 and r.identity_error < 1e-9


def test_whitening_without_variance_or_rows(spark):
    same = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<float>")
    assert whitening.whiten(same).count() == 0
    nothing = whitening.whiten(same.limit(0))
    assert nothing.count() == 0 and nothing.columns == whitening.whiten(same).columns


def test_deviations_stay_exact_beyond_64_bits():
    x = np.array([[1 << 40, -3], [5, 7]])
    expected = [sum((1000003 * int(c) - s) ** 2 for c, s in zip(row, (17, -9), strict=True)) for row in x]
    assert whitening._deviations(x, 1000003, [17, -9]) == expected

"""Whitening against double-precision solvers and whole-number sums."""

from fractions import Fraction

import numpy as np
import pytest

from dockflow.llm.eigen import EXACT, symmetric_eigen
from dockflow.llm.whitening import whiten


@pytest.mark.parametrize("values", [
    np.arange(1.0, 31.0),
    np.r_[np.full(5, 3.0) + np.arange(5) * 1e-9, 1.0 + np.arange(10), 7.0, 7.0, 0.0],
    np.r_[1e6, 1.0, 1.0 + 1e-7, 1e-5],
    np.zeros(4),
])
def test_eigenvectors_are_exact_beyond_double_precision(values):
    rng = np.random.default_rng(3)
    q = np.linalg.qr(rng.standard_normal((len(values), len(values))))[0].astype(EXACT)
    for _ in range(4):
        q = q @ (3 * np.eye(len(q)) - q.T @ q) / 2
    a = (q * values.astype(EXACT)) @ q.T
    a = (a + a.T) / 2
    found, x = symmetric_eigen(a)
    size = max(values.max(), 1)
    assert np.abs(found - np.sort(values)[::-1]).max() < 1e-16 * size
    assert np.abs(x.T @ x - np.eye(len(x))).max() < 1e-16
    assert np.abs(a @ x - x * found).max() < 1e-16 * size
    order = np.argsort(-values, kind="stable")
    for k in range(len(values)):
        gap = np.abs(np.delete(values, order[k]) - values[order[k]]).min()
        if gap > 0:
            assert np.abs(x[:, k] * np.sign(x[:, k] @ q[:, order[k]]) - q[:, order[k]]).max() < 1e-17 * size / gap * 10


def test_whitened_vectors_match_whole_number_sums(spark):
    rng = np.random.default_rng(5)
    x = (rng.standard_normal((300, 12)) @ rng.standard_normal((12, 12)) * 40).astype(int) + 1_000_000
    x[250:] = x[0]
    rows = [(i, v.tolist(), 0.5) for i, v in enumerate(x)] + [(900, None, 0.5), (901, [1, 2], 0.5), (902, [], 0.5)]
    found = whiten(spark.createDataFrame(rows, "vec_id long, x array<long>, whitened double"), components=5).collect()
    assert sorted((r.vec_id, r.component) for r in found) == [(i, k) for i in range(300) for k in range(1, 6)]
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    assert n == 250 and {r.n for r in found} == {n} and max(r.identity_error for r in found) < 1e-12
    centred = fit - sums / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    for r in found:
        assert r.deviation == sum((n * int(v) - int(s)) ** 2 for v, s in zip(x[r.vec_id], sums))
        e = values[-r.component]
        want = (x[r.vec_id] - sums / n) @ axes[:, -r.component] / np.sqrt(e)
        assert abs(r.whitened) == pytest.approx(abs(want), rel=1e-8, abs=1e-9)
        assert r.explained == pytest.approx(e / values.sum(), rel=1e-10)


def test_vectors_of_any_size_and_few_or_no_vectors(spark):
    big = 1 << 40
    rows = [(1, [big, 0]), (2, [-big, 1]), (3, [5, -big])]
    found = whiten(spark.createDataFrame(rows, "vec_id long, x array<long>")).collect()
    assert len(found) == 6 and all(r.deviation is None for r in found if r.vec_id != 3)
    mean = [Fraction(5, 3), Fraction(1 - big, 3)]
    assert found[0].identity_error < 1e-9 and mean[0] > 0
    assert whiten(spark.createDataFrame([(1, [3, 4])], "vec_id long, x array<long>")).collect() == []
    empty = whiten(spark.createDataFrame([], "vec_id long, x array<long>"))
    assert empty.collect() == [] and empty.columns[-1] == "identity_error"

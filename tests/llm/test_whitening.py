"""Whitening against exact sums in plain Python and a covariance of the whitened rows."""

import math

import numpy as np
import pytest

from meterflow.llm import whitening

SCHEMA = "vec_id bigint, embedding array<float>, component int, x string, n int"


def table(spark, vectors):
    return spark.createDataFrame([(i, v, 7, "x", 1) for i, v in enumerate(vectors)], SCHEMA).repartition(3)


@pytest.mark.parametrize("high", [1, 100, 1 << 39])
def test_cross_products_are_exact(high):
    x = np.random.default_rng(1).integers(-high, high, (131, 5), endpoint=True)
    sums, products = whitening.cross_products(x)
    rows = x.tolist()
    assert sums.tolist() == [sum(column) for column in zip(*rows, strict=True)]
    assert products.tolist() == [[sum(r[a] * r[b] for r in rows) for b in range(5)] for a in range(5)]


def test_whitening_equals_plain_covariance(spark):
    random = np.random.default_rng(2)
    kept = (random.normal(size=(300, 6)) * [1, 2, 3, 4, 5, 6]).astype(np.float32).tolist()
    kept += kept[:120]  # repeats count once in the fit
    odd = [None, [], [1.0, None] + [0.0] * 4, [math.nan] + [0.0] * 5, [math.inf] + [0.0] * 5, [1e30] + [0.0] * 5, [1.0, 2.0]]
    found = whitening.whiten(table(spark, kept + odd), components=4, shift=1_000_000).collect()
    assert len(found) == len(kept) * 4 and {r.vec_id for r in found} == set(range(len(kept)))

    x = np.floor(64 * np.array(kept)).astype(int) + 1_000_000
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    apart = fit - fit.mean(axis=0)
    values = np.linalg.eigvalsh(apart.T @ apart / n)[::-1]
    white = np.zeros((len(kept), 4))
    for r in found:
        white[r.vec_id, r.component - 1] = r.whitened
        assert r.n == n and r.deviation == sum((n * int(c) - int(s)) ** 2 for c, s in zip(x[r.vec_id], sums, strict=True))
        assert r.explained == pytest.approx(values[r.component - 1] / values.sum(), rel=1e-9)
        assert r.identity_error < 1e-9
    once = white[np.unique(x, axis=0, return_index=True)[1]]
    assert np.abs(once.T @ once / n - np.eye(4)).max() < 1e-9


def test_too_few_vectors_have_no_components(spark):
    assert whitening.whiten(table(spark, [])).collect() == []
    assert whitening.whiten(table(spark, [None, [1.0, 2.0], [1.0, 2.0]])).collect() == []
    line = whitening.whiten(table(spark, [[0.0, 0.0], [1.0, 1.0], [3.0, 3.0]])).collect()
    assert {(r.component, round(r.explained, 9)) for r in line} == {(1, 1.0)}

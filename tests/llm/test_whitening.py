"""Whitening against a dense eigendecomposition, on small made-up vectors with odd rows among them."""

from __future__ import annotations

import math

import numpy as np
import pytest

from wirelens.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, x int, label string"


def rows_of(spark, vectors):
    return spark.createDataFrame([(i, v, 1, None) for i, v in enumerate(vectors)], SCHEMA).repartition(3)


def check(found, vectors, width, components):
    """Compare with exact integer sums and the covariance of the distinct vectors."""
    good = {i: [math.floor(64 * float(np.float32(c))) + 10**6 for c in v] for i, v in enumerate(vectors)
            if v is not None and len(v) == width and all(c is not None and math.isfinite(c) for c in v)}
    fit = np.array(sorted({tuple(v) for v in good.values()}))
    n, sums = len(fit), [sum(column) for column in fit.T.tolist()]
    centred = fit - fit.mean(0)
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    values, axes = values[::-1], axes[:, ::-1]
    assert {r.vec_id for r in found} == set(good)
    for r in found:
        x = good[r.vec_id]
        assert r.n == n and int(r.deviation) == sum((n * a - s) ** 2 for a, s in zip(x, sums, strict=True))
        assert len(r.whitened) == components and r.identity_error < 1e-9
        np.testing.assert_allclose(r.explained, values[:components] / values.sum(), rtol=1e-9)
        want = (np.array(x) - fit.mean(0)) @ axes[:, :components] / np.sqrt(values[:components])
        np.testing.assert_allclose(np.abs(r.whitened), np.abs(want), atol=1e-6)


def test_whitening(spark):
    rng = np.random.default_rng(4)
    mixed = rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6)) * [40, 9, 5, 3, 1, 0.5]
    vectors = mixed.tolist() + [mixed[0].tolist()] * 200
    vectors += [None, [], [1.0] * 5, [math.nan] + [0.0] * 5, [math.inf] + [0.0] * 5, [None] + [0.0] * 5]
    check(whitening.whiten(rows_of(spark, vectors), 4).collect(), vectors, 6, 4)


def test_directions_without_variance(spark):
    """A constant dimension, a repeated one and a sum of two others leave three components."""
    base = np.random.default_rng(5).integers(-500, 500, size=(80, 3)) / 64
    vectors = np.column_stack([base, base[:, 0], np.full(80, 7.0), base[:, 1] + base[:, 2]]).tolist()
    check(whitening.whiten(rows_of(spark, vectors)).collect(), vectors, 6, 3)


def test_very_large_entries_stay_exact(spark):
    vectors = [[float(2**k), k % 3 - 3.0] for k in range(0, 36, 5)]
    check(whitening.whiten(rows_of(spark, vectors)).collect(), vectors, 2, 2)
    far = whitening.whiten(rows_of(spark, [[3e38, 0.0], [-3e38, 1.0], [0.0, 2.0]])).collect()
    assert len(far) == 3


@pytest.mark.parametrize("vectors", [[], [None], [[1.0, 2.0]] * 3])
def test_nothing_to_fit(spark, vectors):
    found = whitening.whiten(rows_of(spark, vectors)).collect()
    assert [(r.n, r.deviation, r.whitened, r.explained) for r in found] == [(1, 0, [], [])] * sum(v is not None for v in vectors)


def test_one_row_for_each_component(spark, tmp_path):
    vectors = np.random.default_rng(6).normal(size=(50, 20)).tolist() + [None]
    rows_of(spark, vectors).write.parquet(str(tmp_path / "embeddings.parquet"))
    got = whitening.whitened_embeddings(spark, str(tmp_path))
    assert got.dtypes == [
        ("vec_id", "bigint"), ("component", "int"), ("n", "bigint"), ("deviation", "bigint"), ("whitened", "double"),
        ("explained", "double"), ("identity_error", "double"),
    ]
    rows = got.toPandas()
    assert len(rows) == 50 * 16 and set(rows.component) == set(range(1, 17))
    assert rows.groupby("component").whitened.std(ddof=0).sub(1).abs().max() < 1e-9

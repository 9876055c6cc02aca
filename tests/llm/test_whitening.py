"""Whitening against numpy on the whole table."""

import math

import numpy as np
import pytest

from salaria.llm import whitening as wh

SCHEMA = "vec_id long, embedding array<float>, whitened string, deviation string"


def table(spark, rows):
    return spark.createDataFrame([(i, v, "clash", "clash") for i, v in rows], SCHEMA)


@pytest.fixture(scope="module")
def rows():
    draw = np.random.default_rng(4)
    values = draw.normal(size=(700, 12)) @ draw.normal(size=(12, 12)) + 3000
    rows = [(i, v.astype(np.float32).tolist()) for i, v in enumerate(values)]
    odd = [(1, None), (2, []), (3, [1.0] * 11 + [None]), (4, [math.nan] + [1.0] * 11),
           (5, [math.inf] + [1.0] * 11), (6, [1.0, 2.0]), (None, rows[0][1]), (0, rows[0][1])]
    return rows + odd


def test_equals_numpy(spark, rows):
    data = table(spark, rows).repartition(5)
    model = wh.fit_whitening(data, components=8)
    whole = [(i, v) for i, v in rows if v and len(v) == 12 and None not in v and np.isfinite(v).all()]
    x = np.floor(64 * np.array([v for _, v in whole], np.float64)).astype(np.int64)
    covariance = np.cov(x.T.astype(float), bias=True)
    want = np.linalg.eigvalsh(covariance)[::-1]
    assert model.n == len(whole) == 702
    assert np.allclose(model.eigenvalues, want[:8], rtol=1e-9)
    assert np.allclose(model.explained, want[:8] / want.sum())

    got = wh.whiten(data, model).collect()
    assert sorted(map(str, (r.vec_id for r in got))) == sorted(str(i) for i, _ in whole)
    total = [int(t) for t in x.sum(axis=0)]
    exact = sorted(sum((model.n * int(v) - t) ** 2 for v, t in zip(row, total, strict=True)) for row in x)
    assert sorted(r.deviation for r in got) == exact
    white = np.array([r.whitened for r in got])
    assert np.abs(np.cov(white.T, bias=True) - np.eye(8)).max() < 1e-9
    assert wh.identity_error(wh.whiten(data, model), model.n, 8) < 1e-9


def test_large_values_stay_exact(spark):
    rows = [(i, [float(2 ** 33 + 2 ** 20 * (i * k % 7)) for k in (1, 2, 3)]) for i in range(50)]
    model = wh.fit_whitening(table(spark, rows))
    x = np.array([v for _, v in rows]) * 64
    assert np.allclose(model.eigenvalues, np.linalg.eigvalsh(np.cov(x.T, bias=True))[::-1])


def test_nothing_to_whiten(spark):
    assert wh.fit_whitening(table(spark, [])) is None
    assert wh.fit_whitening(table(spark, [(1, None), (2, [])])) is None
    alike = table(spark, [(1, [1.0, 2.0]), (2, [1.0, 2.0])])
    model = wh.fit_whitening(alike)
    assert len(model.eigenvalues) == 0
    assert [r.whitened for r in wh.whiten(alike, model).collect()] == [[], []]

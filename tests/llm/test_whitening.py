"""Whitening against a full eigendecomposition."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from revlens.llm.whitening import learn_whitening, whiten


def table(spark, vectors, kind="double"):
    return spark.createDataFrame([(i, v) for i, v in enumerate(vectors)], f"vec_id bigint, embedding array<{kind}>")


def check(learned, vectors, k):
    x = np.unique(np.array(vectors), axis=0)
    centred = x - x.mean(axis=0)
    values, directions = np.linalg.eigh(centred.T @ centred / len(x))
    values, directions = values[::-1], directions[:, ::-1].T
    k = min(k, int((values > 1e-12 * values.sum()).sum()))
    assert learned.n == len(x) and len(learned.variances) == k
    assert np.allclose(learned.variances, values[:k], rtol=1e-9)
    assert np.isclose(learned.total_variance, values.sum())
    assert learned.identity_error < 1e-8
    # Equal variances leave the directions inside their subspace open; projectors are the same.
    assert np.allclose(learned.components @ learned.components.T, np.eye(k), atol=1e-9)
    if k == len(values) or values[k - 1] > values[k] * (1 + 1e-6):
        assert np.allclose(learned.components.T @ learned.components, directions[:k].T @ directions[:k], atol=1e-7)
    return directions


def test_components_equal_a_full_decomposition(spark):
    random = np.random.default_rng(1)
    scales = 0.8 ** np.arange(12) * 100
    vectors = (random.standard_normal((300, 12)) * scales + 1_000_000).round().astype(int).tolist()
    vectors += vectors[:40]
    frame = table(spark, vectors, "bigint")
    learned = learn_whitening(frame, 5)
    directions = check(learned, vectors, 5)
    assert learned.sums.tolist() == np.unique(np.array(vectors), axis=0).sum(axis=0).tolist()
    for row in learned.components @ directions.T:
        assert np.isclose(np.abs(row).max(), 1, atol=1e-9)
    rows = np.array([r["whitened"] for r in whiten(frame, learned).orderBy("vec_id").collect()])
    mean = np.unique(np.array(vectors), axis=0).mean(axis=0)
    expected = (np.array(vectors) - mean) @ learned.components.T / np.sqrt(learned.variances)
    assert np.allclose(rows, expected, atol=1e-7)


def test_equal_variances_and_missing_dimensions(spark):
    corners = [[float(s * (i == d)) for i in range(6)] for d in range(5) for s in (1, -1)]
    check(learn_whitening(table(spark, corners), 6), corners, 6)
    line = [[float(i), 2.0 * i, 7.0] for i in range(9)]
    assert len(learn_whitening(table(spark, line)).variances) == 1


def test_odd_rows(spark):
    vectors = [None, [], [1.0, None], [float("nan"), 1.0], [float("inf"), 1.0], [1.0, 2.0], [1.0, 2.0], [3.0, 5.0]]
    frame = table(spark, vectors).withColumns({"whitened": F.lit("old"), "vector": F.lit("mine")})
    learned = learn_whitening(frame)
    rows = whiten(frame, learned).orderBy("vec_id").collect()
    assert [r["whitened"] is None for r in rows] == [True] * 5 + [False] * 3
    assert np.allclose(np.abs([r["whitened"][0] for r in rows[5:]]), 1) and rows[5]["vector"] == "mine"
    assert learn_whitening(frame.where("vec_id < 5")) is None
    assert learn_whitening(frame.where("vec_id in (5, 6)")) is None
    assert [r["whitened"] for r in whiten(frame.where("vec_id = 5"), None).collect()] == [None]
    with pytest.raises(ValueError, match="dimensions"):
        learn_whitening(table(spark, [[1.0], [1.0, 2.0]]))

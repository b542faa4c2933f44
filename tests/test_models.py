"""Model fits: the logistic objective, tree and forest invariants, predictions."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from posrisk.operators import models
from posrisk.operators.models import fit_forest, fit_logistic, fit_tree, forest_shape, importances, logistic_terms, tree_shape

COLS = ["a", "b", "c"]


@pytest.fixture(scope="module")
def data(spark):
    rng = np.random.default_rng(11)
    n = 600
    x = rng.normal(size=(n, 3))
    p = 1 / (1 + np.exp(-(0.8 * x[:, 0] - 1.2 * x[:, 1] - 1.5)))
    y = (rng.random(n) < p).astype(int)
    w = np.where(y == 1, n / (2 * y.sum()), n / (2 * (n - y.sum())))
    rows = [(int(i), int(y[i]), float(w[i]), *map(float, x[i])) for i in range(n)]
    df = spark.createDataFrame(rows, "SK_ID_CURR long, TARGET int, weight double, a double, b double, c double")
    return df, x, y, w


def newton(x, y, w, iters=50):
    """Minimise sum w * logloss + 0.5 |b|^2 (intercept unpenalised)."""
    X = np.hstack([x, np.ones((len(x), 1))])
    beta = np.zeros(X.shape[1])
    pen = np.eye(X.shape[1])
    pen[-1, -1] = 0
    for _ in range(iters):
        p = 1 / (1 + np.exp(-X @ beta))
        grad = X.T @ (w * (p - y)) + pen @ beta
        hess = X.T @ (X * (w * p * (1 - p))[:, None]) + pen
        beta -= np.linalg.solve(hess, grad)
    return beta


def test_logistic_matches_newton(data):
    df, x, y, w = data
    fitted = fit_logistic(df, COLS)
    got = np.array([c for _, c in logistic_terms(fitted)])
    assert np.allclose(got, newton(x, y, w), atol=1e-5)


def test_logistic_reaches_the_minimum_with_a_feature_that_mixes_others(data):
    df, x, y, w = data
    mixed = df.withColumn("d", F.expr("0.5 * a - 2 * b + 0.25 * c"))
    got = np.array([c for _, c in logistic_terms(fit_logistic(mixed, [*COLS, "d"]))])
    assert np.allclose(got, newton(np.column_stack([x, x @ [0.5, -2, 0.25]]), y, w), atol=1e-6)


def test_tree_and_forest_invariants(data):
    df = data[0]
    tree = fit_tree(df, COLS)
    depth, leaves = tree_shape(tree)
    assert depth <= 10 and leaves <= 2**depth
    forest = fit_forest(df, COLS, trees=20)
    trees, deepest = forest_shape(forest)
    assert trees == 20 and deepest <= 10
    imp = importances(forest)
    assert sum(v for _, v in imp) == pytest.approx(1.0) and all(0 <= v <= 1 for _, v in imp)
    for model in (tree, forest):
        pred = model.predict(df).agg(F.min("probability"), F.max("probability"), F.count_if(
            (F.col("predicted") == 1) != (F.col("probability") > 0.5))).first()
        assert 0 <= pred[0] <= pred[1] <= 1 and pred[2] == 0


def test_fit_is_deterministic_under_repartition(data):
    df = data[0]
    a = importances(fit_forest(df, COLS, trees=10))
    b = importances(fit_forest(df.repartition(5).orderBy(F.rand(1)), COLS, trees=10))
    assert a == b


def test_nodes_split_from_a_hundred_rows_on(spark):
    """Made-up steps of 100, 30 and 70 rows: only nodes with enough rows are split, however small the children."""
    rows = [(i, int(a), 1.0, a, b) for i, (a, b) in enumerate([(0.0, 0.0)] * 100 + [(1.0, 0.0)] * 30 + [(0.0, 1.0)] * 70)]
    df = spark.createDataFrame(rows, "SK_ID_CURR long, TARGET int, weight double, a double, b double")
    assert tree_shape(fit_tree(df, ["a", "b"], min_split=100)) == (1, 2)
    small = df.where("SK_ID_CURR between 90 and 139")
    assert tree_shape(fit_tree(small, ["a", "b"], min_split=100)) == (0, 1)
    assert tree_shape(fit_tree(small, ["a", "b"], min_split=40)) == (1, 2)


def grow(x, y, w, min_split, depth=10):
    """Predictions of a tree grown by trying every threshold, splitting only nodes of ``min_split`` rows."""
    total = w.sum()
    mean = (w * y).sum() / total
    best, where = 0.0, None
    spread = lambda m: (w[m] * (y[m] - (w[m] * y[m]).sum() / w[m].sum()) ** 2).sum() / total
    if depth and len(y) >= min_split:
        everything = spread(np.ones(len(y), bool))
        for c in range(x.shape[1]):
            for t in np.unique(x[:, c])[:-1]:
                left = x[:, c] <= t
                gain = everything - spread(left) - spread(~left)
                if gain > best + 1e-12:
                    best, where = gain, left
    if where is None:
        return np.full(len(y), mean)
    out = np.empty(len(y))
    for side in (where, ~where):
        out[side] = grow(x[side], y[side], w[side], min_split, depth - 1)
    return out


def test_tree_equals_one_grown_with_the_limit(spark):
    rng = np.random.default_rng(3)
    x = rng.integers(0, 40, size=(900, 3)).astype(float)
    y = (rng.random(900) < 1 / (1 + np.exp(2 - x[:, 0] / 9 + x[:, 1] / 15))).astype(int)
    w = np.where(y == 1, 2.5, 0.7)
    rows = [(i, int(y[i]), float(w[i]), *map(float, x[i])) for i in range(900)]
    df = spark.createDataFrame(rows, "SK_ID_CURR long, TARGET int, weight double, a double, b double, c double")
    got = [r[0] for r in fit_tree(df, COLS).predict(df).orderBy("SK_ID_CURR").select("probability").collect()]
    assert np.allclose(got, grow(x, y, w, 100), atol=1e-9)


def test_logistic_steps_read_blocks_instead_of_rows(spark):
    """Gradient and curvature of made-up rows equal direct sums, though Spark hands over a few blocks only."""
    rng = np.random.default_rng(8)
    x, y, w = rng.normal(size=(3000, 2)), rng.integers(0, 2, 3000), rng.random(3000)
    rows = [(float(a), float(b), float(c), float(d)) for (a, b), c, d in zip(x, y, w)]
    blocks = models._blocks(spark.createDataFrame(rows, "a double, b double, y double, w double").repartition(3))
    assert blocks.count() <= 3
    beta = np.array([0.4, -0.2, 0.1])
    full = np.hstack([x, np.ones((3000, 1))])
    chance = 1 / (1 + np.exp(-full @ beta))
    loss, gradient, curvature = models._newton_sums(blocks, beta)
    assert loss == pytest.approx(-(w * np.where(y == 1, np.log(chance), np.log(1 - chance))).sum())
    assert np.allclose(gradient, full.T @ (w * (chance - y)))
    assert np.allclose(curvature, full.T @ (full * (w * chance * (1 - chance))[:, None]))

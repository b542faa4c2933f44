"""Model and upload jobs on the smallest tables, recomputed with numpy from their inputs."""

from __future__ import annotations

import numpy as np
import pytest

from posrisk.plans import history_reports, model_reports as mdl, modelling_jobs
from posrisk.schema import BASELINE_FEATURES, ENHANCED_FEATURES, FEATURE_SETS


def matrix(rows):
    return np.array([[float(r[c]) for c in ENHANCED_FEATURES] for r in rows])


def test_matrix_is_standardised_by_training_rows(spark, sf0001):
    table = {r.SK_ID_CURR: r for r in modelling_jobs.modelling_table(spark, sf0001).collect()}
    rows = mdl.model_input_matrix(spark, sf0001).collect()
    assert {r.SK_ID_CURR for r in rows} == set(table)
    train = matrix([table[r.SK_ID_CURR] for r in rows if not r.IS_TEST])
    mean, spread = train.mean(axis=0), train.std(axis=0)
    divisor = np.where(spread == 0, 1, spread)
    want = (matrix([table[r.SK_ID_CURR] for r in rows]) - mean) / divisor
    assert np.allclose([r.features for r in rows], want, atol=1e-8)
    stats = {(r.feature_set, r.feature): r for r in mdl.training_standardization(spark, sf0001).collect()}
    assert len(stats) == 27
    for i, c in enumerate(ENHANCED_FEATURES):
        r = stats["enhanced", c]
        assert (r.mean, r.stddev, r.divisor) == pytest.approx((mean[i], spread[i], divisor[i]))


def test_logistic_terms_give_the_predictions(spark, sf0001):
    terms = {(r.feature_set, r.term): r.coefficient for r in mdl.logistic_models(spark, sf0001).collect()}
    features = {r.SK_ID_CURR: dict(zip(ENHANCED_FEATURES, r.features)) for r in mdl.model_input_matrix(spark, sf0001).collect()}
    for r in mdl.test_predictions(spark, sf0001).where("model = 'Logistic'").collect():
        x = features[r.SK_ID_CURR]
        margin = terms[r.feature_set, "(intercept)"] + sum(terms[r.feature_set, c] * x[c] for c in FEATURE_SETS[r.feature_set])
        assert r.probability == pytest.approx(1 / (1 + np.exp(-margin)))


def test_full_fit_is_at_its_minimum(spark, sf0001):
    rows = modelling_jobs.modelling_table(spark, sf0001).collect()
    x, y = matrix(rows), np.array([r.TARGET for r in rows])
    spread = x.std(axis=0)
    x = np.hstack([(x - x.mean(axis=0)) / np.where(spread == 0, 1, spread), np.ones((len(x), 1))])
    weight = np.where(y == 1, len(y) / (2 * y.sum()), len(y) / (2 * (len(y) - y.sum())))
    terms = {r.term: r.coefficient for r in mdl.logistic_full_fit(spark, sf0001).collect()}
    beta = np.array([terms[c] for c in (*ENHANCED_FEATURES, "(intercept)")])
    gradient = x.T @ (weight * (1 / (1 + np.exp(-x @ beta)) - y)) + np.append(beta[:-1], 0)
    assert np.abs(gradient).max() < 1e-6


def test_shapes_of_trees_and_forests(spark, sf0001):
    for r in mdl.decision_tree_models(spark, sf0001).collect():
        assert r.features == len(FEATURE_SETS[r.feature_set]) and r.depth <= 10 and r.depth < r.leaves <= 2**r.depth
    for r in mdl.random_forest_models(spark, sf0001).collect():
        assert (r.features, r.trees) == (len(FEATURE_SETS[r.feature_set]), 100) and 1 <= r.max_depth <= 10


def test_approximate_quantiles_are_near_their_rank(spark, sf0001):
    near = lambda values, v, q: np.mean(np.array(values) < v) - 0.01 <= q <= np.mean(np.array(values) <= v) + 0.01
    sums = [r.SK_DPD_SUM for r in history_reports.history_features(spark, sf0001).collect()]
    got = history_reports.approx_dpd_quantiles(spark, sf0001).collect()
    assert len(got) == 5 and all(near(sums, r.value, r.q) for r in got)
    exact = {r.column_name: r["median"] for r in modelling_jobs.baseline_fill_values(spark, sf0001).where("pass = 1").collect()}
    for r in modelling_jobs.approx_baseline_medians(spark, sf0001).collect():
        assert r.column_name in BASELINE_FEATURES and r["median"] == pytest.approx(exact[r.column_name], rel=0.05)

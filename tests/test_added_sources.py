"""The value of added data sources, recomputed with numpy."""

from __future__ import annotations

import numpy as np
import pytest

from posrisk.operators.added_sources import code_texts, fill_by_training
from posrisk.plans import time_reports
from posrisk.schema import APPLICATION_SCHEMA, BASELINE_FEATURES, ENHANCED_FEATURES


def roc_area(x, y, later):
    """Area on the later rows of a balanced, penalised logistic regression fitted to the earlier ones."""
    spread = x[~later].std(axis=0)
    x = (x - x[~later].mean(axis=0)) / np.where(spread == 0, 1, spread)
    x = np.hstack([x, np.ones((len(x), 1))])
    fit, label = x[~later], y[~later]
    weight = np.where(label == 1, len(label) / (2 * label.sum()), len(label) / (2 * (label == 0).sum()))
    penalty, beta = np.append(np.ones(x.shape[1] - 1), 0), np.zeros(x.shape[1])
    for _ in range(60):
        chance = 1 / (1 + np.exp(-fit @ beta))
        gradient = fit.T @ (weight * (chance - label)) + penalty * beta
        beta -= np.linalg.lstsq((fit.T * (weight * chance * (1 - chance))) @ fit + np.diag(penalty), gradient, rcond=None)[0]
    score = x[later] @ beta
    good, bad = score[y[later] == 0], score[y[later] == 1]
    return np.mean([(b > good).mean() + (b == good).mean() / 2 for b in bad])


def test_areas_and_feature_counts(spark, sf001):
    got = {r.step: r for r in time_reports.data_source_value(spark, sf001).collect()}
    assert [got[k].source for k in range(1, 8)] == [
        "baseline", "attributes", "external_scores", "frequency", "payment_quality", "recency", "preference",
    ]
    rows = time_reports.run_at(spark, sf001).split.collect()
    later, y = np.array([r.IS_TEST == 1 for r in rows]), np.array([r.TARGET for r in rows])
    baseline = np.array([[float(r[c]) for c in BASELINE_FEATURES] for r in rows])
    assert got[1].features == 7 and got[1].auc == pytest.approx(roc_area(baseline, y, later), abs=1e-6)
    earlier = {r.SK_ID_CURR for r in rows if not r.IS_TEST}
    apps = [a for a in spark.read.parquet(f"{sf001}/loan_applications.parquet").collect() if a.SK_ID_CURR in earlier]
    texts = [f.name for f in APPLICATION_SCHEMA.fields if f.dataType.simpleString() == "string"]
    values = {(c, a[c] if a[c] is None else a[c].strip().lower()) for a in apps for c in texts}
    sizes = [7, 4 + len(values), 3, 3, 7, 2, 1]
    assert [got[k].features for k in range(1, 8)] == np.cumsum(sizes).tolist()
    assert got[7].features == len(ENHANCED_FEATURES) + 7 + len(values)
    assert all(0 <= r.auc <= 1 for r in got.values())


def test_state_comes_from_training_rows(spark):
    rows = [(0, 1.0, " A", None), (0, None, "a", None), (0, 3.0, None, None), (1, float("inf"), "b", 5.0), (1, 9.0, "A\t", None)]
    table = spark.createDataFrame(rows, "IS_TEST int, x double, kind string, late double")
    coded, names = code_texts(fill_by_training(table, ["x", "late"]), ["kind"])
    assert len(names) == 2
    got = [tuple(r) for r in coded.select("IS_TEST", "x", "late", *names).collect()]
    want = [(0, 1, 0, 0, 1), (0, 2, 0, 0, 1), (0, 3, 0, 1, 0), (1, 2, 5, 0, 0), (1, 9, 0, 0, 1)]
    assert sorted(got) == sorted(want)

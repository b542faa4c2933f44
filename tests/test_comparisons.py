"""Folds, comparisons over time and the study's headline reports, recomputed from rows in plain Python."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from posrisk.operators.split import stratified_folds
from posrisk.plans import model_reports as mdl
from posrisk.plans import time_reports
from posrisk.plans.history_reports import DEFAULT_CUTOFF

FAMILIES = {"Logistic", "DecisionTree", "RandomForest"}


def area(rows):
    """Share of (default, non-default) pairs that the score puts in order; ties count half."""
    up, down = [s for y, s in rows if y], [s for y, s in rows if not y]
    return sum((a > b) + (a == b) / 2 for a in up for b in down) / (len(up) * len(down)) if up and down else None


def test_folds_are_exact_and_fixed(spark):
    rows = spark.range(103).selectExpr("id AS SK_ID_CURR", "CAST(id % 7 = 0 AS INT) AS TARGET")
    got = {r.SK_ID_CURR: (r.fold, r.TARGET) for r in stratified_folds(rows).collect()}
    again = {r.SK_ID_CURR: (r.fold, r.TARGET) for r in stratified_folds(rows.repartition(3).orderBy(F.rand(5))).collect()}
    assert got == again and len(got) == 103
    numbered = enumerate(sorted(t for _, t in got.values()))
    assert Counter(got.values()) == Counter((i % 5, t) for i, t in numbered)


def test_every_application_is_tested_once_per_model(spark, sf0001):
    rows = mdl.cross_validated_lift(spark, sf0001, folds=2).collect()
    table = mdl.stratified_split(spark, sf0001).collect()
    assert {(r.model, r.fold) for r in rows} == {(m, k) for m in FAMILIES for k in range(2)} and len(rows) == 6
    for family in FAMILIES:
        own = [r for r in rows if r.model == family]
        assert (sum(r.test_rows for r in own), sum(r.test_defaults for r in own)) == (len(table), sum(r.TARGET for r in table))
    for r in rows:
        assert r.test_defaults in (0, r.test_rows) or r.difference == pytest.approx(r.enhanced_auc - r.baseline_auc)


def test_models_never_see_later_applications(spark, sf001):
    split = time_reports.split_at(spark, sf001)
    dates = {r.SK_ID_CURR: r.APPLIED_AT for r in time_reports.application_time_features(spark, sf001).collect()}
    rows = split.collect()
    assert {r.SK_ID_CURR for r in rows} == set(dates)
    later = {k for k, t in dates.items() if str(t) >= DEFAULT_CUTOFF}
    assert {r.SK_ID_CURR for r in rows if r.IS_TEST} == later
    train = [r.BNPL_PROPENSITY_SCORE for r in rows if not r.IS_TEST]
    assert 0 <= min(train) and max(train) <= 1
    got = time_reports.out_of_time_comparison(spark, sf001).collect()
    assert {r.model_name for r in got} == {f"{f}_{s}" for f in FAMILIES for s in ("Baseline", "Enhanced")}
    for r in got:
        assert (r.train_rows, r.test_rows) == (len(rows) - len(later), len(later))
        assert r.train_defaults + r.test_defaults == sum(x.TARGET for x in rows)
        assert all(0 <= r[m] <= 1 for m in ("accuracy", "precision", "recall", "f1", "auc"))


def test_headline_reports_follow_from_the_predictions(spark, sf0001):
    scored = defaultdict(list)
    for r in mdl.test_predictions(spark, sf0001).collect():
        scored[r.model, r.feature_set].append((r.TARGET, r.probability, r.predicted))
    assert len(scored) == 6
    compared = {r.model_name: r for r in mdl.model_comparison(spark, sf0001).collect()}
    areas = {}
    for (family, features), rows in scored.items():
        cells = Counter((y, p) for y, _, p in rows)
        tp, wrong = cells[1, 1], cells[0, 1] + cells[1, 0]
        r = compared[f"{family}_{features.capitalize()}"]
        assert all(p == (s > 0.5) for _, s, p in rows)
        assert r.accuracy == pytest.approx(1 - wrong / len(rows), abs=6e-5)
        assert r.f1 == pytest.approx(2 * tp / (2 * tp + wrong) if tp else 0, abs=6e-5)
        areas[family, features] = area([(y, s) for y, s, _ in rows])
        assert r.auc == pytest.approx(areas[family, features], abs=6e-5)
    for r in mdl.auc_lift(spark, sf0001).collect():
        base, enhanced = areas[r.model, "baseline"], areas[r.model, "enhanced"]
        assert (r.baseline_auc, r.enhanced_auc) == pytest.approx((base, enhanced))
        assert r.pct_improvement == pytest.approx(100 * (enhanced - base) / base)
    report = mdl.forest_confusion_report(spark, sf0001).first()
    cells = Counter((y, p) for y, _, p in scored["RandomForest", "enhanced"])
    assert (report.tn, report.fp, report.fn, report.tp) == (cells[0, 0], cells[0, 1], cells[1, 0], cells[1, 1])


def test_importances_are_ranked_and_tagged(spark, sf0001):
    rows = mdl.forest_feature_importance(spark, sf0001).orderBy("rank").collect()
    assert [r.rank for r in rows] == list(range(1, 11)) and sum(r.importance for r in rows) <= 1 + 1e-9
    assert [(-r.importance, r.feature) for r in rows] == sorted((-r.importance, r.feature) for r in rows)
    assert all((r.feature_kind == "history") == any(t in r.feature for t in ("POS", "BNPL", "DPD")) for r in rows)


def test_whole_study_in_one_run(spark, sf0001):
    run = {r.model_name: r for r in mdl.default_study_run(spark, sf0001).collect()}
    lift = {r.model: r.pct_improvement for r in mdl.auc_lift(spark, sf0001).collect()}
    assert len(run) == 6 and all(r.auc_pct_improvement == lift[n.split("_")[0]] for n, r in run.items())

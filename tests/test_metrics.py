"""Confusion counts, class metrics and exact ROC area."""

from __future__ import annotations

import random

import numpy as np

import pytest
from pyspark.sql import functions as F

from posrisk.operators.metrics import (
    binned_roc_auc,
    calibration_bins,
    calibration_summary,
    class_metrics,
    confusion,
    roc_auc,
    threshold_rule,
)

SCORED = [(1, 0.9), (1, 0.8), (0, 0.8), (0, 0.7), (1, 0.5), (0, 0.5), (0, 0.3), (0, 0.2), (0, 0.1)]


def brute_auc(rows):
    pos = [s for y, s in rows if y == 1]
    neg = [s for y, s in rows if y == 0]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_metrics_on_known_rows(spark):
    df = spark.createDataFrame(SCORED, "TARGET int, probability double")
    m = class_metrics(confusion(threshold_rule(df, "probability", 0.5))).first()
    assert (m["tn"], m["fp"], m["fn"], m["tp"]) == (4, 2, 1, 2)
    assert m["accuracy"] == pytest.approx(6 / 9) and m["precision"] == pytest.approx(0.5)
    assert m["recall"] == pytest.approx(2 / 3) and m["f1"] == pytest.approx(4 / 7)
    assert roc_auc(df).first()["auc"] == pytest.approx(15 / 18)
    zero = class_metrics(confusion(threshold_rule(df, "probability", 1.0))).first()
    assert (zero["precision"], zero["recall"], zero["f1"]) == (0.0, 0.0, 0.0)


def test_auc_matches_brute_force_by_group(spark):
    rng = random.Random(3)
    rows = [(g, rng.randint(0, 1), round(rng.random(), 2)) for g in ("a", "b") for _ in range(300)]
    df = spark.createDataFrame(rows, "model string, TARGET int, probability double").repartition(7)
    got = {r["model"]: r["auc"] for r in roc_auc(df, by=["model"]).collect()}
    for g in ("a", "b"):
        want = brute_auc([(y, s) for m, y, s in rows if m == g])
        assert got[g] == pytest.approx(want, abs=1e-12)


def test_auc_is_rank_invariant_and_null_for_one_class(spark):
    df = spark.createDataFrame(SCORED, "TARGET int, probability double")
    base = roc_auc(df).first()["auc"]
    moved = roc_auc(df.withColumn("probability", F.exp(F.col("probability") * 3))).first()["auc"]
    flipped = roc_auc(df.withColumn("probability", -F.col("probability"))).first()["auc"]
    assert moved == pytest.approx(base) and flipped == pytest.approx(1 - base)
    one = spark.createDataFrame([(1, 0.3), (1, 0.4)], "TARGET int, probability double")
    assert roc_auc(one).first()["auc"] is None


def brute_calibration(rows, bins=10):
    """Per (group, bin): rows, positives, mean score, observed rate, by plain Python."""
    cells = {}
    for g, y, s in rows:
        if s is None:
            continue
        b = min(max(int(np.floor(s * bins)), 0), bins - 1)
        cells.setdefault((g, b), []).append((y, s))
    out = {}
    for key, members in cells.items():
        labels = [y for y, _ in members if y is not None]
        out[key] = (
            len(members),
            sum(labels) if labels else None,
            sum(s for _, s in members) / len(members),
            sum(labels) / len(labels) if labels else None,
        )
    return out


def test_calibration_matches_brute_force_with_odd_rows(spark):
    rng = random.Random(5)
    rows = [(g, rng.randint(0, 1), rng.random()) for g in ("a", "b") for _ in range(400)]
    # bin edges, a score of exactly 1, a missing score, a missing label and repeated rows
    rows += [("a", 1, 0.0), ("a", 0, 1.0), ("a", 1, 1.0), ("b", 1, None), ("b", None, 0.35), ("b", 0, 0.5)] * 3
    df = spark.createDataFrame(rows, "model string, TARGET int, probability double").repartition(6)
    got = calibration_bins(df, by=["model"]).collect()
    want = brute_calibration(rows)
    assert len(got) == len(want)
    for r in got:
        n, pos, mean, rate = want[(r["model"], r["probability_bin"])]
        assert (r["rows"], r["positives"]) == (n, pos)
        assert r["mean_predicted"] == pytest.approx(mean, abs=1e-12)
        assert r["observed_rate"] == pytest.approx(rate, abs=1e-12)
        assert r["calibration_gap"] == pytest.approx(rate - mean, abs=1e-12)
        assert r["bin_lower"] == pytest.approx(r["probability_bin"] / 10)
        assert r["bin_upper"] == pytest.approx((r["probability_bin"] + 1) / 10)
    top = {(r["model"], r["probability_bin"]): r["rows"] for r in got}
    assert top[("a", 9)] == sum(1 for g, _, s in rows if g == "a" and s is not None and s >= 0.9)


def test_calibration_summary_matches_brute_force(spark):
    rng = random.Random(8)
    rows = [(g, rng.randint(0, 1), rng.random()) for g in ("a", "b") for _ in range(300)]
    rows += [("a", 1, 1.0), ("a", 0, 0.0), ("b", None, 0.4), ("b", 1, None)] * 2
    df = spark.createDataFrame(rows, "model string, TARGET int, probability double").repartition(5)
    got = {r["model"]: r for r in calibration_summary(df, by=["model"]).collect()}
    for g in ("a", "b"):
        kept = [(y, s) for m, y, s in rows if m == g and y is not None and s is not None]
        cells = brute_calibration([(g, y, s) for y, s in kept])
        gaps = [(n, abs(rate - mean)) for n, _, mean, rate in cells.values()]
        r = got[g]
        assert r["rows"] == len(kept)
        assert r["brier_score"] == pytest.approx(sum((s - y) ** 2 for y, s in kept) / len(kept), abs=1e-12)
        assert r["expected_calibration_error"] == pytest.approx(sum(n * d for n, d in gaps) / len(kept), abs=1e-12)
        assert r["max_calibration_error"] == pytest.approx(max(d for _, d in gaps), abs=1e-12)


def test_binned_area_holds_with_an_outlier_and_repeated_scores(spark):
    rows = [(int(i * 7919 % 100 < i // 50), 0.5 if i % 3 == 0 else i / 5000) for i in range(5000)] + [(0, 1e12)]
    df = spark.createDataFrame(rows, "y int, s double")
    exact, binned = roc_auc(df, "y", "s").first(), binned_roc_auc(df, "y", "s").first()
    assert binned.positives == exact.positives and abs(binned.auc - exact.auc) < 0.002
    assert binned_roc_auc(df.limit(0), "y", "s").first().auc is None

"""Approvals, fair treatment and forecasts, recomputed row by row in plain Python."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest

from posrisk.operators.lending import approval_steps
from posrisk.plans import time_reports


def test_approvals_of_later_applicants(spark, sf001):
    run = time_reports.run_at(spark, sf001)
    credit = {r.SK_ID_CURR: r.AMT_CREDIT for r in run.split.collect()}
    scored = defaultdict(list)
    for r in run.all_predictions.collect():
        scored[f"{r.model}_{r.feature_set.capitalize()}"].append((r.probability, r.SK_ID_CURR, r.TARGET))
    rows = time_reports.approval_strategy(spark, sf001).collect()
    assert len(rows) == 60
    for r in rows:
        taken = sorted(scored[r.model_name])
        taken = taken[: math.ceil(len(taken) * r.approved_pct / 100)]
        bad = [k for _, k, y in taken if y]
        assert (r.approved, r.defaults) == (len(taken), len(bad))
        assert r.Default_Rate == pytest.approx(100 * len(bad) / len(taken))
        assert r.credit == pytest.approx(sum(credit[k] for _, k, _ in taken))
        assert r.defaulted_credit == pytest.approx(sum(credit[k] for k in bad))


def test_steps_of_few_applicants_with_ties(spark):
    rows = [("m", k, int(k == 3), 0.5, 10.0) for k in range(1, 8)]
    frame = spark.createDataFrame(rows, "model_name string, SK_ID_CURR long, TARGET int, probability double, credit double")
    got = {r.approved_pct: (r.approved, r.defaults, r.credit) for r in approval_steps(frame).collect()}
    assert got == {p: (n, int(n >= 3), 10.0 * n) for p in range(10, 101, 10) for n in [math.ceil(7 * p / 100)]}
    assert approval_steps(frame.limit(0)).isEmpty()


def test_groups_under_each_model(spark, sf001):
    run = time_reports.run_at(spark, sf001)
    born = {r.SK_ID_CURR: str(int(-r.DAYS_BIRTH / 365.25) // 10 * 10) for r in run.split.collect()}
    preds = [(f"{r.model}_{r.feature_set.capitalize()}", born[r.SK_ID_CURR], r.TARGET, r.predicted) for r in run.all_predictions.collect()]
    rows = time_reports.fair_lending_report(spark, sf001).collect()
    sizes = Counter()
    for r in rows:
        sizes[r.model_name, r.attribute] += r.applicants
        if r.attribute == "age":
            own = [(y, p) for m, age, y, p in preds if (m, age) == (r.model_name, r.group_value)]
            every = [p for m, _, _, p in preds if m == r.model_name]
            good = [p for y, p in own if y == 0]
            assert (r.applicants, r.defaults) == (len(own), sum(y for y, _ in own))
            share = 100 * sum(p == 0 for _, p in own) / len(own)
            assert r.approval_pct == pytest.approx(share)
            assert r.approval_ratio == pytest.approx(share / (100 * every.count(0) / len(every)))
            assert r.wrongly_declined_pct == (pytest.approx(100 * sum(good) / len(good)) if good else None)
    assert len(sizes) == 12 and len(set(sizes.values())) == 1


def forecast(rows, bands=("0", "1-29", "30-59", "60-89", "90+")):
    """Expected loans per (months ahead, band) from {(loan, month): days past due}."""
    band = lambda d: bands[sum(d >= low for low in (1, 30, 60, 90))]
    latest = max(m for _, m in rows)
    moves, out_of = Counter(), Counter()
    for (loan, month), dpd in rows.items():
        later = [m for (x, m) in rows if x == loan and m > month]
        if month < latest and (not later or month + 1 in later):
            out_of[band(dpd)] += 1
            if later:
                moves[band(dpd), band(rows[loan, month + 1])] += 1
    now = {b: sum(band(d) == b for (_, m), d in rows.items() if m == latest) for b in bands}
    found = {}
    for ahead in range(13):
        found |= {(ahead, b): n for b, n in now.items()}
        rate = lambda a, b: moves[a, b] / out_of[a] if out_of[a] else float(a == b)
        now = {b: sum(n * rate(a, b) for a, n in now.items()) for b in bands}
    return found

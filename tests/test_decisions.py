"""Reasons, scorecards, early warnings and changed applications, each recomputed in plain Python."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pytest
from posrisk.operators.resubmissions import changed_values
from posrisk.plans import model_reports, modelling_jobs
from posrisk.schema import ENHANCED_FEATURES


def least(x, y, weight):
    """Coefficients and intercept of the penalised logistic regression, by Newton's method."""
    x = np.hstack([x, np.ones((len(x), 1))])
    penalty = np.append(np.ones(x.shape[1] - 1), 0)
    beta = np.zeros(x.shape[1])
    for _ in range(50):
        chance = 1 / (1 + np.exp(-x @ beta))
        gradient = x.T @ (weight * (chance - y)) + penalty * beta
        beta -= np.linalg.lstsq((x.T * (weight * chance * (1 - chance))) @ x + np.diag(penalty), gradient, rcond=None)[0]
    return beta


def test_scorecard(spark, sf0001):
    table = modelling_jobs.modelling_table(spark, sf0001).collect()
    y = np.array([r.TARGET for r in table])
    card = {(r.feature, r.bin): r for r in model_reports.points_scorecard(spark, sf0001).collect()}
    woe, places = [], []
    for c in ENHANCED_FEATURES:
        values = [float(r[c]) for r in table]
        edges = sorted({sorted(values)[math.ceil(k * len(values) / 10) - 1] for k in range(1, 10)})
        bins = np.array([sum(e < v for e in edges) for v in values])
        assert {b for f, b in card if f == c} == set(bins.tolist())
        for b in set(bins.tolist()):
            n, d = int((bins == b).sum()), int(y[bins == b].sum())
            r = card[c, b]
            assert (r.applications, r.defaults, r.upper_edge) == (n, d, edges[b] if b < len(edges) else None)
            assert r.woe == pytest.approx(math.log(((n - d + 0.5) / (y == 0).sum()) / ((d + 0.5) / y.sum())))
        woe.append([card[c, b].woe for b in bins.tolist()])
        places.append(bins.tolist())
    weight = np.where(y == 1, len(y) / (2 * y.sum()), len(y) / (2 * (len(y) - y.sum())))
    x = np.array(woe).T
    beta = least(x, y, weight)
    score = card["(base)", 0].points + np.array(
        [sum(card[c, b].points for c, b in zip(ENHANCED_FEATURES, bins)) for bins in zip(*places)]
    )
    # 600 points are even odds, and 20 more halve the odds of default.
    assert np.allclose(score, 600 - (x @ beta[:-1] + beta[-1]) * 20 / math.log(2), atol=1e-4)


def plain_warnings(rows):
    """Features and label of every loan-month, from (loan, customer, month, days late) rows."""
    late, customer = {}, {}
    for loan, who, month, dpd in rows:
        if loan is None:
            continue
        if who is not None:
            customer[loan] = min(who, customer.get(loan, who))
        if month is not None and dpd is not None:
            late[loan, month] = max(dpd, late.get((loan, month), dpd))
    months, late_loans = defaultdict(list), defaultdict(set)
    for loan, month in late:
        months[loan].append(month)
        if late[loan, month] > 0:
            late_loans[customer.get(loan), month].add(loan)
    out = {}
    for (loan, month), now in late.items():
        past = [late[loan, m] for m in months[loan] if m <= month]
        others = late_loans[customer[loan], month] - {loan} if loan in customer else ()
        label = any(late.get((loan, month + k), 0) >= 30 for k in (1, 2, 3))
        features = (now, max(past), sum(d > 0 for d in past) / len(past), len(past), len(others))
        out[loan, month] = (*features, int(label))
    return out, customer


def test_changed_values(spark):
    rows = [(1, 1, 10.0, "a"), (1, 2, 10.0, "A"), (1, 3, None, "A"), (1, 4, None, None), (1, 5, None, None), (2, 1, 9.0, "z"),
            (None, 1, 1.0, "q"), (None, 2, 2.0, "r")]
    table = spark.createDataFrame(rows, "SK_ID_CURR long, n long, amount double, kind string")
    got = {tuple(r) for r in changed_values(table, ["n"], ["amount", "kind"], keep=["n"]).collect()}
    assert got == {
        (1, 2, "kind", None, None, "a", "A"),
        (1, 3, "amount", 10.0, None, None, None),
        (1, 4, "kind", None, None, "A", None),
    }

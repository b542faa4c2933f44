"""Segment reports: filters, limits, bands, deciles and correlations on built rows."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from posrisk.operators import segments as S


@pytest.fixture(scope="module")
def table(spark):
    rng = random.Random(9)
    rows = []
    for i in range(1200):
        loans = rng.choice([0, 0, 1, 2, 2, 3, 7])
        rows.append((i, int(rng.random() < 0.1 + 0.02 * loans), loans, rng.choice([100.0, 95.0, 80.0, 60.0, 10.0]),
                     int(loans > 0), -rng.randint(7000, 25000), rng.random(), 5.0))
    return spark.createDataFrame(
        rows,
        "SK_ID_CURR long, TARGET int, POS_LOAN_COUNT long, POS_ONTIME_PCT double, HAS_POS_HISTORY int, "
        "DAYS_BIRTH long, BNPL_PROPENSITY_SCORE double, CONST double",
    )


def test_rate_by_filters_then_keeps_lowest_keys(table):
    all_groups = {r[0]: r["Sample_Size"] for r in S.rate_by(table, "POS_LOAN_COUNT").collect()}
    out = S.default_rate_by_loan_count(table, min_count=100, limit=2).collect()
    big = sorted(k for k, n in all_groups.items() if n >= 100)
    assert [r["POS_LOAN_COUNT"] for r in out] == big[:2]
    assert all(0 <= r["Default_Rate"] <= 100 for r in out)


def test_bands(table):
    bands = {r["band"] for r in S.default_rate_by_ontime_band(table).collect()}
    assert bands <= {"100", "90-100", "75-90", "50-75", "0-50"}
    ages = {r["age_band"] for r in S.default_rate_by_age_band(table).collect()}
    assert all(a % 10 == 0 for a in ages)
    total = sum(r["Sample_Size"] for r in S.default_rate_by_history(table).collect())
    assert total == 1200


def test_deciles_equal_counts(table):
    d = S.default_rate_by_score_decile(table).collect()
    sizes = [r["Sample_Size"] for r in d]
    assert len(d) == 10 and max(sizes) - min(sizes) <= 1 and sum(sizes) == 1200
    ordered = sorted(d, key=lambda r: r["decile"])
    assert all(a["max_score"] <= b["min_score"] for a, b in zip(ordered, ordered[1:]))


def test_constant_feature_correlation_is_null_and_last(table):
    cols = ["POS_LOAN_COUNT", "POS_ONTIME_PCT", "CONST", "BNPL_PROPENSITY_SCORE"]
    out = S.label_correlations(table, cols, k=None).collect()
    assert out[-1]["feature"] == "CONST" and out[-1]["correlation"] is None
    vals = [r["correlation"] for r in out[:-1]]
    assert vals == sorted(vals, reverse=True)
    pdf = table.select(*cols[:2], "TARGET").toPandas()
    assert out[0]["correlation"] == pytest.approx(max(pdf[c].corr(pdf["TARGET"]) for c in cols[:2]))
    m = {(r["feature_a"], r["feature_b"]): r["correlation"] for r in S.feature_correlation_matrix(table, cols).collect()}
    assert len(m) == 6 and m[("POS_LOAN_COUNT", "CONST")] is None

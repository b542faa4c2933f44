"""Enrichment, propensity score and baseline cleaning on the edge-case tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from posrisk.operators import history as H
from posrisk.operators import modelling as M

from fixtures_small import app_frame, pos_frame

SCORES = {1: 0.542501, 2: 0.451193, 3: 0.248024, 4: 0.2, 5: 0.2, 6: 0.55}


@pytest.fixture(scope="module")
def table(spark):
    feats = H.history_features(H.current_history(pos_frame(spark)))
    return {r["SK_ID_CURR"]: r for r in M.modelling_table(app_frame(spark), feats).collect()}


def test_flag_and_zero_fill(table):
    assert {k: r["HAS_POS_HISTORY"] for k, r in table.items()} == {1: 1, 2: 1, 3: 1, 4: 0, 5: 0, 6: 1}
    assert table[4]["POS_LOAN_COUNT"] == 0 and table[4]["POS_ONTIME_PCT"] == 0.0
    assert 9 not in table  # history without an application is dropped


def test_propensity_score(table):
    for key, want in SCORES.items():
        assert table[key]["BNPL_PROPENSITY_SCORE"] == pytest.approx(want, abs=1e-6)


def test_two_pass_fill(table):
    assert table[3]["AMT_ANNUITY"] == 25000.0 and table[5]["AMT_ANNUITY"] == 25000.0  # infinity is missing
    assert table[4]["CNT_FAM_MEMBERS"] == 2.0
    assert table[4]["DAYS_EMPLOYED"] == -200.0  # median that still includes the sentinel
    assert table[2]["DAYS_EMPLOYED"] == -600.0 and table[6]["DAYS_EMPLOYED"] == -600.0
    for r in table.values():
        assert all(r[c] is not None for c in r.asDict())


def test_fill_values_report(spark):
    rows = {(r["column_name"], r["pass"]): r for r in M.baseline_fill_values(app_frame(spark)).collect()}
    assert rows[("DAYS_EMPLOYED", 1)]["median"] == -200.0 and rows[("DAYS_EMPLOYED", 1)]["filled_cells"] == 1
    assert rows[("DAYS_EMPLOYED", 2)]["median"] == -600.0 and rows[("DAYS_EMPLOYED", 2)]["filled_cells"] == 2
    assert rows[("AMT_ANNUITY", 1)]["filled_cells"] == 2


def test_even_count_median_and_constant_scaling(spark):
    df = spark.createDataFrame([(1, 1.0), (2, 2.0), (3, 3.0), (4, 10.0), (5, None)], "k long, x double")
    filled = M.impute_medians(df, ["x"]).where(F.col("k") == 5).first()["x"]
    assert filled == 2.5
    const = spark.createDataFrame([(i, 5, 0, 0.0, 0) for i in range(4)],
                                  "SK_ID_CURR long, POS_LOAN_COUNT long, POS_MONTHS_SINCE_LAST long, SK_DPD_MEAN double, POS_LOANS_PER_YEAR long")
    scores = {r[0] for r in M.add_propensity_score(const).select("BNPL_PROPENSITY_SCORE").collect()}
    assert scores == {0.2}  # every zero-range component scales to 0


def test_duplicate_applications_kept_once(spark):
    apps = app_frame(spark)
    feats = H.history_features(H.current_history(pos_frame(spark)))
    twice = M.modelling_table(apps.unionByName(apps), feats)
    assert twice.count() == 6

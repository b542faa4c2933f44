"""History features and the current view of the POS feed."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from posrisk.operators import history as H
from posrisk.schema import HISTORY_FEATURES

from fixtures_small import T0, pos_frame

# Expected per customer, in HISTORY_FEATURES order (customers 1, 2, 3, 6 have history).
EXPECTED = {
    1: (2, 4, 5.982054, 5.0, 15, 20, 2.5, 10, 10, 50.0, 1, 3),
    2: (1, 2, 5.964215, 30.0, 30, 30, 30.0, 30, 30, 50.0, 23, 24),
    3: (1, 1, 11.857708, 0.0, 0, 0, 0.0, 0, 0, 100.0, 12, 12),
    6: (1, 0, 1000.0, 0.0, 0, 0, 0.0, 0, 0, 100.0, 0, 0),
    9: (1, 1, 11.857708, 0.0, 0, 0, 0.0, 0, 0, 100.0, 5, 5),
}


def test_history_features_edge_cases(spark):
    feats = H.history_features(H.current_history(pos_frame(spark)))
    got = {r["SK_ID_CURR"]: tuple(r[c] for c in HISTORY_FEATURES) for r in feats.collect()}
    assert set(got) == set(EXPECTED)  # the unknown customer is dropped
    for key, want in EXPECTED.items():
        assert got[key] == pytest.approx(want, abs=1e-6), key


def test_component_operators_agree_with_features(spark):
    cur = H.current_history(pos_frame(spark))
    feats = {r["SK_ID_CURR"]: r for r in H.history_features(cur).collect()}
    for r in H.loan_frequency(cur).collect():
        f = feats[r["SK_ID_CURR"]]
        assert (r["POS_LOAN_COUNT"], r["POS_TOTAL_MONTHS"]) == (f["POS_LOAN_COUNT"], f["POS_TOTAL_MONTHS"])
        assert r["POS_LOANS_PER_YEAR"] == pytest.approx(f["POS_LOANS_PER_YEAR"])
    for r in H.delinquency_stats(cur).collect():
        f = feats[r["SK_ID_CURR"]]
        assert r["SK_DPD_SUM"] == f["SK_DPD_SUM"] and r["SK_DPD_DEF_MAX"] == f["SK_DPD_DEF_MAX"]
    for r in H.on_time_rate(cur).collect():
        assert r["POS_ONTIME_PCT"] == pytest.approx(feats[r["SK_ID_CURR"]]["POS_ONTIME_PCT"])
    for r in H.history_recency(cur).collect():
        f = feats[r["SK_ID_CURR"]]
        assert r["POS_MONTHS_SINCE_LAST"] == f["POS_MONTHS_SINCE_LAST"]


def _restated(spark):
    later = T0 + dt.timedelta(days=40)
    base = pos_frame(spark)
    repeat = pos_frame(spark, [(10, 1, -2, 5, 0)])  # exact copy of a row
    restatement = pos_frame(spark, [(11, 1, -1, 0, 0)], reported_at=later)  # corrects loan 11, month -1
    tie = pos_frame(spark, [(11, 1, -1, 3, 0)], reported_at=later)  # a second row at the same latest time
    return base.unionByName(repeat).unionByName(restatement).unionByName(tie)


def test_current_history_keeps_latest_and_ties(spark):
    cur = H.current_history(_restated(spark))
    rows = cur.where((F.col("SK_ID_PREV") == 11) & (F.col("MONTHS_BALANCE") == -1)).collect()
    assert sorted(r["SK_DPD"] for r in rows) == [0, 3]
    assert cur.where((F.col("SK_ID_PREV") == 10) & (F.col("MONTHS_BALANCE") == -2)).count() == 1


def test_current_history_laws(spark):
    raw = _restated(spark)
    cur = H.current_history(raw)
    assert cur.count() == cur.distinct().count()  # no two output rows are equal
    assert cur.exceptAll(raw.distinct()).count() == 0  # output is a subset of the input
    again = H.current_history(cur)
    assert again.exceptAll(cur).count() == 0 and cur.exceptAll(again).count() == 0  # idempotent
    shuffled = H.current_history(raw.repartition(5).orderBy(F.rand(7)))
    assert shuffled.exceptAll(cur).count() == 0 and cur.exceptAll(shuffled).count() == 0


def test_loan_summary_latest_status(spark):
    rows = [
        (1, 1, -3, 12.0, 6.0, " active", 0, 0, T0),
        (1, 1, -1, 12.0, 5.0, "closed ", 4, 0, T0),
        (1, 1, -1, 12.0, 5.0, "ACTIVE", 2, 0, T0),
        (2, None, None, 12.0, 5.0, "Signed", 0, 0, T0),
    ]
    from posrisk.schema import POS_SCHEMA

    df = spark.createDataFrame(rows, POS_SCHEMA)
    got = {r["SK_ID_PREV"]: r for r in H.loan_summary(df).collect()}
    assert got[1]["last_status"] == "CLOSED"  # greatest text among the latest month's rows
    assert got[1]["months"] == 3 and got[1]["max_dpd"] == 4 and got[1]["late_months"] == 2
    assert got[2]["last_status"] is None and got[2]["SK_ID_CURR"] is None and got[2]["max_dpd"] == 0


def test_contract_status_variants_merge(spark):
    from posrisk.schema import POS_SCHEMA

    rows = [(i, 1, -i, 1.0, 1.0, s, 0, 0, T0) for i, s in enumerate(["Active", " active", "ACTIVE ", None], 1)]
    out = {r["status"]: (r["rows"], r["loans"]) for r in H.contract_status_counts(spark.createDataFrame(rows, POS_SCHEMA)).collect()}
    assert out == {"ACTIVE": (3, 3), None: (1, 1)}


def test_feed_quality_counts(spark):
    q = H.feed_quality(_restated(spark)).first()
    assert q["stored_rows"] == 13 and q["exact_repeats"] == 1
    assert q["superseded_rows"] == 1  # the first delivery of loan 11, month -1
    assert q["null_customer"] == 1 and q["null_month"] == 1 and q["negative_dpd"] == 0

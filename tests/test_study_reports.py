"""Study reports on the smallest test tables: calibration tables agree with the confusion counts."""

from __future__ import annotations

from pyspark.sql import functions as F

from posrisk.plans.model_reports import calibration_by_model, calibration_summary_by_model, confusion_by_model


def test_calibration_covers_every_test_row(spark, sf0001):
    cal = calibration_by_model(spark, sf0001)
    per_model = cal.groupBy("model", "feature_set").agg(
        F.sum("rows").alias("rows"), F.sum("positives").alias("positives")
    )
    conf = confusion_by_model(spark, sf0001)
    joined = per_model.join(conf, ["model", "feature_set"], "full").collect()
    assert len(joined) == 6
    for r in joined:
        assert r["rows"] == r["test_rows"] and r["positives"] == r["tp"] + r["fn"]
    bad = cal.where(
        (F.col("mean_predicted") < F.col("bin_lower"))
        | (F.col("mean_predicted") > F.col("bin_upper"))
        | (F.col("observed_rate") < 0)
        | (F.col("observed_rate") > 1)
    )
    assert bad.count() == 0
    assert cal.select("bin_lower").where(F.col("probability_bin") == 3).distinct().collect() in ([], [(0.3,)])


def test_calibration_summary_per_model(spark, sf0001):
    summary = calibration_summary_by_model(spark, sf0001)
    conf = confusion_by_model(spark, sf0001)
    joined = summary.join(conf, ["model", "feature_set"], "full").collect()
    assert len(joined) == 6
    for r in joined:
        assert r["rows"] == r["test_rows"]
        assert 0 <= r["brier_score"] <= 1
        assert 0 <= r["expected_calibration_error"] <= r["max_calibration_error"] <= 1

"""Every job that has a SQL statement of its result matches it on the sf0.01 tables."""

from __future__ import annotations

import pytest

from posrisk.plans import history_reports as hist
from posrisk.plans import input_reports as inp
from posrisk.plans import model_reports as mdl
from posrisk.plans import modelling_jobs as mod
from posrisk.plans import segment_reports as seg

from helpers import assert_same, duck

CASES = [
    (hist.current_pos_history, hist.CURRENT_POS_HISTORY_SQL),
    (hist.history_features, hist.HISTORY_FEATURES_SQL),
    (hist.history_features_as_of, hist.HISTORY_FEATURES_AS_OF_SQL),
    (hist.loan_frequency, hist.LOAN_FREQUENCY_SQL),
    (hist.delinquency_stats, hist.DELINQUENCY_STATS_SQL),
    (hist.on_time_rate, hist.ON_TIME_RATE_SQL),
    (hist.history_recency, hist.HISTORY_RECENCY_SQL),
    (hist.loan_summary, hist.LOAN_SUMMARY_SQL),
    (hist.monthly_delinquency, hist.MONTHLY_DELINQUENCY_SQL),
    (hist.contract_status_counts, hist.CONTRACT_STATUS_COUNTS_SQL),
    (hist.pos_roll_rates, hist.POS_ROLL_RATES_SQL),
    (hist.pos_vintage_curves, hist.POS_VINTAGE_CURVES_SQL),
    (hist.loan_stacking, hist.LOAN_STACKING_SQL),
    (hist.pos_feed_quality, hist.POS_FEED_QUALITY_SQL),
    (hist.top_delinquent_customers, hist.TOP_DELINQUENT_CUSTOMERS_SQL),
    (mod.modelling_table, mod.MODELLING_TABLE_SQL),
    (mod.enriched_applications, mod.ENRICHED_APPLICATIONS_SQL),
    (mod.propensity_scores, mod.PROPENSITY_SCORES_SQL),
    (mod.baseline_fill_values, mod.BASELINE_FILL_VALUES_SQL),
    (mod.cleaned_baseline_features, mod.CLEANED_BASELINE_FEATURES_SQL),
    (inp.input_profile, inp.INPUT_PROFILE_SQL),
    (inp.table_shape, inp.TABLE_SHAPE_SQL),
    (inp.target_value_counts, inp.TARGET_VALUE_COUNTS_SQL),
    (inp.overall_default_rate, inp.OVERALL_DEFAULT_RATE_SQL),
    (inp.history_coverage, inp.HISTORY_COVERAGE_SQL),
    (inp.null_profile, inp.NULL_PROFILE_SQL),
    (inp.history_flag_share, inp.HISTORY_FLAG_SHARE_SQL),
    (inp.propensity_score_range, inp.PROPENSITY_SCORE_RANGE_SQL),
    (seg.default_rate_by_loan_count, seg.DEFAULT_RATE_BY_LOAN_COUNT_SQL),
    (seg.default_rate_by_history, seg.DEFAULT_RATE_BY_HISTORY_SQL),
    (seg.default_rate_by_age_band, seg.DEFAULT_RATE_BY_AGE_BAND_SQL),
    (seg.default_rate_by_ontime_band, seg.DEFAULT_RATE_BY_ONTIME_BAND_SQL),
    (seg.default_rate_by_income_type, seg.DEFAULT_RATE_BY_INCOME_TYPE_SQL),
    (seg.default_rate_by_score_decile, seg.DEFAULT_RATE_BY_SCORE_DECILE_SQL),
    (seg.top_default_correlations, seg.TOP_DEFAULT_CORRELATIONS_SQL),
    (seg.feature_correlation_matrix, seg.FEATURE_CORRELATION_MATRIX_SQL),
    (seg.feature_summary_stats, seg.FEATURE_SUMMARY_STATS_SQL),
    (seg.propensity_score_auc, seg.PROPENSITY_SCORE_AUC_SQL),
    (seg.propensity_rule_confusion, seg.PROPENSITY_RULE_CONFUSION_SQL),
    (mdl.split_summary, mdl.SPLIT_SUMMARY_SQL),
    (mdl.balanced_class_weights_report, mdl.BALANCED_CLASS_WEIGHTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), duck(sf001, sql))


def test_odd_tables(spark, data_root):
    """The small table copy with nulls, repeats and repeated keys gives the same answers."""
    odd = f"{data_root}/odd"
    moves = [(hist.pos_roll_rates, hist.POS_ROLL_RATES_SQL), (hist.pos_vintage_curves, hist.POS_VINTAGE_CURVES_SQL)]
    moves.append((hist.loan_stacking, hist.LOAN_STACKING_SQL))
    for job, sql in CASES[:3] + moves + [(mod.modelling_table, mod.MODELLING_TABLE_SQL)]:
        assert_same(job(spark, odd), duck(odd, sql))


def test_approximations_within_bounds(spark, sf001):
    exact = inp.history_coverage(spark, sf001).first()
    approx = inp.approx_history_coverage(spark, sf001).first()
    assert abs(approx["history_customers"] - exact["history_customers"]) <= 0.02 * exact["history_customers"]
    a = seg.approx_propensity_auc(spark, sf001).first()
    e = seg.propensity_score_auc(spark, sf001).first()
    assert (a["positives"], a["negatives"]) == (e["positives"], e["negatives"])
    assert abs(a["auc"] - e["auc"]) <= 0.01 * e["auc"]


def test_late_delivery_monitor_matches_sql(spark, sf001):
    from posrisk.streaming import jobs as S

    assert_same(S.stream_late_delivery_monitor(spark, sf001), duck(sf001, S.LATE_DELIVERY_MONITOR_SQL))

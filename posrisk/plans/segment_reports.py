"""Segment reports and score diagnostics over the modelling table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from posrisk.operators import segments as S
from posrisk.operators.metrics import binned_roc_auc, class_metrics, confusion, roc_auc, threshold_rule
from posrisk.plans.inputs import modelling_table_of
from posrisk.plans.modelling_jobs import MODELLING_TABLE_CTE
from posrisk.schema import ENHANCED_FEATURES, LABEL, SCORE
from posrisk.sources.tables import read_applications


def default_rate_by_loan_count(spark: SparkSession, data_dir: str, min_count: int = 100, limit: int = 10) -> DataFrame:
    return S.default_rate_by_loan_count(modelling_table_of(spark, data_dir), min_count, limit)


def default_rate_by_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.default_rate_by_history(modelling_table_of(spark, data_dir))


def default_rate_by_age_band(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.default_rate_by_age_band(modelling_table_of(spark, data_dir))


def default_rate_by_ontime_band(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.default_rate_by_ontime_band(modelling_table_of(spark, data_dir))


def default_rate_by_income_type(spark: SparkSession, data_dir: str, min_count: int = 100) -> DataFrame:
    apps = read_applications(spark, data_dir, ["SK_ID_CURR", "NAME_INCOME_TYPE"])
    return S.default_rate_by_income_type(modelling_table_of(spark, data_dir), apps, min_count)


def default_rate_by_score_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.default_rate_by_score_decile(modelling_table_of(spark, data_dir))


def top_default_correlations(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return S.label_correlations(modelling_table_of(spark, data_dir), ENHANCED_FEATURES, LABEL, k)


def feature_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.feature_correlation_matrix(modelling_table_of(spark, data_dir))


def feature_summary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.feature_summary_stats(modelling_table_of(spark, data_dir))


def propensity_score_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC area of the propensity score alone, over all applicants."""
    return roc_auc(modelling_table_of(spark, data_dir), LABEL, SCORE).select("positives", "negatives", "auc")


def approx_propensity_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC area of the propensity score from class counts between its quantiles."""
    return binned_roc_auc(modelling_table_of(spark, data_dir), LABEL, SCORE)


def propensity_rule_confusion(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    scored = threshold_rule(modelling_table_of(spark, data_dir), SCORE, threshold)
    counts = class_metrics(confusion(scored, LABEL, "predicted"), rows="test_rows")
    return counts.select("tn", "fp", "fn", "tp", "accuracy", "precision", "recall", "f1")


# --- SQL statements of the same results, over the input tables -------------

def _rate_sql(group_expr: str, name: str, where: str = "", having: str = "", tail: str = "") -> str:
    return f"""WITH {MODELLING_TABLE_CTE}
SELECT {group_expr} AS {name}, 100.0 * avg(TARGET) AS Default_Rate, CAST(count(*) AS BIGINT) AS Sample_Size
FROM modelling_table {where} GROUP BY 1 {having} {tail}"""


DEFAULT_RATE_BY_LOAN_COUNT_SQL = _rate_sql(
    "POS_LOAN_COUNT", "POS_LOAN_COUNT", having="HAVING count(*) >= 100", tail="ORDER BY 1 LIMIT 10"
)
DEFAULT_RATE_BY_HISTORY_SQL = _rate_sql("HAS_POS_HISTORY", "HAS_POS_HISTORY")
DEFAULT_RATE_BY_AGE_BAND_SQL = _rate_sql(
    "CAST(10 * floor(floor(-DAYS_BIRTH / 365.25) / 10) AS INTEGER)", "age_band"
)
DEFAULT_RATE_BY_ONTIME_BAND_SQL = _rate_sql(
    "CASE WHEN POS_ONTIME_PCT = 100 THEN '100' WHEN POS_ONTIME_PCT >= 90 THEN '90-100' "
    "WHEN POS_ONTIME_PCT >= 75 THEN '75-90' WHEN POS_ONTIME_PCT >= 50 THEN '50-75' ELSE '0-50' END",
    "band",
    where="WHERE HAS_POS_HISTORY = 1",
)
DEFAULT_RATE_BY_INCOME_TYPE_SQL = f"""WITH {MODELLING_TABLE_CTE},
types AS (SELECT DISTINCT SK_ID_CURR, NAME_INCOME_TYPE FROM loan_applications)
SELECT t.NAME_INCOME_TYPE, 100.0 * avg(m.TARGET) AS Default_Rate, CAST(count(*) AS BIGINT) AS Sample_Size
FROM modelling_table m LEFT JOIN types t ON m.SK_ID_CURR = t.SK_ID_CURR
GROUP BY 1 HAVING count(*) >= 100"""

DEFAULT_RATE_BY_SCORE_DECILE_SQL = f"""WITH {MODELLING_TABLE_CTE},
r AS (SELECT *, row_number() OVER (ORDER BY BNPL_PROPENSITY_SCORE, SK_ID_CURR) - 1 AS i,
             count(*) OVER () AS n FROM modelling_table)
SELECT CAST(floor(10 * i / n) + 1 AS INTEGER) AS decile, min(BNPL_PROPENSITY_SCORE) AS min_score,
  max(BNPL_PROPENSITY_SCORE) AS max_score, 100.0 * avg(TARGET) AS Default_Rate,
  CAST(count(*) AS BIGINT) AS Sample_Size
FROM r GROUP BY 1"""

_CORR_UNION = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS feature, CASE WHEN stddev_pop({c}) = 0 OR stddev_pop(TARGET) = 0 THEN NULL "
    f"ELSE corr({c}, TARGET) END AS correlation FROM modelling_table"
    for c in ENHANCED_FEATURES
)

TOP_DEFAULT_CORRELATIONS_SQL = f"""WITH {MODELLING_TABLE_CTE}, c AS ({_CORR_UNION})
SELECT CAST(row_number() OVER (ORDER BY correlation DESC NULLS LAST, feature) AS INTEGER) AS rank,
  feature, correlation FROM c ORDER BY rank LIMIT 10"""

_PAIR_UNION = "\nUNION ALL\n".join(
    f"SELECT '{a}' AS feature_a, '{b}' AS feature_b, CASE WHEN stddev_pop({a}) = 0 OR stddev_pop({b}) = 0 "
    f"THEN NULL ELSE corr({a}, {b}) END AS correlation FROM modelling_table"
    for i, a in enumerate(ENHANCED_FEATURES)
    for b in ENHANCED_FEATURES[i + 1 :]
)

FEATURE_CORRELATION_MATRIX_SQL = f"WITH {MODELLING_TABLE_CTE} {_PAIR_UNION}"

_SUMMARY_UNION = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS feature, CAST(count({c}) AS BIGINT) AS count, avg({c}) AS mean, "
    f"stddev_samp({c}) AS stddev, CAST(min({c}) AS DOUBLE) AS min, CAST(max({c}) AS DOUBLE) AS max, "
    f"median(CAST({c} AS DOUBLE)) AS median FROM modelling_table"
    for c in ENHANCED_FEATURES
)

FEATURE_SUMMARY_STATS_SQL = f"WITH {MODELLING_TABLE_CTE} {_SUMMARY_UNION}"

PROPENSITY_SCORE_AUC_SQL = f"""WITH {MODELLING_TABLE_CTE},
g AS (SELECT BNPL_PROPENSITY_SCORE AS s, count(*) FILTER (WHERE TARGET = 1) AS p,
             count(*) FILTER (WHERE TARGET = 0) AS n FROM modelling_table GROUP BY 1),
c AS (SELECT *, coalesce(sum(n) OVER (ORDER BY s ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
        AS below FROM g)
SELECT CAST(sum(p) AS BIGINT) AS positives, CAST(sum(n) AS BIGINT) AS negatives,
  CASE WHEN sum(p) > 0 AND sum(n) > 0 THEN sum(p * (below + n / 2.0)) / (sum(p) * sum(n)) END AS auc
FROM c"""

PROPENSITY_RULE_CONFUSION_SQL = f"""WITH {MODELLING_TABLE_CTE},
k AS (SELECT count(*) FILTER (WHERE TARGET = 0 AND NOT BNPL_PROPENSITY_SCORE > 0.5) AS tn,
             count(*) FILTER (WHERE TARGET = 0 AND BNPL_PROPENSITY_SCORE > 0.5) AS fp,
             count(*) FILTER (WHERE TARGET = 1 AND NOT BNPL_PROPENSITY_SCORE > 0.5) AS fn,
             count(*) FILTER (WHERE TARGET = 1 AND BNPL_PROPENSITY_SCORE > 0.5) AS tp
      FROM modelling_table)
SELECT CAST(tn AS BIGINT) AS tn, CAST(fp AS BIGINT) AS fp, CAST(fn AS BIGINT) AS fn, CAST(tp AS BIGINT) AS tp,
  coalesce((tp + tn) / nullif(CAST(tn + fp + fn + tp AS DOUBLE), 0), 0) AS accuracy,
  coalesce(tp / nullif(CAST(tp + fp AS DOUBLE), 0), 0) AS precision,
  coalesce(tp / nullif(CAST(tp + fn AS DOUBLE), 0), 0) AS recall,
  coalesce(2 * tp / nullif(CAST(2 * tp + fp + fn AS DOUBLE), 0), 0) AS f1
FROM k"""

"""Jobs that build and describe the modelling table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from posrisk.operators import modelling as M
from posrisk.plans.history_reports import CURRENT_HISTORY_CTE, HISTORY_FEATURES_CTE
from posrisk.plans.inputs import modelling_table_of, written_history_features
from posrisk.schema import BASELINE_FEATURES, KEY, LABEL, PROPENSITY_WEIGHTS, SCORE
from posrisk.sources.tables import read_applications


def modelling_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check both inputs, then write the modelling table and return it."""
    return modelling_table_of(spark, data_dir)


def enriched_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    apps = read_applications(spark, data_dir)
    return M.enriched_applications(apps, written_history_features(spark, data_dir))


def propensity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score per applicant, with the four components unscaled."""
    apps = read_applications(spark, data_dir, [KEY])
    enriched = M.enrich(M.distinct_applications(apps), written_history_features(spark, data_dir))
    comps = [c for c, _, _ in PROPENSITY_WEIGHTS]
    return M.add_propensity_score(enriched).select(KEY, *comps, SCORE)


def baseline_fill_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.baseline_fill_values(read_applications(spark, data_dir))


def cleaned_baseline_features(spark: SparkSession, data_dir: str) -> DataFrame:
    apps = M.distinct_applications(read_applications(spark, data_dir, [KEY, LABEL, *BASELINE_FEATURES]))
    return M.clean_baseline(apps).select(KEY, LABEL, *BASELINE_FEATURES)


def approx_baseline_medians(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Fill medians from ``percentile_approx``: rank error at most m / accuracy.

    The sketch keeps bounded memory per column whatever the number of
    distinct values, which suits very large application sets.
    """
    cols = BASELINE_FEATURES
    base = M.null_non_finite(M.distinct_applications(read_applications(spark, data_dir, [KEY, *cols])), cols)
    one = base.agg(*[F.percentile_approx(F.col(c), 0.5, accuracy).alias(c) for c in cols])
    stack = ", ".join(f"'{c}', `{c}`" for c in cols)
    return one.selectExpr(f"stack({len(cols)}, {stack}) as (column_name, median)").select(
        "column_name", F.col("median").cast("double")
    )


# --- SQL statements of the same results, over the input tables -------------

_BASELINE_CLEAN = ",\n".join(
    f"    CASE WHEN isnan(CAST({c} AS DOUBLE)) OR isinf(CAST({c} AS DOUBLE)) THEN NULL "
    f"ELSE CAST({c} AS DOUBLE) END AS {c}"
    for c in BASELINE_FEATURES
)

_MEDIANS = ", ".join(f"median({c}) AS m_{c}" for c in BASELINE_FEATURES)

_FILLED = ", ".join(f"coalesce({c}, m_{c}) AS {c}" for c in BASELINE_FEATURES)

APPLICATION_CLEANING_CTE = f"""
apps AS (SELECT DISTINCT * FROM loan_applications),
base AS (
  SELECT SK_ID_CURR, TARGET,
{_BASELINE_CLEAN}
  FROM apps),
med1 AS (SELECT {_MEDIANS} FROM base),
filled AS (SELECT SK_ID_CURR, TARGET, {_FILLED} FROM base, med1),
med2 AS (SELECT median(CASE WHEN DAYS_EMPLOYED <> 365243 THEN DAYS_EMPLOYED END) AS m2 FROM filled),
cleaned AS (
  SELECT SK_ID_CURR, TARGET, AMT_INCOME_TOTAL, AMT_CREDIT, AMT_ANNUITY, DAYS_BIRTH,
    coalesce(CASE WHEN DAYS_EMPLOYED <> 365243 THEN DAYS_EMPLOYED END, m2) AS DAYS_EMPLOYED,
    CNT_CHILDREN, CNT_FAM_MEMBERS
  FROM filled, med2)"""

_HISTORY_ZERO = ",\n".join(
    f"    coalesce(h.{c}, 0) AS {c}"
    for c in (
        "POS_LOAN_COUNT", "POS_TOTAL_MONTHS", "POS_LOANS_PER_YEAR", "SK_DPD_MEAN", "SK_DPD_MAX",
        "SK_DPD_SUM", "SK_DPD_DEF_MEAN", "SK_DPD_DEF_MAX", "SK_DPD_DEF_SUM", "POS_ONTIME_PCT",
        "POS_MONTHS_SINCE_LAST", "POS_MONTHS_SINCE_FIRST",
    )
)

ENRICHED_CTE = f"""
enriched AS (
  SELECT a.SK_ID_CURR,
{_HISTORY_ZERO},
    CAST(CASE WHEN h.SK_ID_CURR IS NOT NULL THEN 1 ELSE 0 END AS INTEGER) AS HAS_POS_HISTORY
  FROM (SELECT DISTINCT SK_ID_CURR FROM loan_applications) a
  LEFT JOIN history_features h ON a.SK_ID_CURR = h.SK_ID_CURR),
bounds AS (
  SELECT min(POS_LOAN_COUNT) AS lo1, max(POS_LOAN_COUNT) AS hi1,
         min(POS_LOANS_PER_YEAR) AS lo2, max(POS_LOANS_PER_YEAR) AS hi2,
         min(SK_DPD_MEAN) AS lo3, max(SK_DPD_MEAN) AS hi3,
         min(POS_MONTHS_SINCE_LAST) AS lo4, max(POS_MONTHS_SINCE_LAST) AS hi4
  FROM enriched),
scored AS (
  SELECT e.*,
    0.3 * CASE WHEN hi1 = lo1 THEN 0.0 ELSE (POS_LOAN_COUNT - lo1) / CAST(hi1 - lo1 AS DOUBLE) END
  + 0.2 * CASE WHEN hi2 = lo2 THEN 0.0 ELSE (POS_LOANS_PER_YEAR - lo2) / (hi2 - lo2) END
  + 0.3 * CASE WHEN hi3 = lo3 THEN 0.0 ELSE (SK_DPD_MEAN - lo3) / (hi3 - lo3) END
  + 0.2 * (1.0 - CASE WHEN hi4 = lo4 THEN 0.0
                 ELSE (POS_MONTHS_SINCE_LAST - lo4) / CAST(hi4 - lo4 AS DOUBLE) END)
    AS BNPL_PROPENSITY_SCORE
  FROM enriched e, bounds)"""

MODELLING_TABLE_CTE = f"""{CURRENT_HISTORY_CTE}, {HISTORY_FEATURES_CTE}, {APPLICATION_CLEANING_CTE}, {ENRICHED_CTE},
modelling_table AS (
  SELECT c.SK_ID_CURR, c.TARGET, c.AMT_INCOME_TOTAL, c.AMT_CREDIT, c.AMT_ANNUITY, c.DAYS_BIRTH,
    c.DAYS_EMPLOYED, c.CNT_CHILDREN, c.CNT_FAM_MEMBERS,
    s.POS_LOAN_COUNT, s.POS_TOTAL_MONTHS, s.POS_LOANS_PER_YEAR, s.SK_DPD_MEAN, s.SK_DPD_MAX,
    s.SK_DPD_SUM, s.SK_DPD_DEF_MEAN, s.SK_DPD_DEF_MAX, s.SK_DPD_DEF_SUM, s.POS_ONTIME_PCT,
    s.POS_MONTHS_SINCE_LAST, s.POS_MONTHS_SINCE_FIRST, s.HAS_POS_HISTORY, s.BNPL_PROPENSITY_SCORE
  FROM cleaned c JOIN scored s ON c.SK_ID_CURR = s.SK_ID_CURR)"""

MODELLING_TABLE_SQL = f"WITH {MODELLING_TABLE_CTE} SELECT * FROM modelling_table"

CLEANED_BASELINE_FEATURES_SQL = f"WITH {APPLICATION_CLEANING_CTE} SELECT * FROM cleaned"

PROPENSITY_SCORES_SQL = f"""WITH {CURRENT_HISTORY_CTE}, {HISTORY_FEATURES_CTE}, {ENRICHED_CTE}
SELECT SK_ID_CURR, POS_LOAN_COUNT, POS_LOANS_PER_YEAR, SK_DPD_MEAN, POS_MONTHS_SINCE_LAST,
  BNPL_PROPENSITY_SCORE FROM scored"""

_PASS1 = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, 1 AS pass, (SELECT m_{c} FROM med1) AS median, "
    f"(SELECT CAST(count(*) AS BIGINT) FROM base WHERE {c} IS NULL) AS filled_cells"
    for c in BASELINE_FEATURES
)

BASELINE_FILL_VALUES_SQL = f"""WITH {APPLICATION_CLEANING_CTE}
{_PASS1}
UNION ALL
SELECT 'DAYS_EMPLOYED', 2, (SELECT m2 FROM med2),
  (SELECT CAST(count(*) AS BIGINT) FROM filled WHERE DAYS_EMPLOYED = 365243)"""

_ENRICHED_COLUMNS = ", ".join(M.ENRICHED_APPLICATION_COLUMNS)

ENRICHED_APPLICATIONS_SQL = f"""WITH {CURRENT_HISTORY_CTE}, {HISTORY_FEATURES_CTE}
SELECT a.*,
{_HISTORY_ZERO},
  CAST(CASE WHEN h.SK_ID_CURR IS NOT NULL THEN 1 ELSE 0 END AS INTEGER) AS HAS_POS_HISTORY
FROM (SELECT DISTINCT {_ENRICHED_COLUMNS} FROM loan_applications) a
LEFT JOIN history_features h ON a.SK_ID_CURR = h.SK_ID_CURR"""

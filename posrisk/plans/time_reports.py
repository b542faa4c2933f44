"""Jobs that respect when an application was made: features, comparisons and drift over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from posrisk.functions.columns import utc_instant
from posrisk.operators.added_sources import code_texts, fill_by_training, value_of_sources
from posrisk.operators.lending import approval_steps, approvals_by_group
from posrisk.operators.modelling import baseline_fill_values, distinct_applications
from posrisk.operators.point_in_time import application_time_features as features_known_then
from posrisk.operators.scoring import with_fitted_state
from posrisk.operators.segments import age_band, cohort_means
from posrisk.plans.history_reports import CURRENT_HISTORY_CTE, DEFAULT_CUTOFF, HISTORY_FEATURES_CTE
from posrisk.plans.inputs import checkpointed, materialize, reuse_or_write, written_history_features
from posrisk.plans.study import Comparison, model_name
from posrisk.schema import (
    APPLICATION_SCHEMA,
    APPLIED_AT,
    BASELINE_FEATURES,
    ENHANCED_FEATURES,
    HISTORY_FEATURES,
    KEY,
    LABEL,
    SCORE,
    SPLIT_FLAG,
)
from posrisk.sources.tables import (
    APPLICATIONS,
    DATES,
    POS_BALANCE,
    input_signature,
    read_applications,
    read_dates,
    read_pos_balance,
    require_inputs,
)


def application_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the features of every dated application as known when it was made.

    Training on these rows leaks nothing: history that arrived later never
    changes them.
    """
    inputs = (APPLICATIONS, POS_BALANCE, DATES)
    require_inputs(spark, data_dir, *inputs)
    return reuse_or_write(
        spark, data_dir, "application_time_features", inputs,
        lambda: features_known_then(
            read_applications(spark, data_dir), read_pos_balance(spark, data_dir), read_dates(spark, data_dir)
        ),
    )


def split_at(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """The 20 features of every dated application, with ``IS_TEST`` for those made from ``cutoff`` (UTC) on.

    Fill medians and score bounds come from the earlier applications alone.
    """
    known = application_time_features(spark, data_dir)
    apps = distinct_applications(read_applications(spark, data_dir, [KEY, *BASELINE_FEATURES]))
    rows = known.join(apps, KEY).withColumn(SPLIT_FLAG, (F.col(APPLIED_AT) >= utc_instant(cutoff)).cast("int"))
    rows = materialize(spark, rows, "dated_applications")
    train = rows.where(F.col(SPLIT_FLAG) == 0)
    fills = checkpointed(spark, baseline_fill_values(train))
    prepared = with_fitted_state(rows, train, fills)
    return materialize(spark, prepared.select(KEY, LABEL, SPLIT_FLAG, *ENHANCED_FEATURES), "split_by_time")


_RUNS: dict[tuple, Comparison] = {}


def run_at(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF) -> Comparison:
    """The six models before and after ``cutoff``, fitted once per application and state of the inputs."""
    sig = input_signature(spark, data_dir, APPLICATIONS, POS_BALANCE, DATES)
    key = (spark.sparkContext.applicationId, sig, cutoff)
    if key not in _RUNS:
        _RUNS[key] = Comparison(spark, split_at(spark, data_dir, cutoff))
    return _RUNS[key]


def approval_strategy(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF, step: int = 10) -> DataFrame:
    """What approving the safest tenth, two tenths and so on of later applicants would cost, per model.

    Applicants are approved from the lowest default probability up.  The gap
    between a model with POS history and one without is what that history is
    worth to a lender.
    """
    run = run_at(spark, data_dir, cutoff)
    credit = run.split.select(KEY, F.col("AMT_CREDIT").alias("credit"))
    return approval_steps(run.all_predictions.withColumn("model_name", model_name()).join(credit, KEY), step)


def fair_lending_report(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Approvals and wrongly declined applicants by gender and age band, per model, on later applicants."""
    run = run_at(spark, data_dir, cutoff)
    gender = F.upper(F.regexp_replace("CODE_GENDER", r"^\s+|\s+$", ""))
    groups = (
        distinct_applications(read_applications(spark, data_dir, [KEY, "CODE_GENDER"]))
        .join(run.split.select(KEY, "DAYS_BIRTH"), KEY)
        .select(KEY, gender.alias("gender"), age_band(F.col("DAYS_BIRTH")).cast("string").alias("age"))
    )
    tested = run.all_predictions.withColumn("model_name", model_name()).join(groups, KEY)
    return approvals_by_group(tested, ["gender", "age"])


def out_of_time_comparison(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """The six models trained on applications before ``cutoff`` and tested on the later ones.

    Shows whether POS history still helps when models meet the future, with
    nothing but what was known when each application was made.
    """
    run = run_at(spark, data_dir, cutoff)
    sides = run.split.agg(
        F.count_if(F.col(SPLIT_FLAG) == 0).alias("train_rows"),
        F.count_if((F.col(SPLIT_FLAG) == 0) & (F.col(LABEL) == 1)).alias("train_defaults"),
    )
    return run.evaluation.crossJoin(F.broadcast(sides)).select(
        model_name().alias("model_name"),
        "train_rows",
        "train_defaults",
        "test_rows",
        (F.col("tp") + F.col("fn")).alias("test_defaults"),
        "accuracy",
        "precision",
        "recall",
        "f1",
        "auc",
    )


def data_source_value(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """ROC area on later applicants as one data source after another joins the model.

    Shows whether POS history still helps a lender that already knows
    everything else about an applicant.
    """
    numbers = ["AMT_GOODS_PRICE", "DAYS_REGISTRATION", "DAYS_ID_PUBLISH", "REGION_RATING_CLIENT"]
    scores = ["EXT_SOURCE_1", "EXT_SOURCE_2", "EXT_SOURCE_3"]
    texts = [f.name for f in APPLICATION_SCHEMA.fields if isinstance(f.dataType, StringType)]
    more = distinct_applications(read_applications(spark, data_dir, [KEY, *numbers, *scores, *texts]))
    rows = materialize(spark, run_at(spark, data_dir, cutoff).split.join(more, KEY), "all_sources")
    rows, codes = code_texts(fill_by_training(rows, [*numbers, *scores]), texts)
    steps = [
        ("baseline", BASELINE_FEATURES),
        ("attributes", [*numbers, *codes]),
        ("external_scores", scores),
        ("frequency", HISTORY_FEATURES[:3]),
        ("payment_quality", HISTORY_FEATURES[3:10]),
        ("recency", HISTORY_FEATURES[10:]),
        ("preference", [SCORE]),
    ]
    return value_of_sources(rows, steps, lambda df: materialize(spark, df, "source_value"))


def feature_drift_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default rate and mean history features per month of application, to watch the feed for drift."""
    apps = read_applications(spark, data_dir, [KEY, LABEL])
    return cohort_means(apps, written_history_features(spark, data_dir), read_dates(spark, data_dir))


# --- SQL statements of the same results, over the input tables -------------

_FEATURES = ", ".join(f"CAST(coalesce(f.{c}, 0) AS {'DOUBLE' if c.endswith(('MEAN', 'PCT', 'YEAR')) else 'BIGINT'}) AS {c}" for c in HISTORY_FEATURES)

APPLICATION_TIME_FEATURES_SQL = f"""WITH
apps AS (SELECT DISTINCT SK_ID_CURR, TARGET FROM loan_applications),
dated AS (SELECT DISTINCT a.SK_ID_CURR, a.TARGET, d.APPLIED_AT FROM apps a
          JOIN application_dates d ON a.SK_ID_CURR = d.SK_ID_CURR WHERE d.APPLIED_AT IS NOT NULL),
rows AS (SELECT DISTINCT * FROM pos_cash_balance),
current_history AS (
  SELECT r.* REPLACE (r.MONTHS_BALANCE - CAST(date_diff('month', TIMESTAMP '2026-01-01', timezone('UTC', a.APPLIED_AT)) AS BIGINT)
                      AS MONTHS_BALANCE)
  FROM rows r JOIN dated a ON r.SK_ID_CURR = a.SK_ID_CURR AND r.REPORTED_AT < a.APPLIED_AT
  WHERE NOT EXISTS (SELECT 1 FROM rows l WHERE l.SK_ID_PREV = r.SK_ID_PREV AND l.MONTHS_BALANCE = r.MONTHS_BALANCE
                    AND l.REPORTED_AT > r.REPORTED_AT AND l.REPORTED_AT < a.APPLIED_AT)),
{HISTORY_FEATURES_CTE}
SELECT a.SK_ID_CURR, a.APPLIED_AT, a.TARGET, {_FEATURES},
  CAST(CASE WHEN f.SK_ID_CURR IS NULL THEN 0 ELSE 1 END AS INTEGER) AS HAS_POS_HISTORY
FROM dated a LEFT JOIN history_features f ON a.SK_ID_CURR = f.SK_ID_CURR"""

_MEANS = ", ".join(f"avg(coalesce(f.{c}, 0)) AS mean_{c}" for c in HISTORY_FEATURES)

FEATURE_DRIFT_BY_COHORT_SQL = f"""WITH {CURRENT_HISTORY_CTE}, {HISTORY_FEATURES_CTE},
apps AS (SELECT DISTINCT SK_ID_CURR, TARGET FROM loan_applications),
dates AS (SELECT DISTINCT SK_ID_CURR, APPLIED_AT FROM application_dates)
SELECT CAST(date_trunc('month', timezone('UTC', d.APPLIED_AT)) AS DATE) AS application_month,
  CAST(count(*) AS BIGINT) AS Sample_Size, 100.0 * avg(a.TARGET) AS Default_Rate, {_MEANS}
FROM apps a LEFT JOIN dates d ON a.SK_ID_CURR = d.SK_ID_CURR
LEFT JOIN history_features f ON a.SK_ID_CURR = f.SK_ID_CURR GROUP BY 1"""

"""Model jobs: split, weights, standardisation, six fits and their evaluation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from posrisk.functions.columns import round_half_even
from posrisk.operators.metrics import calibration_bins, calibration_summary, roc_auc
from posrisk.operators.models import (
    forest_shape,
    importances,
    lay_out,
    logistic_terms,
    tree_shape,
)
from posrisk.operators.scorecard import points_scorecard as build_scorecard
from posrisk.operators.split import balanced_class_weights, stratified_folds
from posrisk.operators.split import split_summary as summarize_split
from posrisk.plans.inputs import materialize, write_table
from posrisk.plans.modelling_jobs import MODELLING_TABLE_CTE
from posrisk.plans.study import Comparison, Study, model_name
from posrisk.schema import BASELINE_FEATURES, ENHANCED_FEATURES, FEATURE_SETS, HISTORY_TAGS, KEY, LABEL, SPLIT_FLAG


def _rows(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """A small result table of model parameters (bounded by the number of features or trees)."""
    return spark.createDataFrame(rows, schema)


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return Study.of(spark, data_dir).split.select(KEY, LABEL, SPLIT_FLAG)


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return summarize_split(Study.of(spark, data_dir).split, LABEL)


def balanced_class_weights_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return balanced_class_weights(Study.of(spark, data_dir).train, LABEL)


def training_standardization(spark: SparkSession, data_dir: str) -> DataFrame:
    stats = Study.of(spark, data_dir).standardizer
    enhanced = stats.select(F.lit("enhanced").alias("feature_set"), "feature", "mean", "stddev", "divisor")
    baseline = stats.where(F.col("feature").isin(*BASELINE_FEATURES)).select(
        F.lit("baseline").alias("feature_set"), "feature", "mean", "stddev", "divisor"
    )
    return enhanced.unionByName(baseline)


def model_input_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The written model input, with the 20 standardised features as one array."""
    m = Study.of(spark, data_dir).matrix
    return m.select(KEY, LABEL, SPLIT_FLAG, F.array(*[F.col(c) for c in ENHANCED_FEATURES]).alias("features"))


def logistic_full_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balanced, L2 logistic regression on every application, standardised by all rows."""
    fitted, _ = Study.of(spark, data_dir).full_fit
    return _rows(spark, logistic_terms(fitted), "term string, coefficient double")


def points_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the 20 features as a points scorecard, the form in which lenders apply a model by hand."""
    rows = build_scorecard(Study.of(spark, data_dir).modelling, ENHANCED_FEATURES)
    schema = (
        "feature string, bin int, upper_edge double, applications bigint, defaults bigint, woe double, points double"
    )
    return materialize(spark, _rows(spark, rows, schema), "points_scorecard")


def logistic_models(spark: SparkSession, data_dir: str) -> DataFrame:
    study = Study.of(spark, data_dir)
    rows = []
    for fs in FEATURE_SETS:
        rows += [(fs, t, c) for t, c in logistic_terms(study.model("Logistic", fs))]
    return _rows(spark, rows, "feature_set string, term string, coefficient double")


def decision_tree_models(spark: SparkSession, data_dir: str) -> DataFrame:
    study = Study.of(spark, data_dir)
    rows = []
    for fs, cols in FEATURE_SETS.items():
        depth, leaves = tree_shape(study.model("DecisionTree", fs))
        rows.append((fs, len(cols), depth, leaves))
    return _rows(spark, rows, "feature_set string, features int, depth int, leaves int")


def random_forest_models(spark: SparkSession, data_dir: str) -> DataFrame:
    study = Study.of(spark, data_dir)
    rows = []
    for fs, cols in FEATURE_SETS.items():
        trees, deepest = forest_shape(study.model("RandomForest", fs))
        rows.append((fs, len(cols), trees, deepest))
    return _rows(spark, rows, "feature_set string, features int, trees int, max_depth int")


def test_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return Study.of(spark, data_dir).all_predictions


def _comparison(study: Study) -> DataFrame:
    ev = study.evaluation
    return ev.select(
        model_name().alias("model_name"),
        *[round_half_even(F.col(m), 4).alias(m) for m in ("accuracy", "precision", "recall", "f1", "auc")],
    )


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return _comparison(Study.of(spark, data_dir))


def cross_validated_lift(spark: SparkSession, data_dir: str, folds: int = 5, seed: int = 42) -> DataFrame:
    """Baseline and enhanced AUC of each family on each of ``folds`` stratified folds.

    Every application is tested once per model, on models fitted to the other
    folds, so the spread of the gains shows whether POS history helps beyond
    the chance of one split.  All folds share one layout of the rows: each
    takes its training and test rows from it without another shuffle.
    """
    table = stratified_folds(Study.of(spark, data_dir).modelling, folds, seed=seed)
    rows = lay_out(table.select(KEY, LABEL, "fold", *ENHANCED_FEATURES)).persist()
    parts = None
    for fold in range(folds):
        run = Comparison(spark, rows.withColumn(SPLIT_FLAG, (F.col("fold") == fold).cast("int")), laid_out=True)
        tested = run.all_predictions.withColumn("fold", F.lit(fold))
        run.training.unpersist()
        parts = tested if parts is None else parts.unionByName(tested)
    rows.unpersist()
    auc = roc_auc(parts, LABEL, "probability", ["model", "feature_set", "fold"])
    of = lambda name: F.max(F.when(F.col("feature_set") == name, F.col("auc")))
    return auc.groupBy("model", "fold").agg(
        F.max(F.col("positives") + F.col("negatives")).alias("test_rows"),
        F.max("positives").alias("test_defaults"),
        of("baseline").alias("baseline_auc"),
        of("enhanced").alias("enhanced_auc"),
    ).withColumn("difference", F.col("enhanced_auc") - F.col("baseline_auc"))


def _lift(study: Study) -> DataFrame:
    ev = study.evaluation
    base = ev.where(F.col("feature_set") == "baseline").select("model", F.col("auc").alias("baseline_auc"))
    enh = ev.where(F.col("feature_set") == "enhanced").select("model", F.col("auc").alias("enhanced_auc"))
    out = base.join(enh, "model", "full")
    diff = F.col("enhanced_auc") - F.col("baseline_auc")
    pct = F.when(F.col("baseline_auc") != 0, F.try_divide(diff, F.col("baseline_auc")) * 100)
    return out.select("model", "baseline_auc", "enhanced_auc", diff.alias("difference"), pct.alias("pct_improvement"))


def auc_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    return _lift(Study.of(spark, data_dir))


def calibration_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model, feature set and tenth of the probability range: mean predicted probability
    against the observed default rate of the test rows in it, to see whether class weighting
    left the probabilities usable as default rates or only as a ranking."""
    return calibration_bins(Study.of(spark, data_dir).all_predictions, LABEL, "probability", ["model", "feature_set"])


def calibration_summary_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model and feature set on the test rows: Brier score and expected and maximum
    calibration error over tenths of the probability range; one figure per model for how far
    its probabilities sit from observed default rates."""
    preds = Study.of(spark, data_dir).all_predictions
    return calibration_summary(preds, LABEL, "probability", ["model", "feature_set"])


def confusion_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return Study.of(spark, data_dir).evaluation.select("model", "feature_set", "tn", "fp", "fn", "tp", "test_rows")


def forest_confusion_report(spark: SparkSession, data_dir: str) -> DataFrame:
    ev = Study.of(spark, data_dir).evaluation
    return ev.where((F.col("model") == "RandomForest") & (F.col("feature_set") == "enhanced")).select(
        "tn", "fp", "fn", "tp", "test_rows", "accuracy", "precision", "recall", "auc"
    )


def _importance(study: Study, k: int = 10) -> DataFrame:
    pairs = importances(study.model("RandomForest", "enhanced"))
    table = study.spark.createDataFrame(pairs, "feature string, importance double")
    w = Window.orderBy(F.col("importance").desc(), F.col("feature").asc())
    tag = None
    for t in HISTORY_TAGS:
        cond = F.col("feature").contains(t)
        tag = cond if tag is None else tag | cond
    ranked = table.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    return ranked.select(
        "rank",
        "feature",
        "importance",
        (F.col("importance") * 100).alias("importance_pct"),
        F.when(tag, "history").otherwise("traditional").alias("feature_kind"),
    )


def forest_feature_importance(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return _importance(Study.of(spark, data_dir), k)


def default_study_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the whole study end to end and return its headline table.

    The modelling table, model input and predictions are written once and
    every report reads them; the segment reports, importances and confusion
    report are written under the shared work folder, and the model
    comparison comes back with each family's AUC lift attached.
    """
    from posrisk.operators import segments as S

    study = Study.of(spark, data_dir)
    mt = study.modelling
    reports = {
        "default_rate_by_loan_count": S.default_rate_by_loan_count(mt),
        "default_rate_by_history": S.default_rate_by_history(mt),
        "top_default_correlations": S.label_correlations(mt),
        "forest_feature_importance": _importance(study),
        "forest_confusion_report": study.evaluation.where(
            (F.col("model") == "RandomForest") & (F.col("feature_set") == "enhanced")
        ),
    }
    for name, report in reports.items():
        write_table(spark, report, f"study_run/{name}")
    comparison = _comparison(study)
    lift = _lift(study).select(
        "model", F.col("pct_improvement").alias("auc_pct_improvement")
    )
    family = F.substring_index(F.col("model_name"), "_", 1)
    return comparison.join(lift, family == F.col("model"), "left").drop("model")


# --- SQL statements of results that follow from the split quotas alone -----

_QUOTAS_CTE = f"""{MODELLING_TABLE_CTE},
cls AS (SELECT TARGET, count(*) AS n_c FROM modelling_table GROUP BY TARGET),
tot AS (SELECT sum(n_c) AS n, sum(n_c) - CAST(ceil(sum(n_c) / 5.0) AS BIGINT) AS n_train FROM cls),
qbase AS (SELECT c.TARGET, c.n_c, t.n, t.n_train,
           (t.n_train * c.n_c) // t.n AS fl, (t.n_train * c.n_c) % t.n AS rem FROM cls c, tot t),
ranked AS (SELECT *, row_number() OVER (ORDER BY rem DESC, TARGET) AS r,
           n_train - sum(fl) OVER () AS left_over FROM qbase),
quota AS (SELECT TARGET, n_c, fl + CASE WHEN r <= left_over THEN 1 ELSE 0 END AS train_q FROM ranked)"""

SPLIT_SUMMARY_SQL = f"""WITH {_QUOTAS_CTE}
SELECT 0 AS IS_TEST, CAST(sum(train_q) AS BIGINT) AS rows,
  CAST(sum(CASE WHEN TARGET = 1 THEN train_q ELSE 0 END) AS BIGINT) AS defaults,
  100.0 * sum(CASE WHEN TARGET = 1 THEN train_q ELSE 0 END) / sum(train_q) AS Default_Rate FROM quota
UNION ALL
SELECT 1, CAST(sum(n_c - train_q) AS BIGINT),
  CAST(sum(CASE WHEN TARGET = 1 THEN n_c - train_q ELSE 0 END) AS BIGINT),
  100.0 * sum(CASE WHEN TARGET = 1 THEN n_c - train_q ELSE 0 END) / sum(n_c - train_q) FROM quota"""

BALANCED_CLASS_WEIGHTS_SQL = f"""WITH {_QUOTAS_CTE}
SELECT TARGET, CAST(train_q AS BIGINT) AS training_rows,
  (SELECT sum(train_q) FROM quota) / ((SELECT count(*) FROM quota) * CAST(train_q AS DOUBLE)) AS weight
FROM quota"""

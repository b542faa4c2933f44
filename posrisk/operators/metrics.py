"""Evaluation of scored rows: confusion counts, class metrics and exact ROC area.

All metrics are grouped aggregates (``by`` names the model columns), so six
models are evaluated in one pass over the union of their predictions.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from posrisk.functions.columns import safe_ratio
from posrisk.functions.ranking import ranked_positions
from posrisk.schema import LABEL


def confusion(scored: DataFrame, label: str = LABEL, pred: str = "predicted", by: Sequence[str] = ()) -> DataFrame:
    """tn, fp, fn, tp and their sum; empty cells are 0."""
    y, p = F.col(label), F.col(pred)
    grouped = scored.groupBy(*by) if by else scored.groupBy()
    return grouped.agg(
        F.count_if((y == 0) & (p == 0)).alias("tn"),
        F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"),
        F.count_if((y == 1) & (p == 1)).alias("tp"),
    ).withColumn("test_rows", F.col("tn") + F.col("fp") + F.col("fn") + F.col("tp"))


def class_metrics(counts: DataFrame, rows: str = "test_rows") -> DataFrame:
    """Accuracy, and precision, recall and F1 of class 1; a zero denominator gives 0."""
    tn, fp, fn, tp = (F.col(c) for c in ("tn", "fp", "fn", "tp"))
    return counts.withColumns(
        {
            "accuracy": safe_ratio(tp + tn, F.col(rows)),
            "precision": safe_ratio(tp, tp + fp),
            "recall": safe_ratio(tp, tp + fn),
            "f1": safe_ratio(2 * tp, 2 * tp + fp + fn),
        }
    )


def roc_auc(scored: DataFrame, label: str = LABEL, score: str = "probability", by: Sequence[str] = ()) -> DataFrame:
    """Exact area under the ROC curve per group; ties count one half.

    Uses the rank-sum identity AUC = (R+ - P(P+1)/2) / (P N), where R+ sums
    the mid-ranks of positives.  Ranks come from ``ranked_positions`` and
    mid-ranks from a grouped min/max per distinct score, so no step sorts
    the whole input in one task.  NULL when a group has one class only.
    """
    rows = scored.select(*by, F.col(label).cast("int").alias("_y"), F.col(score).cast("double").alias("_s"))
    ranked = ranked_positions(rows, [F.col("_s")], "_r", partition_by=list(by), spread_ties=True)
    ties = ranked.groupBy(*by, "_s").agg(
        F.count_if(F.col("_y") == 1).alias("_p"),
        F.count_if(F.col("_y") == 0).alias("_n"),
        ((F.min("_r") + F.max("_r")).cast("double") / 2).alias("_mid"),
    )
    grouped = ties.groupBy(*by) if by else ties.groupBy()
    sums = grouped.agg(
        F.sum("_p").alias("positives"),
        F.sum("_n").alias("negatives"),
        F.sum(F.col("_p") * F.col("_mid")).alias("_rank_sum"),
    )
    p, n = F.col("positives").cast("double"), F.col("negatives").cast("double")
    auc = F.when(
        (F.col("positives") > 0) & (F.col("negatives") > 0),
        (F.col("_rank_sum") - p * (p + 1) / 2) / (p * n),
    )
    return sums.withColumn("auc", auc).drop("_rank_sum")


def threshold_rule(df: DataFrame, score: str, threshold: float, out: str = "predicted") -> DataFrame:
    """Predict class 1 when the score exceeds the threshold (equal is class 0)."""
    return df.withColumn(out, (F.col(score) > F.lit(threshold)).cast("int"))


def _binned(scored: DataFrame, label: str, score: str, by: Sequence[str], bins: int) -> DataFrame:
    """Scored rows with a non-NULL score, as (by..., probability_bin, _s, _y)."""
    s = F.col(score).cast("double")
    b = F.least(F.greatest(F.floor(s * bins), F.lit(0)), F.lit(bins - 1)).cast("int")
    return scored.where(s.isNotNull()).select(
        *by, b.alias("probability_bin"), s.alias("_s"), F.col(label).cast("int").alias("_y")
    )


def calibration_bins(
    scored: DataFrame, label: str = LABEL, score: str = "probability", by: Sequence[str] = (), bins: int = 10
) -> DataFrame:
    """Reliability table: per group and equal-width score bin, mean predicted probability against observed rate.

    A score p falls in bin floor(bins * p), clipped to [0, bins - 1], so a
    score of exactly 1 joins the last bin.  Rows with a NULL score are left
    out; a NULL label counts in ``rows`` but not in ``observed_rate``.  One
    grouped aggregate with map-side partial sums: the output has at most
    (groups x bins) rows and no step orders the input, so a group holding
    most of the rows costs no more than any other.
    """
    rows = _binned(scored, label, score, by, bins)
    out = rows.groupBy(*by, "probability_bin").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("_y").alias("positives"),
        F.avg("_s").alias("mean_predicted"),
        F.avg("_y").alias("observed_rate"),
    )
    return out.select(
        *by,
        "probability_bin",
        (F.col("probability_bin") / F.lit(bins)).alias("bin_lower"),
        ((F.col("probability_bin") + 1) / F.lit(bins)).alias("bin_upper"),
        "rows",
        "positives",
        "mean_predicted",
        "observed_rate",
        (F.col("observed_rate") - F.col("mean_predicted")).alias("calibration_gap"),
    )


def calibration_summary(
    scored: DataFrame, label: str = LABEL, score: str = "probability", by: Sequence[str] = (), bins: int = 10
) -> DataFrame:
    """Per group: Brier score, expected and maximum calibration error over equal-width bins.

    Uses rows with both a score and a label.  The Brier score is the mean of
    (score - label)^2; the expected calibration error is the row-weighted
    mean of |observed rate - mean score| over the bins of ``calibration_bins``,
    and the maximum is the largest of them.  One scan: a partial aggregate per
    (group, bin), then a second aggregate over at most ``bins`` rows a group.
    """
    rows = _binned(scored.where(F.col(label).isNotNull()), label, score, by, bins)
    cells = rows.groupBy(*by, "probability_bin").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("_s").alias("_ss"),
        F.sum("_y").alias("_sy"),
        F.sum((F.col("_s") - F.col("_y")) ** 2).alias("_sq"),
    )
    gap = F.abs(F.col("_sy") / F.col("_n") - F.col("_ss") / F.col("_n"))
    grouped = cells.groupBy(*by) if by else cells.groupBy()
    return grouped.agg(
        F.sum("_n").alias("rows"),
        (F.sum("_sq") / F.sum("_n")).alias("brier_score"),
        (F.sum(F.col("_n") * gap) / F.sum("_n")).alias("expected_calibration_error"),
        F.max(gap).alias("max_calibration_error"),
    )


def binned_roc_auc(df: DataFrame, label: str, score: str, bins: int = 1000) -> DataFrame:
    """ROC area from class counts between quantiles of the score: bounded state, no sort of the rows.

    Every quantile is a bin of its own, so often repeated scores are compared
    exactly; between two of them lie at most about 2 / ``bins`` of the rows.
    Pairs that share a bin count one half, so the area is off by at most that
    share, however the scores are spread.
    """
    edges = sorted(set(df.approxQuantile(score, [i / bins for i in range(bins + 1)], 0.5 / bins))) or [0.0]
    splits = [-math.inf, *edges, math.inf]
    placed = Bucketizer(splits=splits, inputCol=score, outputCol="_edge", handleInvalid="keep").transform(df)
    on_edge = F.col(score) == F.element_at(F.lit(splits), F.col("_edge").cast("int") + 1)
    hist = placed.groupBy((F.col("_edge") * 2 + F.when(on_edge, 0).otherwise(1)).alias("_bin")).agg(
        F.count_if(F.col(label) == 1).alias("_p"), F.count_if(F.col(label) == 0).alias("_n")
    )
    w = Window.orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    below = hist.withColumn("_below", F.coalesce(F.sum("_n").over(w), F.lit(0)))
    sums = below.agg(
        F.sum("_p").alias("positives"),
        F.sum("_n").alias("negatives"),
        F.sum(F.col("_p") * (F.col("_below") + F.col("_n") / 2.0)).alias("_u"),
    )
    p, n = F.col("positives").cast("double"), F.col("negatives").cast("double")
    return sums.select(
        "positives", "negatives", F.when((p > 0) & (n > 0), F.col("_u") / (p * n)).alias("auc")
    )

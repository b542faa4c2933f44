"""Train/test split, class weights and standardisation for model fitting.

The split is exact: the test side holds ceil(0.2 n) rows and each class
keeps its share by largest-remainder quotas.  Which rows of a class go to
test is decided by a seeded hash of the key, so the result depends neither
on partitioning nor on row order.  Ranking uses ``ranked_positions``; no
class is ever sorted in a single task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from posrisk.functions.ranking import ranked_positions
from posrisk.schema import ENHANCED_FEATURES, KEY, LABEL, SPLIT_FLAG


def split_quotas(class_counts: dict[int, int], test_size: float = 0.2) -> dict[int, tuple[int, int]]:
    """Per class (training quota, test quota) for a test share of ``test_size``.

    Test size is ceil(test_size x n).  Training quotas are floor(n_train x
    n_c / n); leftover training rows go one each to the classes with the
    largest fractional parts, lower label first on ties.
    """
    n = sum(class_counts.values())
    if n == 0:
        return {}
    n_test = math.ceil(Fraction(str(test_size)) * n)
    n_train = n - n_test
    train = {c: (n_train * k) // n for c, k in class_counts.items()}
    left = n_train - sum(train.values())
    order = sorted(class_counts, key=lambda c: (-((n_train * class_counts[c]) % n), c))
    for c in order[:left]:
        train[c] += 1
    return {c: (train[c], class_counts[c] - train[c]) for c in class_counts}


def split_hash(key: str = KEY, seed: int = 42):
    """Seeded, partition-independent order of rows inside a class."""
    return F.md5(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")))


def stratified_split(
    df: DataFrame, key: str = KEY, label: str = LABEL, test_size: float = 0.2, seed: int = 42
) -> DataFrame:
    """``df`` plus ``IS_TEST`` (1 for test rows).  Keys must be unique, labels known."""
    counts = {r[0]: r[1] for r in df.groupBy(label).count().collect()}
    quotas = split_quotas(counts, test_size)
    ranked = ranked_positions(
        df.withColumn("_h", split_hash(key, seed)), [F.col("_h"), F.col(key)], "_pos", partition_by=[label]
    )
    test_quota = F.lit(0)
    for c, (_, q) in quotas.items():
        test_quota = F.when(F.col(label) == c, F.lit(q)).otherwise(test_quota)
    return ranked.withColumn(SPLIT_FLAG, (F.col("_pos") <= test_quota).cast("int")).drop("_h", "_pos")


def stratified_folds(
    df: DataFrame, folds: int = 5, key: str = KEY, label: str = LABEL, seed: int = 42, out: str = "fold"
) -> DataFrame:
    """``df`` plus ``fold``, 0 to ``folds`` - 1, with class sizes at most one apart.

    Rows are dealt in turn, class by class and in the seeded hash order of
    the split, so folds depend neither on partitioning nor on row order.
    """
    ranked = ranked_positions(df.withColumn("_h", split_hash(key, seed)), [F.col(label), F.col("_h"), F.col(key)], "_pos")
    return ranked.withColumn(out, F.pmod(F.col("_pos") - 1, F.lit(folds)).cast("int")).drop("_h", "_pos")


def split_summary(split: DataFrame, label: str = LABEL) -> DataFrame:
    return split.groupBy(SPLIT_FLAG).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col(label) == 1).alias("defaults"),
    ).withColumn("Default_Rate", F.lit(100.0) * F.col("defaults") / F.col("rows"))


def balanced_class_weights(train: DataFrame, label: str = LABEL) -> DataFrame:
    """Per class: training rows and weight m / (classes x m_c)."""
    counts = train.groupBy(label).agg(F.count(F.lit(1)).alias("training_rows"))
    totals = counts.agg(F.sum("training_rows").alias("_m"), F.count(F.lit(1)).alias("_k"))
    return counts.crossJoin(F.broadcast(totals)).select(
        label,
        "training_rows",
        (F.col("_m") / (F.col("_k") * F.col("training_rows"))).alias("weight"),
    )


def with_weights(df: DataFrame, weights: DataFrame, label: str = LABEL, out: str = "weight") -> DataFrame:
    """Attach the class weight to each row (the weights table has one row per class)."""
    return df.join(F.broadcast(weights.select(label, F.col("weight").alias(out))), label, "left")


def fit_standardizer(train: DataFrame, cols: Sequence[str] = ENHANCED_FEATURES) -> DataFrame:
    """One row per feature: mean, population deviation and divisor (1 when the deviation is 0)."""
    one = train.agg(
        *[F.avg(F.col(c).cast("double")).alias(f"{c}|mean") for c in cols],
        *[F.stddev_pop(F.col(c).cast("double")).alias(f"{c}|sd") for c in cols],
    )
    stack = ", ".join(f"'{c}', `{c}|mean`, `{c}|sd`" for c in cols)
    long = one.selectExpr(f"stack({len(cols)}, {stack}) as (feature, mean, stddev)")
    return long.withColumn("divisor", F.when(F.col("stddev") == 0, F.lit(1.0)).otherwise(F.col("stddev")))


def standardize(df: DataFrame, stats: DataFrame, cols: Sequence[str] = ENHANCED_FEATURES) -> DataFrame:
    """Replace each feature by (x - mean) / divisor using ``fit_standardizer`` statistics."""
    wide = stats.agg(
        *[F.max(F.when(F.col("feature") == c, F.col("mean"))).alias(f"_mean_{c}") for c in cols],
        *[F.max(F.when(F.col("feature") == c, F.col("divisor"))).alias(f"_div_{c}") for c in cols],
    )
    joined = df.crossJoin(F.broadcast(wide))
    return joined.withColumns(
        {c: (F.col(c).cast("double") - F.col(f"_mean_{c}")) / F.col(f"_div_{c}") for c in cols}
    ).drop(*wide.columns)

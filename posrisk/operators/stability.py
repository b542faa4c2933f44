"""Population stability: has the mix of applicants moved away from the one the models know?"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from posrisk.functions.ranking import values_near

#: Shares below this count as this, so an empty bin gives a finite index.
LEAST_SHARE = 0.0001


def _stacked(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """One (feature, value) row per cell."""
    cells = ", ".join(f"'{c}', CAST(`{c}` AS DOUBLE)" for c in features)
    return df.selectExpr(f"stack({len(features)}, {cells}) AS (feature, value)")


def rank_edges(base: DataFrame, features: Sequence[str], bins: int = 10) -> DataFrame:
    """Per feature the distinct values, ascending, at ranks ceil(k n / bins) of ``base``, k = 1 to bins - 1."""
    ranked = values_near(_stacked(base, features), "feature", "value", [k / bins for k in range(1, bins)])
    edge = F.lit(False)
    for k in range(1, bins):
        rank = F.ceil(F.col("_n") * k / bins)
        edge = edge | ((F.col("_before") < rank) & (rank <= F.col("_upto")))
    return ranked.where(edge).groupBy("feature").agg(F.sort_array(F.collect_set("value")).alias("edges"))


def population_stability(base: DataFrame, new: DataFrame, features: Sequence[str], bins: int = 10) -> DataFrame:
    """Stability index of each feature between two sets of rows without missing values.

    Bins are ranges between exact rank edges of ``base``, so new rows never
    move one.  The index sums (new share - base share) x ln(new / base) over
    all bins; it and the mean of new rows are NULL without new rows.
    """
    edges = rank_edges(base, features, bins)  # one row per feature
    sides = _stacked(base, features).withColumn("_new", F.lit(0)).unionByName(_stacked(new, features).withColumn("_new", F.lit(1)))
    placed = sides.join(F.broadcast(edges), "feature").withColumn(
        "_bin", F.size(F.filter("edges", lambda e: e < F.col("value")))
    )
    is_new = F.col("_new") == 1
    counts = placed.groupBy("feature", "edges", "_bin").agg(
        F.count_if(~is_new).alias("_b"),
        F.count_if(is_new).alias("_a"),
        F.sum(F.when(~is_new, F.col("value"))).alias("_base_sum"),
        F.sum(F.when(is_new, F.col("value"))).alias("_new_sum"),
    )
    # Bins without a row on either side have equal shares and add nothing.
    per_feature = counts.groupBy("feature", "edges").agg(
        F.sum("_b").alias("_base_rows"),
        F.sum("_a").alias("_new_rows"),
        F.sum("_base_sum").alias("_base_sum"),
        F.sum("_new_sum").alias("_new_sum"),
        F.collect_list(F.struct("_a", "_b")).alias("_bins"),
    )
    share = lambda part, whole: F.greatest(F.try_divide(part, F.col(whole)), F.lit(LEAST_SHARE))
    term = lambda x: (share(x["_a"], "_new_rows") - share(x["_b"], "_base_rows")) * F.ln(
        share(x["_a"], "_new_rows") / share(x["_b"], "_base_rows")
    )
    psi = F.aggregate("_bins", F.lit(0.0), lambda total, x: total + term(x))
    return per_feature.select(
        "feature",
        (F.size("edges") + 1).alias("bins"),
        F.try_divide("_base_sum", "_base_rows").alias("base_mean"),
        F.try_divide("_new_sum", "_new_rows").alias("new_mean"),
        F.when(F.col("_new_rows") > 0, psi).alias("psi"),
    )

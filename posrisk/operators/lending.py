"""What a model's predictions mean for lending: approvals, their cost, and who gets them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from posrisk.functions.ranking import ranked_positions
from posrisk.schema import KEY, LABEL


def approval_steps(scored: DataFrame, step: int = 10, by: str = "model_name") -> DataFrame:
    """Applicants, defaults and credit when the safest ``step``, 2 x ``step``, ... percent are approved.

    ``scored`` has a ``probability`` and ``credit`` per model and applicant.
    Every applicant is counted once, in the first step that approves them, and
    the few step totals are then added up.
    """
    ranked = ranked_positions(scored, [F.col("probability"), F.col(KEY)], "_place", partition_by=[by])
    sizes = scored.groupBy(by).agg(F.count(F.lit(1)).alias("_rows"))  # one row per model
    # The first p with place <= ceil(rows x p / 100), for p in whole steps.
    first = F.floor((F.col("_place") - 1) * 100 / F.col("_rows") / step) * step + step
    default = F.col(LABEL) == 1
    counted = ranked.join(F.broadcast(sizes), by).groupBy(by, "_rows", first.cast("int").alias("approved_pct")).agg(
        F.count_if(default).alias("_defaults"),
        F.sum("credit").alias("_credit"),
        F.coalesce(F.sum(F.when(default, F.col("credit"))), F.lit(0.0)).alias("_defaulted"),
    )
    steps = sizes.withColumn("approved_pct", F.explode(F.lit(list(range(step, 101, step)))))
    upto = Window.partitionBy(by).orderBy("approved_pct")
    total = lambda c: F.coalesce(F.sum(c).over(upto), F.lit(0))
    return (
        steps.join(counted, [by, "_rows", "approved_pct"], "left")
        .select(
            by,
            "approved_pct",
            F.ceil(F.col("_rows") * F.col("approved_pct") / 100).alias("approved"),
            total("_defaults").alias("defaults"),
            total("_credit").cast("double").alias("credit"),
            total("_defaulted").cast("double").alias("defaulted_credit"),
        )
        .select(
            by,
            "approved_pct",
            "approved",
            "defaults",
            (F.lit(100.0) * F.col("defaults") / F.col("approved")).alias("Default_Rate"),
            "credit",
            "defaulted_credit",
        )
    )


def approvals_by_group(tested: DataFrame, attributes: Sequence[str], by: str = "model_name") -> DataFrame:
    """Approvals of each group of applicants, against those of all applicants under the same model.

    ``tested`` has the predicted class per model and applicant (0 is an
    approval) and one text column per attribute.
    """
    approved = F.col("predicted") == 0
    overall = tested.groupBy(by).agg((F.lit(100.0) * F.count_if(approved) / F.count(F.lit(1))).alias("_all_pct"))
    stack = ", ".join(f"'{a}', `{a}`" for a in attributes)
    rows = tested.selectExpr(by, LABEL, "predicted", f"stack({len(attributes)}, {stack}) AS (attribute, group_value)")
    good = F.col(LABEL) == 0
    groups = rows.groupBy(by, "attribute", "group_value").agg(
        F.count(F.lit(1)).alias("applicants"),
        F.count_if(F.col(LABEL) == 1).alias("defaults"),
        (F.lit(100.0) * F.count_if(approved) / F.count(F.lit(1))).alias("approval_pct"),
        F.try_divide(F.lit(100.0) * F.count_if(good & ~approved), F.count_if(good)).alias("wrongly_declined_pct"),
    )
    return groups.join(F.broadcast(overall), by).select(
        by,
        "attribute",
        "group_value",
        "applicants",
        "defaults",
        "approval_pct",
        F.try_divide("approval_pct", "_all_pct").alias("approval_ratio"),
        "wrongly_declined_pct",
    )

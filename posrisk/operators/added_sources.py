"""What each further source of applicant data adds to a model."""

from __future__ import annotations

from collections.abc import Sequence
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from posrisk.functions.stats import exact_medians
from posrisk.operators.metrics import roc_auc
from posrisk.operators.modelling import null_non_finite
from posrisk.operators.models import fit_logistic
from posrisk.operators.split import balanced_class_weights, fit_standardizer, standardize, with_weights
from posrisk.schema import LABEL, SPLIT_FLAG


def plain_text(c: Column) -> Column:
    """Lower-case text without surrounding white space."""
    return F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))


def fill_by_training(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Numbers with gaps and non-finite values filled by the training rows' medians, or 0 where these have no value."""
    known = null_non_finite(rows, columns)
    medians = F.broadcast(exact_medians(known.where(F.col(SPLIT_FLAG) == 0), columns))  # one row
    filled = known.crossJoin(medians).withColumns(
        {c: F.coalesce(F.col(c), F.col(f"_median_{c}"), F.lit(0.0)) for c in columns}
    )
    return filled.drop(*medians.columns)


def code_texts(rows: DataFrame, columns: Sequence[str]) -> tuple[DataFrame, list[str]]:
    """``rows`` plus one 0/1 column per value that a text column has in the training rows; NULL is a value.

    Meant for columns of codes: the driver holds their distinct values.
    """
    plain = rows.withColumns({c: plain_text(F.col(c)) for c in columns})
    cells = ", ".join(f"{i}, `{c}`" for i, c in enumerate(columns))
    found = plain.where(F.col(SPLIT_FLAG) == 0).selectExpr(f"stack({len(columns)}, {cells}) AS (i, value)").distinct()
    values = sorted(found.collect(), key=lambda r: (r.i, r.value is not None, r.value or ""))
    coded = {f"_is_{k}": F.col(columns[r.i]).eqNullSafe(F.lit(r.value)).cast("double") for k, r in enumerate(values)}
    return plain.withColumns(coded).drop(*columns), list(coded)


def value_of_sources(rows: DataFrame, steps: Sequence[tuple[str, Sequence[str]]], write) -> DataFrame:
    """ROC area on the test rows as one group of features after another joins a logistic regression.

    ``steps`` are (source, features it adds).  Weights, means and divisors come
    from the training rows alone.  ``write`` stores the standardised rows once
    for all fits.  The area is NULL if the test rows hold one class.
    """
    spark = rows.sparkSession
    columns = [c for _, added in steps for c in added]
    train = rows.where(F.col(SPLIT_FLAG) == 0)
    stats = write(fit_standardizer(train, columns))
    weighted = with_weights(standardize(rows, stats, columns), balanced_class_weights(train, LABEL), LABEL)
    matrix = write(weighted.select(LABEL, SPLIT_FLAG, "weight", *columns))
    so_far = [columns[: sum(len(added) for _, added in steps[: k + 1])] for k in range(len(steps))]
    fit = lambda features: fit_logistic(matrix.where(F.col(SPLIT_FLAG) == 0), features)
    with ThreadPool(len(steps)) as pool:
        models = pool.map(inheritable_thread_target(spark)(fit), so_far)
    chances = F.array(
        *[
            F.struct(F.lit(k).alias("step"), m.model.probability(m.features).alias("probability"))
            for k, m in enumerate(models, start=1)
        ]
    )
    tested = write(matrix.where(F.col(SPLIT_FLAG) == 1).select(LABEL, F.inline(chances)))
    names = [(k, source, len(so_far[k - 1])) for k, (source, _) in enumerate(steps, start=1)]
    out = spark.createDataFrame(names, "step int, source string, features int")
    return out.join(F.broadcast(roc_auc(tested, by=["step"]).select("step", "auc")), "step", "left")

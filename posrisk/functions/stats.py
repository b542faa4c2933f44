"""Whole-table statistics that feed back into row-level expressions.

The medians and bounds come back as one-row DataFrames, attached with a
join against a frame of known, bounded size.  ``pearson_matrix`` returns
its p x p result to the driver, a size fixed by the number of features.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def exact_medians(df: DataFrame, cols: Sequence[str], prefix: str = "_median_") -> DataFrame:
    """One row with the exact median (mean of the two middle values) of each column.

    NULLs are skipped; a column with no value gives NULL.  The values of all
    columns are stacked into (column, value) rows, of which only those next to
    a median are ranked (see ``values_near``).  The medians are found at once,
    so later steps do not repeat the search.
    """
    from posrisk.functions.ranking import values_near

    stack = ", ".join(f"'{c}', CAST(`{c}` AS DOUBLE)" for c in cols)
    ranked = values_near(df.selectExpr(f"stack({len(cols)}, {stack}) as (_column, _value)"), "_column", "_value", [0.5])
    at = lambda rank: F.max(F.when((F.col("_before") < rank) & (rank <= F.col("_upto")), F.col("_value")))
    low, high = F.floor((F.col("_n") + 1) / 2), F.ceil((F.col("_n") + 1) / 2)
    found = {r[0]: r[1] for r in ranked.groupBy("_column").agg((at(low) + at(high)) / 2).collect()}
    return df.sparkSession.range(1).select(*[F.lit(found.get(c)).cast("double").alias(prefix + c) for c in cols])


def min_max(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    aggs = []
    for c in cols:
        aggs += [F.min(c).cast("double").alias(f"_min_{c}"), F.max(c).cast("double").alias(f"_max_{c}")]
    return df.agg(*aggs)


def min_max_scaled(c: str) -> Column:
    """(x - min) / (max - min) using the ``_min_``/``_max_`` columns; 0 for a zero range."""
    lo, hi = F.col(f"_min_{c}"), F.col(f"_max_{c}")
    span = hi - lo
    return F.when(span == 0, F.lit(0.0)).otherwise((F.col(c).cast("double") - lo) / span)


def clip_unit(c: Column) -> Column:
    """Clamp a correlation into [-1, 1] against floating-point overshoot."""
    return F.when(c.isNull(), c).otherwise(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), c)))


def pearson_matrix(df: DataFrame, cols: Sequence[str]) -> dict[tuple[str, str], float | None]:
    """Pearson r of every pair of ``cols`` from one distributed pass (MLlib ``Correlation``).

    MLlib aggregates the centred cross-product matrix over all rows with a
    tree aggregate; only the p x p result reaches the driver, so the cost on
    the driver is bounded by the number of features, not rows.  Constant
    columns are found exactly (min = max) and give None, as do undefined
    values.  Rows must be complete (no NULLs).
    """
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.stat import Correlation

    data = df.select(*[F.col(c).cast("double").alias(c) for c in cols])
    vec = VectorAssembler(inputCols=list(cols), outputCol="_v", handleInvalid="error").transform(data)
    matrix = Correlation.corr(vec.select("_v"), "_v", "pearson").first()[0].toArray()
    flags = data.agg(*[(F.min(c) == F.max(c)).alias(c) for c in cols]).first()
    out = {}
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            r = float(matrix[i, j])
            undefined = bool(flags[a]) or bool(flags[b]) or r != r
            out[(a, b)] = None if undefined else max(-1.0, min(1.0, r))
    return out

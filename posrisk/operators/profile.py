"""Profiles of the raw inputs: sizes, label balance, coverage and missing cells.

Every profile is a single global aggregate (map-side partial aggregation,
one small final merge) returned as a one-row or few-row DataFrame.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from posrisk.schema import HISTORY_FLAG, KEY, LABEL, SCORE


def _missing(df: DataFrame, c: str):
    """NULL, or NaN for floating-point columns; infinities are values."""
    dtype = df.schema[c].dataType
    col = F.col(f"`{c}`")
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return col.isNull() | F.isnan(col)
    return col.isNull()


def null_profile(tables: Sequence[tuple[str, DataFrame]]) -> DataFrame:
    """Missing cells and their share per column, for each named table."""
    out = None
    for name, df in tables:
        cols = df.columns
        one = df.agg(
            F.count(F.lit(1)).alias("_rows"),
            *[F.count_if(_missing(df, c)).alias(f"_m{i}") for i, c in enumerate(cols)],
        )
        stack = ", ".join(f"'{c}', `_m{i}`" for i, c in enumerate(cols))
        part = one.selectExpr(
            "_rows", f"stack({len(cols)}, {stack}) as (column_name, missing_cells)"
        ).select(
            F.lit(name).alias("table_name"),
            "column_name",
            F.col("missing_cells").cast("bigint").alias("missing_cells"),
            (F.lit(100.0) * F.try_divide(F.col("missing_cells"), F.col("_rows"))).alias("missing_pct"),
        )
        out = part if out is None else out.unionByName(part)
    return out


def cell_profile(cells: DataFrame, name: str, missing: Callable[[Column], Column]) -> DataFrame:
    """Width, rows and missing cells of a file read as text: one row per column, in file order.

    ``missing`` tells which cells count as missing.  One pass and one
    aggregate over all columns, whatever columns the file has.
    """
    cols = cells.columns
    one = cells.agg(
        F.count(F.lit(1)).alias("rows"), *[F.count_if(missing(F.col(f"`{c}`"))).alias(f"_m{i}") for i, c in enumerate(cols)]
    )
    named = F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), F.lit(i + 1).alias("position"), F.col(f"_m{i}").alias("missing_cells"))
            for i, c in enumerate(cols)
        ]
    )
    return one.select("rows", F.inline(named)).select(
        F.lit(name).alias("file_name"), "column_name", "position", F.lit(len(cols)).alias("file_columns"), "rows", "missing_cells"
    )


def missing_cells(df: DataFrame) -> DataFrame:
    """Total missing cells over every column of ``df``, in one row."""
    total = None
    for c in df.columns:
        term = F.count_if(_missing(df, c))
        total = term if total is None else total + term
    return df.agg(total.cast("bigint").alias("missing_cells"))


def shape(df: DataFrame, name: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(name).alias("table_name"), "rows", F.lit(len(df.columns)).alias("columns")
    )


def value_counts(df: DataFrame, col: str) -> DataFrame:
    """Rows per non-null value, most frequent first; ``position`` numbers that order."""
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("count"))
    w = Window.orderBy(F.col("count").desc(), F.col(col).asc())
    return counts.select(F.row_number().over(w).cast("int").alias("position"), col, "count")


def positive_rate(apps: DataFrame, label: str = LABEL) -> DataFrame:
    return apps.agg(
        F.count(label).alias("labelled_rows"),
        (F.avg(F.col(label).cast("double")) * F.lit(100.0)).alias("default_rate_pct"),
    )


def distinct_customers(history: DataFrame, key: str = KEY, approx_rsd: float | None = None) -> DataFrame:
    """Distinct known customers; with ``approx_rsd`` a HyperLogLog++ estimate."""
    if approx_rsd is None:
        agg = F.count_distinct(key)
    else:
        agg = F.approx_count_distinct(key, rsd=approx_rsd)
    return history.agg(agg.cast("bigint").alias("history_customers"))


def history_coverage(
    apps: DataFrame, history: DataFrame, key: str = KEY, approx_rsd: float | None = None
) -> DataFrame:
    """Distinct history customers, application rows and their ratio in percent.

    History customers without an application count, so coverage can pass
    100%; ``matched_customers`` is the part that does have one (exact counts only).
    """
    if approx_rsd is None:
        # Both tables meet in one grouping by customer, which holds each customer once.
        sides = history.select(key, F.lit(1).alias("_history"), F.lit(0).alias("_apps")).unionByName(
            apps.select(key, F.lit(0).alias("_history"), F.lit(1).alias("_apps"))
        )
        customers = sides.groupBy(key).agg(F.max("_history").alias("_history"), F.sum("_apps").alias("_apps"))
        known = F.col(key).isNotNull() & (F.col("_history") == 1)
        counts = customers.agg(
            F.count_if(known).alias("history_customers"),
            F.coalesce(F.sum("_apps"), F.lit(0).cast("bigint")).alias("applications"),
            F.count_if(known & (F.col("_apps") > 0)).alias("matched_customers"),
        )
    else:
        counts = distinct_customers(history, key, approx_rsd).crossJoin(apps.agg(F.count(F.lit(1)).alias("applications")))
    coverage = F.lit(100.0) * F.try_divide(F.col("history_customers"), F.col("applications"))
    found = ["matched_customers"] if approx_rsd is None else []
    return counts.select("history_customers", "applications", coverage.alias("coverage_pct"), *found)


def input_profile(apps: DataFrame, history: DataFrame, key: str = KEY, label: str = LABEL) -> DataFrame:
    """Print-style profile of both inputs in one row."""
    a = apps.agg(
        F.count(F.lit(1)).alias("applications"),
        F.count_if(F.col(label) == 1).alias("defaults"),
        F.count_if(F.col(label) == 0).alias("non_defaults"),
        (F.avg(F.col(label).cast("double")) * F.lit(100.0)).alias("default_rate_pct"),
        F.count_if(F.col(label).isNull()).alias("target_missing"),
    ).withColumn("application_columns", F.lit(len(apps.columns)))
    h = distinct_customers(history, key).crossJoin(missing_cells(history).withColumnRenamed("missing_cells", "history_missing_cells"))
    out = a.crossJoin(h).withColumn(
        "coverage_pct", F.lit(100.0) * F.try_divide(F.col("history_customers"), F.col("applications"))
    )
    return out.select(
        "applications",
        "application_columns",
        "defaults",
        "non_defaults",
        "default_rate_pct",
        "history_customers",
        "coverage_pct",
        "target_missing",
        "history_missing_cells",
    )


def flag_share(df: DataFrame, flag: str = HISTORY_FLAG) -> DataFrame:
    return df.agg(
        F.count(F.lit(1)).alias("applicants"),
        F.count_if(F.col(flag) == 1).alias("with_history"),
    ).withColumn("with_history_pct", F.lit(100.0) * F.try_divide(F.col("with_history"), F.col("applicants")))


def value_range(df: DataFrame, col: str = SCORE) -> DataFrame:
    return df.agg(F.min(col).alias("min_score"), F.max(col).alias("max_score"))

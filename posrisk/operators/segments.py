"""Segment reports over the modelling table: default rates and correlations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from posrisk.functions.columns import utc_day
from posrisk.functions.stats import exact_medians, pearson_matrix
from posrisk.operators.modelling import distinct_applications, enrich
from posrisk.schema import APPLIED_AT, ENHANCED_FEATURES, HISTORY_FEATURES, HISTORY_FLAG, KEY, LABEL, SCORE


def rate_by(
    df: DataFrame,
    group: str | Column,
    label: str = LABEL,
    min_count: int = 0,
    limit: int | None = None,
    name: str | None = None,
) -> DataFrame:
    """``Default_Rate`` (percent of label 1) and ``Sample_Size`` per group value.

    Groups smaller than ``min_count`` are dropped; with ``limit``, only the
    groups with the lowest keys are kept (a top-k on the group key).
    """
    g = F.col(group) if isinstance(group, str) else group
    if name is not None:
        g = g.alias(name)
    out = df.groupBy(g).agg(
        (F.avg(F.col(label).cast("double")) * F.lit(100.0)).alias("Default_Rate"),
        F.count(F.lit(1)).alias("Sample_Size"),
    )
    key = out.columns[0]
    if min_count:
        out = out.where(F.col("Sample_Size") >= min_count)
    if limit is not None:
        out = out.orderBy(F.col(key).asc_nulls_first()).limit(limit)
    return out


def cohort_means(apps: DataFrame, features: DataFrame, dates: DataFrame) -> DataFrame:
    """Applications, default rate and mean of each history feature per calendar month (UTC) of application.

    Applications without a known date form one row with a NULL month; dates
    of unknown applications are ignored.
    """
    month = F.trunc(utc_day(F.col(APPLIED_AT)), "month").alias("application_month")
    known = dates.where(F.col(APPLIED_AT).isNotNull()).dropDuplicates([KEY]).select(KEY, month)
    rows = enrich(distinct_applications(apps), features).join(known, KEY, "left")
    return rows.groupBy("application_month").agg(
        F.count(F.lit(1)).alias("Sample_Size"),
        (F.avg(LABEL) * F.lit(100.0)).alias("Default_Rate"),
        *[F.avg(c).alias(f"mean_{c}") for c in HISTORY_FEATURES],
    )


def default_rate_by_loan_count(df: DataFrame, min_count: int = 100, limit: int = 10) -> DataFrame:
    return rate_by(df, "POS_LOAN_COUNT", min_count=min_count, limit=limit)


def default_rate_by_history(df: DataFrame) -> DataFrame:
    return rate_by(df, HISTORY_FLAG)


def age_band(days_birth: Column) -> Column:
    years = F.floor(-days_birth / F.lit(365.25))
    return (F.floor(years / 10) * 10).cast("int")


def default_rate_by_age_band(df: DataFrame) -> DataFrame:
    return rate_by(df, age_band(F.col("DAYS_BIRTH")), name="age_band")


def ontime_band(pct: Column) -> Column:
    return (
        F.when(pct == 100, "100")
        .when(pct >= 90, "90-100")
        .when(pct >= 75, "75-90")
        .when(pct >= 50, "50-75")
        .otherwise("0-50")
    )


def default_rate_by_ontime_band(df: DataFrame) -> DataFrame:
    with_history = df.where(F.col(HISTORY_FLAG) == 1)
    return rate_by(with_history, ontime_band(F.col("POS_ONTIME_PCT")), name="band")


def default_rate_by_income_type(
    df: DataFrame, apps: DataFrame, min_count: int = 100, key: str = KEY
) -> DataFrame:
    """Rates per income type as stored; the type is looked up by key (one value per key)."""
    types = apps.select(key, "NAME_INCOME_TYPE").dropDuplicates([key])
    return rate_by(df.join(types, key, "left"), "NAME_INCOME_TYPE", min_count=min_count)


def default_rate_by_score_decile(df: DataFrame, score: str = SCORE, key: str = KEY, bands: int = 10) -> DataFrame:
    """Ten equal-count bands of the score (ties by key) with their range and default rate.

    Positions come from ``ranked_positions``, which never sorts the table in
    one task.
    """
    from posrisk.functions.ranking import ranked_positions

    ranked = ranked_positions(df.select(key, score, LABEL), [F.col(score), F.col(key)], "_pos")
    n = ranked.agg(F.count(F.lit(1)).alias("_n"))
    decile = (F.floor(F.lit(bands) * (F.col("_pos") - 1) / F.col("_n")) + 1).cast("int")
    return (
        ranked.crossJoin(F.broadcast(n))
        .withColumn("decile", decile)
        .groupBy("decile")
        .agg(
            F.min(score).alias("min_score"),
            F.max(score).alias("max_score"),
            (F.avg(F.col(LABEL).cast("double")) * 100).alias("Default_Rate"),
            F.count(F.lit(1)).alias("Sample_Size"),
        )
    )


def label_correlations(
    df: DataFrame, cols: Sequence[str] = ENHANCED_FEATURES, label: str = LABEL, k: int | None = 10
) -> DataFrame:
    """Pearson r of each feature with the label, highest signed value first.

    Undefined correlations (a constant side) are NULL and sort last; ties go
    by feature name.  One distributed pass computes every correlation; the
    20-row result is ranked by a bounded window.
    """
    r = pearson_matrix(df, [*cols, label])
    long = df.sparkSession.createDataFrame(
        [(c, r[(c, label)]) for c in cols], "feature string, correlation double"
    )
    w = Window.orderBy(F.col("correlation").desc_nulls_last(), F.col("feature"))
    ranked = long.withColumn("rank", F.row_number().over(w).cast("int"))
    if k is not None:
        ranked = ranked.where(F.col("rank") <= k)
    return ranked.select("rank", "feature", "correlation")


def feature_correlation_matrix(df: DataFrame, cols: Sequence[str] = ENHANCED_FEATURES) -> DataFrame:
    """Pearson r for every unordered pair of distinct features, from one distributed pass.

    The result has p (p - 1) / 2 rows (190 for the enhanced set), built from
    the p x p matrix that the pass returns.
    """
    r = pearson_matrix(df, cols)
    rows = [(a, b, r[(a, b)]) for i, a in enumerate(cols) for b in cols[i + 1 :]]
    return df.sparkSession.createDataFrame(rows, "feature_a string, feature_b string, correlation double")


def feature_summary_stats(df: DataFrame, cols: Sequence[str] = ENHANCED_FEATURES) -> DataFrame:
    """count, mean, sample deviation, min, max and exact median of every feature.

    Medians come from ``exact_medians`` (ranked, no single-task value map).
    """
    aggs = []
    for c in cols:
        x = F.col(c).cast("double")
        aggs += [
            F.count(x).alias(f"{c}|count"),
            F.avg(x).alias(f"{c}|mean"),
            F.stddev_samp(x).alias(f"{c}|stddev"),
            F.min(x).alias(f"{c}|min"),
            F.max(x).alias(f"{c}|max"),
        ]
    medians = exact_medians(df, cols).select(*[F.col(f"_median_{c}").alias(f"{c}|median") for c in cols])
    one = df.agg(*aggs).crossJoin(medians)
    parts = ", ".join(
        f"'{c}', `{c}|count`, `{c}|mean`, `{c}|stddev`, `{c}|min`, `{c}|max`, `{c}|median`" for c in cols
    )
    return one.selectExpr(
        f"stack({len(cols)}, {parts}) as (feature, count, mean, stddev, min, max, median)"
    ).select(
        "feature",
        F.col("count").cast("bigint"),
        "mean",
        F.when(F.col("count") >= 2, F.col("stddev")).alias("stddev"),
        "min",
        "max",
        "median",
    )

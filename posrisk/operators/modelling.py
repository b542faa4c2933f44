"""From applications and history features to the modelling table.

Steps, in the order that gives them meaning:

1. ``distinct_applications``: one row per application key (repeats are copies).
2. ``enrich``: left join of the history features; ``HAS_POS_HISTORY`` is set
   from the join match *before* the zero fill, then every ``POS_*`` and
   ``SK_DPD*`` column is zero-filled.
3. ``add_propensity_score``: min-max scale four components over the whole
   table and weight them.
4. ``clean_baseline``: non-finite values become NULL, each baseline column
   takes its exact median, then the employment sentinel becomes NULL and
   takes the median of the already-filled column.

Whole-table statistics (min/max, medians) are one-row aggregates attached
with a broadcast cross join: one row is a proven size bound.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from posrisk.functions.columns import finite_or_null
from posrisk.functions.stats import exact_medians, min_max, min_max_scaled
from posrisk.schema import (
    APPLICATION_SCHEMA,
    BASELINE_FEATURES,
    DAYS_EMPLOYED_SENTINEL,
    HISTORY_FEATURES,
    HISTORY_FLAG,
    HISTORY_PREFIXES,
    KEY,
    LABEL,
    PROPENSITY_WEIGHTS,
    SCORE,
)

EMPLOYED = "DAYS_EMPLOYED"


def distinct_applications(apps: DataFrame, key: str = KEY) -> DataFrame:
    """One row per key.  Rows sharing a key are copies, so any one of them is kept.

    ``dropDuplicates`` plans as a grouped ``first``; its map-side partial
    aggregation collapses copies before the shuffle.
    """
    return apps.dropDuplicates([key])


def enrich(
    apps: DataFrame,
    features: DataFrame,
    key: str = KEY,
    probe: str = "POS_LOAN_COUNT",
    flag: str = HISTORY_FLAG,
    prefixes: Sequence[str] = HISTORY_PREFIXES,
) -> DataFrame:
    """Left-join history features, flag matched rows, zero-fill history columns."""
    joined = apps.join(features, key, "left")
    flagged = joined.withColumn(flag, F.col(probe).isNotNull().cast("int"))
    history_cols = [c for c in flagged.columns if c.startswith(tuple(prefixes))]
    return fill_zero(flagged, history_cols)


def fill_zero(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Replace NULL by 0 in the given columns, keeping each column's type."""
    types = dict(df.dtypes)
    return df.withColumns(
        {c: F.coalesce(F.col(c), F.lit(0).cast(types[c])) for c in cols}
    )


def add_propensity_score(
    df: DataFrame, weights=PROPENSITY_WEIGHTS, out: str = SCORE
) -> DataFrame:
    """Weighted sum of min-max scaled components; the components stay unscaled."""
    comps = [c for c, _, _ in weights]
    bounds = F.broadcast(min_max(df, comps))
    expr = None
    for c, w, invert in weights:
        scaled = min_max_scaled(c)
        term = F.lit(w) * ((F.lit(1.0) - scaled) if invert else scaled)
        expr = term if expr is None else expr + term
    return df.crossJoin(bounds).withColumn(out, expr).drop(*bounds.columns)


def null_non_finite(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Cast to double; NaN and both infinities become NULL."""
    return df.withColumns({c: finite_or_null(F.col(c).cast("double")) for c in cols})


def impute_medians(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Fill each column's NULLs with its exact whole-table median."""
    med = F.broadcast(exact_medians(df, cols))
    filled = df.crossJoin(med).withColumns(
        {c: F.coalesce(F.col(c), F.col("_median_" + c)) for c in cols}
    )
    return filled.drop(*med.columns)


def replace_sentinel(df: DataFrame, col: str = EMPLOYED, sentinel=DAYS_EMPLOYED_SENTINEL) -> DataFrame:
    """Turn ``sentinel`` into NULL, then fill with the median of what remains."""
    nulled = df.withColumn(col, F.when(F.col(col) != F.lit(float(sentinel)), F.col(col)))
    return impute_medians(nulled, [col])


def clean_baseline(df: DataFrame, cols: Sequence[str] = BASELINE_FEATURES) -> DataFrame:
    """Non-finite to NULL, median fill (sentinel included), then sentinel refill."""
    return replace_sentinel(impute_medians(null_non_finite(df, cols), cols))


def modelling_table(
    apps: DataFrame,
    features: DataFrame,
    key: str = KEY,
    label: str = LABEL,
    baseline: Sequence[str] = BASELINE_FEATURES,
    checkpoint=None,
) -> DataFrame:
    """Applications joined to history features, scored and cleaned.

    Columns: key, label, the baseline attributes as double, the 12 history
    features, the history flag and the propensity score.  ``checkpoint``,
    when given, is applied to the enriched table before the statistics
    passes, so they read it instead of recomputing the join.
    """
    base = distinct_applications(apps.select(key, label, *baseline), key)
    enriched = enrich(base, features, key)
    if checkpoint is not None:
        enriched = checkpoint(enriched)
    scored = add_propensity_score(enriched)
    cleaned = clean_baseline(scored, baseline)
    return cleaned.select(key, label, *baseline, *HISTORY_FEATURES, HISTORY_FLAG, SCORE)


# Application columns of the enriched table: the key, the attributes, then the label.
ENRICHED_APPLICATION_COLUMNS = tuple(
    [KEY] + [f.name for f in APPLICATION_SCHEMA.fields if f.name not in (KEY, LABEL)] + [LABEL]
)


def enriched_applications(apps: DataFrame, features: DataFrame, key: str = KEY) -> DataFrame:
    """Every distinct application with all its columns, the features and the flag."""
    enriched = enrich(distinct_applications(apps, key), features, key)
    return enriched.select(*ENRICHED_APPLICATION_COLUMNS, *HISTORY_FEATURES, HISTORY_FLAG)


def baseline_fill_values(
    apps: DataFrame, key: str = KEY, cols: Sequence[str] = BASELINE_FEATURES
) -> DataFrame:
    """The medians used by ``clean_baseline`` and how many cells each pass filled.

    Pass 1 is one row per column; pass 2 is the employment sentinel refill.
    """
    base = null_non_finite(distinct_applications(apps.select(key, *cols), key), cols)
    med = F.broadcast(exact_medians(base, cols))
    pass1 = base.agg(*[F.count_if(F.col(c).isNull()).alias("_nulls_" + c) for c in cols]).crossJoin(med)
    after1 = impute_medians(base, cols)
    sentinel = F.lit(float(DAYS_EMPLOYED_SENTINEL))
    refill = after1.select(F.when(F.col(EMPLOYED) != sentinel, F.col(EMPLOYED)).alias(EMPLOYED))
    pass2 = (
        after1.agg(F.count_if(F.col(EMPLOYED) == sentinel).alias("filled_cells"))
        .crossJoin(exact_medians(refill, [EMPLOYED]))
        .select(
            F.lit(EMPLOYED).alias("column_name"),
            F.lit(2).alias("pass"),
            F.col("_median_" + EMPLOYED).alias("median"),
            "filled_cells",
        )
    )
    stack = ", ".join(f"'{c}', `_median_{c}`, `_nulls_{c}`" for c in cols)
    rows1 = pass1.selectExpr(
        f"stack({len(cols)}, {stack}) as (column_name, median, filled_cells)"
    ).select("column_name", F.lit(1).alias("pass"), F.col("median").cast("double"), F.col("filled_cells").cast("bigint"))
    return rows1.unionByName(pass2)

"""POS balance history: the current view of the feed and per-customer features.

The feed delivers one row per loan and balance month, plus exact repeats and
later restatements of the same loan-month.  ``current_history`` keeps one
current version of every loan-month; the feature operators reduce it to one
row per customer.

Plan shape.  The feed is shuffled once, by loan.  Each loan-month is then read
in delivery order, latest first, with copies next to each other, so choosing
its current rows holds no group in memory, however large.  Per-customer
features are two grouped aggregates, per (customer, loan) and then per
customer; as a loan's months are already together, the first one leaves little
to shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window, WindowSpec

from posrisk.functions.columns import delivered_late, normalized_status
from posrisk.schema import DPD, DPD_DEF, KEY, LABEL, LOAN, MONTH, REPORTED_AT, STATUS

_LATEST = "_latest_reported_at"
_SPREAD = "_spread"
_COPY = "_copy"


def by_loan(pos: DataFrame, loan: str = LOAN, month: str = MONTH) -> DataFrame:
    """The rows shuffled by loan, for ``by_delivery``.

    Rows without a loan or month belong to no group: a hash of the row spreads them, copies together.
    """
    keyed = F.col(loan).isNotNull() & F.col(month).isNotNull()
    return pos.withColumn(_SPREAD, F.when(~keyed, F.xxhash64(*pos.columns))).repartition(loan, _SPREAD)


def by_delivery(
    pos: DataFrame, loan: str = LOAN, month: str = MONTH, reported_at: str = REPORTED_AT
) -> tuple[WindowSpec, Column]:
    """Each loan-month of ``by_loan``, latest delivery first, and whether a row is a copy of the one before it."""
    others = [c for c in pos.columns if c not in (loan, month, reported_at)]
    latest_first = Window.partitionBy(loan, month, _SPREAD).orderBy(F.col(reported_at).desc_nulls_last(), *others)
    # Compared column by column: a struct of the row would be sorted with it and double its size.
    copy = F.lag(F.lit(True)).over(latest_first).isNotNull()
    for c in (reported_at, *others):
        copy = copy & F.lag(c).over(latest_first).eqNullSafe(F.col(c))
    return latest_first, copy


def current_history(
    pos: DataFrame,
    loan: str = LOAN,
    month: str = MONTH,
    reported_at: str = REPORTED_AT,
) -> DataFrame:
    """One current row per loan-month.

    Exact repeated rows are reduced to one.  Among rows whose loan and month
    are both known, only those with the latest ``reported_at`` for their
    loan-month stay (ties all stay; without any known time, all stay).  Rows with an unknown loan or month are
    kept as they are.  Values are never changed, so applying the operator to
    its own output returns the same rows.
    """
    keyed = F.col(loan).isNotNull() & F.col(month).isNotNull()
    latest_first, copy = by_delivery(pos, loan, month, reported_at)
    read = by_loan(pos, loan, month).withColumns(
        {_LATEST: F.max(reported_at).over(latest_first.rowsBetween(Window.unboundedPreceding, 0)), _COPY: copy}
    )
    current = ~keyed | F.col(reported_at).eqNullSafe(F.col(_LATEST))
    return read.where(current & ~F.col(_COPY)).select(*pos.columns)


def _late(dpd: str = DPD) -> Column:
    """A row is late when its days past due is positive; unknown counts as on time."""
    return F.when(F.col(dpd) > 0, 1).otherwise(0)


def loan_partials(current: DataFrame, key: str = KEY) -> DataFrame:
    """Per (customer, loan): the additive parts of every history feature.

    Rows without a known loan form one partial per customer (loan NULL),
    which counts towards months and days past due but not the loan count.
    Every customer feature is a sum, max or min of these partials, so a
    customer can be recomputed from its loans alone.
    """
    return (
        current.where(F.col(key).isNotNull())
        .groupBy(key, LOAN)
        .agg(
            F.count(MONTH).alias("_months"),
            F.count(DPD).alias("_dpd_n"),
            F.sum(DPD).alias("_dpd_sum"),
            F.max(DPD).alias("_dpd_max"),
            F.count(DPD_DEF).alias("_def_n"),
            F.sum(DPD_DEF).alias("_def_sum"),
            F.max(DPD_DEF).alias("_def_max"),
            F.sum(_late()).alias("_late_rows"),
            F.count(F.lit(1)).alias("_all_rows"),
            F.max(MONTH).alias("_last_month"),
            F.min(MONTH).alias("_first_month"),
        )
    )


def features_from_partials(partials: DataFrame, key: str = KEY) -> DataFrame:
    """The 12 features per customer from ``loan_partials`` rows."""
    agg = partials.groupBy(key).agg(
        F.count(LOAN).alias("POS_LOAN_COUNT"),
        F.sum("_months").alias("POS_TOTAL_MONTHS"),
        F.sum("_dpd_n").alias("_dpd_n"),
        F.sum("_dpd_sum").alias("_dpd_sum"),
        F.max("_dpd_max").alias("SK_DPD_MAX"),
        F.sum("_def_n").alias("_def_n"),
        F.sum("_def_sum").alias("_def_sum"),
        F.max("_def_max").alias("SK_DPD_DEF_MAX"),
        F.sum("_late_rows").alias("_late_rows"),
        F.sum("_all_rows").alias("_all_rows"),
        F.max("_last_month").alias("_last_month"),
        F.min("_first_month").alias("_first_month"),
    )
    mean = lambda s, n: F.coalesce(F.col(s).cast("double") / F.col(n).cast("double"), F.lit(0.0))
    return agg.select(
        F.col(key),
        F.col("POS_LOAN_COUNT").cast("bigint").alias("POS_LOAN_COUNT"),
        F.col("POS_TOTAL_MONTHS").cast("bigint").alias("POS_TOTAL_MONTHS"),
        _loans_per_year("POS_LOAN_COUNT", "POS_TOTAL_MONTHS"),
        F.when(F.col("_dpd_n") > 0, mean("_dpd_sum", "_dpd_n")).otherwise(F.lit(0.0)).alias("SK_DPD_MEAN"),
        F.coalesce("SK_DPD_MAX", F.lit(0)).cast("bigint").alias("SK_DPD_MAX"),
        F.coalesce("_dpd_sum", F.lit(0)).cast("bigint").alias("SK_DPD_SUM"),
        F.when(F.col("_def_n") > 0, mean("_def_sum", "_def_n")).otherwise(F.lit(0.0)).alias("SK_DPD_DEF_MEAN"),
        F.coalesce("SK_DPD_DEF_MAX", F.lit(0)).cast("bigint").alias("SK_DPD_DEF_MAX"),
        F.coalesce("_def_sum", F.lit(0)).cast("bigint").alias("SK_DPD_DEF_SUM"),
        _ontime_pct("_late_rows", "_all_rows"),
        F.coalesce(F.abs("_last_month"), F.lit(0)).cast("bigint").alias("POS_MONTHS_SINCE_LAST"),
        F.coalesce(F.abs("_first_month"), F.lit(0)).cast("bigint").alias("POS_MONTHS_SINCE_FIRST"),
    )


def history_features(current: DataFrame, key: str = KEY) -> DataFrame:
    """The 12 repayment-behaviour features, one row per known customer.

    POS_LOAN_COUNT counts distinct known loans, POS_TOTAL_MONTHS counts rows
    with a known month (two loans in one month count twice), and the 0.001 in
    POS_LOANS_PER_YEAR is always added.  Days-past-due statistics skip
    unknown values; a feature with no known input is 0.

    Two grouped aggregates: per (customer, loan), then per customer.  Both
    aggregate map-side first, so a customer with a huge share of rows is
    reduced to one partial per loan and task before its final merge.
    """
    return features_from_partials(loan_partials(current, key), key)


def _loans_per_year(loans: str, months: str, eps: float = 0.001) -> Column:
    return (
        F.col(loans).cast("double") / (F.col(months).cast("double") / F.lit(12.0) + F.lit(eps))
    ).alias("POS_LOANS_PER_YEAR")


def _ontime_pct(late: str, total: str) -> Column:
    return (
        (F.lit(1.0) - F.col(late).cast("double") / F.col(total).cast("double")) * F.lit(100.0)
    ).alias("POS_ONTIME_PCT")


def loan_frequency(current: DataFrame, key: str = KEY) -> DataFrame:
    """POS_LOAN_COUNT, POS_TOTAL_MONTHS and POS_LOANS_PER_YEAR per customer."""
    agg = (
        current.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(
            F.count_distinct(LOAN).alias("POS_LOAN_COUNT"),
            F.count(MONTH).alias("POS_TOTAL_MONTHS"),
        )
    )
    return agg.select(key, "POS_LOAN_COUNT", "POS_TOTAL_MONTHS", _loans_per_year("POS_LOAN_COUNT", "POS_TOTAL_MONTHS"))


def delinquency_stats(current: DataFrame, key: str = KEY, cols=(DPD, DPD_DEF)) -> DataFrame:
    """Mean, max and sum of each days-past-due column, named ``<COL>_<AGG>``; 0 when all unknown."""
    aggs = []
    for c in cols:
        aggs += [
            F.coalesce(F.avg(c), F.lit(0.0)).alias(f"{c}_MEAN"),
            F.coalesce(F.max(c), F.lit(0)).cast("bigint").alias(f"{c}_MAX"),
            F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(f"{c}_SUM"),
        ]
    return current.where(F.col(key).isNotNull()).groupBy(key).agg(*aggs)


def on_time_rate(current: DataFrame, key: str = KEY) -> DataFrame:
    """Late rows, all rows and POS_ONTIME_PCT per customer."""
    agg = (
        current.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.sum(_late()).cast("bigint").alias("late_rows"), F.count(F.lit(1)).alias("all_rows"))
    )
    return agg.select(key, "late_rows", "all_rows", _ontime_pct("late_rows", "all_rows"))


def history_recency(current: DataFrame, key: str = KEY) -> DataFrame:
    """Months since the latest and the earliest balance; the absolute value follows the max/min."""
    agg = (
        current.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.max(MONTH).alias("_last"), F.min(MONTH).alias("_first"))
    )
    return agg.select(
        key,
        F.coalesce(F.abs("_last"), F.lit(0)).cast("bigint").alias("POS_MONTHS_SINCE_LAST"),
        F.coalesce(F.abs("_first"), F.lit(0)).cast("bigint").alias("POS_MONTHS_SINCE_FIRST"),
    )


def loan_summary(current: DataFrame) -> DataFrame:
    """One row per known loan: months, first/last month, worst DPD, late months, latest status.

    The latest status is that of the row with the largest month; ties go to
    the greatest normalised text, taken with ``max_by`` on a (month, text)
    ordering so no group is ever collected.
    """
    status = normalized_status(F.col(STATUS))
    order = F.when(F.col(MONTH).isNotNull(), F.struct(F.col(MONTH), status))
    agg = (
        current.where(F.col(LOAN).isNotNull())
        .withColumn("_status", status)
        .withColumn("_order", order)
        .groupBy(LOAN)
        .agg(
            F.min(KEY).alias(KEY),
            F.count(MONTH).alias("months"),
            F.min(MONTH).alias("first_month"),
            F.max(MONTH).alias("last_month"),
            F.coalesce(F.max(DPD), F.lit(0)).cast("bigint").alias("max_dpd"),
            F.sum(_late()).cast("bigint").alias("late_months"),
            F.max("_order").alias("_best"),
        )
    )
    return agg.select(
        LOAN,
        KEY,
        "months",
        "first_month",
        "last_month",
        "max_dpd",
        "late_months",
        F.col("_best").getField("col2").alias("last_status"),
    )


def loan_stacking(current: DataFrame, apps: DataFrame) -> DataFrame:
    """Per customer: loans, the most open in one month and when, and months with several open.

    A loan is open from its first to its last month, gaps included.  Loans are
    reduced to their first and last months, and these to one row per customer
    and month, so a customer with very many loans is no larger than others.
    """
    known = current.where(F.col(KEY).isNotNull() & F.col(LOAN).isNotNull() & F.col(MONTH).isNotNull())
    loans = known.groupBy(KEY, LOAN).agg(F.min(MONTH).alias("_first"), F.max(MONTH).alias("_last"))
    turns = F.array(
        F.struct(F.col("_first").alias("_month"), F.lit(1).alias("_opened"), F.lit(0).alias("_closed")),
        F.struct((F.col("_last") + 1).alias("_month"), F.lit(0).alias("_opened"), F.lit(1).alias("_closed")),
    )
    changes = loans.select(KEY, F.inline(turns)).groupBy(KEY, "_month").agg(
        F.sum("_opened").alias("_opened"), F.sum("_closed").alias("_closed")
    )
    by_month = Window.partitionBy(KEY).orderBy("_month")
    spans = changes.select(
        KEY,
        "_month",
        "_opened",
        F.sum(F.col("_opened") - F.col("_closed")).over(by_month).alias("_open"),
        (F.lead("_month").over(by_month) - F.col("_month")).alias("_lasts"),
    )
    stacked = spans.groupBy(KEY).agg(
        F.sum("_opened").alias("loans"),
        F.max("_open").alias("peak_loans"),
        F.max_by("_month", F.struct("_open", -F.col("_month"))).alias("peak_month"),
        F.coalesce(F.sum(F.when(F.col("_open") >= 2, F.col("_lasts"))), F.lit(0)).alias("stacked_months"),
    )
    return stacked.join(apps.select(KEY, LABEL).dropDuplicates([KEY]), KEY, "left")


def monthly_delinquency(current: DataFrame) -> DataFrame:
    """Per balance month: loan-months, loans, late rows and share, mean DPD, summed tolerant DPD."""
    agg = (
        current.where(F.col(MONTH).isNotNull())
        .groupBy(MONTH)
        .agg(
            F.count(F.lit(1)).alias("loan_months"),
            F.count_distinct(LOAN).alias("loans"),
            F.sum(_late()).cast("bigint").alias("late_rows"),
            F.avg(DPD).alias("mean_dpd"),
            F.coalesce(F.sum(DPD_DEF), F.lit(0)).cast("bigint").alias("total_dpd_def"),
        )
    )
    return agg.select(
        MONTH,
        "loan_months",
        "loans",
        "late_rows",
        (F.lit(100.0) * F.col("late_rows") / F.col("loan_months")).alias("late_pct"),
        "mean_dpd",
        "total_dpd_def",
    )


def contract_status_counts(current: DataFrame) -> DataFrame:
    """Rows and distinct loans per normalised contract status; NULL is its own status."""
    return (
        current.withColumn("status", normalized_status(F.col(STATUS)))
        .groupBy("status")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(LOAN).alias("loans"))
    )


def feed_quality(pos: DataFrame) -> DataFrame:
    """Data-quality counts of the delivered feed, in one row.

    ``superseded_rows`` are distinct rows that ``current_history`` drops and
    ``late_rows`` are distinct rows delivered 30 days or more after their
    balance month closed.
    """
    stored = pos.agg(
        F.count(F.lit(1)).alias("stored_rows"),
        F.count_if(F.col(KEY).isNull()).alias("null_customer"),
        F.count_if(F.col(LOAN).isNull()).alias("null_loan"),
        F.count_if(F.col(MONTH).isNull()).alias("null_month"),
        F.count_if((F.col(DPD) < 0) | (F.col(DPD_DEF) < 0)).alias("negative_dpd"),
    )
    distinct = pos.distinct()
    keyed = F.col(LOAN).isNotNull() & F.col(MONTH).isNotNull()
    latest = distinct.where(keyed).groupBy(LOAN, MONTH).agg(F.max(REPORTED_AT).alias(_LATEST))
    # Rows of a loan-month that are not at its latest delivery are superseded.
    superseded = (
        distinct.where(keyed)
        .join(latest, [LOAN, MONTH])
        .agg(F.count_if(F.col(REPORTED_AT) != F.col(_LATEST)).alias("superseded_rows"))
    )
    distinct_stats = distinct.agg(
        F.count(F.lit(1)).alias("_distinct_rows"),
        F.count_if(delivered_late(F.col(MONTH), F.col(REPORTED_AT))).alias("late_rows"),
    )
    out = stored.crossJoin(distinct_stats).crossJoin(superseded)
    return out.select(
        "stored_rows",
        (F.col("stored_rows") - F.col("_distinct_rows")).alias("exact_repeats"),
        "superseded_rows",
        "null_customer",
        "null_loan",
        "null_month",
        "late_rows",
        "negative_dpd",
    )

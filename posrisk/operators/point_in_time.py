"""History features as they were known when each application was made.

Every application has its own cutoff, so the current version of a loan-month
differs from one application to the next.  Instead of deriving the current
history once per cutoff, each delivered row gets the time at which a later
delivery of its loan-month replaced it.  A row then counts for an application
if it was delivered before the application and not yet replaced by then.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from posrisk.functions.columns import utc_day
from posrisk.operators.history import by_delivery, by_loan, features_from_partials, loan_partials
from posrisk.operators.modelling import distinct_applications, enrich
from posrisk.schema import APPLIED_AT, HISTORY_FEATURES, HISTORY_FLAG, KEY, LABEL, LOAN, MONTH, REPORTED_AT

REPLACED_AT = "_replaced_at"
_LATER = "_later"
_COPY = "_copy"

#: A customer's loans are spread over so many tasks.
SPREAD = 32


def with_replacement_time(pos: DataFrame) -> DataFrame:
    """The distinct delivered rows, with the next delivery time of the same loan-month.

    The time is NULL for the latest delivery, and for rows whose loan or month
    is unknown, which nothing replaces.  The feed is shuffled once, by loan, and
    each loan-month is read latest delivery first, with copies next to each other.
    """
    keyed = F.col(LOAN).isNotNull() & F.col(MONTH).isNotNull()
    latest_first, is_copy = by_delivery(pos)
    before = F.lag(REPORTED_AT).over(latest_first)
    later = F.when(keyed & (before > F.col(REPORTED_AT)), before)
    read = by_loan(pos).withColumns({_LATER: later, _COPY: is_copy})
    # Rows of one delivery share the time that its first row met.
    replaced = F.last(_LATER, ignorenulls=True).over(latest_first.rowsBetween(Window.unboundedPreceding, 0))
    return read.withColumn(REPLACED_AT, replaced).where(~F.col(_COPY)).select(*pos.columns, REPLACED_AT)


def month_offset(ts: Column, year: int = 2026, month: int = 1) -> Column:
    """Calendar months (UTC) from year-month to the month of ``ts``; balance months count the same way."""
    day = utc_day(ts)
    return (F.year(day) * 12 + F.month(day) - F.lit(year * 12 + month)).cast("bigint")


def features_at_application(pos: DataFrame, applied: DataFrame, spread: int = SPREAD) -> DataFrame:
    """The 12 history features per customer of ``applied`` (key, APPLIED_AT), from what was known then.

    Keys of ``applied`` must be unique.  Months since the latest and earliest
    balance count from the month of the application.  The join meets each loan
    of a customer separately, so one with a large share of all history is
    shared out between tasks.
    """
    part = F.pmod(F.xxhash64(LOAN), F.lit(spread).cast("bigint"))
    rows = with_replacement_time(pos).where(F.col(KEY).isNotNull()).withColumn("_part", part)
    cutoffs = applied.withColumn("_part", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(spread - 1).cast("bigint"))))
    known = rows.join(cutoffs, [KEY, "_part"]).where(
        (F.col(REPORTED_AT) < F.col(APPLIED_AT))
        & (F.col(REPLACED_AT).isNull() | (F.col(REPLACED_AT) >= F.col(APPLIED_AT)))
    )
    return features_from_partials(loan_partials(known.withColumn(MONTH, F.col(MONTH) - month_offset(F.col(APPLIED_AT)))))


def dated_applications(apps: DataFrame, dates: DataFrame) -> DataFrame:
    """Distinct applications with a known date; dates of unknown applications are left out."""
    known = dates.where(F.col(APPLIED_AT).isNotNull()).dropDuplicates([KEY])
    return distinct_applications(apps).join(known.select(KEY, APPLIED_AT), KEY)


def application_time_features(apps: DataFrame, pos: DataFrame, dates: DataFrame) -> DataFrame:
    """One row per dated application: date, label, the features known then, and whether there were any."""
    dated = dated_applications(apps.select(KEY, LABEL), dates)
    found = features_at_application(pos, dated.select(KEY, APPLIED_AT))
    return enrich(dated, found).select(KEY, APPLIED_AT, LABEL, *HISTORY_FEATURES, HISTORY_FLAG)

"""Features at application time: against SQL, and their laws on small made-up histories."""

from __future__ import annotations

import datetime as dt

import pytest

from posrisk.operators.point_in_time import application_time_features, with_replacement_time
from posrisk.plans import time_reports as R
from posrisk.schema import DATES_SCHEMA, POS_SCHEMA

from fixtures_small import app_frame
from helpers import assert_same, duck


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    "job,sql",
    [
        (R.application_time_features, R.APPLICATION_TIME_FEATURES_SQL),
        (R.feature_drift_by_cohort, R.FEATURE_DRIFT_BY_COHORT_SQL),
    ],
    ids=lambda x: getattr(x, "__name__", "sql"),
)
def test_job_matches_sql(spark, data_root, name, job, sql):
    assert_same(job(spark, f"{data_root}/{name}"), duck(f"{data_root}/{name}", sql))


def at(day, month=6):
    return dt.datetime(2025, month, day, tzinfo=dt.timezone.utc)


def features(spark, history, dates):
    pos = spark.createDataFrame([(p, c, m, 1.0, 1.0, "Active", d, 0, t) for p, c, m, d, t in history], POS_SCHEMA)
    found = application_time_features(app_frame(spark), pos, spark.createDataFrame(dates, DATES_SCHEMA))
    return {r.SK_ID_CURR: r for r in found.collect()}


HISTORY = [
    (10, 1, -9, 5, at(1)),
    (10, 1, -9, 0, at(10)),  # corrects the row above
    (10, None, -9, 7, at(20)),  # a later correction without a customer replaces both
    (11, 1, -8, 2, at(12)),
    (12, 1, None, 3, at(12)),
]
DATES = [(1, at(5)), (1, at(5)), (2, at(5)), (3, None), (99, at(5))]


def test_restatement_current_at_each_date(spark):
    dpd = {}
    for day in (1, 5, 10, 11, 15, 25):
        row = features(spark, HISTORY, [(1, at(day))])[1]
        dpd[day] = (row.HAS_POS_HISTORY, row.SK_DPD_SUM, row.POS_LOAN_COUNT, row.POS_TOTAL_MONTHS)
    assert dpd == {1: (0, 0, 0, 0), 5: (1, 5, 1, 1), 10: (1, 5, 1, 1), 11: (1, 0, 1, 1), 15: (1, 5, 3, 2), 25: (1, 5, 2, 1)}


def test_later_deliveries_and_other_dates_change_nothing(spark):
    before = features(spark, HISTORY[:1], DATES)
    assert set(before) == {1, 2} and before[2].HAS_POS_HISTORY == 0
    assert features(spark, HISTORY, DATES) == before
    moved = features(spark, HISTORY, [(1, at(5)), (2, at(30)), (4, at(30))])
    assert moved[1] == before[1]
    # April 2025 (-9) seen from June 2025: two months, however old it is today.
    assert (before[1].POS_MONTHS_SINCE_LAST, before[1].POS_MONTHS_SINCE_FIRST) == (2, 2)


def test_all_rows_of_a_delivery_are_replaced_together(spark):
    """Made-up loan-month: two different rows and a copy arrive at once, then two later deliveries."""
    rows = [(1, 1, -9, 5, at(2)), (1, 1, -9, 7, at(2)), (1, 1, -9, 5, at(2)), (1, 1, -9, 1, at(8)), (1, 1, -9, 2, at(20)), (None, 1, -9, 3, at(2))]
    pos = spark.createDataFrame(rows, "SK_ID_PREV long, SK_ID_CURR long, MONTHS_BALANCE long, SK_DPD long, REPORTED_AT timestamp")
    known = with_replacement_time(pos).selectExpr("SK_DPD", "day(_replaced_at)").collect()
    assert sorted(map(tuple, known)) == [(1, 20), (2, None), (3, None), (5, 8), (7, 8)]

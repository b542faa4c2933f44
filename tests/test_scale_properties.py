"""Properties the plans rely on at scale: partitioning never changes a result, and
hot keys or large groups of copies still give exact answers."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import re

from pyspark.sql import functions as F

from posrisk.operators import history as H
from posrisk.operators.point_in_time import with_replacement_time
from posrisk.operators.profile import history_coverage
from posrisk.plans import history_reports as hist
from posrisk.plans import input_reports as inp
from posrisk.plans import segment_reports as seg
from posrisk.schema import POS_SCHEMA

from fixtures_small import pos_frame
from helpers import assert_same, canonical, duck


def test_partition_count_changes_nothing(spark, sf001):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = canonical([tuple(r) for r in hist.loan_summary(spark, sf001).collect()])
        b = canonical([tuple(r) for r in seg.propensity_score_auc(spark, sf001).collect()])
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        assert a == canonical([tuple(r) for r in hist.loan_summary(spark, sf001).collect()])
        assert b == canonical([tuple(r) for r in seg.propensity_score_auc(spark, sf001).collect()])
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_hot_customer_and_copies(spark, scratch):
    """One customer holds a third of the rows, and one row is copied hundreds of times (made-up rows)."""
    t0 = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)
    rows = []
    for loan in range(300):
        for m in range(1, 11):
            rows.append((loan, 7, -m, 12.0, 1.0, "Active", (loan * m) % 9, 0, t0))
    for c in range(1, 601):
        for m in range(1, 11):
            rows.append((10_000 + c, c + 100, -m, 6.0, 1.0, "Closed", m % 3, m % 2, t0))
    rows += [(5, 7, -1, 12.0, 1.0, "Active", 3, 0, t0)] * 500  # a large group of copies
    rows += [(5, 7, -1, 12.0, 1.0, "Active", 40, 4, t0 + dt.timedelta(days=60))]  # a restatement
    df = spark.createDataFrame(rows, POS_SCHEMA).repartition(8)
    path = f"{scratch}/pos_cash_balance.parquet"
    df.write.parquet(path)
    got = H.history_features(H.current_history(spark.read.parquet(path)))
    assert_same(got, duck(scratch, hist.HISTORY_FEATURES_SQL, tables=("pos_cash_balance",)))
    hot = got.where(F.col("SK_ID_CURR") == 7).first()
    assert hot["POS_LOAN_COUNT"] == 300 and hot["POS_TOTAL_MONTHS"] == 3000


def _formatted_plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_scans_prune_columns_and_push_the_cutoff(spark, sf001):
    """Filters and column selection reach the parquet scans instead of running after them."""
    asof = _formatted_plan(hist.history_features_as_of(spark, sf001))
    pushed = re.findall(r"PushedFilters: \[(.*)\]", asof)
    assert pushed and all("LessThan(REPORTED_AT," in p for p in pushed)

    rate = _formatted_plan(inp.overall_default_rate(spark, sf001))
    schemas = re.findall(r"ReadSchema: (struct<.*>)", rate)
    assert schemas and all(sch == "struct<TARGET:int>" for sch in schemas)


def test_feed_is_shuffled_once(spark, scratch):
    path = f"{scratch}/pos_cash_balance.parquet"
    pos_frame(spark).write.parquet(path)
    plan = H.current_history(spark.read.parquet(path))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and plan.count("FileScan") == 1


def test_feed_is_sorted_without_second_copies_of_its_columns(spark, scratch):
    path = f"{scratch}/pos_cash_balance.parquet"
    pos_frame(spark).write.parquet(path)
    plan = H.current_history(spark.read.parquet(path))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Sort [") == 1 and "struct(" not in plan


def _shuffles(df) -> int:
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def test_replacement_times_need_one_shuffle_of_the_feed(spark, scratch):
    path = f"{scratch}/pos_cash_balance.parquet"
    pos_frame(spark).write.parquet(path)
    plan = with_replacement_time(spark.read.parquet(path))
    assert _shuffles(plan) == 1


def test_coverage_shuffles_each_customer_not_each_row(spark, scratch):
    """One grouping by customer serves all counts, so no balance row is shuffled as it is."""
    t0 = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)
    rows = [(i, c, -1, 1.0, 1.0, "Active", 0, 0, t0) for i, c in enumerate([1, 1, 2, 3, None])]
    apps = spark.createDataFrame([(1,), (1,), (3,), (9,)], "SK_ID_CURR long")
    found = history_coverage(apps, spark.createDataFrame(rows, POS_SCHEMA).select("SK_ID_CURR"))
    assert _shuffles(found) == 1
    assert tuple(found.first()) == (3, 4, 75.0, 2)

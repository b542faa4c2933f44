"""Incremental feature maintenance and the streaming jobs, against batch results."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from posrisk.operators import history as H
from posrisk.sources import uploads as U
from posrisk.sources.tables import read_intake, read_pos_balance
from posrisk.streaming import jobs as S
from posrisk.streaming.feature_store import HistoryFeatureStore
from posrisk.streaming.upload_store import UploadStore

from fixtures_small import T0, pos_frame
from test_uploads import intake_rows


def same_rows(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_merges_in_any_batches_equal_batch(spark, sf001, scratch):
    pos = read_pos_balance(spark, sf001)
    want = H.history_features(H.current_history(pos))
    cuts = ["2021-01-01", "2024-06-01", "2025-12-01"]
    store = HistoryFeatureStore(spark, os.path.join(scratch, "store"))
    lo = None
    for cut in cuts + [None]:
        part = pos
        if lo is not None:
            part = part.where(F.col("REPORTED_AT") >= F.lit(lo))
        if cut is not None:
            part = part.where(F.col("REPORTED_AT") < F.lit(cut))
        store.merge(part)
        lo = cut
    assert same_rows(store.features(), want)
    store.merge(pos.where(F.col("REPORTED_AT") >= F.lit("2025-12-01")))  # the same batch again
    assert same_rows(store.features(), want)


def test_restatement_moves_loan_between_customers(spark, scratch):
    store = HistoryFeatureStore(spark, os.path.join(scratch, "store"))
    first = pos_frame(spark)
    store.merge(first)
    # Made-up correction: loan 20 month -24 is now reported under customer 3.
    moved = pos_frame(spark, [(20, 3, -24, 1, 1)], reported_at=T0 + dt.timedelta(days=30))
    store.merge(moved)
    want = H.history_features(H.current_history(first.unionByName(moved)))
    assert same_rows(store.features(), want)


def test_interrupted_merge_changes_nothing_and_can_be_rerun(spark, scratch):
    root = os.path.join(scratch, "store")
    store = HistoryFeatureStore(spark, root)
    first = pos_frame(spark)
    store.merge(first)
    before = store.features().collect()
    moved = pos_frame(spark, [(20, 3, -24, 1, 1)], reported_at=T0 + dt.timedelta(days=30))
    store.merge(moved)
    os.remove(os.path.join(root, "merge=2", "_SUCCESS"))  # as if the write had stopped just before its end
    assert sorted(store.features().collect()) == sorted(before)
    store.merge(moved)
    assert same_rows(store.features(), H.history_features(H.current_history(first.unionByName(moved))))
    assert sorted(os.listdir(root)) == ["merge=1", "merge=2", "merge=3"]


def test_only_changed_customers_are_written(spark, scratch):
    store = HistoryFeatureStore(spark, os.path.join(scratch, "store"))
    store.merge(pos_frame(spark))
    # Made-up corrections: customer 9's only loan moves away, and customer 1 gets a row without a loan.
    store.merge(pos_frame(spark, [(90, None, -5, 0, 0), (None, 1, -1, 9, 9)], reported_at=T0 + dt.timedelta(days=30)))
    written = store.log.read("features").where("merge = 2").collect()
    assert {r.SK_ID_CURR: r.POS_LOAN_COUNT for r in written} == {1: 2, 9: None}
    assert same_rows(store.features(), H.history_features(store.current()))
    assert store.features().where("SK_ID_CURR = 9").isEmpty()


def test_feed_without_delivery_times(spark, sf0001, scratch):
    read_pos_balance(spark, sf0001).drop("REPORTED_AT").write.parquet(os.path.join(scratch, "pos_cash_balance.parquet"))
    want = H.history_features(H.current_history(read_pos_balance(spark, scratch)))
    assert want.count() > 0 and same_rows(S.upsert_history_features(spark, scratch), want)


def test_late_first_delivery_without_lines_withdraws_the_later_one(spark, sf001, scratch):
    intake = read_intake(spark, sf001)
    name = intake.where("LINE_NO > 1").select(U.FILE).first()[0]
    again = intake.where(F.col(U.FILE) == name)
    received = again.agg(F.min(U.RECEIVED)).first()[0]
    header = again.where((F.col(U.LINE_NO) == 1) & (F.col(U.RECEIVED) == received))
    header = header.withColumn(U.RECEIVED, F.col(U.RECEIVED) - F.expr("interval 1 day"))
    store = UploadStore(spark, os.path.join(scratch, "store"))
    store.merge(again)
    store.merge(header)
    assert same_rows(store.applications(), U.typed_applications(U.classify_lines(again.unionByName(header))))


def _split_files(df, path, col, cuts):
    for i, (lo, hi) in enumerate(zip([None] + cuts, cuts + [None])):
        part = df
        if lo is not None:
            part = part.where(F.col(col) >= F.lit(lo))
        if hi is not None:
            part = part.where(F.col(col) < F.lit(hi))
        part.coalesce(1).write.parquet(os.path.join(path, f"batch_{i}"))


def test_stream_history_with_restart(spark, sf001, scratch):
    pos = read_pos_balance(spark, sf001)
    staged = os.path.join(scratch, "staged")
    _split_files(pos, staged, "REPORTED_AT", ["2022-01-01", "2025-01-01"])
    src = os.path.join(scratch, "incoming")
    os.makedirs(src)
    store, ckpt = os.path.join(scratch, "store"), os.path.join(scratch, "ckpt")
    names = sorted(os.listdir(staged))
    for i, name in enumerate(names):
        for f in os.listdir(os.path.join(staged, name)):
            if f.endswith(".parquet"):
                os.link(os.path.join(staged, name, f), os.path.join(src, f"{i}_{f}"))
        # each call is a restart that resumes from the checkpoint
        out = S.stream_history_features(spark, sf001, source=src, store_root=store, checkpoint=ckpt)
    assert same_rows(out, H.history_features(H.current_history(pos)))


def test_stream_uploads_out_of_order(spark, sf001, scratch):
    intake = read_intake(spark, sf001)
    src = os.path.join(scratch, "incoming")
    # Later deliveries arrive first: write the newest half before the oldest half.
    mid = intake.agg(F.percentile_approx(F.col("RECEIVED_AT").cast("long"), 0.5)).first()[0]
    late = intake.where(F.col("RECEIVED_AT").cast("long") >= mid)
    early = intake.where(F.col("RECEIVED_AT").cast("long") < mid)
    late.coalesce(1).write.parquet(os.path.join(src, "a"))
    early.coalesce(1).write.parquet(os.path.join(src, "b"))
    out = S.stream_application_uploads(
        spark, sf001, source=os.path.join(src, "*"), store_root=os.path.join(scratch, "store"),
        checkpoint=os.path.join(scratch, "ckpt"),
    )
    assert same_rows(out, U.typed_applications(U.classify_lines(intake)))


def test_late_delivery_monitor(spark, sf001, scratch):
    pos = read_pos_balance(spark, sf001)
    src = os.path.join(scratch, "incoming")
    _split_files(pos, src, "REPORTED_AT", ["2023-01-01"])
    out = S.stream_late_delivery_monitor(
        spark, sf001, source=os.path.join(src, "*"), output=os.path.join(scratch, "out"),
        checkpoint=os.path.join(scratch, "ckpt"),
    )
    assert same_rows(out, S.delivery_counts(pos))
    assert out.agg(F.sum("rows")).first()[0] == pos.count()


def test_upsert_job_equals_batch(spark, sf001):
    pos = read_pos_balance(spark, sf001)
    assert same_rows(S.upsert_history_features(spark, sf001), H.history_features(H.current_history(pos)))


def _batches(checkpoint):
    return len([f for f in os.listdir(os.path.join(checkpoint, "commits")) if not f.startswith(".")])


def _three_files(rows, path):
    for i in range(3):
        rows.coalesce(1).write.mode("append").parquet(path)
    return path


def test_waiting_balance_files_are_merged_at_once(spark, scratch):
    rows = pos_frame(spark)
    src = _three_files(rows, os.path.join(scratch, "incoming"))
    want = H.history_features(H.current_history(rows))
    for limit, batches in ((None, 1), (1, 3)):
        store, ckpt = os.path.join(scratch, f"store{batches}"), os.path.join(scratch, f"ckpt{batches}")
        options = {} if limit is None else {"files_per_batch": limit}
        out = S.stream_history_features(spark, scratch, source=src, store_root=store, checkpoint=ckpt, **options)
        assert same_rows(out, want)
        assert _batches(ckpt) == batches


def test_waiting_balance_files_are_counted_at_once(spark, scratch):
    rows = pos_frame(spark)
    src, ckpt = _three_files(rows, os.path.join(scratch, "incoming")), os.path.join(scratch, "ckpt")
    out = S.stream_late_delivery_monitor(spark, scratch, source=src, output=os.path.join(scratch, "out"), checkpoint=ckpt)
    assert out.agg(F.sum("rows")).first()[0] == 3 * rows.count()
    assert _batches(ckpt) == 1


def test_waiting_upload_files_are_loaded_at_once(spark, scratch):
    intake = spark.createDataFrame(intake_rows(), "FILE_NAME string, RECEIVED_AT timestamp, LINE_NO long, LINE string")
    src, ckpt = _three_files(intake, os.path.join(scratch, "incoming")), os.path.join(scratch, "ckpt")
    out = S.stream_application_uploads(
        spark, scratch, source=src, store_root=os.path.join(scratch, "store"), checkpoint=ckpt
    )
    assert same_rows(out, U.typed_applications(U.classify_lines(intake)))
    assert _batches(ckpt) == 1


def test_first_merge_writes_its_rows_once(spark, scratch):
    def files():
        root = spark.sparkContext.getCheckpointDir().removeprefix("file:")
        return {os.path.join(d, f) for d, _, names in os.walk(root) for f in names}

    store, before = HistoryFeatureStore(spark, os.path.join(scratch, "store")), files()
    store.merge(pos_frame(spark))
    assert files() == before
    assert same_rows(store.features(), H.history_features(H.current_history(pos_frame(spark))))

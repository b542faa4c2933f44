"""Incremental jobs: batch upserts and Structured Streaming pipelines.

Every streaming job reads its input table as a file stream, keeps progress
in a checkpoint under the shared work folder, and writes through
``foreachBatch`` with idempotent merges, so a restart that replays a batch
changes nothing.  Each job returns its result table once the input that is
present has been processed (``availableNow`` trigger).  The files that are
present form one batch, so catching up on a long feed costs one pass over it;
``files_per_batch`` cuts them into smaller batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from posrisk.functions.columns import delivered_late, utc_day, utc_instant
from posrisk.schema import INTAKE_SCHEMA, KEY, LOAN, MONTH, POS_SCHEMA, REPORTED_AT
from posrisk.session import work_path
from posrisk.sources.tables import INTAKE, POS_BALANCE, read_pos_balance, table_path
from posrisk.streaming.feature_store import HistoryFeatureStore
from posrisk.streaming.upload_store import UploadStore

DEFAULT_CUTOFF = "2025-07-01 00:00:00"


def upsert_history_features(
    spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF, store_root: str | None = None
) -> DataFrame:
    """Build the feature table as of ``cutoff``, then merge every later delivery into it.

    Rows without a delivery time belong to the first build.
    """
    store = HistoryFeatureStore(spark, store_root or work_path(spark, "history_store"))
    pos = read_pos_balance(spark, data_dir)
    at = utc_instant(cutoff)
    later = F.coalesce(F.col(REPORTED_AT) >= at, F.lit(False))
    store.merge(pos.where(~later))
    store.merge(pos.where(later))
    return store.features()


def _file_stream(spark: SparkSession, path: str, schema, files_per_batch: int | None) -> DataFrame:
    """A parquet file stream over ``path``: a folder of files, or one file named inside its folder."""
    reader = spark.readStream.schema(schema)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(jpath) and not fs.getFileStatus(jpath).isDirectory():
        return reader.option("pathGlobFilter", jpath.getName()).parquet(jpath.getParent().toString())
    return reader.parquet(path)


def stream_history_features(
    spark: SparkSession,
    data_dir: str,
    source: str | None = None,
    store_root: str | None = None,
    checkpoint: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Keep the feature store current as balance files arrive; return the features."""
    root = store_root or work_path(spark, "history_stream")
    store = HistoryFeatureStore(spark, root)
    stream = _file_stream(spark, source or table_path(data_dir, POS_BALANCE), POS_SCHEMA, files_per_batch)
    query = (
        stream.writeStream.foreachBatch(lambda df, _id: store.merge(df))
        .option("checkpointLocation", checkpoint or f"{root}/_progress")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return store.features()


def stream_application_uploads(
    spark: SparkSession,
    data_dir: str,
    source: str | None = None,
    store_root: str | None = None,
    checkpoint: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Ingest upload lines as they arrive; return the typed applications loaded so far."""
    root = store_root or work_path(spark, "upload_stream")
    store = UploadStore(spark, root)
    stream = _file_stream(spark, source or table_path(data_dir, INTAKE), INTAKE_SCHEMA, files_per_batch)
    query = (
        stream.writeStream.foreachBatch(lambda df, _id: store.merge(df))
        .option("checkpointLocation", checkpoint or f"{root}/_progress")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return store.applications()


def delivery_counts(rows: DataFrame) -> DataFrame:
    """Per UTC delivery day: rows, late rows and rows missing a key (a streaming-safe aggregate)."""
    late = delivered_late(F.col(MONTH), F.col(REPORTED_AT))
    null_key = F.col(KEY).isNull() | F.col(LOAN).isNull()
    return rows.groupBy(utc_day(F.col(REPORTED_AT)).alias("delivery_day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(late).alias("late_rows"),
        F.count_if(null_key).alias("null_key_rows"),
    )


def stream_late_delivery_monitor(
    spark: SparkSession,
    data_dir: str,
    source: str | None = None,
    output: str | None = None,
    checkpoint: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Per delivery day counts, kept in streaming state and rewritten after every batch.

    The state holds one row per delivery day.  Each batch writes the complete
    table, so replaying a batch after a restart leaves the same output.
    """
    root = output or work_path(spark, "late_delivery_monitor")
    stream = _file_stream(spark, source or table_path(data_dir, POS_BALANCE), POS_SCHEMA, files_per_batch)

    def write(df: DataFrame, _id: int) -> None:
        df.write.mode("overwrite").parquet(f"{root}/table")

    query = (
        delivery_counts(stream)
        .writeStream.outputMode("complete")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint or f"{root}/_progress")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.parquet(f"{root}/table")


# SQL statement of the monitor's final result, over the input table.
LATE_DELIVERY_MONITOR_SQL = """SELECT CAST(REPORTED_AT AT TIME ZONE 'UTC' AS DATE) AS delivery_day,
  CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE MONTHS_BALANCE IS NOT NULL
    AND REPORTED_AT >= TIMESTAMPTZ '2026-01-01 00:00:00+00'
      + to_months(CAST(MONTHS_BALANCE + 1 AS INTEGER)) + INTERVAL 30 DAY) AS BIGINT) AS late_rows,
  CAST(count(*) FILTER (WHERE SK_ID_CURR IS NULL OR SK_ID_PREV IS NULL) AS BIGINT) AS null_key_rows
FROM pos_cash_balance GROUP BY 1"""

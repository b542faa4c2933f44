"""Shared first steps of the study's jobs: read inputs, derive the standard views.

Every job takes the folder holding the input tables and derives what it
needs from them with Spark, so its work grows with the inputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from posrisk.operators.history import current_history, history_features
from posrisk.operators.modelling import modelling_table
from posrisk.session import checkpoint_root, work_path
from posrisk.sources.tables import (
    APPLICATIONS,
    POS_BALANCE,
    input_signature,
    read_applications,
    read_pos_balance,
    require_inputs,
)


def current_history_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current history: the written table if this application already wrote it, else derived."""
    written = written_path(spark, data_dir, "current_pos_history", (POS_BALANCE,))
    if written is not None:
        return spark.read.parquet(written)
    return current_history(read_pos_balance(spark, data_dir))


def written_current_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the current history once per application and input signature."""
    return reuse_or_write(
        spark, data_dir, "current_pos_history", (POS_BALANCE,),
        lambda: current_history(read_pos_balance(spark, data_dir)),
    )


def history_features_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return history_features(current_history_of(spark, data_dir))


def materialize(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a parquet table under the shared work folder and read it back.

    This cuts lineage (a lost executor recomputes from the written files, not
    from the raw inputs) and lets later steps scan a compact table.
    """
    return spark.read.parquet(write_table(spark, df, name))


def write_table(spark: SparkSession, df: DataFrame, name: str) -> str:
    """Write ``df`` to a new folder under the shared work folder; return its path."""
    path = work_path(spark, name)
    df.write.mode("errorifexists").parquet(path)
    return path


def checkpointed(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Reliable checkpoint into the shared folder named by ``spark.checkpoint.dir``."""
    checkpoint_root(spark)
    return df.checkpoint(eager=True)


# Written tables derived from the inputs, per Spark application and input signature.
_WRITTEN: dict[tuple, str] = {}


def _key(spark: SparkSession, data_dir: str, name: str, inputs: tuple[str, ...]) -> tuple:
    return (spark.sparkContext.applicationId, name, data_dir, input_signature(spark, data_dir, *inputs))


def written_path(spark: SparkSession, data_dir: str, name: str, inputs: tuple[str, ...]) -> str | None:
    """Path of the table ``name`` if this application already wrote it from these inputs."""
    return _WRITTEN.get(_key(spark, data_dir, name, inputs))


def reuse_or_write(spark: SparkSession, data_dir: str, name: str, inputs: tuple[str, ...], build) -> DataFrame:
    """Read the table ``name`` written earlier in this application from the same input
    files, or build, write and remember it.

    The key holds every input file's path, size and modification time, so a
    changed input is never answered from an old table.
    """
    key = _key(spark, data_dir, name, inputs)
    path = _WRITTEN.get(key)
    if path is None:
        path = write_table(spark, build(), name)
        _WRITTEN[key] = path
    return spark.read.parquet(path)


def written_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return reuse_or_write(
        spark, data_dir, "history_features", (POS_BALANCE,), lambda: history_features_of(spark, data_dir)
    )


def modelling_table_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """The written modelling table of the inputs in ``data_dir``; both inputs must exist.

    History features are written first, and the enriched table is
    checkpointed before its whole-table statistics (score bounds, medians)
    are taken, so each statistic scans a compact table instead of
    re-deriving the feed.
    """
    require_inputs(spark, data_dir, APPLICATIONS, POS_BALANCE)

    def build():
        features = written_history_features(spark, data_dir)
        apps = read_applications(spark, data_dir)
        return modelling_table(apps, features, checkpoint=lambda df: checkpointed(spark, df))

    return reuse_or_write(spark, data_dir, "modelling_table", (APPLICATIONS, POS_BALANCE), build)

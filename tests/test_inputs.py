"""Inputs as headed CSV files, feeds without delivery times, and fits under other settings."""

import os

import pytest
from pyspark.sql import functions as F

from posrisk.operators.history import current_history
from posrisk.operators.models import fit_forest
from posrisk.plans import modelling_jobs
from posrisk.plans.input_reports import csv_profile
from posrisk.sources.tables import read_table


def test_modelling_table_is_the_same_from_csv(spark, sf0001, scratch):
    for name in ("loan_applications", "pos_cash_balance"):
        table = spark.read.parquet(f"{sf0001}/{name}.parquet")
        table.write.option("header", "true").option("timestampFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS").csv(
            os.path.join(scratch, f"{name}.csv")
        )
    got, want = modelling_jobs.modelling_table(spark, scratch), modelling_jobs.modelling_table(spark, sf0001)
    keys = [c for c in want.columns if c != "AMT_ANNUITY"]
    rounded = lambda df: df.select(*(F.round(F.col(c).cast("double"), 6) for c in keys))
    assert got.count() == want.count() and rounded(got).exceptAll(rounded(want)).isEmpty()


def test_history_without_delivery_times_is_kept(spark, sf0001, scratch):
    feed = spark.read.parquet(f"{sf0001}/pos_cash_balance.parquet").drop("REPORTED_AT")
    feed.write.parquet(os.path.join(scratch, "pos_cash_balance.parquet"))
    kept = current_history(read_table(spark, scratch, "pos_cash_balance"))
    assert kept.count() == feed.distinct().count()


def test_missing_key_column_is_named(spark, sf0001, scratch):
    feed = spark.read.parquet(f"{sf0001}/pos_cash_balance.parquet").drop("SK_ID_PREV")
    feed.write.parquet(os.path.join(scratch, "pos_cash_balance.parquet"))
    with pytest.raises(ValueError, match="SK_ID_PREV"):
        read_table(spark, scratch, "pos_cash_balance")


def test_forest_does_not_depend_on_shuffle_settings(spark):
    rows = spark.range(3000).select(
        F.col("id").alias("SK_ID_CURR"),
        *((F.xxhash64("id", F.lit(k)) % 1000).cast("double").alias(f"x{k}") for k in range(3)),
        F.lit(1.0).alias("weight"),
    )
    rows = rows.withColumn("TARGET", ((F.col("x0") + F.col("x1")) > 300).cast("int"))
    before, found = spark.conf.get("spark.sql.shuffle.partitions"), []
    try:
        for n in ("2", "7"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            found.append(fit_forest(rows, ["x0", "x1", "x2"]).model.featureImportances.toArray().tolist())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert found[0] == found[1]


def write_text(folder, name, text):
    path = os.path.join(folder, name)
    with open(path, "w", newline="") as f:
        f.write(text)
    return path


def test_cells_keep_their_text(spark, scratch):
    """Made-up export with quoted line breaks, doubled quotes, spaces and marks of missing values."""
    text = (
        '﻿note,SK_ID_PREV,sk_id_curr,MONTHS_BALANCE,NAME_CONTRACT_STATUS,SK_DPD,SK_DPD_DEF,CNT_INSTALMENT\r\n'
        '"two\nlines, one ""cell""",1,7,-1," padded ",3.0,n/a,NaN\r\n'
        'x,2,7,-2,N/A,#N/A,4,-inf\r\n'
        'y,3, 8 ,-3,"",2.5,1e1,12\r\n'
    )
    path = write_text(scratch, "pos_cash_balance.csv", text)
    got = {r.SK_ID_PREV: r for r in read_table(spark, scratch, "pos_cash_balance").collect()}
    assert len(got) == 3
    assert (got[1].NAME_CONTRACT_STATUS, got[1].SK_DPD, got[1].SK_DPD_DEF) == (" padded ", 3, None)
    assert (got[2].NAME_CONTRACT_STATUS, got[2].SK_DPD, got[2].CNT_INSTALMENT) == ("N/A", None, float("-inf"))
    assert (got[3].NAME_CONTRACT_STATUS, got[3].SK_ID_CURR, got[3].SK_DPD, got[3].SK_DPD_DEF) == (None, 8, None, 10)
    assert got[1].CNT_INSTALMENT != got[1].CNT_INSTALMENT and got[1].REPORTED_AT is None

    profile = {r.column_name: r for r in csv_profile(spark, {"feed": path}).collect()}
    assert len(profile) == 8 and {(r.file_name, r.file_columns, r.rows) for r in profile.values()} == {("feed", 8, 3)}
    missing = {c: r.missing_cells for c, r in profile.items() if r.missing_cells}
    assert missing == {"NAME_CONTRACT_STATUS": 2, "SK_DPD": 1, "SK_DPD_DEF": 1, "CNT_INSTALMENT": 1}
    assert profile["SK_DPD"].position == 6


def test_missing_feature_column_of_a_csv_is_named(spark, scratch):
    write_text(scratch, "pos_cash_balance.csv", "SK_ID_PREV,SK_ID_CURR,MONTHS_BALANCE,SK_DPD\n1,2,-1,0\n")
    with pytest.raises(ValueError, match="SK_DPD_DEF"):
        read_table(spark, scratch, "pos_cash_balance")
    with pytest.raises(FileNotFoundError, match="loan_applications"):
        modelling_jobs.modelling_table(spark, scratch)

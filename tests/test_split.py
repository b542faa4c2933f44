"""Exact stratified split, distributed ranking, weights and standardisation."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from posrisk.functions.ranking import ranked_positions
from posrisk.operators.split import (
    balanced_class_weights,
    fit_standardizer,
    split_quotas,
    standardize,
    stratified_split,
)


def test_quotas():
    q = split_quotas({0: 1380, 1: 120})
    assert sum(t for _, t in q.values()) == 300 and q[1] == (96, 24) and q[0] == (1104, 276)
    q = split_quotas({0: 7, 1: 3})
    assert sum(t for _, t in q.values()) == 2
    assert split_quotas({0: 5}) == {0: (4, 1)}


def test_ranked_positions_match_window(spark):
    rng = random.Random(5)
    rows = [(i, rng.randint(0, 2), float(rng.randint(0, 20))) for i in range(2000)]
    df = spark.createDataFrame(rows, "k long, g int, s double").repartition(9)
    got = ranked_positions(df, [F.col("s"), F.col("k")], "pos", partition_by=["g"], num_ranges=6)
    w = Window.partitionBy("g").orderBy("s", "k")
    want = df.withColumn("pos", F.row_number().over(w))
    assert got.select("k", "pos").exceptAll(want.select("k", "pos")).count() == 0
    assert got.count() == 2000


def _apps(spark, n=1000, seed=1):
    rng = random.Random(seed)
    return spark.createDataFrame(
        [(i, int(rng.random() < 0.1), rng.gauss(0, 1)) for i in range(n)], "SK_ID_CURR long, TARGET int, x double"
    )


def test_split_exact_and_partition_independent(spark):
    apps = _apps(spark)
    split = stratified_split(apps)
    counts = {r["TARGET"]: r["count"] for r in apps.groupBy("TARGET").count().collect()}
    quotas = split_quotas(counts)
    test = {r["TARGET"]: r["count"] for r in split.where("IS_TEST = 1").groupBy("TARGET").count().collect()}
    assert test == {c: q[1] for c, q in quotas.items()}
    assert split.count() == 1000 and split.select("SK_ID_CURR").distinct().count() == 1000
    again = stratified_split(apps.repartition(13).orderBy(F.rand(3)))
    assert split.select("SK_ID_CURR", "IS_TEST").exceptAll(again.select("SK_ID_CURR", "IS_TEST")).count() == 0


def test_weights_and_standardisation(spark):
    apps = _apps(spark)
    w = {r["TARGET"]: (r["training_rows"], r["weight"]) for r in balanced_class_weights(apps).collect()}
    assert sum(rows * weight for rows, weight in w.values()) == pytest.approx(1000)
    const = apps.withColumn("c", F.lit(3.0))
    stats = fit_standardizer(const, ["x", "c"])
    divisors = {r["feature"]: r["divisor"] for r in stats.collect()}
    assert divisors["c"] == 1.0
    z = standardize(const, stats, ["x", "c"]).agg(F.avg("x"), F.stddev_pop("x"), F.max("c")).first()
    assert z[0] == pytest.approx(0, abs=1e-9) and z[1] == pytest.approx(1) and z[2] == 0.0

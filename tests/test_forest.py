"""Random forests against trees that are grown directly."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from posrisk.operators.forest import bin_edges, grow_forest
from posrisk.operators.models import FittedModel
from test_models import grow

COLS = ("a", "b", "c")


@pytest.mark.parametrize("uneven", [False, True])
def test_unsampled_trees_equal_a_directly_grown_one(spark, uneven):
    """Made-up rows in three partitions; with ``uneven`` weights differ within a class."""
    rng = np.random.default_rng(3)
    x = rng.integers(0, 40, size=(900, 3)).astype(float)
    y = (rng.random(900) < 1 / (1 + np.exp(2 - x[:, 0] / 9 + x[:, 1] / 15))).astype(int)
    w = np.where(y == 1, 2.5, 0.7) * (1 + uneven * rng.random(900))
    rows = [(i, float(y[i]), float(w[i]), *map(float, x[i])) for i in range(900)]
    df = spark.createDataFrame(rows, "i long, _y double, _w double, a double, b double, c double").repartition(3, "i")
    forest = grow_forest(df, COLS, 2, 10, 100, 256, 3, seed=1, bootstrap=False)
    scored = FittedModel("RandomForest", "", COLS, forest).predict(df).orderBy("i").select("probability").collect()
    assert np.allclose([r[0] for r in scored], grow(x, y, w, 100), atol=1e-9)
    assert sum(forest.featureImportances) == pytest.approx(1)


def test_a_level_is_one_pass_for_all_trees(spark):
    """The number of Spark jobs depends on the depth alone, not on the number of trees or nodes."""
    df = spark.range(4000).select(
        F.rand(1).alias("a"), F.rand(2).alias("b"), F.rand(3).alias("c"), (F.rand(4) < 0.3).cast("double").alias("_y"), F.lit(1.0).alias("_w")
    )
    jobs = []
    for trees in (1, 30):
        group = f"forest-{trees}"
        spark.sparkContext.setJobGroup(group, group)
        grow_forest(df, COLS, trees, 4, 100, 256, 1, seed=1)
        jobs.append(len(spark.sparkContext.statusTracker().getJobIdsForGroup(group)))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert jobs[0] == jobs[1] > 0


def test_few_values_have_an_edge_each_and_many_have_quantiles(spark):
    df = spark.range(5000).selectExpr("CAST(id % 3 AS DOUBLE) AS few", "CAST(id AS DOUBLE) AS many", "0.0 AS one")
    few, many, one = bin_edges(df, ["few", "many", "one"], 256)
    assert few.tolist() == [0.5, 1.5] and one.tolist() == []
    assert len(many) == 255 and np.abs(np.diff(many) - 5000 / 256).max() < 3

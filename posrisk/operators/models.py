"""Class-balanced model fits, and their predictions.

The three families match the study's settings:

* logistic regression: L2 with C = 1 and an unpenalised intercept, solved by
  Newton steps.  Each step is one pass that sums gradient and curvature over
  the rows, so features that are exact mixes of others still reach the minimum.
* decision tree: MLlib's regressor on the 0/1 label.  The variance criterion
  on a 0/1 label ranks splits like Gini, and regressor leaves keep their own
  default rate (the classifier merges sibling leaves that predict the same
  class).  A node needs ``min_split`` rows to be split.  MLlib has no such
  limit, so trees are grown without one and cut back: each split is chosen from
  the rows of its own node, so what remains is the tree that the limit would
  have given.
* random forest: trees of the same kind on bootstrap samples, grown side by side
  from histograms (see ``forest``).  It tries floor(sqrt(p)) features per split
  and averages tree outputs.

Fits are distributed jobs; only model parameters reach the driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressionModel, DecisionTreeRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from posrisk.operators.forest import Forest, grow_forest
from posrisk.schema import KEY, LABEL
from posrisk.session import work_path

MODEL_FAMILIES = ("Logistic", "DecisionTree", "RandomForest")
VECTOR = "_features"

#: Partitions of the training rows in tree and forest fits; for very large training sets pass more.
FIT_PARTITIONS = 16


@dataclass
class LogisticModel:
    coefficients: np.ndarray
    intercept: float

    def probability(self, cols: Sequence[str]) -> Column:
        """Probability of class 1 from the named features."""
        margin = F.lit(self.intercept)
        for name, weight in zip(cols, self.coefficients.tolist(), strict=True):
            margin = margin + F.col(name) * F.lit(weight)
        return 1 / (1 + F.exp(-margin))


@dataclass
class FittedModel:
    family: str
    feature_set: str
    features: tuple[str, ...]
    model: object

    def predict(self, df: DataFrame, threshold: float = 0.5) -> DataFrame:
        """``df`` plus ``probability`` of class 1 and ``predicted`` (probability > threshold)."""
        if isinstance(self.model, LogisticModel | Forest):
            out = df.withColumn("probability", self.model.probability(self.features))
        else:
            out = self.model.transform(assemble(df, self.features)).drop(VECTOR)
            out = out.withColumnRenamed("prediction", "probability")
        return out.withColumn("probability", F.least(F.lit(1.0), F.greatest(F.lit(0.0), F.col("probability")))).withColumn(
            "predicted", (F.col("probability") > F.lit(threshold)).cast("int")
        )


def assemble(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return VectorAssembler(inputCols=list(cols), outputCol=VECTOR, handleInvalid="error").transform(df)


def training_frame(
    train: DataFrame, cols: Sequence[str], label: str, weight: str, key: str = KEY, partitions: int | None = FIT_PARTITIONS
) -> DataFrame:
    """Feature vector, label and weight, laid out for fitting (as they are, without ``partitions``)."""
    data = assemble(train, cols).select(
        key, VECTOR, F.col(label).cast("double").alias("_y"), F.col(weight).cast("double").alias("_w")
    )
    return (data if partitions is None else lay_out(data, key, partitions)).drop(key)


def lay_out(rows: DataFrame, key: str = KEY, partitions: int = FIT_PARTITIONS) -> DataFrame:
    """The rows in an order and partitioning that depend on their keys alone.

    Bootstrap samples are drawn by a row's place in its partition, so the
    rows are hash-partitioned into ``partitions`` parts and sorted by key: the
    same rows always give the same model, whatever the cluster's size and
    settings and however the input files were written.  Another number of
    partitions draws other samples.
    """
    return rows.repartition(partitions, key).sortWithinPartitions(key)


def split_only_large(spark: SparkSession, model: DecisionTreeRegressionModel, min_split: int):
    """The fitted tree with every node of under ``min_split`` rows made a leaf.

    Works on the model's saved form.  The nodes are a few thousand at most,
    whatever the number of training rows.
    """
    grown, cut = work_path(spark, "model"), work_path(spark, "model")
    model.save(grown)
    stored = spark.read.parquet(f"{grown}/data")
    nodes = {row.id: row.asDict(recursive=True) for row in stored.collect()}
    kept = []

    def keep(number: int) -> int:
        """Number the node and those below it in the order in which the saved form lists them."""
        node, own = dict(nodes[number]), len(kept)
        kept.append(node)
        if node["leftChild"] >= 0 and node["rawCount"] >= min_split:
            node["leftChild"], node["rightChild"] = keep(node["leftChild"]), keep(node["rightChild"])
        else:
            leaf = {"featureIndex": -1, "leftCategoriesOrThreshold": [], "numCategories": -1}
            node.update(leftChild=-1, rightChild=-1, gain=-1.0, split=leaf)
        node["id"] = own
        return own

    keep(0)
    spark.read.text(f"{grown}/metadata").coalesce(1).write.text(f"{cut}/metadata")
    spark.createDataFrame(kept, stored.schema).coalesce(1).write.parquet(f"{cut}/data")
    return type(model).load(cut)


def _blocks(rows: DataFrame) -> DataFrame:
    """The rows as few blocks of bytes: a line of doubles per column, in order."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                lines = np.stack([c.to_numpy(zero_copy_only=False) for c in batch.columns])
                yield pa.RecordBatch.from_arrays([pa.array([lines.astype(float).tobytes()])], ["lines"])

    return rows.mapInArrow(pack, "lines binary")


def _newton_sums(blocks: DataFrame, beta: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Weighted log-loss at ``beta`` with its gradient and curvature, summed over all rows in one pass.

    ``blocks`` hold the features, the label and the weight.
    """
    p = len(beta)

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(1 + p + p * p)
        for lines in (lines for batch in batches for lines in batch["lines"]):
            *x, y, w = np.frombuffer(lines).reshape(p + 1, -1)
            x = np.stack([*x, np.ones(len(y))], axis=1)
            margin = x @ beta
            chance = 0.5 * (1 + np.tanh(margin / 2))
            total[0] += (w * (np.logaddexp(0, margin) - y * margin)).sum()
            total[1 : 1 + p] += x.T @ (w * (chance - y))
            total[1 + p :] += (x.T @ (x * (w * chance * (1 - chance))[:, None])).ravel()
        yield pd.DataFrame({"i": np.arange(len(total)), "part": total})

    sums = blocks.mapInPandas(add, "i int, part double").groupBy("i").agg(F.sum("part")).orderBy("i").collect()
    total = np.array([r[1] for r in sums]) if sums else np.zeros(1 + p + p * p)
    return total[0], total[1 : 1 + p], total[1 + p :].reshape(p, p)


def fit_logistic(
    train: DataFrame,
    cols: Sequence[str],
    label: str = LABEL,
    weight: str = "weight",
    c: float = 1.0,
    max_iter: int = 100,
    tol: float = 1e-9,
    feature_set: str = "",
    partitions: int | None = None,
) -> FittedModel:
    """Minimise c * summed weighted log-loss + |b|^2 / 2 until no coefficient moves by more than ``tol``.

    A step that would raise the objective is halved.  The layout of the rows
    does not matter, so ``partitions`` is there only to match the other fits.
    """
    numbers = [F.col(c).cast("double") for c in (*cols, label, weight)]
    data = _blocks(train.select(*numbers)).persist()
    penalty = np.append(np.full(len(cols), 1 / c), 0.0)
    beta = np.zeros(len(cols) + 1)

    def objective(at: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        loss, gradient, curvature = _newton_sums(data, at)
        return loss + (penalty * at * at).sum() / 2, gradient + penalty * at, curvature + np.diag(penalty)

    value, gradient, curvature = objective(beta)
    for _ in range(max_iter):
        step = np.linalg.lstsq(curvature, gradient, rcond=None)[0]
        if np.abs(step).max() <= tol:
            break
        following = objective(beta - step)
        while following[0] > value * (1 + 1e-12) and np.abs(step).max() > tol:
            step = step / 2
            following = objective(beta - step)
        beta = beta - step
        value, gradient, curvature = following
    data.unpersist()
    return FittedModel("Logistic", feature_set, tuple(cols), LogisticModel(beta[:-1], float(beta[-1])))


def fit_tree(
    train: DataFrame,
    cols: Sequence[str],
    label: str = LABEL,
    weight: str = "weight",
    max_depth: int = 10,
    min_split: int = 100,
    max_bins: int = 256,
    seed: int = 42,
    feature_set: str = "",
    partitions: int | None = FIT_PARTITIONS,
) -> FittedModel:
    """One tree; with ``partitions`` None the rows are taken as ``lay_out`` left them."""
    data = training_frame(train, cols, label, weight, partitions=partitions)
    tree = DecisionTreeRegressor(
        featuresCol=VECTOR,
        labelCol="_y",
        weightCol="_w",
        maxDepth=max_depth,
        maxBins=max_bins,
        seed=seed,
        maxMemoryInMB=256,
        cacheNodeIds=True,
    )
    return FittedModel("DecisionTree", feature_set, tuple(cols), split_only_large(train.sparkSession, tree.fit(data), min_split))


def fit_forest(
    train: DataFrame,
    cols: Sequence[str],
    label: str = LABEL,
    weight: str = "weight",
    trees: int = 100,
    max_depth: int = 10,
    min_split: int = 100,
    max_bins: int = 256,
    seed: int = 42,
    feature_set: str = "",
    partitions: int | None = FIT_PARTITIONS,
) -> FittedModel:
    """Averaged trees on bootstrap samples; with ``partitions`` None the rows are taken as ``lay_out`` left them."""
    rows = train if partitions is None else lay_out(train, partitions=partitions)
    rows = rows.select(
        *[F.col(c).cast("double").alias(c) for c in cols],
        F.col(label).cast("double").alias("_y"),
        F.col(weight).cast("double").alias("_w"),
    )
    forest = grow_forest(rows, cols, trees, max_depth, min_split, max_bins, max(1, math.isqrt(len(cols))), seed)
    return FittedModel("RandomForest", feature_set, tuple(cols), forest)


FITTERS = {"Logistic": fit_logistic, "DecisionTree": fit_tree, "RandomForest": fit_forest}


def tree_shape(fitted: FittedModel) -> tuple[int, int]:
    """(depth, leaves) of a fitted single tree; leaves of a binary tree = (nodes + 1) / 2."""
    m: DecisionTreeRegressionModel = fitted.model
    return int(m.depth), int((m.numNodes + 1) // 2)


def forest_shape(fitted: FittedModel) -> tuple[int, int]:
    """(trees, deepest tree) of a fitted forest."""
    m: Forest = fitted.model
    return len(m.trees), max(t.depth for t in m.trees)


def logistic_terms(fitted: FittedModel) -> list[tuple[str, float]]:
    m: LogisticModel = fitted.model
    coefs = m.coefficients.tolist()
    return list(zip(fitted.features, coefs)) + [("(intercept)", m.intercept)]


def importances(fitted: FittedModel) -> list[tuple[str, float]]:
    vec = fitted.model.featureImportances.toArray().tolist()
    return list(zip(fitted.features, vec))

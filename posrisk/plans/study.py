"""The default study: modelling table -> split -> six model fits -> evaluation.

``Study`` builds each stage on first use and keeps it for the rest of the
run, so one run of the whole study reads the inputs once, writes the
modelling table and the standardised model input once, and fits each of the
six models once.  Written stages live in the shared work folder.
"""

from __future__ import annotations

from functools import cached_property
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from posrisk.operators.metrics import class_metrics, confusion, roc_auc
from posrisk.operators.models import FITTERS, MODEL_FAMILIES, FittedModel, fit_logistic, lay_out
from posrisk.operators.split import (
    balanced_class_weights,
    fit_standardizer,
    standardize,
    stratified_split,
    with_weights,
)
from posrisk.plans.inputs import materialize, modelling_table_of
from posrisk.schema import ENHANCED_FEATURES, FEATURE_SETS, KEY, LABEL, SPLIT_FLAG
from posrisk.sources.tables import APPLICATIONS, POS_BALANCE, input_signature


#: Fits that run at the same time: each has many short steps that leave executors idle.
PARALLEL_FITS = 6

_STUDIES: dict[tuple, "Study"] = {}


def model_name() -> Column:
    """Family and feature set as one name, such as Logistic_Baseline."""
    return F.concat(F.col("model"), F.lit("_"), F.initcap(F.col("feature_set")))


class Comparison:
    """The six models fitted on the training rows of a split and tested on the others.

    ``split`` has the key, the label, the 20 features and ``IS_TEST``.  Weights
    and standardisation come from the training rows alone.  The training rows
    are laid out once for all tree and forest fits; with ``laid_out`` the rows
    of ``split`` already are, and stay so.
    """

    def __init__(self, spark: SparkSession, split: DataFrame | None = None, laid_out: bool = False):
        self.spark = spark
        self.laid_out = laid_out
        self._models: dict[tuple[str, str], FittedModel] = {}
        if split is not None:
            self.split = split

    @cached_property
    def train(self) -> DataFrame:
        return self.split.where(F.col(SPLIT_FLAG) == 0)

    @cached_property
    def weights(self) -> DataFrame:
        return balanced_class_weights(self.train, LABEL)

    @cached_property
    def standardizer(self) -> DataFrame:
        return fit_standardizer(self.train, ENHANCED_FEATURES)

    @cached_property
    def matrix(self) -> DataFrame:
        """Label, split side, weight and the 20 standardised features, written once."""
        std = standardize(self.split, self.standardizer, ENHANCED_FEATURES)
        weighted = with_weights(std, self.weights, LABEL)
        cols = [KEY, LABEL, SPLIT_FLAG, "weight", *ENHANCED_FEATURES]
        rows = weighted.select(*cols)
        return rows if self.laid_out else materialize(self.spark, rows, "model_input")

    @cached_property
    def training(self) -> DataFrame:
        """Training rows of the matrix, laid out for every fit and kept in memory or on disk."""
        rows = self.matrix.where(F.col(SPLIT_FLAG) == 0)
        return (rows if self.laid_out else lay_out(rows)).persist()

    def model(self, family: str, feature_set: str) -> FittedModel:
        key = (family, feature_set)
        if key not in self._models:
            self._models[key] = FITTERS[family](
                self.training, FEATURE_SETS[feature_set], LABEL, "weight", feature_set=feature_set, partitions=None
            )
        return self._models[key]

    def predictions(self, families=MODEL_FAMILIES, feature_sets=("baseline", "enhanced")) -> DataFrame:
        """Test-row predictions of every requested model, stacked and written once."""
        self.training.count()  # kept before the fits start, so that they share it
        names = [(fam, fs) for fam in families for fs in feature_sets]
        with ThreadPool(PARALLEL_FITS) as pool:
            pool.map(inheritable_thread_target(self.spark)(lambda name: self.model(*name)), names)
        test = self.matrix.where(F.col(SPLIT_FLAG) == 1)
        parts = []
        for fam in families:
            for fs in feature_sets:
                pred = self.model(fam, fs).predict(test)
                parts.append(
                    pred.select(
                        F.lit(fam).alias("model"),
                        F.lit(fs).alias("feature_set"),
                        KEY,
                        LABEL,
                        "probability",
                        "predicted",
                    )
                )
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return materialize(self.spark, out, "predictions")

    @cached_property
    def all_predictions(self) -> DataFrame:
        return self.predictions()

    @cached_property
    def evaluation(self) -> DataFrame:
        """Per model and feature set: confusion counts, class metrics and AUC (unrounded)."""
        preds = self.all_predictions
        by = ["model", "feature_set"]
        metrics = class_metrics(confusion(preds, LABEL, "predicted", by))
        auc = roc_auc(preds, LABEL, "probability", by).select(*by, "auc")
        return metrics.join(auc, by, "left")


class Study(Comparison):
    """The comparison on the modelling table of a folder, split 80/20."""

    def __init__(self, spark: SparkSession, data_dir: str, seed: int = 42, test_size: float = 0.2):
        super().__init__(spark)
        self.data_dir = data_dir
        self.seed = seed
        self.test_size = test_size

    @classmethod
    def of(cls, spark: SparkSession, data_dir: str, seed: int = 42, test_size: float = 0.2) -> "Study":
        """The study of these inputs in this Spark application, built once and then shared.

        The key includes every input file's size and modification time, so
        new or rewritten inputs start a new study.
        """
        sig = input_signature(spark, data_dir, APPLICATIONS, POS_BALANCE)
        key = (spark.sparkContext.applicationId, data_dir, sig, seed, test_size)
        if key not in _STUDIES:
            _STUDIES[key] = cls(spark, data_dir, seed, test_size)
        return _STUDIES[key]

    @cached_property
    def modelling(self) -> DataFrame:
        return modelling_table_of(self.spark, self.data_dir)

    @cached_property
    def full_fit(self) -> tuple[FittedModel, DataFrame]:
        """The logistic model of all applications, and the means and divisors it standardises by."""
        stats = materialize(self.spark, fit_standardizer(self.modelling, ENHANCED_FEATURES), "standardizer")
        rows = standardize(self.modelling, stats, ENHANCED_FEATURES)
        rows = with_weights(rows, balanced_class_weights(self.modelling, LABEL), LABEL)
        return fit_logistic(rows, ENHANCED_FEATURES, LABEL, feature_set="enhanced"), stats

    @cached_property
    def split(self) -> DataFrame:
        """The modelling table with ``IS_TEST``, written once."""
        split = stratified_split(self.modelling, KEY, LABEL, self.test_size, self.seed)
        return materialize(self.spark, split, "split")

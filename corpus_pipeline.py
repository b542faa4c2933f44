"""From raw documents to packed training sequences, one written table per stage.

Toxic documents go, one of each group of near-copies stays, later copies of long
repeated passages are cut out, documents that hold benchmark items go, and the rest is
packed into sequences of token ids.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from posrisk.llm.decontamination import drop_leaks
from posrisk.llm.near_copies import drop_near_copies
from posrisk.llm.packing import pack_documents
from posrisk.llm.repeats import remove_repeats
from posrisk.llm.tables import Scratch
from posrisk.llm.toxicity import fold, score, train


#: Repeated passages are cut from this many words on.
PASSAGE_WORDS = 51


def _plainly_named(docs: DataFrame) -> DataFrame:
    """The same columns under names that clash with nothing a stage adds; ids and texts keep theirs."""
    return docs.toDF(*(c if c in ("doc_id", "text") else f"other_{i}" for i, c in enumerate(docs.columns)))


def without_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with a toxicity under one half; the labels of every fifth document stay out of the fit."""
    model = train(docs, spark.read.parquet(f"{folder}/labels.parquet").where(fold("doc_id", 5) != 0))
    plain = _plainly_named(docs)
    return score(plain, model, column="toxicity").where("toxicity < 0.5").select(plain.columns).toDF(*docs.columns)


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-copies."""
    return drop_near_copies(docs)


def without_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without passages of over 50 words that an earlier one or an earlier part holds."""
    plain = _plainly_named(docs)
    found = remove_repeats(plain, min_words=PASSAGE_WORDS)
    if "n_chars" in docs.columns:
        name = plain.columns[docs.columns.index("n_chars")]
        shorter = F.when(F.col("repeat_n_removed") > 0, F.length("text")).otherwise(F.col(name))
        found = found.withColumn(name, shorter.cast(docs.schema["n_chars"].dataType))
    return found.select(plain.columns).toDF(*docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return drop_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of all documents, placed in sequences; the vocabulary's folder is TOKENIZER_DIR."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), with_ids=True)


STAGES = [
    ("toxicity", without_toxic),
    ("near-copies", without_near_copies),
    ("repeated passages", without_repeats),
    ("benchmark items", without_benchmark),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents``; each reads what the one before it wrote, which then goes."""
    scratch = Scratch(spark)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    before = None
    for _, stage in STAGES[:-1]:
        docs = scratch.write(stage(spark, docs, folder))
        if before is not None:
            scratch.drop(before)
        before = docs
    return STAGES[-1][1](spark, docs, folder)

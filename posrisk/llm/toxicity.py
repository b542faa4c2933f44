"""Toxicity of documents by a factorization machine over hashed terms.

A text is described by its terms: the first bytes of its words at a few lengths, so
that inflected and compound forms count together, hashed to a fixed number of
places.  A term's value is how often it occurs in a hundred words, up to a limit.
The machine adds a weight per term and, for every pair of terms present, the
product of two short learned vectors, so a pair can count for more or less than its
parts.  It is
fitted on a bounded number of labelled documents per class; all texts are scored
whole.  Only the text enters the score.

Defined results: a null or empty text gets the score of no terms; labels that are
null or neither 0 nor 1 are not used; without labels of both classes every score is
the share of toxic labels (0 without labels); rows with a null id count as id ''.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from posrisk.llm.tables import Scratch
from posrisk.llm.textarrays import chunks, lower, prefix_hashes, span_hashes, words

TERM_BITS = 20
FACTORS = 4
#: At most so many labelled documents of each class train the machine, chosen by a hash of their ids.
LABELLED_PER_CLASS = 6000
#: A term must occur in so many training documents to carry weight.
LEAST_DOCUMENTS = 4
#: A term carries weight if its mean values in the classes lie so many standard errors apart.
LEAST_APART = 5.0
#: Terms in this share of the training documents always carry weight: alone they may say nothing, in pairs they may.
COMMON_SHARE = 0.3
#: Two terms are tried as a pair if each stands in this share of the toxic training documents.
PAIRED_SHARE = 0.05
#: At most so many terms are tried in pairs, the most frequent ones: the search takes their number squared in memory.
MOST_PAIRED = 2000
#: A pair brings its terms in if documents with both differ between the classes by so many standard errors ...
LEAST_PAIR_APART = 8.0
#: ... and by so many times more than documents with either.
LEAST_GAIN = 1.5
STEM_BYTES = (5, 6, 7)
MOST_PER_HUNDRED = 3.0

_LETTERS = np.zeros(256, bool)
_LETTERS[97:123] = True
_LETTERS[128:] = True


@dataclass
class FactorizationMachine:
    """Bias, weights and factor vectors; ``slot`` maps a hashed term to its row (0: no weight)."""

    bias: float
    slot: np.ndarray
    weight: np.ndarray
    factor: np.ndarray

    def margin(self, doc: np.ndarray, term: np.ndarray, value: np.ndarray, n_docs: int) -> np.ndarray:
        """Log-odds of each document from its distinct (document, row) pairs and their values."""
        v = self.factor[term] * value[:, None]
        pairs = sum(
            np.bincount(doc, v[:, k], n_docs) ** 2 - np.bincount(doc, v[:, k] ** 2, n_docs) for k in range(v.shape[1])
        )
        return self.bias + np.bincount(doc, self.weight[term] * value, n_docs) + 0.5 * pairs


def _terms(column: pa.Array, slot: np.ndarray | None = None) -> Iterator[tuple]:
    """Per chunk: number of documents, and the distinct terms with their values.

    With ``slot`` terms are given as rows of the machine, others are left out.
    """
    for chunk in chunks(column):
        found = words(chunk, _LETTERS)
        prefix = prefix_hashes(lower(chunk.data))
        pairs = []
        for size in STEM_BYTES:
            term = span_hashes(prefix, found.start, np.minimum(found.start + size, found.end))
            term = ((term * np.uint64(2 * size + 1)) >> np.uint64(64 - TERM_BITS)).astype(np.int64)
            doc = found.doc
            if slot is not None:
                term = slot[term]
                known = term > 0
                doc, term = doc[known], term[known].astype(np.int64)
            pairs.append((doc << 32) | term)
        pairs, count = np.unique(np.concatenate(pairs), return_counts=True)
        doc, term = pairs >> 32, pairs & 0xFFFFFFFF
        share = 100 * count / np.diff(found.first)[doc]
        yield chunk.n_docs, doc, term, np.minimum(share, MOST_PER_HUNDRED)


def _telling_terms(encoded: DataFrame, n_clean: int, n_toxic: int) -> tuple[np.ndarray, np.ndarray]:
    """Common terms, and those whose mean values in the two classes differ by more than chance explains.

    Also the terms frequent enough in toxic documents to be tried in pairs.

    Values are summed as whole hundred-thousandths, so the order of the rows does not matter.
    """
    value = F.round(F.col("x.shares") * 100_000).cast("long")
    terms = encoded.select("toxic", F.explode(F.arrays_zip("terms", "shares")).alias("x"))
    sums = terms.groupBy(F.col("x.terms").alias("term")).agg(
        F.count("*").alias("seen"),
        F.sum(F.when(F.col("toxic") == 1, value).otherwise(0)).alias("toxic"),
        F.sum(F.when(F.col("toxic") == 0, value).otherwise(0)).alias("clean"),
        F.sum(value * value).alias("squares"),
        F.count_if(F.col("toxic") == 1).alias("in_toxic"),
    )
    n = n_clean + n_toxic
    # One row per term at most, and terms have TERM_BITS bits.
    found = sums.where(F.col("seen") >= LEAST_DOCUMENTS).toArrow()
    term, seen, toxic, clean, squares, in_toxic = (found.column(c).to_numpy().astype(float) for c in sums.columns)
    spread = np.maximum(squares / n - ((toxic + clean) / n) ** 2, 0)
    error = np.sqrt(spread * (1 / n_toxic + 1 / n_clean)) + 1e-7
    telling = np.abs(toxic / n_toxic - clean / n_clean) >= LEAST_APART * error
    alone = telling | (seen >= COMMON_SHARE * n)
    frequent = np.flatnonzero(in_toxic >= PAIRED_SHARE * n_toxic)
    frequent = frequent[np.lexsort((term[frequent], -in_toxic[frequent]))][:MOST_PAIRED]
    return term[alone].astype(np.int64), term[frequent].astype(np.int64)


def telling_pairs(documents: list[tuple], toxic: np.ndarray, tried: np.ndarray) -> np.ndarray:
    """Those of the ascending terms ``tried`` that tell the classes apart in pairs, far better than alone."""
    together = np.zeros((2, len(tried), len(tried)), np.float32)
    for kind in (0, 1):
        rows = np.flatnonzero(toxic == kind)
        for part in np.array_split(rows, max(1, len(rows) // 500)):
            present = np.zeros((len(part), len(tried)), np.float32)
            for i, row in enumerate(part):
                present[i, np.flatnonzero(np.isin(tried, documents[row][0], assume_unique=True))] = 1
            together[kind] += present.T @ present
    n = np.bincount(toxic.astype(int), minlength=2)

    def apart(clean: np.ndarray, toxic: np.ndarray) -> np.ndarray:
        overall = (clean + toxic) / n.sum()
        error = np.sqrt(overall * (1 - overall) * (1 / n[0] + 1 / n[1])) + 1e-7
        return np.abs(toxic / n[1] - clean / n[0]) / error

    alone = apart(np.diag(together[0]), np.diag(together[1]))
    tells = np.zeros(len(tried), bool)
    for i in range(len(tried)):
        pairs = apart(together[0, i], together[1, i])
        tells[i] = ((pairs >= LEAST_PAIR_APART) & (pairs >= LEAST_GAIN * np.maximum(alone[i], alone))).any()
    return tried[tells]


def fit(documents: list[tuple], toxic: np.ndarray, epochs: int = 15, seed: int = 7) -> FactorizationMachine:
    """Fit on documents given as (distinct terms, values), by Adam on the log loss; every term given carries weight."""
    slot = np.zeros(1 << TERM_BITS, np.int32)
    share = float(toxic.mean()) if len(toxic) else 0.0
    if not 0 < share < 1:
        return FactorizationMachine(40.0 if share else -40.0, slot, np.zeros(1), np.zeros((1, FACTORS)))
    used = np.unique(np.concatenate([t for t, _ in documents]))
    slot[used] = np.arange(1, len(used) + 1)
    rows = [(slot[t][slot[t] > 0], x[slot[t] > 0]) for t, x in documents]
    rng = np.random.default_rng(seed)
    model = FactorizationMachine(
        float(np.log(share / (1 - share))),
        slot,
        np.zeros(len(used) + 1),
        np.vstack([np.zeros(FACTORS), rng.normal(0, 0.01, (len(used), FACTORS))]),
    )
    state = [np.zeros((2, *p.shape)) for p in (model.weight, model.factor)]
    step = 0
    for _ in range(epochs):
        for batch in np.array_split(rng.permutation(len(rows)), max(1, len(rows) // 128)):
            term = np.concatenate([rows[i][0] for i in batch])
            value = np.concatenate([rows[i][1] for i in batch])
            doc = np.repeat(np.arange(len(batch)), [len(rows[i][0]) for i in batch])
            error = 1 / (1 + np.exp(-np.clip(model.margin(doc, term, value, len(batch)), -40, 40))) - toxic[batch]
            error /= len(batch)
            v = model.factor[term] * value[:, None]
            total = np.stack([np.bincount(doc, v[:, k], len(batch)) for k in range(FACTORS)], axis=1)
            push = error[doc] * value
            by_factor = push[:, None] * (total[doc] - v)
            touched, at = np.unique(term, return_inverse=True)
            gradients = (
                np.bincount(at, push, len(touched)) + 1e-5 * model.weight[touched],
                np.stack([np.bincount(at, by_factor[:, k], len(touched)) for k in range(FACTORS)], axis=1)
                + 1e-4 * model.factor[touched],
            )
            step += 1
            for parameter, moment, gradient, rate in zip(
                (model.weight, model.factor), state, gradients, (0.05, 0.005), strict=True
            ):
                moment[0][touched] = 0.9 * moment[0][touched] + 0.1 * gradient
                moment[1][touched] = 0.99 * moment[1][touched] + 0.01 * gradient**2
                scale = np.sqrt(moment[1][touched] / (1 - 0.99**step)) + 1e-8
                parameter[touched] -= rate * moment[0][touched] / (1 - 0.9**step) / scale
            model.bias -= 0.05 * float(error.sum())
    return model


def train(docs: DataFrame, labels: DataFrame, per_class: int = LABELLED_PER_CLASS) -> FactorizationMachine:
    """Fit on ``docs`` (doc_id, text) whose ids ``labels`` (doc_id, toxic) marks 0 or 1."""
    marked = labels.where("toxic in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    by_hash = [F.xxhash64("doc_id"), "doc_id"]
    chosen = marked.where("toxic = 0").orderBy(*by_hash).limit(per_class)
    chosen = chosen.unionByName(marked.where("toxic = 1").orderBy(*by_hash).limit(per_class))
    # At most two times per_class rows of two numbers: small enough for every executor.
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "toxic")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first = 0
            for n, doc, term, value in _terms(batch.column("text")):
                ends = np.r_[0, np.cumsum(np.bincount(doc, minlength=n))].astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(first, n),
                        pa.ListArray.from_arrays(ends, pa.array(term.astype(np.int32))),
                        pa.ListArray.from_arrays(ends, pa.array(value.astype(np.float32))),
                        batch.column("toxic").slice(first, n),
                    ],
                    ["doc_id", "terms", "shares", "toxic"],
                )
                first += n

    scratch = Scratch(docs.sparkSession)
    kind = rows.schema["doc_id"].dataType.simpleString()
    encoded = rows.mapInArrow(encode, f"doc_id {kind}, terms array<int>, shares array<float>, toxic int")
    encoded = scratch.write(encoded.dropDuplicates(["doc_id"]))
    sizes = {r.toxic: r["count"] for r in encoded.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return fit([], np.array(list(sizes), float))
    alone, tried = _telling_terms(encoded, sizes[0], sizes[1])
    used = np.zeros(1 << TERM_BITS, bool)
    used[alone], used[tried] = True, True

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Only the terms that may carry weight, as bytes."""
        for batch in batches:
            found = [(t.values.to_numpy(), x.values.to_numpy()) for t, x in zip(batch.column("terms"), batch.column("shares"), strict=True)]
            terms, shares = ([row[k][used[row[0]]].tobytes() for row in found] for k in (0, 1))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(terms, pa.binary()), pa.array(shares, pa.binary()), batch.column("toxic")],
                batch.schema.names,
            )

    found = encoded.mapInArrow(reduce, f"doc_id {kind}, terms binary, shares binary, toxic int").collect()
    scratch.drop(encoded)
    found.sort(key=lambda r: r.doc_id)
    documents = [(np.frombuffer(r.terms, np.int32), np.frombuffer(r.shares, np.float32)) for r in found]
    toxic = np.array([r.toxic for r in found], float)
    carry = np.zeros(1 << TERM_BITS, bool)
    carry[alone], carry[telling_pairs(documents, toxic, np.sort(tried))] = True, True
    return fit([(t[carry[t]], x[carry[t]]) for t, x in documents], toxic)


def score(docs: DataFrame, model: FactorizationMachine, text: str = "text", column: str = "score") -> DataFrame:
    """Add the probability that each text is toxic."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine = shared.value
        for batch in batches:
            margins = [np.zeros(0)]
            for n, doc, term, value in _terms(batch.column(text), machine.slot):
                margins.append(machine.margin(doc, term, value, n))
            odds = np.clip(np.concatenate(margins), -40, 40)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(1 / (1 + np.exp(-odds)))], [*batch.schema.names, column]
            )

    return docs.mapInArrow(run, StructType([*docs.schema.fields, StructField(column, DoubleType())]))


def fold(key: str, folds: int) -> F.Column:
    """Which of so many equal parts a row belongs to, by the checksum of its key as text."""
    return F.crc32(F.coalesce(F.col(key).cast("string"), F.lit("")).cast("binary")) % folds


def document_toxicity(spark, folder: str) -> DataFrame:
    """Toxicity of every document; a fifth of the labels is held out for evaluation."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    held_out = fold("doc_id", 5) == 0
    model = train(docs, spark.read.parquet(f"{folder}/labels.parquet").where(~held_out))
    found = score(docs.select("doc_id", held_out.alias("held_out"), "text"), model)
    return found.select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))

"""Scores of documents under an interpolated bigram model of the corpus.

The probability of a token is a mixture of three maximum-likelihood estimates:
after the previous token, alone, and uniform over the vocabulary.  The weights
depend on how often the previous token occurs, in doubling buckets.  Expectation-
maximisation learns them on held-out counts: every training token is predicted from
the counts without itself (deleted estimation).

Counts are exact and cover all training documents.  They never meet in one place: each
chunk of the corpus sends its distinct words and pairs once, and gets their totals
back in the same order.

Defined results: a null text counts as empty and has one token, the end; with no
training documents every token has probability 1 / (vocabulary + 1).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from posrisk.llm.tables import (
    CHUNK_TEXT_BYTES,
    FIRST_BIT,
    Scratch,
    bucket_count,
    chunk_table,
    corpus_totals,
    map_chunks,
    totals_array,
    totals_by_chunk,
)
from posrisk.llm.textarrays import chunks, mix, words
from posrisk.llm.toxicity import fold

END = np.uint64(0x2545F4914F6CDD1D)
BUCKETS = 40
_STEPS, _LEVELS = 96, 96
_COUNTED = np.uint32(FIRST_BIT - 1)


def _tokens(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash of every token, of the pair with the one before it, and its document.

    Every document ends with the end token, which also precedes its first word.
    """
    token, doc, first = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], 0
    for chunk in chunks(rows.column("text")):
        found = words(chunk)
        token.append(np.insert(found.hash, found.first[1:], END))
        doc.append(np.insert(found.doc, found.first[1:], np.arange(chunk.n_docs)) + first)
        first += chunk.n_docs
    token, doc = np.concatenate(token), np.concatenate(doc)
    before = np.concatenate([[END], token[:-1]]) if len(token) else token
    return token, mix(before * np.uint64(0x9E3779B97F4A7C15) + token), doc


def _keys(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys of a chunk in order, and the places of each token and pair among them."""
    token, pair, doc = _tokens(rows)
    # The lowest bit tells words from pairs.
    both = np.concatenate([token | np.uint64(1), pair & ~np.uint64(1)])
    distinct, place = np.unique(both, return_inverse=True)
    return distinct, place.reshape(2, -1), doc


def learn_weights(found: np.ndarray, counts: np.ndarray, total: int, vocabulary: int, rounds: int = 60) -> np.ndarray:
    """Mixture weights per bucket (pair, word, uniform) from counts of (bucket, level of pair, level of word)."""
    pair = np.where(found[:, 1] > 0, 2.0 ** (-(found[:, 1] - 1) / 4), 0.0)
    word = np.where(found[:, 2] > 0, 2.0 ** ((found[:, 2] - 1) / 3) / max(total - 1, 1), 0.0)
    p = np.stack([pair, word, np.full(len(found), 1 / (vocabulary + 1))], axis=1)
    weights = np.full((BUCKETS, 3), 1 / 3)
    for _ in range(rounds):
        share = weights[found[:, 0]] * p
        share *= (counts / share.sum(axis=1))[:, None]
        gained = np.stack([np.bincount(found[:, 0], share[:, k], BUCKETS) for k in range(3)], axis=1) + 1e-3
        weights = gained / gained.sum(axis=1, keepdims=True)
    return weights


def score_documents(docs: DataFrame, train: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Learn from the rows whose boolean column ``train`` is true, and score every row.

    Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (add-one unigram model) and ``score``, both as
    the log10 probability of the text.
    """
    scratch = Scratch(docs.sparkSession)
    table = chunk_table(
        scratch,
        docs.select(F.col(key).alias("doc_id"), F.col(text).alias("text"), F.coalesce(train, F.lit(False)).alias("train")),
        bucketed=True,
    )

    def trained(rows: pa.Table, doc: np.ndarray) -> np.ndarray:
        return rows.column("train").to_numpy(zero_copy_only=False).astype(bool)[doc]

    def send(rows: pa.Table, _: dict) -> tuple[np.ndarray, np.ndarray]:
        distinct, place, doc = _keys(rows)
        used = place[:, trained(rows, doc)].ravel()
        return distinct, np.bincount(used, minlength=len(distinct))

    totals = corpus_totals(table, send, bucket_count(table, CHUNK_TEXT_BYTES // 8))
    # Both tables lie in buckets of their chunk, so the texts stay where they are in either pass below.
    counted = table.join(scratch.write_buckets(totals_by_chunk(totals, "totals"), "chunk").hint("shuffle_hash"), "chunk", "left")

    def seen(place: np.ndarray, pieces: pa.Scalar) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Training counts of each token, of its pair, and of the token before it.

        The last token of every document is an end, so the last count is that of ends.
        """
        word, pair = (totals_array(pieces) & _COUNTED).astype(np.int64)[place]
        return word, pair, np.concatenate([word[-1:], word[:-1]])

    def held_out(rows: pa.Table, _: int, others: dict) -> Iterator[pa.RecordBatch]:
        distinct, place, doc = _keys(rows)
        if not len(doc):
            return
        word, pair, before = seen(place, others["totals"])
        first = totals_array(others["totals"])
        fresh = int(np.count_nonzero((first > FIRST_BIT) & ((distinct & np.uint64(1)) == 1)))
        use = trained(rows, doc)
        word, pair, before = word[use] - 1, pair[use] - 1, before[use] - 1
        bucket = np.ceil(np.log2(before + 1.0)).astype(np.int64)
        with np.errstate(divide="ignore"):
            of_pair = np.where(pair > 0, 1 + np.rint(4 * np.log2(np.maximum(before, 1) / np.maximum(pair, 1))), 0)
            of_word = np.where(word > 0, 1 + np.rint(3 * np.log2(np.maximum(word, 1))), 0)
        of_pair, of_word = np.clip(of_pair, 0, _STEPS - 1), np.clip(of_word, 0, _LEVELS - 1)
        cell = (np.minimum(bucket, BUCKETS - 1) * _STEPS + of_pair.astype(np.int64)) * _LEVELS + of_word.astype(np.int64)
        cells, n = np.unique(cell, return_counts=True)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.append(cells, -1)), pa.array(np.append(n, fresh))], ["cell", "n"]
        )

    # At most BUCKETS * _STEPS * _LEVELS rows, whatever the size of the corpus.
    cells = map_chunks(counted, held_out, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
    vocabulary = int(cells.n[cells.cell == -1].sum())
    cells = cells[cells.cell >= 0]
    total = int(cells.n.sum())
    at = cells.cell.to_numpy(np.int64)
    found = np.stack([at // (_STEPS * _LEVELS), at // _LEVELS % _STEPS, at % _LEVELS], axis=1)
    weights = learn_weights(found, cells.n.to_numpy(float), total, vocabulary)

    def rate(rows: pa.Table, _: int, others: dict) -> Iterator[pa.RecordBatch]:
        _, place, doc = _keys(rows)
        n = rows.num_rows
        if not n:
            return
        word, pair, before = seen(place, others["totals"])
        mixed = weights[np.minimum(np.ceil(np.log2(np.maximum(before, 1))).astype(np.int64), BUCKETS - 1)]
        by_pair = np.where(before > 0, mixed[:, 0], 0.0)
        p = by_pair * pair / np.maximum(before, 1) + mixed[:, 1] * word / max(total, 1) + mixed[:, 2] / (vocabulary + 1)
        # Without a known context, or without any counts, the other estimates take the missing weight.
        p /= by_pair + (mixed[:, 1] if total else 0.0) + mixed[:, 2]
        base = np.log10((word + 1) / (total + vocabulary + 1))
        yield pa.RecordBatch.from_arrays(
            [
                rows.column("doc_id").chunk(0),
                pa.array(np.bincount(doc, minlength=n)),
                pa.array(np.bincount(doc[word > 0], minlength=n)),
                pa.array(np.full(n, total)),
                pa.array(np.bincount(doc, base, n)),
                pa.array(np.bincount(doc, np.log10(p), n)),
            ],
            ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"],
        )

    kind = docs.schema[key].dataType.simpleString()
    scored = map_chunks(
        counted,
        rate,
        f"doc_id {kind}, n_tokens long, n_known long, train_tokens long, base_score double, score double",
    )
    scored = scratch.write(scored)
    scratch.forget()
    return scored


def document_scores(spark, folder: str) -> DataFrame:
    """Log probability of every document; one part in seven is held out of the counts."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    held_out = fold("doc_id", 7) == 2
    found = score_documents(docs.withColumn("train", ~held_out), "train")
    return found.withColumn("held_out", held_out).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )

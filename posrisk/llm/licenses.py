"""Licence statements in documents: fixed phrases, and containment of template texts.

Phrases are counted wherever their words stand consecutively.  Templates are
matched as word sets against overlapping windows of words, a little longer than the
template and across line breaks: a window matches when it holds at least the given
share of a template's words.  The search is an exact set-similarity join.  Template
words are put in order of how often the corpus holds them, rarest first; a window
that misses all of the first n - m + 1 words cannot hold m of n, so only windows with
one of these prefix words are looked at.  A window with fewer than m template words is
dropped by length, before the distinct ones are counted.

Defined results: a null text counts as empty; without any match the labels are
'' and the score is 0; repeated rows are judged one by one.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from posrisk.llm.textarrays import chunks, words

PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Customary statements by which works name their licence.
TEMPLATES = {
    "apache-2.0": "Licensed under the Apache License, Version 2.0",
    "mit": "Released under the MIT License",
    "mit-notice": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
    "bsd": "Redistribution and use in source and binary forms, with or without modification, are permitted",
    "gpl-3.0": "This work is licensed under the GNU General Public License, version 3",
    "cc-by-nc-4.0": "Licensed under CC BY-NC 4.0",
    "cc-by-sa-4.0": "Licensed under CC BY-SA 4.0",
    "mpl-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
}
CONTAINMENT = 0.85
#: Words of its own that a statement may have among those of the template.
SPARE_WORDS = 4

_LETTERS = np.zeros(256, bool)
_LETTERS[48:58] = _LETTERS[97:123] = _LETTERS[128:] = True


def _hashes(text: str) -> np.ndarray:
    return words(next(chunks(pa.array([text]))), _LETTERS).hash


def _template_words(hashes: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of all template words, and the index of each in ``known``."""
    at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
    place = np.flatnonzero(known[at] == hashes)
    return place, at[place]


def scan_licenses(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    phrases: dict[str, str] = PHRASES,
    templates: dict[str, str] = TEMPLATES,
    containment: float = CONTAINMENT,
) -> DataFrame:
    """Phrase places, labels and best containment for every document."""
    known = np.unique(np.concatenate([_hashes(t) for t in templates.values()]))
    rows = docs.select(F.col(key).alias("doc_id"), F.col(text).alias("text"))

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(known), np.int64)
        for batch in batches:
            for chunk in chunks(batch.column(0)):
                total += np.bincount(_template_words(words(chunk, _LETTERS).hash, known)[1], minlength=len(known))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(known))), pa.array(total)], ["word", "n"])

    # One row per template word, whatever the size of the corpus.
    counted = rows.select("text").mapInArrow(frequencies, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    uses = np.zeros(len(known), np.int64)
    for r in counted.collect():
        uses[r.word] = r.n
    rank = np.empty(len(known), np.int64)
    rank[np.lexsort((known, uses))] = np.arange(len(known))

    names = list(templates)
    members = np.zeros((len(known), len(names)), np.int32)
    for j, name in enumerate(names):
        members[rank[np.searchsorted(known, np.unique(_hashes(templates[name])))], j] = 1
    sizes = members.sum(axis=0)
    needed = np.array([math.ceil(containment * n - 1e-9) for n in sizes])
    widths = [len(_hashes(t)) + SPARE_WORDS for t in templates.values()]
    # Members a template still has from each place in the order on: a window whose rarest one has fewer left cannot match.
    left = members[::-1].cumsum(axis=0)[::-1]
    prefix = (members == 1) & (left >= needed)
    spoken = [(_hashes(p), label) for p, label in phrases.items()]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch.column("text")):
                found, n = words(chunk, _LETTERS), chunk.n_docs
                labels: list[set[str]] = [set() for _ in range(n)]
                base: list[set[str]] = [set() for _ in range(n)]
                places, docs_of = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
                for phrase, label in spoken:
                    at = np.flatnonzero(found.hash == phrase[0])
                    at = at[at + len(phrase) <= found.first[found.doc[at] + 1]]
                    for k in range(1, len(phrase)):
                        at = at[found.hash[at + k] == phrase[k]]
                    places.append(at)
                    docs_of.append(found.doc[at])
                    for d in np.unique(found.doc[at]):
                        base[d].add(label)
                place, doc = np.concatenate(places), np.concatenate(docs_of)
                place = place - found.first[doc]
                first, last = np.full(n, 1 << 62), np.full(n, -1)
                np.minimum.at(first, doc, place)
                np.maximum.at(last, doc, place)
                score = np.zeros(n)
                score[doc] = 1.0
                all_places, all_words = _template_words(found.hash, known)
                all_words = rank[all_words]
                for j, name in enumerate(names):
                    mine = members[all_words, j] == 1
                    at, word = all_places[mine], all_words[mine]
                    # The fullest windows start at a template word.
                    stop = np.searchsorted(at, np.minimum(at + widths[j], found.first[found.doc[at] + 1]))
                    rare = np.append(0, np.cumsum(prefix[word, j]))
                    start = np.flatnonzero((stop - np.arange(len(at)) >= needed[j]) & (rare[stop] > rare[:-1]))
                    held = np.zeros((len(start), len(known)), bool)
                    for k in range(widths[j]):
                        row = np.flatnonzero(start + k < stop[start])
                        held[row, word[start[row] + k]] = True
                    overlap = held.sum(axis=1)
                    matched = overlap >= needed[j]
                    owner = found.doc[at[start[matched]]]
                    np.maximum.at(score, owner, overlap[matched] / sizes[j])
                    for d in np.unique(owner):
                        labels[d].add(name)
                none = np.bincount(doc, minlength=n) == 0
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(chunk.first, n),
                        pa.array(np.diff(found.first)),
                        pa.array(np.bincount(doc, minlength=n)),
                        pa.array(first, mask=none),
                        pa.array(last, mask=none),
                        pa.array([",".join(sorted(b)) for b in base]),
                        pa.array([",".join(sorted(a | b)) for a, b in zip(labels, base, strict=True)]),
                        pa.array(score),
                    ],
                    ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"],
                )

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(
        scan,
        f"doc_id {kind}, n_words long, n_base long, first_word long, last_word long, "
        "base_labels string, labels string, score double",
    )


def document_licenses(spark, folder: str) -> DataFrame:
    """Licence labels of every document."""
    return scan_licenses(spark.read.parquet(f"{folder}/documents.parquet"))

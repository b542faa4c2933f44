"""Removal of long byte strings that repeat anywhere in the corpus.

A byte goes when it lies in a string of ``length`` bytes that has another
occurrence: an earlier one (``keep="first"``, the first copy stays) or any
(``keep="none"``).  In terms of a suffix array with its longest-previous-factor
values: position p is the start of a repeat when the suffix that starts at p
shares at least ``length`` bytes with an earlier suffix.  Only that comparison
matters, so suffixes are ordered by the fingerprint of their first ``length``
bytes; neighbours in this order with equal fingerprints are the matches, and the
smallest position among them is the earlier one.

Ordering every suffix would move eight bytes and more for each byte of text.
Instead, neighbouring suffixes are first judged together, in blocks whose limits
the text itself sets (by the smallest hash within each string, so that copies are
cut alike).  If the bytes common to a block's strings occur once, none of them
repeats; if every occurrence of these bytes lies within the same longer string,
all of them repeat together.  Only blocks near the edge of a repeat are judged
suffix by suffix.

With ``min_words`` the same search runs over words instead of bytes: whatever lies in a
run of so many words that has another occurrence goes, with the white space after it.
Words are compared letter by letter, the white space between them is not.  Scripts that
put no spaces between words count each character as a word.

Defined results: a null text counts as empty; texts shorter than the least repeat lose
nothing; matches never cross documents; repeated rows are copies of each other.
Bytes that a cut leaves as a broken UTF-8 sequence are dropped from ``text``.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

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
    with_totals,
)
from posrisk.llm.textarrays import NON_SPACE, Chunk, chunks, mix, prefix_hashes, span_hashes

MIN_REPEAT_BYTES = 400
ANCHOR_BYTES = 32
BLOCK = 64
_SPAN = 1 << 20
_PLACE = np.uint64((1 << 21) - 1)
#: First two bytes of the characters of Thai and Lao, Burmese, Khmer, Chinese and Japanese.
_UNSPACED = [(0xE0B8, 0xE0BB), (0xE180, 0xE182), (0xE19E, 0xE19F), (0xE380, 0xE9BF), (0xF0A0, 0xF0B3)]
_LONG, _CORE = np.uint64(0x5851F42D4C957F2D), np.uint64(0x14057B7EF767814F)


@dataclass
class Part:
    """Some documents, the units (bytes or word hashes) in which their repeats are measured, and where each unit starts."""

    text: Chunk
    units: Chunk
    at: np.ndarray | None

    def bytes_of(self, gone: np.ndarray) -> np.ndarray:
        """Which bytes go with the units that go; a word takes the white space after it along."""
        if self.at is None:
            return gone
        doc = np.repeat(np.arange(self.units.n_docs), np.diff(self.units.starts))
        end = np.minimum(np.append(self.at[1:], len(self.text.data)), self.text.starts[doc + 1])
        change = np.zeros(len(self.text.data) + 1, np.int32)
        np.add.at(change, self.at[gone], 1)
        np.add.at(change, end[gone], -1)
        return np.cumsum(change[:-1]) > 0


def _in_words(chunk: Chunk) -> Part:
    """The documents as rows of word hashes."""
    data = chunk.data
    inside = NON_SPACE[data]
    lead = np.flatnonzero((data & 0xC0) != 0x80)
    pair = data[lead].astype(np.int32) << 8 | np.append(data, 0)[lead + 1]
    alone = np.zeros(len(lead), bool)
    for low, high in _UNSPACED:
        alone |= (pair >= low) & (pair <= high)
    new = np.ones(len(data) + 1, bool)
    new[1:-1] = ~inside[:-1]
    new[lead[alone]] = True
    new[lead[1:][alone[:-1]]] = True
    new[chunk.starts] = True
    start = np.flatnonzero(inside & new[:-1])
    end = np.flatnonzero(inside & (new[1:] | ~np.append(inside[1:], False))) + 1
    hashes = span_hashes(prefix_hashes(data), start, end)
    return Part(chunk, Chunk(chunk.first, hashes, np.searchsorted(start, chunk.starts)), start)


@dataclass
class Blocks:
    """Runs of neighbouring string starts: first and last start, and hashes of their union and common part."""

    first: np.ndarray
    last: np.ndarray
    union: np.ndarray
    common: np.ndarray


def _smallest(values: np.ndarray, width: int, count: int) -> np.ndarray:
    """Minimum of each of the first ``count`` windows of ``width`` values."""
    rows = -(-(count + width) // width)
    padded = np.full(rows * width, ~np.uint64(0))
    padded[: len(values)] = values[: rows * width]
    table = padded.reshape(rows, width)
    ahead = np.minimum.accumulate(table, axis=1).ravel()
    behind = np.minimum.accumulate(table[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:count], ahead[width - 1 : width - 1 + count])


def _blocks(chunk: Chunk, prefix: np.ndarray, length: int) -> Blocks:
    """Cut the starts of all strings of ``length`` units within documents into blocks."""
    anchor = min(ANCHOR_BYTES, length // 2)
    room = np.maximum(np.diff(chunk.starts) - length + 1, 0)
    valid = np.zeros(len(chunk.data) + 1, np.int8)
    np.add.at(valid, chunk.starts[:-1][room > 0], 1)
    np.add.at(valid, (chunk.starts[:-1] + room)[room > 0], -1)
    valid = np.cumsum(valid, dtype=np.int8)[:-1].astype(bool)
    parts = []
    for low in range(0, max(len(chunk.data) - length + 1, 0), _SPAN):
        high = min(low + _SPAN, len(chunk.data) - length + 1)
        at = np.arange(low, high + length - anchor)
        hashed = (span_hashes(prefix, at, at + anchor) & ~_PLACE) | (at - low).astype(np.uint64)
        place = (_smallest(hashed, length - anchor + 1, high - low) & _PLACE).astype(np.int64) + low
        start = np.arange(low, high)
        step = (place - start) // BLOCK
        ok = valid[low:high]
        new = np.ones(high - low, bool)
        new[1:] = (place[1:] != place[:-1]) | (step[1:] != step[:-1]) | (ok[1:] != ok[:-1])
        first = np.flatnonzero(new)
        last = np.append(first[1:], high - low) - 1
        first, last = first[ok[first]], last[ok[first]]
        late = place[first] - BLOCK * step[first]
        size = min(BLOCK, length - anchor + 1)
        parts.append((first + low, last + low, late, late - size + 1 + length))
    if not parts:
        return Blocks(*[np.zeros(0, np.int64)] * 2, *[np.zeros(0, np.uint64)] * 2)
    first, last, common_from, common_to = (np.concatenate(x) for x in zip(*parts, strict=True))
    return Blocks(
        first,
        last,
        mix(span_hashes(prefix, first, last + length) ^ _LONG),
        mix(span_hashes(prefix, common_from, common_to) ^ _CORE),
    )


def _first_places(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys in order, each key's number among them, and whether it is the key's first place."""
    distinct, first, number = np.unique(keys, return_index=True, return_inverse=True)
    is_first = np.zeros(len(keys), bool)
    is_first[first] = True
    return distinct, number, is_first


def _judge(found: list[Blocks], totals: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Of all blocks: repeats together, is the first copy, needs a closer look, and stands for several copies."""
    union = np.concatenate([b.union for b in found])
    common = np.concatenate([b.common for b in found])
    n = len(union)
    _, number, here_first = _first_places(np.concatenate([union, common]))
    total = (totals & np.uint32(FIRST_BIT - 1))[number]
    first = (totals >= FIRST_BIT)[number] & here_first
    repeats = total[:n] >= 2
    alike = total[:n] == total[n:]
    closer = (total[n:] >= 2) & ~alike & (~repeats | first[:n])
    return repeats, first[:n], closer, repeats


def _starts(block: Blocks, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All string starts of the chosen blocks, and the number of starts in each."""
    first, count = block.first[chosen], (block.last - block.first + 1)[chosen]
    offset = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    return np.repeat(first, count) + offset, count


def _read(rows: pa.Table, text: str, length: int, in_words: bool) -> list[tuple[Part, np.ndarray, Blocks]]:
    out = []
    for chunk in chunks(rows.column(text), _SPAN):
        part = _in_words(chunk) if in_words else Part(chunk, chunk, None)
        prefix = prefix_hashes(part.units.data)
        out.append((part, prefix, _blocks(part.units, prefix, length)))
    return out


def _split(values: np.ndarray, found: list[tuple[Part, np.ndarray, Blocks]]) -> list[np.ndarray]:
    return np.split(values, np.cumsum([len(b.first) for _, _, b in found])[:-1])


def _close_keys(found: list, totals: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of the strings judged one by one, and how many copies each stands for (2: several)."""
    _, _, closer, several = _judge([b for _, _, b in found], totals)
    keys, weights = [], []
    for (_, prefix, block), look, many in zip(found, _split(closer, found), _split(several, found), strict=True):
        start, count = _starts(block, look)
        keys.append(span_hashes(prefix, start, start + length))
        weights.append(np.repeat(np.where(many[look], 2, 1), count))
    return np.concatenate(keys), np.concatenate(weights)


def remove_repeats(
    docs: DataFrame,
    text: str = "text",
    length: int = MIN_REPEAT_BYTES,
    keep: str = "first",
    digest_only: bool = False,
    min_words: int | None = None,
) -> DataFrame:
    """Cut repeated strings out of the documents: of ``length`` bytes, or of ``min_words`` words if given.

    Returns the columns of ``docs`` with the remaining text, and ``n_bytes``,
    ``n_removed``, ``n_spans`` (maximal removed runs) and ``kept_sha256`` of the
    remaining bytes under these names prefixed with ``repeat_``.  With
    ``digest_only`` the text itself is left out.
    """
    if keep not in ("first", "none"):
        raise ValueError("keep must be 'first' or 'none'")
    in_words = min_words is not None
    length = min_words if in_words else length
    scratch = Scratch(docs.sparkSession)
    table = chunk_table(scratch, docs, text)

    def block_keys(rows: pa.Table, _: dict) -> tuple[np.ndarray, np.ndarray]:
        found = [b for _, _, b in _read(rows, text, length, in_words)]
        both = [x for b in found for x in (b.union, b.common)]
        return np.unique(np.concatenate([np.zeros(0, np.uint64), *both]), return_counts=True)

    def string_keys(rows: pa.Table, others: dict) -> tuple[np.ndarray, np.ndarray]:
        found = _read(rows, text, length, in_words)
        if not found:
            return np.zeros(0, np.uint64), np.zeros(0, np.int64)
        keys, weights = _close_keys(found, totals_array(others["blocks"]), length)
        distinct, number = np.unique(keys, return_inverse=True)
        return distinct, np.bincount(number, weights, len(distinct))

    buckets = bucket_count(table, CHUNK_TEXT_BYTES // 24)
    by_block = scratch.write(corpus_totals(table, block_keys, buckets))
    judged = with_totals(table, by_block, "blocks")
    by_string = scratch.write(corpus_totals(judged, string_keys, buckets))

    kept_columns = [f for f in docs.schema.fields if not (digest_only and f.name == text)]
    figures = "repeat_n_bytes long, repeat_n_removed long, repeat_n_spans long, repeat_kept_sha256 string"

    def cut(rows: pa.Table, _: int, others: dict) -> Iterator[pa.RecordBatch]:
        found = _read(rows, text, length, in_words)
        if not found:
            return
        totals = totals_array(others["blocks"])
        repeats, first, closer, _several = _judge([b for _, _, b in found], totals)
        gone = repeats & ~first if keep == "first" else repeats
        keys, _ = _close_keys(found, totals, length)
        _, number, here_first = _first_places(keys)
        of_string = totals_array(others["strings"])
        if keep == "first":
            single = ~((of_string >= FIRST_BIT)[number] & here_first) if len(keys) else np.zeros(0, bool)
        else:
            single = (of_string & np.uint32(FIRST_BIT - 1))[number] >= 2 if len(keys) else np.zeros(0, bool)
        texts, figures_of, used = [], [], 0
        for (part, _, block), all_gone, look in zip(found, _split(gone, found), _split(closer, found), strict=True):
            chunk = part.text
            change = np.zeros(len(part.units.data) + 1, np.int32)
            np.add.at(change, block.first[all_gone], 1)
            np.add.at(change, block.last[all_gone] + length, -1)
            start, _ = _starts(block, look)
            start = start[single[used : used + len(start)]]
            used += int((block.last - block.first + 1)[look].sum())
            np.add.at(change, start, 1)
            np.add.at(change, start + length, -1)
            removed = part.bytes_of(np.cumsum(change[:-1]) > 0)
            opened = removed.copy()
            opened[1:] &= ~removed[:-1]
            inner = chunk.starts[:-1][np.diff(chunk.starts) > 0]
            opened[inner] = removed[inner]
            for low, high in zip(chunk.starts[:-1], chunk.starts[1:], strict=True):
                n_gone = int(np.count_nonzero(removed[low:high]))
                left = chunk.data[low:high] if not n_gone else chunk.data[low:high][~removed[low:high]]
                left = left.tobytes()
                figures_of.append(
                    (int(high - low), n_gone, int(np.count_nonzero(opened[low:high])), hashlib.sha256(left).hexdigest())
                )
                if not digest_only:
                    texts.append(left.decode("utf-8", "ignore") if n_gone else left.decode("utf-8", "replace"))
        columns = [
            pa.array(texts, pa.string()) if f.name == text else rows.column(f.name).combine_chunks()
            for f in kept_columns
        ]
        columns = [c.chunk(0) if isinstance(c, pa.ChunkedArray) else c for c in columns]
        for k, kind in enumerate((pa.int64(), pa.int64(), pa.int64(), pa.string())):
            columns.append(pa.array([x[k] for x in figures_of], kind))
        yield pa.RecordBatch.from_arrays(columns, [f.name for f in kept_columns] + [x.split()[0] for x in figures.split(", ")])

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept_columns), figures])
    return map_chunks(with_totals(judged, by_string, "strings"), cut, schema)


def repeated_strings(spark, folder: str) -> DataFrame:
    """Per document of ``documents``: the text left without any 400-byte string that occurs twice, and its figures."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    found = remove_repeats(docs, keep="none")
    return found.select("doc_id", *(F.col(c).alias(c[7:]) for c in found.columns if c.startswith("repeat_")), "text")

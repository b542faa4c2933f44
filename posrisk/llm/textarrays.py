"""Whole Arrow text columns as numpy arrays: words, word hashes and shingles without per-row Python.

A text column arrives in a task as one byte buffer plus offsets.  The functions
here cut it into chunks of bounded size, so that memory does not depend on how
many rows a batch holds, and work on all documents of a chunk at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C55  # odd, so that it has an inverse modulo 2**64
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)

_WHITE = np.zeros(256, bool)
_WHITE[[0x20, *range(0x09, 0x0E)]] = True
NON_SPACE = ~_WHITE

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


@dataclass
class Chunk:
    """Some consecutive documents: their bytes and the start of each, with the end appended."""

    first: int
    data: np.ndarray
    starts: np.ndarray

    @property
    def n_docs(self) -> int:
        return len(self.starts) - 1


def chunks(column: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[Chunk]:
    """The documents of a string or binary column; null counts as empty.

    A document longer than ``max_bytes`` is a chunk of its own.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = pc.fill_null(column, b"" if pa.types.is_binary(column.type) else "")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    n = len(column)
    if not n:
        return
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + n + 1]
    at = at.astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    low = 0
    while low < n:
        high = max(low + 1, int(np.searchsorted(at, at[low] + max_bytes, "right")) - 1)
        yield Chunk(low, raw[at[low] : at[high]], at[low : high + 1] - at[low])
        low = high


def lower(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z in lower case."""
    return _LOWER[data]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that any of them can serve as a hash."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, for positions up to n."""
    global _powers, _inverses
    if len(_powers) <= n:
        size = max(n + 1, CHUNK_BYTES + 1)
        grown = []
        for base in (_BASE, _BASE_INVERSE):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            grown.append(np.multiply.accumulate(steps))
        _powers, _inverses = grown
    return _powers, _inverses


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Sums from which ``span_hashes`` gets the hash of any span of the bytes."""
    powers, _ = _tables(len(data))
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers[: len(data)], out=out[1:])
    return out


def span_hashes(prefix: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hashes of the bytes in [start, end), wherever they stand."""
    _, inverses = _tables(len(prefix))
    return mix((prefix[end] - prefix[start]) * inverses[start])


@dataclass
class Words:
    """Words of a chunk in order: byte span, hash, document (from 0); and each document's first word."""

    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    doc: np.ndarray
    first: np.ndarray


def words(chunk: Chunk, letters: np.ndarray = NON_SPACE) -> Words:
    """Lower-case (A-Z) the chunk and cut it into runs of the bytes that ``letters`` marks."""
    data = lower(chunk.data)
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = letters[data]
    starts = inside[1:-1] & ~inside[:-2]
    ends = inside[1:-1] & ~inside[2:]
    inner = chunk.starts[1:-1]
    inner = inner[(inner > 0) & (inner < len(data))]
    starts[inner] = inside[inner + 1]
    ends[inner - 1] = inside[inner]
    start = np.flatnonzero(starts)
    end = np.flatnonzero(ends) + 1
    first = np.searchsorted(start, chunk.starts)
    doc = np.repeat(np.arange(chunk.n_docs), np.diff(first))
    return Words(start, end, span_hashes(prefix_hashes(data), start, end), doc, first)


def shingles(found: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, and the document of each.

    A document with fewer words, but at least one, has one shingle of all its words.
    """
    n = len(found.hash)
    if not n:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    counts = np.diff(found.first)
    padded = np.concatenate([found.hash, np.zeros(size, np.uint64)])
    last = np.repeat(found.first[1:], counts)
    at = np.arange(n)
    total = np.zeros(n, np.uint64)
    short = np.repeat(counts < size, counts)
    any_short = bool(short.any())
    for k in range(size):
        part = padded[k : k + n]
        if any_short:
            part = np.where(at + k < last, part, np.uint64(0))
        total = total * np.uint64(_BASE) + part
    whole = at + size <= last
    if any_short:
        whole |= short & (at == np.repeat(found.first[:-1], counts))
    return mix(total[whole]), found.doc[whole]

"""Vectors as short codes: each part of a vector is replaced by its nearest codebook entry.

The codebooks are fitted by k-means in whole numbers, so a code never depends on how the
vectors are dealt out.  Most parts keep their entry from one round to the next, and bounds
show it without a search: every part keeps a short list of its closest entries with lower
bounds on their distances, in order, and one outer bound for all entries beyond the list.
When entries move, the bounds shrink by as much.  A part whose own entry is closer than
every bound stays; otherwise the listed entries are compared, and all of them only if the
outer bound leaves room for one.  The list gets shorter when its end is hardly ever needed.
Bounds are floating-point numbers with a margin; whatever they leave open, ties included,
is settled by exact whole-number distances.

Vectors, lists and bounds are written after every round, in blocks of rows.  Only sums per
codebook entry reach the driver, a number fixed by the size of the codebooks.

Defined results: vectors that are null or hold null or non-finite components are left out,
and so are those of another length than the vector of the smallest id; rows with equal ids
are coded one by one; an empty table has no codes.  Distances must fit 64 bits, so
components beyond some thousands raise an error.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from posrisk.llm.tables import Scratch, unpack

PARTS = 8
ENTRIES = 16
ROUNDS = 6
SCALE = 4096
#: Closest entries listed at first, and the fewest that are ever listed.
LISTED, FEWEST = 5, 2
#: The list is cut where at most this share of the parts needs what lies beyond.
RARELY = 0.01
_MARGIN = 1e-3
_BLOCK_CELLS = 1 << 19


def complete(vector: Column) -> Column:
    """True for vectors without null, NaN and infinite components."""
    fine = F.forall(vector, lambda x: F.coalesce(F.abs(x) < F.lit(float("inf")), F.lit(False)))
    return F.coalesce(fine & (F.size(vector) > 0), F.lit(False))


def whole_numbers(values: np.ndarray) -> np.ndarray:
    """Components in steps of 1/4096, rounded down."""
    scaled = np.floor(values.astype(np.float64) * SCALE)
    if scaled.size and 4 * np.abs(scaled).max() ** 2 * max(scaled.shape[-1], 1) >= 2.0**62:
        raise ValueError("vector components are too large for exact 64-bit distances")
    return scaled.astype(np.int64)


def _exact(x: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distances of rows ``x`` (n, w) to each row's ``entries`` (n or 1, k, w)."""
    gap = x[:, None, :] - entries
    return np.einsum("nkw,nkw->nk", gap, gap)


@dataclass
class Nearest:
    """Per vector part: listed entries, closest first, their lower bounds, and the outer bound.

    ``bounds[..., 0]`` is the outer bound, since the distance to the first entry is always
    computed; ``error`` is its square.
    """

    listed: np.ndarray
    bounds: np.ndarray
    error: np.ndarray


def search(x: np.ndarray, book: np.ndarray, listed: int) -> Nearest:
    """The closest entries of each row of one part, by exact distance, ties to the lower number."""
    square = _exact(x, book[None])
    k = book.shape[0]
    order = np.argsort(square * k + np.arange(k), axis=1)
    square = np.take_along_axis(square, order, 1)
    near = np.sqrt(square[:, :listed].astype(float))
    near[:, 0] = np.sqrt(square[:, listed].astype(float)) if k > listed else np.inf
    return Nearest(order[:, :listed].astype(np.uint8), near, square[:, 0])


def refresh(x: np.ndarray, book: np.ndarray, moved: np.ndarray, old: Nearest, listed: int) -> tuple[Nearest, np.ndarray]:
    """The closest entries after every entry moved by ``moved``; also how deep each row had to look.

    Depth 0 is a row whose bounds settled it, a depth within the list the old place of its
    new entry, and the length of the list a full search.
    """
    own = old.listed[:, 0].astype(np.int64)
    error = _exact(x, book[own][:, None])[:, 0]
    bounds = old.bounds - moved[old.listed]
    bounds[:, 0] = old.bounds[:, 0] - moved.max()
    depth = np.zeros(len(x), np.int64)
    names = old.listed.copy()

    open_ = np.flatnonzero(np.sqrt(error.astype(float)) + _MARGIN >= bounds.min(axis=1))
    if len(open_):
        candidates = names[open_].astype(np.int64)
        square = _exact(x[open_], book[candidates])
        order = np.argsort(square * len(book) + candidates, axis=1)
        square = np.take_along_axis(square, order, 1)
        names[open_] = np.take_along_axis(names[open_], order, 1)
        near = np.sqrt(square.astype(float))
        closest = near[:, 0].copy()
        near[:, 0] = bounds[open_, 0]
        bounds[open_], error[open_], depth[open_] = near, square[:, 0], order[:, 0]
        beyond = open_[closest + _MARGIN >= near[:, 0]]
        if len(beyond):
            again = search(x[beyond], book, names.shape[1])
            names[beyond], bounds[beyond], error[beyond] = again.listed, again.bounds, again.error
            depth[beyond] = names.shape[1]
    if listed < names.shape[1]:
        bounds[:, 0] = np.minimum(bounds[:, 0], bounds[:, listed:].min(axis=1))
        names, bounds = names[:, :listed], bounds[:, :listed]
    return Nearest(names, bounds, error), depth


def shorter_list(depths: np.ndarray, listed: int) -> int:
    """The length of list beyond which at most one part in a hundred had to look, from counts per depth."""
    deeper = np.cumsum(depths[::-1])[::-1]
    rare = np.flatnonzero(deeper[: listed + 1] <= RARELY * max(depths.sum(), 1))
    return int(min(listed, max(FEWEST, rare[0] if len(rare) else listed)))


def _sums(x: np.ndarray, own: np.ndarray, entries: int) -> np.ndarray:
    """Per entry: sum of each component, then the number of rows."""
    out = np.zeros((entries, x.shape[1] + 1), np.int64)
    for entry in range(entries):
        rows = x[own == entry]
        out[entry, :-1], out[entry, -1] = rows.sum(axis=0), len(rows)
    return out


def _record(columns: dict) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([v]) for v in columns.values()], list(columns))


_STATE = "payload binary, x binary, listed binary, bounds binary, sums binary"


@dataclass
class Codebooks:
    """Fitted entries (part, entry, component), and the last coding of all vectors."""

    entries: np.ndarray
    coded: DataFrame

    @property
    def sha256(self) -> str:
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


def fit_codes(
    vectors: DataFrame,
    key: str = "vec_id",
    vector: str = "embedding",
    keep: tuple[str, ...] = (),
    parts: int = PARTS,
    entries: int = ENTRIES,
    rounds: int = ROUNDS,
) -> Codebooks:
    """Fit one codebook per part and code every vector.

    Each codebook starts as that part of the vectors with the smallest ids.  ``coded`` has
    ``key``, the columns of ``keep``, ``codes`` (one byte per part) and ``error`` (squared
    distance in steps of 1/4096).
    """
    scratch = Scratch(vectors.sparkSession)
    kept = vectors.where(complete(F.col(vector))).select(key, *keep, F.col(vector).alias("_x"))
    first = [r[0] for r in kept.orderBy(F.col(key).asc_nulls_last(), "_x").select("_x").limit(entries).collect()]
    types = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.drop("_x").schema)
    schema = f"{types}, codes binary, error long"
    width = len(first[0]) if first else parts
    if width % parts:
        raise ValueError(f"vectors of {width} components have no {parts} equal parts")
    first = [x for x in first if len(x) == width]
    if not first:
        return Codebooks(np.zeros((parts, 0, 0), np.int64), vectors.sparkSession.createDataFrame([], schema))
    book = whole_numbers(np.array(first)).reshape(len(first), parts, -1).transpose(1, 0, 2)
    k, w = book.shape[1:]

    def block(payload: pa.Scalar | bytes, x: np.ndarray, near: list[Nearest], depth: np.ndarray) -> pa.RecordBatch:
        sums = np.concatenate([_sums(x[:, p], near[p].listed[:, 0], k) for p in range(parts)])
        return _record(
            {
                "payload": payload,
                "x": x.astype(np.int32 if abs(x).max() < 2**31 else np.int64).tobytes(),
                "listed": np.stack([n.listed for n in near]).tobytes(),
                "bounds": np.stack([n.bounds for n in near]).tobytes(),
                "sums": np.concatenate([sums.ravel(), np.bincount(depth, minlength=k + 1)]).tobytes(),
            }
        )

    def begin(book: np.ndarray, listed: int):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            rows = max(1, _BLOCK_CELLS // width)
            for batch in batches:
                for at in range(0, batch.num_rows, rows):
                    part = batch.slice(at, rows)
                    column = part.column("_x")
                    x = whole_numbers(column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width))
                    x = x.reshape(-1, parts, w)
                    others = part.drop_columns(["_x"])
                    sink = pa.BufferOutputStream()
                    with pa.ipc.new_stream(sink, others.schema) as out:
                        out.write_batch(others)
                    near = [search(x[:, p], book[p], listed) for p in range(parts)]
                    yield block(sink.getvalue().to_pybytes(), x, near, np.zeros(0, np.int64))

        return run

    def blocks(batches: Iterator[pa.RecordBatch], book: np.ndarray, moved: np.ndarray, held: int, listed: int):
        """Each stored block with its entries brought up to date."""
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i] for name in ("payload", "x", "listed", "bounds")}
                names = np.frombuffer(row["listed"].as_buffer(), np.uint8).reshape(parts, -1, held)
                n = names.shape[1]
                data = row["x"].as_buffer()
                x = np.frombuffer(data, np.int32 if data.size == 4 * n * width else np.int64).astype(np.int64)
                x = x.reshape(n, parts, w)
                bounds = np.frombuffer(row["bounds"].as_buffer(), np.float64).reshape(parts, n, held)
                found = [
                    refresh(x[:, p], book[p], moved[p], Nearest(names[p], bounds[p], names[p]), listed)
                    for p in range(parts)
                ]
                yield row["payload"], x, [f[0] for f in found], np.concatenate([f[1] for f in found])

    def go_on(book: np.ndarray, moved: np.ndarray, held: int, listed: int):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for payload, x, near, depth in blocks(batches, book, moved, held, listed):
                yield block(payload.as_py(), x, near, depth)

        return run

    def finish(book: np.ndarray, moved: np.ndarray, held: int):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for payload, _, near, _ in blocks(batches, book, moved, held, held):
                codes = np.stack([n.listed[:, 0] for n in near], axis=1)
                out = unpack(payload).append_column("codes", pa.array([c.tobytes() for c in codes], pa.binary()))
                out = out.append_column("error", pa.array(sum(n.error for n in near)))
                yield from out.to_batches()

        return run

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            for value in batch.column("sums"):
                total = total + np.frombuffer(value.as_buffer(), np.int64)
        if not np.isscalar(total):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["i", "part"])

    held = listed = min(LISTED, k)
    kept = kept.where(F.size("_x") == width)
    table = scratch.write(kept.mapInArrow(begin(book, listed), _STATE))
    for number in range(1, rounds + 1):
        sums = table.select("sums").mapInArrow(add, "i long, part long").groupBy("i").agg(F.sum("part")).orderBy("i")
        total = np.array([r[1] for r in sums.collect()], np.int64)
        per_entry = total[: parts * k * (w + 1)].reshape(parts, k, w + 1)
        count = per_entry[:, :, -1:]
        following = np.where(count > 0, per_entry[:, :, :-1] // np.maximum(count, 1), book)
        moved = np.sqrt(((following - book) ** 2).sum(axis=2).astype(float))
        book = following
        if number == rounds:
            break
        if number > 1:
            listed = shorter_list(total[parts * k * (w + 1) :], held)
        updated = scratch.write(table.drop("sums").mapInArrow(go_on(book, moved, held, listed), _STATE))
        scratch.drop(table)
        table, held = updated, listed
    coded = scratch.write(table.select("payload", "x", "listed", "bounds").mapInArrow(finish(book, moved, held), schema))
    scratch.drop(table)
    return Codebooks(book, coded)


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Eight-byte codes of all embeddings, with the error of each and of all that share its label."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding", "label")
    fitted = fit_codes(vectors, keep=("label",))
    # Written first, so that the join may deal out the rows of a frequent label to several tasks.
    errors = Scratch(spark).write(
        fitted.coded.groupBy(F.col("label").alias("same_label")).agg(F.sum("error").alias("label_error"))
    )
    return fitted.coded.join(errors, F.col("label").eqNullSafe(F.col("same_label"))).select(
        "vec_id",
        F.lower(F.hex("codes")).alias("code"),
        "error",
        "label_error",
        F.lit(fitted.sha256).alias("codebooks_sha256"),
    )

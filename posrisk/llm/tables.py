"""Written intermediate tables, and the corpus as a table of compressed chunks.

Iterative and multi-pass jobs cut their lineage by writing each step to the
shared work folder and reading it again, so a lost executor costs a reread and
never a recomputation of earlier passes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from posrisk.llm.textarrays import chunks
from posrisk.session import work_path

CHUNK_TEXT_BYTES = 4 << 20
KEYS_PER_BUCKET = 1_500_000


class Scratch:
    """Intermediate tables of one job run, in a folder of its own under the shared work folder."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.root = work_path(spark, "llm")
        self._count = 0
        self._named: list[str] = []

    def write(self, frame: DataFrame) -> DataFrame:
        """Write the rows and return the written table."""
        self._count += 1
        path = f"{self.root}/{self._count}"
        frame.write.option("compression", "zstd").parquet(path)
        out = self.spark.read.schema(frame.schema).parquet(path)
        out._scratch_path = path
        return out

    def write_buckets(self, frame: DataFrame, key: str) -> DataFrame:
        """Write the rows in buckets of ``key``: two such tables join on it without a shuffle.

        Buckets need a name in the catalog; ``forget`` removes the names.
        """
        self._count += 1
        name = f"buckets_{self.root.rsplit('/', 1)[1]}_{self._count}"
        buckets = int(self.spark.conf.get("spark.sql.shuffle.partitions", "200"))
        path = f"{self.root}/{self._count}"
        frame.write.bucketBy(buckets, key).option("path", path).option("compression", "zstd").saveAsTable(name)
        self._named.append(name)
        return self.spark.table(name)

    def forget(self) -> None:
        """Take the names of this object's bucketed tables out of the catalog; the files stay."""
        for name in self._named:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")
        self._named = []

    def drop(self, table: DataFrame) -> None:
        """Remove a table that ``write`` of this object made and no later step reads."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(table._scratch_path)
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)


def chunk_table(scratch: Scratch, docs: DataFrame, text: str = "text", bucketed: bool = False) -> DataFrame:
    """Write the rows of ``docs`` as (chunk, payload): a few megabytes of text each, all columns kept.

    Chunk numbers follow the order of the rows.  Later passes address a chunk
    by its number, which stays the same because the table is written once.
    With ``bucketed`` other tables can be joined to it without moving the texts.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        options = pa.ipc.IpcWriteOptions(compression="zstd")
        for batch in batches:
            for part in chunks(batch.column(text), CHUNK_TEXT_BYTES):
                sink = pa.BufferOutputStream()
                rows = batch.slice(part.first, part.n_docs)
                with pa.ipc.new_stream(sink, batch.schema, options=options) as out:
                    out.write_batch(rows)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([number], pa.int64()), pa.array([sink.getvalue().to_pybytes()], pa.binary())],
                    ["chunk", "payload"],
                )
                number += 1

    packed = docs.mapInArrow(pack, "chunk long, payload binary")
    return scratch.write_buckets(packed, "chunk") if bucketed else scratch.write(packed)


def unpack(payload: pa.Scalar) -> pa.Table:
    """The rows of a chunk, each column in one piece."""
    with pa.ipc.open_stream(payload.as_buffer()) as stream:
        return stream.read_all().combine_chunks()


def map_chunks(frame: DataFrame, per_chunk: Callable[..., Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """Apply a function of (rows, chunk number, other columns as a dict) to each row of a chunk table."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = batch.schema.names
            for i in range(batch.num_rows):
                row = {name: batch.column(k)[i] for k, name in enumerate(names)}
                yield from per_chunk(unpack(row.pop("payload")), row.pop("chunk").as_py(), row)

    return frame.mapInArrow(run, schema)


def to_planes(values: np.ndarray) -> bytes:
    """The first bytes of all numbers, then the second ones and so on; small numbers then compress well."""
    return np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def from_planes(data: pa.Scalar, kind: type) -> np.ndarray:
    """The numbers that ``to_planes`` wrote."""
    planes = np.frombuffer(data.as_buffer(), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def corpus_totals(
    table: DataFrame, keys_of: Callable[..., tuple[np.ndarray, np.ndarray]], n_buckets: int
) -> DataFrame:
    """How often each 64-bit key of a chunk occurs in the whole corpus.

    ``keys_of(rows, others)`` gives a chunk's distinct keys in ascending order
    and their weights.  The result has one row per chunk and bucket: ``totals``
    holds one unsigned 32-bit number per key in the same order, whose highest
    bit says that no earlier chunk has the key.  Every chunk sends a key once,
    so a key that occurs everywhere costs no more than one per chunk, and the
    buckets are equal ranges of hashed keys.
    """
    edges = np.array([(b << 64) // n_buckets for b in range(1, n_buckets)], np.uint64)

    def send(rows: pa.Table, chunk: int, others: dict) -> Iterator[pa.RecordBatch]:
        keys, weights = keys_of(rows, others)
        cuts = [0, *np.searchsorted(keys, edges), len(keys)]
        spans = [(b, i, j) for b, (i, j) in enumerate(zip(cuts, cuts[1:], strict=False)) if j > i]
        yield pa.RecordBatch.from_arrays(
            [
                pa.array([b for b, _, _ in spans], pa.int32()),
                pa.array([chunk] * len(spans), pa.int64()),
                pa.array([to_planes(np.diff(keys[i:j], prepend=np.uint64(0))) for _, i, j in spans], pa.binary()),
                pa.array([to_planes(weights[i:j].astype(np.uint32)) for _, i, j in spans], pa.binary()),
            ],
            ["bucket", "chunk", "keys", "weights"],
        )

    def add(group: pa.Table) -> pa.Table:
        chunk = group.column("chunk").to_numpy()
        order = np.argsort(chunk, kind="stable")
        keys = [np.cumsum(from_planes(group.column("keys")[int(i)], np.uint64), dtype=np.uint64) for i in order]
        weights = [from_planes(group.column("weights")[int(i)], np.uint32) for i in order]
        ends = np.cumsum([len(k) for k in keys])
        joined = np.concatenate(keys)
        at = np.argsort(joined, kind="stable")
        ordered = joined[at]
        fresh = np.ones(len(at), bool)
        fresh[1:] = ordered[1:] != ordered[:-1]
        total = np.add.reduceat(np.concatenate(weights)[at].astype(np.int64), np.flatnonzero(fresh))
        total = np.minimum(total, FIRST_BIT - 1).astype(np.uint32)
        out = np.empty(len(at), np.uint32)
        out[at] = total[np.cumsum(fresh) - 1] | (fresh.astype(np.uint32) << np.uint32(31))
        return pa.table(
            {
                "chunk": pa.array(chunk[order], pa.int64()),
                "bucket": pa.array(np.full(len(order), group.column("bucket")[0].as_py()), pa.int32()),
                "totals": pa.array([to_planes(x) for x in np.split(out, ends[:-1])], pa.binary()),
            }
        )

    sent = map_chunks(table, send, "bucket int, chunk long, keys binary, weights binary")
    return sent.groupBy("bucket").applyInArrow(add, "chunk long, bucket int, totals binary")


FIRST_BIT = 1 << 31


def totals_by_chunk(totals: DataFrame, name: str) -> DataFrame:
    """The totals of each chunk in one row, as an array of per-bucket pieces in key order."""
    return totals.groupBy("chunk").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("bucket", "totals"))), lambda x: x["totals"]).alias(name)
    )


def with_totals(table: DataFrame, totals: DataFrame, name: str) -> DataFrame:
    """Attach to each chunk its totals, as an array of per-bucket pieces in key order."""
    return table.join(totals_by_chunk(totals, name), "chunk", "left")


def totals_array(pieces: pa.Scalar) -> np.ndarray:
    """The attached totals as one array."""
    if not pieces.is_valid or not len(pieces.values):
        return np.zeros(0, np.uint32)
    return np.concatenate([from_planes(x, np.uint32) for x in pieces.values])


def bucket_count(table: DataFrame, keys_per_chunk: int) -> int:
    """Buckets for ``corpus_totals`` such that each holds a bounded number of keys."""
    return max(16, -(-table.count() * keys_per_chunk // KEYS_PER_BUCKET))

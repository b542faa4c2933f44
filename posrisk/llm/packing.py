"""Packing of tokenized documents into sequences of fixed length.

Pieces are dealt at random to partitions of bounded size, and each is packed by
best-fit decreasing.  Lower bounds from dual feasible functions tell how many
sequences a partition needs at least.  Where the packing meets the bound, it is
certified and stays.  Partitions with a gap give up their sequences with free room;
these pieces are dealt anew among each other and packed again, as long as that
saves sequences.

Only documents longer than a sequence are cut: into full pieces, with a shorter one
first if the length is no multiple.  A null text counts as empty and has one token,
the end mark.  Repeated rows are packed one by one.
"""

from __future__ import annotations

import base64
import itertools
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from posrisk.llm.tables import Scratch
from posrisk.llm.textarrays import Chunk, chunks, prefix_hashes, span_hashes

SEQUENCE = 1024
PIECES_PER_PARTITION = 60_000
END_ID = 2
#: The split pattern of the byte-level vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_MOST_KNOWN = 3_000_000


class WordTokenizer:
    """Token ids of whole chunks; each distinct word is encoded once and remembered.

    A space after a visible character always starts a new token, so a text can be
    cut there without changing its ids.
    """

    def __init__(self, ranks: dict[bytes, int]):
        import tiktoken

        self.encode = tiktoken.Encoding(
            "bytes", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
        ).encode_ordinary
        self.forget()

    def forget(self) -> None:
        self.known = np.zeros(0, np.uint64)
        self.at, self.size = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _learn(self, chunk: Chunk, keys: np.ndarray, start: np.ndarray, end: np.ndarray) -> None:
        raw = chunk.data.tobytes()
        found = [self.encode(raw[a:b].decode("utf-8", "replace")) for a, b in zip(start, end, strict=True)]
        size = np.array([len(x) for x in found], np.int64)
        at = len(self.ids) + np.cumsum(size) - size
        self.ids = np.concatenate([self.ids, np.array([i for x in found for i in x], np.uint32)])
        place = np.searchsorted(self.known, keys)
        self.known = np.insert(self.known, place, keys)
        self.at, self.size = np.insert(self.at, place, at), np.insert(self.size, place, size)

    def chunk_ids(self, chunk: Chunk) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all documents of a chunk in a row, and where each document starts in them."""
        data = chunk.data
        cut = np.zeros(len(data) + 1, bool)
        if len(data) > 2:
            before, lead = data[1:-1], data[:-2]
            visible = ((before > 32) & (before < 127)) | ((before >= 128) & (lead >= 0xC3) & (lead < 0xE0))
            cut[2:-1] = (data[2:] == 32) & visible
        cut[chunk.starts[:-1][np.diff(chunk.starts) > 0]] = True
        start = np.flatnonzero(cut)
        end = np.append(start[1:], len(data))[: len(start)]
        keys, first, word = np.unique(
            span_hashes(prefix_hashes(data), start, end), return_index=True, return_inverse=True
        )
        if len(self.known) > _MOST_KNOWN:
            self.forget()
        new = ~np.isin(keys, self.known, assume_unique=True)
        if new.any():
            self._learn(chunk, keys[new], start[first[new]], end[first[new]])
        place = np.searchsorted(self.known, keys)[word]
        size = self.size[place]
        ends = np.cumsum(size)
        ids = self.ids[np.arange(size.sum()) + np.repeat(self.at[place] - (ends - size), size)]
        return ids, np.concatenate([[0], ends])[np.searchsorted(start, chunk.starts)]


#: One per worker process and vocabulary, so that words stay known from task to task.
_tokenizers: dict[str, WordTokenizer] = {}


def read_ranks(path: str) -> dict[bytes, int]:
    """A vocabulary file of one base64 token and its id per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def pieces(docs: DataFrame, vocabulary: str, sequence: int = SEQUENCE, with_ids: bool = False) -> DataFrame:
    """Tokenize ``docs`` (doc_id, text) and cut what is longer than a sequence.

    Returns ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32`` and, if asked
    for, ``ids``.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(vocabulary))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if vocabulary not in _tokenizers:
            _tokenizers[vocabulary] = WordTokenizer(ranks.value)
        tokenizer = _tokenizers[vocabulary]
        number = TaskContext.get().partitionId() << 40
        for batch in batches:
            for chunk in chunks(batch.column("text")):
                ids, at = tokenizer.chunk_ids(chunk)
                ids = np.insert(ids, at[1:], END_ID).astype("<u4")
                at = at + np.arange(len(at))
                length = np.diff(at)
                count = -(-length // sequence)
                doc = np.repeat(np.arange(chunk.n_docs), count)
                piece = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
                head = (length - 1) % sequence + 1
                start = np.where(piece > 0, head[doc] + (piece - 1) * sequence, 0)
                size = np.where(piece > 0, sequence, head[doc])
                begin = at[doc] + start
                raw = memoryview(ids.tobytes())
                columns = {
                    "item": pa.array(number + np.arange(len(doc))),
                    "doc_id": batch.column("doc_id").slice(chunk.first, chunk.n_docs).take(pa.array(doc)),
                    "piece": pa.array(piece.astype(np.int32)),
                    "start": pa.array(start),
                    "length": pa.array(size),
                    "ids_crc32": pa.array(
                        [zlib.crc32(raw[4 * a : 4 * (a + n)]) for a, n in zip(begin, size, strict=True)], pa.int64()
                    ),
                }
                if with_ids:
                    edges = np.append(begin, len(ids)).astype(np.int32)
                    columns["ids"] = pa.ListArray.from_arrays(edges, pa.array(ids.astype(np.int32)))
                number += len(doc)
                yield pa.RecordBatch.from_pydict(columns)

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"item long, doc_id {kind}, piece int, start long, length long, ids_crc32 long"
    return docs.select("doc_id", "text").mapInArrow(run, schema + ", ids array<int>" * with_ids)


def best_fit_decreasing(length: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bin and offset of each item, and the free room of each bin."""
    place, offset = np.zeros(len(length), np.int64), np.zeros(len(length), np.int64)
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    open_rooms, free = 0, []  # bit r of open_rooms: some bin has room r
    for i in np.argsort(-length, kind="stable").tolist():
        n = int(length[i])
        fitting = open_rooms >> n
        if fitting:
            room = n + (fitting & -fitting).bit_length() - 1
            b = by_room[room].pop()
            if not by_room[room]:
                open_rooms ^= 1 << room
        else:
            room, b = capacity, len(free)
            free.append(capacity)
        place[i], offset[i] = b, capacity - room
        free[b] = room - n
        if room > n:
            by_room[room - n].append(b)
            open_rooms |= 1 << (room - n)
    return place, offset, np.array(free, np.int64)


def least_bins(length: np.ndarray, capacity: int) -> int:
    """Bins that no packing can do without, by dual feasible functions.

    For a limit e, items over capacity - e count as whole bins, items under e as
    nothing, and others by their length; for each divisor k, lengths are rounded to
    multiples of 1/k as Fekete and Schepers do.
    """
    counts = np.bincount(length, minlength=capacity + 1).astype(np.int64)
    size = np.arange(capacity + 1)
    total = np.cumsum(counts * size)
    many = np.cumsum(counts)
    e = np.arange(0, capacity // 2 + 1)
    whole = many[-1] - many[capacity - e]
    between = total[capacity - e] - np.where(e > 0, total[np.maximum(e - 1, 0)], 0)
    bound = int((whole - (-between // capacity)).max())
    for k in range(2, 20):
        exact = (size * (k + 1)) % capacity == 0
        value = np.where(exact, size * k, (size * (k + 1) // capacity) * capacity)
        bound = max(bound, -(-int((counts * value).sum()) // (k * capacity)))
    return bound


def pack(items: DataFrame, capacity: int = SEQUENCE) -> DataFrame:
    """Add ``sequence_id``, ``offset`` and ``certified`` to items with ``item`` and ``length``."""
    scratch = Scratch(items.sparkSession)
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in items.schema.fields)
    names = items.columns

    def fit(frame: DataFrame, turn: int) -> DataFrame:
        groups = max(1, -(-frame.count() // PIECES_PER_PARTITION))

        def run(group: pa.Table) -> pa.Table:
            length = group.column("length").to_numpy()
            place, offset, free = best_fit_decreasing(length, capacity)
            certified = len(free) <= least_bins(length, capacity)
            number = (turn << 48) + (group.column("group")[0].as_py() << 20) + place
            out = group.select(names)
            for name, values in (
                ("sequence_id", number),
                ("offset", offset),
                ("certified", np.full(len(place), certified)),
                ("settled", (free[place] == 0) | certified),
            ):
                out = out.append_column(name, pa.array(values))
            return out

        dealt = frame.select(*names, F.pmod(F.xxhash64("item", F.lit(turn)), F.lit(groups)).alias("group"))
        schema = f"{fields}, sequence_id long, offset long, certified boolean, settled boolean"
        return scratch.write(dealt.groupBy("group").applyInArrow(run, schema))

    def sequences(frame: DataFrame) -> int:
        return frame.where("offset = 0").count()

    whole = items.where(F.col("length") == capacity)
    done = whole.select(
        *names, (-1 - F.col("item")).alias("sequence_id"), F.lit(0).cast("long").alias("offset"), F.lit(True).alias("certified")
    )
    current = fit(items.where(F.col("length") < capacity), 0)
    # Every further round saves sequences, or ends the work.
    for turn in itertools.count(1):
        done = done.unionByName(current.where("settled").drop("settled"))
        current = current.where("not settled")
        before = sequences(current)
        if not before:
            break
        following = fit(current, turn)
        if sequences(following) >= before:
            break
        current = following
    return done.unionByName(current.drop("settled"))


def pack_documents(docs: DataFrame, vocabulary: str, with_ids: bool = False) -> DataFrame:
    """One row per piece of ``docs`` (doc_id, text), placed in a sequence."""
    items = Scratch(docs.sparkSession).write(pieces(docs, vocabulary, with_ids=with_ids))
    placed = pack(items.drop("ids"))
    if with_ids:
        placed = placed.join(items.select("item", "ids"), "item")
    return placed.drop("item")


def packed_sequences(spark, folder: str) -> DataFrame:
    """All documents in sequences of 1024 tokens; the vocabulary's folder is TOKENIZER_DIR."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))

"""Near-copies of documents by weighted minimum hashing of their shingle multisets.

Each distinct text gets a BagMinHash signature.  For every shingle, and every
level of its count, points of a Poisson process fall at hashed times on hashed
registers; a register keeps the earliest time.  Two texts agree in a register with
a probability equal to their weighted Jaccard similarity.  Levels are grouped in
doubling ranges, and a point in a range that a count fills only partly is placed
on one level of it, so large counts cost no more than their logarithm.  A text
draws no further points once all its registers hold earlier times.

Texts that agree in all registers of a band are candidates.  They are never paired
off row by row: texts that share bands are laid out side by side in blocks of a few
megabytes, and a task compares the texts of one block, keeping one link wherever two
groups meet.  Each group then meets one text outside it, and last come pairs of blocks
that still hold a band with texts of different groups.  Every link rests on the exact
overlap of the two multisets.

Defined results: a null text counts as empty; texts without words are never
copies; a text under five words has one shingle; exact copies (byte for byte)
always share a group; rows with a null id are grouped by their text too.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from posrisk.llm.components import connected_components
from posrisk.llm.tables import Scratch, chunk_table, map_chunks, unpack
from posrisk.llm.textarrays import chunks, mix, shingles, words

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS, ROWS = 26, 5
REGISTERS = BANDS * ROWS
#: Of 130 registers cut to two bits, two texts of similarity 0.8 agree in 110 on average; 85 is six deviations less.
LEAST_AGREEMENT = 85
#: Text that one block holds; a task compares two blocks at a time.
BLOCK_BYTES = 4 << 20
_DRAWS = 8
_DOC_SHIFT = np.uint64(44)


def _bags(doc: np.ndarray, shingle: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each document: document, 44-bit element and count."""
    keys, counts = np.unique(
        (doc.astype(np.uint64) << _DOC_SHIFT) | (shingle >> np.uint64(20)), return_counts=True
    )
    return (keys >> _DOC_SHIFT).astype(np.int64), keys & np.uint64((1 << 44) - 1), counts


def signatures(doc: np.ndarray, shingle: np.ndarray, n_docs: int) -> np.ndarray:
    """BagMinHash signatures, one row of register times per document."""
    owner, element, weight = _bags(doc, shingle)
    parts = []
    low = 0
    while len(owner):  # level ranges [0,1), [1,2), [2,4), [4,8), ...
        width = max(low, 1)
        parts.append((owner, mix(element + np.uint64(low << 44)), np.minimum(weight - low, width), np.full(len(owner), width)))
        low += width
        more = weight > low
        owner, element, weight = owner[more], element[more], weight[more]
    earliest = np.full(n_docs * REGISTERS, np.inf)
    if not parts:
        return earliest.reshape(n_docs, REGISTERS)
    owner, seed, filled, width = (np.concatenate(x) for x in zip(*parts, strict=True))
    time, drawn = np.zeros(len(owner)), 0
    while len(owner):
        draws = 1 if not drawn else _DRAWS
        steps = np.arange(drawn, drawn + draws, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        random = mix(seed[:, None] + steps)
        gaps = -np.log1p(-(random >> np.uint64(11)).astype(float) * 2.0**-53) / (width[:, None] * REGISTERS)
        gaps[:, 0] += time
        times = np.cumsum(gaps, axis=1)
        spread = mix(random)
        register = ((spread >> np.uint64(32)) * np.uint64(REGISTERS)) >> np.uint64(32)
        level = ((spread & np.uint64(0xFFFFFFFF)) * width[:, None].astype(np.uint64)) >> np.uint64(32)
        slot = owner[:, None] * REGISTERS + register.astype(np.int64)
        counts = (level.astype(np.int64) < filled[:, None]) & (times < earliest[slot])
        np.minimum.at(earliest, slot[counts], times[counts])
        limit = earliest.reshape(n_docs, REGISTERS).max(axis=1)
        time = times[:, -1]
        going = time < limit[owner]
        owner, seed, filled, width, time = owner[going], seed[going], filled[going], width[going], time[going]
        drawn += draws
    return earliest.reshape(n_docs, REGISTERS)


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per document: digest of the text, number of shingles, one key per band, signature cut to two bits."""
    place = np.arange(REGISTERS, dtype=np.uint64)
    for batch in batches:
        for chunk in chunks(batch.column(1)):
            n = chunk.n_docs
            owner, found = shingles(words(chunk), SHINGLE_WORDS)[::-1]
            size = np.bincount(owner, minlength=n)
            hashed = mix(signatures(owner, found, n).view(np.uint64) + place)
            bands = hashed.reshape(n, BANDS, ROWS)
            keys = np.zeros((n, BANDS), np.uint64)
            for k in range(ROWS):
                keys = mix(keys * np.uint64(31) + bands[:, :, k])
            two = np.zeros((n, 160), np.uint64)
            two[:, :REGISTERS] = hashed & np.uint64(3)
            packed = (two.reshape(n, 5, 32) << (np.arange(32, dtype=np.uint64) * np.uint64(2))).sum(axis=2, dtype=np.uint64)
            digests = [
                hashlib.blake2b(chunk.data[a:b], digest_size=16).digest()
                for a, b in zip(chunk.starts[:-1], chunk.starts[1:], strict=True)
            ]
            lists = lambda x: pa.ListArray.from_arrays(
                np.arange(0, x.size + 1, x.shape[1], dtype=np.int32), pa.array(x.view(np.int64).ravel())
            )
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(chunk.first, n), pa.array(digests, pa.binary()), pa.array(size, pa.int64()), lists(keys), lists(packed)],
                ["doc_id", "digest", "size", "bands", "bits"],
            )


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in chunks(batch.column("text")):
            digests = [
                hashlib.blake2b(chunk.data[a:b], digest_size=16).digest()
                for a, b in zip(chunk.starts[:-1], chunk.starts[1:], strict=True)
            ]
            rows = batch.slice(chunk.first, chunk.n_docs)
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(digests, pa.binary())], [*rows.schema.names, "text_digest"])


def _with_digest(frame: DataFrame) -> DataFrame:
    """Add ``text_digest``, the digest of the column ``text``."""
    schema = StructType([*frame.schema.fields, StructField("text_digest", BinaryType())])
    return frame.mapInArrow(_digests, schema)


def _similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of texts whose shingle multisets overlap enough: sum of minima over sum of maxima."""
    for batch in batches:
        low = 0
        while low < batch.num_rows:
            part = next(chunks(batch.column("text_a").slice(low)))
            rows = batch.slice(low, part.n_docs)
            low += part.n_docs
            bags = []
            for name in ("text_a", "text_b"):
                owners, found, first = [], [], 0
                for chunk in chunks(rows.column(name)):
                    shingle, owner = shingles(words(chunk), SHINGLE_WORDS)
                    owners.append(owner + first)
                    found.append(shingle)
                    first += chunk.n_docs
                owner, element, count = _bags(np.concatenate(owners), np.concatenate(found))
                bags.append(((owner.astype(np.uint64) << _DOC_SHIFT) | element, count))
            (a, count_a), (b, count_b) = bags
            _, in_a, in_b = np.intersect1d(a, b, assume_unique=True, return_indices=True)
            pair = (a[in_a] >> _DOC_SHIFT).astype(np.int64)
            n = rows.num_rows
            both = np.bincount(pair, np.minimum(count_a[in_a], count_b[in_b]), n)
            total = sum(np.bincount((x >> _DOC_SHIFT).astype(np.int64), c, n) for x, c in bags)
            close = both >= SIMILARITY * (total - both) - 1e-9
            yield pa.RecordBatch.from_arrays(
                [x.filter(pa.array(close)) for x in (rows.column("a"), rows.column("b"))], ["a", "b"]
            )


def _links(rows: pa.Table, border: int) -> tuple[list[int], list[int]]:
    """Links between texts that share a band, one wherever two parts meet.

    With a border, texts from it on are compared with those before it, else all with all.
    """
    n = rows.num_rows
    owners, found, first = [], [], 0
    for chunk in chunks(rows.column("text")):
        shingle, owner = shingles(words(chunk), SHINGLE_WORDS)
        owners.append(owner + first)
        found.append(shingle)
        first += chunk.n_docs
    owner, element, count = _bags(np.concatenate(owners), np.concatenate(found))
    names, place = np.unique(element, return_inverse=True)
    start = np.searchsorted(owner, np.arange(n + 1))
    size = np.bincount(owner, count, n)
    part = rows.column("part").combine_chunks().dictionary_encode().indices.to_numpy().copy()
    bits = rows.column("bits").combine_chunks().flatten().to_numpy().view(np.uint64).reshape(n, 5)
    bands = rows.column("bands").combine_chunks()
    holder = np.repeat(np.arange(n), bands.value_lengths().to_numpy())
    flat = bands.flatten().to_numpy()
    order = np.argsort(flat, kind="stable")
    low, high = (np.searchsorted(flat[order], flat, side) for side in ("left", "right"))
    own = np.searchsorted(holder, np.arange(n + 1))
    member = holder[order]
    weight = np.zeros(len(names), np.int64)
    left, right = [], []
    for i in range(border, n):
        others = np.concatenate([member[low[k] : high[k]] for k in range(own[i], own[i + 1])])
        others = np.unique(others[(others < (border or i)) & (part[others] != part[i])])
        others = others[np.minimum(size[others], size[i]) >= SIMILARITY * np.maximum(size[others], size[i])]
        differ = bits[others] ^ bits[i]
        differ = np.bitwise_count((differ | (differ >> np.uint64(1))) & np.uint64(0x5555555555555555)).sum(axis=1)
        others = others[differ <= REGISTERS - LEAST_AGREEMENT]
        if not len(others):
            continue
        mine = slice(start[i], start[i + 1])
        weight[place[mine]] = count[mine]
        lengths = start[others + 1] - start[others]
        at = np.arange(lengths.sum()) + np.repeat(start[others] - np.cumsum(lengths) + lengths, lengths)
        common = np.minimum(weight[place[at]], count[at])
        both = np.bincount(np.repeat(np.arange(len(others)), lengths), common, len(others))
        weight[place[mine]] = 0
        for j in others[both >= SIMILARITY * (size[i] + size[others] - both) - 1e-9]:
            if part[i] != part[j]:
                part[part == part[j]] = part[i]
                left.append(i)
                right.append(int(j))
    return left, right


def _compare(rows: pa.Table, chunk: int, others: dict) -> Iterator[pa.RecordBatch]:
    """Links inside a block, or between it and the block in the column ``other``."""
    border = 0
    if "other" in others and others["other"].is_valid:
        border = rows.num_rows
        rows = pa.concat_tables([rows, unpack(others["other"])])
    left, right = _links(rows, border)
    digest = rows.column("digest").combine_chunks()
    ends = [digest.take(pa.array(x, pa.int64())) for x in (left, right)]
    yield pa.RecordBatch.from_arrays(ends, ["a", "b"])


def _spans(rows: pa.Table, chunk: int, others: dict) -> Iterator[pa.RecordBatch]:
    """Each band of a block, with the smallest and largest part that its texts belong to."""
    bands = rows.column("bands").combine_chunks()
    part = rows.column("part").combine_chunks().take(bands.value_parent_indices())
    rank = pc.rank(part, tiebreaker="dense").to_numpy().astype(np.int64)
    flat = bands.flatten().to_numpy()
    order = np.lexsort((rank, flat))
    edge = np.flatnonzero(np.diff(flat[order])) + 1
    lowest, highest = order[np.r_[0, edge]], order[np.r_[edge, len(order)] - 1]
    yield pa.RecordBatch.from_arrays(
        [pa.array(np.full(len(lowest), chunk)), pa.array(flat[lowest]), part.take(pa.array(lowest)), part.take(pa.array(highest))],
        ["chunk", "band", "low", "high"],
    )


def near_copy_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Group near-copies: one row per row of ``docs``.

    Returns ``doc_id``, ``text_digest``, ``group_id`` (smallest id of the group),
    ``group_size`` and ``kept`` (the row with that id; of several rows with equal
    id and text all are marked).  ``block_bytes`` sets how much text is compared
    in one task; it does not change the result.
    """
    scratch = Scratch(docs.sparkSession)
    plain = docs.select(F.col(key).alias("doc_id"), F.col(text).alias("text"))
    sketch = scratch.write(
        plain.mapInArrow(_sketch, f"doc_id {plain.schema['doc_id'].dataType.simpleString()}, digest binary, size long, bands array<long>, bits array<long>")
    )
    texts = scratch.write(sketch.where("size > 0").groupBy("digest").agg(*(F.first(c).alias(c) for c in ("bands", "bits"))))
    member = texts.select("digest", F.explode("bands").alias("band"))
    shared = member.groupBy("band").agg(F.min("digest").alias("low"), F.count("*").alias("n")).where("n > 1")
    member = scratch.write(member.join(shared.select("band", "low"), "band"))
    known = member.groupBy("digest").agg(F.collect_set("band").alias("bands"), F.min("low").alias("place"))
    known = known.join(texts.select("digest", "bits"), "digest")
    source = _with_digest(plain).select(F.col("text_digest").alias("digest"), "text")
    source = source.join(known.select("digest"), "digest", "left_semi").dropDuplicates(["digest"])
    source = scratch.write(source.join(known, "digest"))

    def blocks(frame: DataFrame) -> DataFrame:
        """Chunks of texts, those that share bands side by side."""
        total = frame.agg(F.sum(F.octet_length("text"))).first()[0] or 0
        ordered = frame.repartitionByRange("place", "digest").sortWithinPartitions("place", "digest")
        return chunk_table(scratch, ordered.coalesce(total // block_bytes + 1).select("digest", "text", "bits", "bands", "part"))

    def verified(pairs: DataFrame) -> DataFrame:
        a = source.select(F.col("digest").alias("a"), F.col("text").alias("text_a"))
        b = source.select(F.col("digest").alias("b"), F.col("text").alias("text_b"))
        return scratch.write(pairs.join(a, "a").join(b, "b").mapInArrow(_similar, "a binary, b binary"))

    def mixed_bands(groups: DataFrame) -> DataFrame:
        """Members of the bands that still hold more than one group, with the group of each."""
        placed = member.select("band", "digest").join(groups.withColumnRenamed("node", "digest"), "digest", "left")
        placed = placed.select("band", "digest", F.coalesce("component", "digest").alias("part"))
        several = placed.groupBy("band").agg(F.min("part").alias("centre"), F.max("part").alias("y")).where("centre != y")
        return scratch.write(placed.join(several.select("band", "centre"), "band"))

    links = scratch.write(map_chunks(blocks(source.withColumn("part", F.col("digest"))), _compare, "a binary, b binary"))
    groups = connected_components(scratch, links)
    # One text of each group meets the text that names another group of the same band.
    meeting = mixed_bands(groups).where("part != centre").groupBy("part").agg(F.min(F.struct("centre", "digest")).alias("pair"))
    links = links.unionByName(verified(meeting.select(F.col("pair.digest").alias("a"), F.col("pair.centre").alias("b"))))
    groups = connected_components(scratch, links)

    apart = mixed_bands(groups).groupBy("digest").agg(F.first("part").alias("part"), F.collect_set("band").alias("bands"))
    table = blocks(source.drop("bands").join(apart, "digest"))
    spans = scratch.write(map_chunks(table, _spans, "chunk long, band long, low binary, high binary"))
    one, two = (spans.select("band", *(F.col(c).alias(f"{c}_{x}") for c in ("chunk", "low", "high"))) for x in "ab")
    facing = one.join(two, "band").where("chunk_a <= chunk_b and least(low_a, low_b) != greatest(high_a, high_b)")
    facing = facing.select(F.col("chunk_a").alias("chunk"), F.expr("nullif(chunk_b, chunk_a)").alias("with")).distinct()
    second = table.select(F.col("chunk").alias("with"), F.col("payload").alias("other"))
    facing = facing.join(second, "with", "left").join(table, "chunk").select("chunk", "payload", "other")
    more = map_chunks(facing, _compare, "a binary, b binary")
    groups = scratch.write(connected_components(scratch, links.unionByName(more)))

    rows = sketch.select("doc_id", F.col("digest").alias("text_digest"), (F.col("size") > 0).alias("has_words")).join(
        groups.select(F.col("node").alias("text_digest"), "component"), "text_digest", "left"
    )
    rows = rows.withColumn("component", F.when(F.col("has_words"), F.coalesce("component", "text_digest")))
    whole = rows.where("has_words").groupBy("component").agg(
        F.min("doc_id").alias("group_id"),
        F.count("*").alias("group_size"),
        F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_digest")).alias("lead"),
    )
    joined = rows.join(whole, "component", "left")
    return joined.select(
        "doc_id",
        "text_digest",
        F.when(F.col("has_words"), F.col("group_id")).otherwise(F.col("doc_id")).alias("group_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        F.expr("not has_words or (doc_id <=> lead.doc_id and text_digest = lead.text_digest)").alias("kept"),
    )


def drop_near_copies(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One document of each group of near-copies, with all its columns; texts without words all stay."""
    kept = near_copy_groups(docs, key, text).where("kept").groupBy("doc_id", "text_digest").agg(F.count("*").alias("copies"))
    kept = kept.select(F.col("doc_id").alias("kept_id"), F.col("text_digest").alias("kept_digest"), "copies")
    named = docs.select(F.struct("*").alias("row"), F.col(text).alias("text"))
    known = _with_digest(named).drop("text")
    found = known.join(
        kept, (known.text_digest == kept.kept_digest) & F.col(f"row.`{key}`").eqNullSafe(kept.kept_id)
    )
    empty = F.coalesce(F.trim(F.col(f"row.`{text}`")), F.lit("")) == ""
    single = found.where((F.col("copies") == 1) | empty).select("row.*")
    several = found.where((F.col("copies") > 1) & ~empty).dropDuplicates(["kept_id", "kept_digest"]).select("row.*")
    return single.unionByName(several)


def near_copies(spark, folder: str) -> DataFrame:
    """Group of near-copies of every document of ``documents``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return near_copy_groups(docs).drop("text_digest")

"""Benchmark items that stand in documents, found with DataFrame functions only.

Documents and items are sequences of five-word shingles.  A window as long as an item
can only be similar enough if enough of its places hold shingles of some item of this
length.  Moving such a window on to its first such place keeps them all, so the windows
that start there, with enough of them in reach, are all that matter.

Each of these windows gets a SimHash fingerprint of 128 bits.  Fingerprints are cut into
eight blocks, so two within the Hamming radius differ in at most an eighth of it in some
block.  Items are entered under every such value of each block and windows under their own,
which brings together all pairs within the radius.  These are compared bit by bit, and the
exact weighted similarity of their shingle multisets decides.

Defined results: null texts count as empty; items under five words prove no leak and
are never found; a document shorter than an item is compared as a whole; repeated
rows are reported one by one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from posrisk.llm.tables import Scratch

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: At similarity 0.8 fingerprints differ in 19 of 128 bits on average, with a deviation of 4.
RADIUS = 31
BLOCKS, BLOCK_BITS = 8, 16
#: Changes of a block that differs in at most an eighth of the radius.
NEAR_MASKS = [m for m in range(1 << BLOCK_BITS) if m.bit_count() <= RADIUS // BLOCKS]
#: Texts to read again are picked out by so many bits of their key: at most a million values.
PICK_BITS = 20
#: Item shingles are broadcast up to this number (16 MB), and joined by shuffling beyond it.
BROADCAST_SHINGLES = 1_000_000


def _shingles(text: str) -> Column:
    """Hashes of all runs of five words of a column."""
    words = F.filter(F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), r"\s+"), lambda w: w != "")

    def hashed(w: Column) -> Column:
        places = F.sequence(F.lit(0), F.size(w) - SHINGLE_WORDS)
        return F.when(
            F.size(w) >= SHINGLE_WORDS, F.transform(places, lambda i: F.xxhash64(*(w[i + k] for k in range(SHINGLE_WORDS))))
        ).otherwise(F.array().cast("array<bigint>"))

    # The words are computed once and bound to a name, not once per place.
    return F.transform(F.array(words), hashed)[0]


def _fingerprint(shingles: Column) -> Column:
    """SimHash as two 64-bit numbers: each bit is the majority of this bit over all shingles."""

    def majority(hashes: Column) -> Column:
        bits = F.transform(
            F.sequence(F.lit(0), F.lit(63)),
            lambda b: F.aggregate(hashes, F.lit(0), lambda n, h: n + F.call_function("getbit", h, b).cast("int")),
        )
        set_bits = F.transform(
            bits,
            lambda n, b: F.when(n * 2 > F.size(hashes), F.call_function("shiftleft", F.lit(1).cast("long"), b)).otherwise(
                F.lit(0).cast("long")
            ),
        )
        return F.aggregate(set_bits, F.lit(0).cast("long"), lambda x, y: x.bitwiseOR(y))

    return F.array(majority(shingles), majority(F.transform(shingles, lambda h: F.xxhash64(h))))


def _blocks(fingerprint: str) -> Column:
    """Number and value of each 16-bit block."""
    value = lambda i: F.shiftrightunsigned(F.col(fingerprint)[i // 4], 16 * (i % 4)).bitwiseAND((1 << BLOCK_BITS) - 1)
    return F.array(*(F.struct(F.lit(i).alias("n"), value(i).cast("int").alias("value")) for i in range(BLOCKS)))


def _distance(a: str, b: str) -> Column:
    return reduce(lambda x, y: x + y, (F.bit_count(F.col(a)[i].bitwiseXOR(F.col(b)[i])) for i in range(2)))


def _starts(places: Column, size: Column, m: Column) -> Column:
    """Starts of the windows of ``m`` shingles in which enough of the ascending ``places`` lie."""
    reach = F.least(size, m)
    # Similarity x/(w+m-x) >= s needs x >= s(w+m)/(1+s) shared shingles.
    needed = F.ceil((reach + m) * F.lit(SIMILARITY / (1 + SIMILARITY)) - F.lit(1e-6)).cast("int")
    full = F.filter(places, lambda p, i: F.get(places, i + needed - 1) < p + m)
    return F.array_distinct(F.transform(full, lambda p: F.least(p, size - reach)))


def _similarity(a: str, b: str) -> Column:
    """Weighted Jaccard similarity of two multisets."""
    count = lambda where, x: F.size(F.filter(F.col(where), lambda y: y == x))
    both = F.aggregate(
        F.array_intersect(a, b), F.lit(0), lambda n, x: n + F.least(count(a, x), count(b, x))
    )
    return both / (F.size(a) + F.size(b) - both)


def find_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Items (item_id, text) found in ``docs`` (doc_id, text).

    Returns ``doc_id``, ``text_key`` (MD5 of the text), ``item_id``, ``start_word`` of
    the most similar window and ``similarity``.
    """
    scratch = Scratch(docs.sparkSession)
    bench = items.select("item_id", _shingles("text").alias("item")).where("size(item) > 0").distinct()
    bench = scratch.write(bench.withColumn("m", F.size("item")).withColumn("print", _fingerprint(F.col("item"))))
    marks = bench.select("m", F.explode("item").alias("shingle")).distinct()
    if marks.count() <= BROADCAST_SHINGLES:
        marks = F.broadcast(marks)

    keyed = docs.select(F.md5(F.coalesce("text", F.lit("")).cast("binary")).alias("text_key"), "doc_id", "text")
    places = keyed.select("text_key", _shingles("text").alias("all")).select(
        "text_key", F.size("all").alias("size"), F.posexplode("all").alias("p", "shingle")
    )
    # Copies of a text have the same places, so the sets stay as small as one text.
    hits = places.join(marks, "shingle").groupBy("text_key", "size", "m").agg(F.array_sort(F.collect_set("p")).alias("places"))
    starts = hits.select("text_key", "m", F.explode(_starts(F.col("places"), F.col("size"), F.col("m"))).alias("start"))
    starts = scratch.write(starts)

    # Only texts with such a window are moved, once per distinct text.
    pick = F.conv(F.substring("text_key", 1, PICK_BITS // 4), 16, 10).cast("int")
    picked = F.broadcast(starts.select(pick.alias("pick")).distinct())
    texts = keyed.select("text_key", "text", pick.alias("pick")).join(picked, "pick", "left_semi")
    texts = texts.dropDuplicates(["text_key"]).select("text_key", _shingles("text").alias("all"))
    windows = starts.join(texts, "text_key").select(
        "text_key", "m", "start", F.slice("all", F.col("start") + 1, F.col("m")).alias("window")
    )
    windows = scratch.write(windows.withColumn("print", _fingerprint(F.col("window"))))
    left = windows.select("text_key", "m", "start", F.col("print").alias("x"), F.explode(_blocks("print")).alias("block"))
    near = bench.select("item_id", "m", F.col("print").alias("y"), F.explode(_blocks("print")).alias("own"))
    near = near.select("item_id", "m", "y", "own", F.explode(F.lit(NEAR_MASKS)).alias("mask"))
    near = near.select(
        "item_id", "m", "y", F.struct(F.col("own.n").alias("n"), F.col("own.value").bitwiseXOR(F.col("mask")).alias("value")).alias("block")
    )
    close = (
        left.join(near.hint("merge"), ["m", "block"])  # thousands of rows an item: too many to broadcast
        .where(_distance("x", "y") <= RADIUS)
        .select("text_key", "m", "start", "item_id")
        .distinct()
    )
    judged = (
        close.join(windows.select("text_key", "m", "start", "window"), ["text_key", "m", "start"])
        .join(bench.select("item_id", "m", "item"), ["item_id", "m"])
        .withColumn("similarity", _similarity("window", "item"))
        .where(F.col("similarity") >= SIMILARITY)
    )
    best = judged.groupBy("text_key", "item_id").agg(
        F.max(F.struct("similarity", (-F.col("start")).alias("back"))).alias("best")
    )
    return keyed.select("doc_id", "text_key").join(best, "text_key").select(
        "doc_id", "text_key", "item_id", (-F.col("best.back")).alias("start_word"), "best.similarity"
    )


def drop_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that hold no item, with all their columns."""
    leaks = find_leaks(docs.select("doc_id", "text"), items).select("text_key").distinct()
    key = F.md5(F.coalesce("text", F.lit("")).cast("binary"))
    named = docs.select(F.struct("*").alias("row"), key.alias("text_key"))
    return named.join(leaks, "text_key", "left_anti").select("row.*")


def benchmark_leaks(spark, folder: str) -> DataFrame:
    """Documents of ``documents`` that hold items of ``benchmark``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return find_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet")).drop("text_key")

"""Shards of near equal size, cut at sampled splitters.

Records are put in the order of a hash of their text, so equal texts stand together.
A sample of that order, weighted by record size, gives splitters at its quantiles, and
the records between two splitters are one range.  A range that still holds too many
records, such as the copies of one text, is subdivided by record key.  Every range is
then small enough for one task, whatever the number of shards.

Ranges are numbered in order, and running sums over them place every record at an exact
byte position.  A shard takes the records whose middle lies in its share of the bytes.
Sampling therefore decides how the work is dealt out, and never how equal the shards are:
each differs from the mean by less than the records, or the small group of equal texts,
at its two ends.

Defined results: a null text counts as empty; records that are equal in every column are
all kept, in any order; an empty table has no shards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from posrisk.llm.tables import Scratch

ROWS_PER_RANGE = 500_000
SAMPLES_PER_RANGE = 64
RECORD_OVERHEAD = 16


def sampled_splitters(records: DataFrame, order: str, size: str, ranges: int, samples: int = SAMPLES_PER_RANGE) -> list[int]:
    """Ascending values of ``order`` that cut the records into about ``ranges`` parts of equal size.

    A record is drawn with a chance in proportion to its size; one that is larger than a
    whole step counts several times.  A value that fills more than one part by itself gets
    a part of its own.  The sample, and with it the sorted list, has about ``samples`` rows
    for each range.
    """
    total = records.agg(F.sum(size)).first()[0] or 0
    step = max(1, total // (ranges * samples))
    drawn = F.floor(F.col(size) / F.lit(step) + F.rand(42)).cast("long")
    sample = records.select(order, drawn.alias("n")).groupBy(order).agg(F.sum("n").alias("n")).where("n > 0")
    upto = Window.orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    weight = F.sum("n").over(Window.partitionBy())
    part = lambda x: F.floor(x * F.lit(ranges) / weight)
    placed = sample.withColumn("upto", F.sum("n").over(upto)).select(
        order, (part(F.col("upto")) - part(F.col("upto") - F.col("n"))).alias("cuts")
    )
    value = F.col(order)
    alone = (F.col("cuts") > 1) & (value < F.lit((1 << 63) - 1))
    cuts = placed.where("cuts > 0").select(F.explode(F.when(alone, F.array(value, value + 1)).otherwise(F.array(value))))
    return sorted({row[0] for row in cuts.collect()})


def range_number(value: Column, splitters: list[int]) -> Column:
    """How many of the ascending splitters are at most ``value``, by binary search."""
    if not splitters:
        return F.lit(0)
    bounds = F.lit(splitters)
    steps = F.lit([1 << k for k in reversed(range(len(splitters).bit_length()))])
    return F.aggregate(
        steps, F.lit(0), lambda at, step: F.when(F.get(bounds, at + step - 1) <= value, at + step).otherwise(at)
    )


def shard_records(
    docs: DataFrame,
    shards: int = 40,
    key: str = "doc_id",
    text: str = "text",
    whole_groups: float = 0.02,
    rows_per_range: int = ROWS_PER_RANGE,
) -> DataFrame:
    """Deal all records to ``shards`` shards of near equal size, with a gapless ``slot`` in each.

    Equal texts share a shard if together they take at most ``whole_groups`` of one; larger
    groups are cut where a shard is full.  Returns ``key``, ``size`` (UTF-8 bytes of the text
    plus 16), ``text_crc32``, ``shard`` and ``slot``.
    """
    scratch = Scratch(docs.sparkSession)
    content = F.coalesce(F.col(text), F.lit(""))
    records = scratch.write(
        docs.select(
            F.col(key).alias("key"),
            (F.octet_length(content) + F.lit(RECORD_OVERHEAD)).cast("long").alias("size"),
            F.crc32(content).alias("text_crc32"),
            F.xxhash64(content).alias("order"),
            F.monotonically_increasing_id().alias("row"),
        )
    )
    rows, total = records.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    ranges = max(shards, -(-rows // rows_per_range))
    splitters = sampled_splitters(records.select("key", "order", "size"), "order", "size", ranges)
    ranged = records.withColumn("range", range_number(F.col("order"), splitters))

    # One row per range at most, and ranges are counted above, so both tables below are small.
    overfull = ranged.groupBy("range").count().where(F.col("count") > 2 * rows_per_range)
    slices = overfull.select("range", F.ceil(F.col("count") / rows_per_range).alias("slices"))
    spread = F.xxhash64("key", F.when(F.col("key").isNull(), F.col("row")))
    ranged = ranged.join(F.broadcast(slices), "range", "left").withColumn(
        "slice", F.coalesce(F.pmod(spread, F.col("slices")), F.lit(0))
    )
    parts = ranged.groupBy("range", "slice").agg(F.count("*").alias("part_rows"), F.sum("size").alias("part_size"))
    earlier = Window.orderBy("range", "slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select(
        "range",
        "slice",
        F.coalesce(F.sum("part_rows").over(earlier), F.lit(0)).alias("rows_before"),
        F.coalesce(F.sum("part_size").over(earlier), F.lit(0)).alias("size_before"),
    )

    inside = Window.partitionBy("range", "slice").orderBy("order", "key", "row")
    group = Window.partitionBy("range", "slice", "order")
    placed = (
        ranged.withColumn("number", F.row_number().over(inside))
        .withColumn("end", F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("group_end", F.max("end").over(group))
        .withColumn("group_size", F.sum("size").over(group))
        .join(F.broadcast(starts), ["range", "slice"])
    )
    whole = F.col("group_size") * F.lit(shards) <= F.lit(int(total * whole_groups))
    end = F.when(whole, F.col("group_end")).otherwise(F.col("end")) + F.col("size_before")
    middle = 2 * end - F.when(whole, F.col("group_size")).otherwise(F.col("size"))
    shard = F.expr("doubled_middle * shards div doubled_total")
    numbered = scratch.write(
        placed.withColumns(
            {"doubled_middle": middle, "shards": F.lit(shards).cast("long"), "doubled_total": F.lit(2 * total)}
        ).select(
            "key",
            "size",
            "text_crc32",
            F.least(shard, F.lit(shards - 1)).cast("int").alias("shard"),
            (F.col("rows_before") + F.col("number")).alias("place"),
        )
    )
    first = numbered.groupBy("shard").agg(F.min("place").alias("first"))
    return numbered.join(F.broadcast(first), "shard").select(
        F.col("key").alias(key), "size", "text_crc32", "shard", (F.col("place") - F.col("first")).alias("slot")
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 40 shards of near equal bytes, ready to be written one file set per shard."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return shard_records(docs).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )

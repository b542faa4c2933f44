"""How far the words of each source depart from its language, and from the other sources.

Only terms in enough documents count.  They are found by refining prefixes: the first pass
counts short terms whole and longer ones by their first bytes, and each further pass only
looks at terms whose prefix so far stands in enough documents, at four times the length,
until no such prefix is left.  A rare long term is thus never sent or stored; it ends with
its rare prefix.  Surviving prefixes reach the tasks as a bitmap of fixed size.  Prefixes
that share a bit survive together, which costs a little work and changes no result, since
whole terms are counted exactly.

Each source, and each language as a whole, gives every kept term a share of a thousand
million, with one added to each count.  The departure of share p from share q is
(p - q)^2 / q, rounded down.  Between two sources it is summed over all kept terms.  Terms
that neither or only one of them uses have few distinct shares, so they are summed from
counts of these; only terms that both use are paired.

Defined results: null texts, languages and sources count as empty; repeated rows count each
time; a source without terms still has a row for every other source of its language; an
empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from posrisk.llm.tables import Scratch
from posrisk.llm.textarrays import chunks, lower, mix, prefix_hashes, span_hashes, words

LEAST_DOCUMENTS = 3
MOST_TERMS = 200
FIRST_PREFIX, LONGER = 8, 4
CHUNK_BYTES = 2 << 20
#: Bits of the prefix bitmap: 8 MB.
PREFIX_BITS = 26

_LETTERS = np.zeros(256, bool)
_LETTERS[97:123] = True
_LETTERS[128:] = True


def _spans(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.Array:
    """The bytes between each start and end as strings."""
    size = end - start
    ends = np.cumsum(size)
    at = np.repeat(start - (ends - size), size) + np.arange(ends[-1] if len(ends) else 0)
    offsets = np.concatenate([[0], ends]).astype(np.int32)
    return pa.StringArray.from_buffers(len(size), pa.py_buffer(offsets), pa.py_buffer(data[at].tobytes()))


def _count(key: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per distinct key: the place of its first use, its uses, and the documents with it (``doc`` ascends)."""
    if not len(key):
        return (np.zeros(0, np.int64),) * 3
    order = np.argsort(key, kind="stable")
    key, doc = key[order], doc[order]
    fresh = np.ones(len(key), bool)
    fresh[1:] = key[1:] != key[:-1]
    first = np.flatnonzero(fresh)
    fresh[1:] |= doc[1:] != doc[:-1]
    return order[first], np.diff(first, append=len(key)), np.add.reduceat(fresh.astype(np.int64), first)


def _term_counter(above: int, upto: int, alive: np.ndarray | None) -> Callable:
    """Counts terms of over ``above`` bytes whose prefix of that length is alive.

    Terms of at most ``upto`` bytes are counted whole, longer ones by their prefix.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            language, source = (batch.column(c).to_numpy().view(np.uint64) for c in ("lang", "source"))
            for chunk in chunks(batch.column("text"), CHUNK_BYTES):
                found = words(chunk, _LETTERS)
                use = np.flatnonzero(found.end - found.start > above)
                start, end, doc = found.start[use], found.end[use], found.doc[use] + chunk.first
                data = lower(chunk.data)
                sums = prefix_hashes(data)
                if alive is not None:
                    bit = (mix(span_hashes(sums, start, start + above) + language[doc]) >> np.uint64(64 - PREFIX_BITS)).astype(np.int64)
                    kept = (alive[bit >> 3] >> (bit & 7).astype(np.uint8)) & 1 == 1
                    start, end, doc, use = start[kept], end[kept], doc[kept], use[kept]
                whole = end - start <= upto
                first, uses, docs = _count(mix(found.hash[use[whole]] + source[doc[whole]]), doc[whole])
                at = np.flatnonzero(whole)[first]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(language[doc[at]].view(np.int64)),
                        pa.array(source[doc[at]].view(np.int64)),
                        _spans(data, start[at], end[at]),
                        pa.nulls(len(at), pa.int64()),
                        pa.array(uses),
                        pa.array(docs),
                    ],
                    ["lang", "source", "term", "prefix", "uses", "docs"],
                )
                start, doc = start[~whole], doc[~whole]
                key = mix(span_hashes(sums, start, start + upto) + language[doc])
                first, uses, docs = _count(key, doc)
                none = pa.nulls(len(first), pa.int64())
                prefix = pa.array(key[first].view(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [none, none, none.cast(pa.string()), prefix, pa.array(uses), pa.array(docs)],
                    ["lang", "source", "term", "prefix", "uses", "docs"],
                )

    return run


def _bitmap(prefixes: DataFrame) -> np.ndarray | None:
    """One bit for the first bits of every prefix, or None without prefixes."""
    place = F.shiftrightunsigned("prefix", 64 - PREFIX_BITS) + 1
    rows = (
        prefixes.groupBy(F.bitmap_bucket_number(place).alias("bucket"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
        .collect()
    )
    if not rows:
        return None
    size = len(rows[0].bits)
    out = np.zeros((1 << PREFIX_BITS) // 8, np.uint8)
    for bucket, bits in rows:
        out[(bucket - 1) * size : bucket * size] = np.frombuffer(bits, np.uint8)
    return out


def frequent_terms(scratch: Scratch, docs: DataFrame, least: int = LEAST_DOCUMENTS) -> DataFrame:
    """Uses of every term that stands in at least ``least`` documents of its language.

    ``docs`` has ``text`` and the 64-bit keys ``lang`` and ``source``; a source in two languages
    has two keys.  Returns ``lang``, ``source``, ``term``, its ``uses`` there and its
    ``lang_uses`` in the whole language.
    """
    schema = "lang long, source long, term string, prefix long, uses long, docs long"
    whole, above, upto, alive = None, 0, FIRST_PREFIX, None
    while whole is None or alive is not None:
        counted = scratch.write(
            docs.mapInArrow(_term_counter(above, upto, alive), schema)
            .groupBy("lang", "source", "term", "prefix")
            .agg(F.sum("uses").alias("uses"), F.sum("docs").alias("docs"))
        )
        terms = counted.where("term is not null").drop("prefix")
        whole = terms if whole is None else whole.unionByName(terms)
        alive = _bitmap(counted.where(F.col("prefix").isNotNull() & (F.col("docs") >= least)))
        above, upto = upto, upto * LONGER
    kept = (
        whole.groupBy("lang", "term")
        .agg(F.sum("uses").alias("lang_uses"), F.sum("docs").alias("docs"))
        .where(F.col("docs") >= least)
        .drop("docs")
    )
    return scratch.write(whole.drop("docs").join(kept, ["lang", "term"]))


def _share(uses: Column | str, total: str, vocabulary: str) -> Column:
    """Share of a term in parts per thousand million, from 1 on; exact for counts of any size."""
    whole = "decimal(19,0)"
    parts = F.call_function(
        "div",
        (F.col(uses) if isinstance(uses, str) else uses).cast(whole) * F.lit(10**9).cast("decimal(10,0)")
        + F.lit(10**9).cast("decimal(10,0)"),
        F.greatest(F.col(total) + F.col(vocabulary), F.lit(1)).cast(whole),
    )
    return parts + 1


def _departure(p: str, q: str) -> Column:
    gap = F.col(p) - F.col(q)
    return F.call_function("div", gap * gap, F.col(q))


def audit_sources(
    docs: DataFrame,
    text: str = "text",
    lang: str = "lang",
    source: str = "source",
    least: int = LEAST_DOCUMENTS,
    most_terms: int = MOST_TERMS,
) -> DataFrame:
    """Departures of each source: from every other source of its language, and term by term.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``.  In part 'pair' the
    item is another source; in part 'term' it is one of up to ``most_terms`` terms that the
    source uses more than its language does.
    """
    scratch = Scratch(docs.sparkSession)
    filled = docs.select(
        F.coalesce(F.col(lang), F.lit("")).alias("lang_name"), F.coalesce(F.col(source), F.lit("")).alias("name"), F.col(text).alias("text")
    ).withColumns({"lang": F.xxhash64("lang_name"), "source": F.xxhash64("lang_name", "name")})
    cells = frequent_terms(scratch, filled.select("lang", "source", "text"), least)
    languages = (
        cells.select("lang", "term", "lang_uses").distinct().groupBy("lang")
        .agg(F.count("*").alias("vocabulary"), F.sum("lang_uses").alias("lang_total"))
    )
    used = cells.groupBy("source").agg(F.count("*").alias("terms"), F.sum("uses").alias("total"))
    groups = scratch.write(
        filled.drop("text").distinct()
        .join(languages, "lang", "left")
        .join(used, "source", "left")
        .na.fill(0)
        .withColumn("unused", _share(F.lit(0), "total", "vocabulary"))
    )
    shares = scratch.write(
        cells.join(groups.select("source", "total", "vocabulary", "lang_total"), "source").select(
            "lang",
            "source",
            "term",
            _share("uses", "total", "vocabulary").alias("p"),
            _share("lang_uses", "lang_total", "vocabulary").alias("q"),
        )
    )

    one = groups.select("lang", "source", "vocabulary", F.col("terms").alias("terms_p"), F.col("unused").alias("unused_p"))
    other = groups.select("lang", F.col("source").alias("item"), F.col("terms").alias("terms_q"), F.col("unused").alias("unused_q"))
    levels = scratch.write(shares.groupBy("lang", "source", "p").agg(F.count("*").alias("n")))
    theirs = levels.select("lang", F.col("source").alias("item"), F.col("p").alias("q"), "n")
    # Each two sources meet once per term that both use; the counts then serve both directions.
    partner = shares.select("lang", "term", F.col("source").alias("item"), F.col("p").alias("q"))
    half = (
        shares.drop("q").join(partner, ["lang", "term"]).where("source < item")
        .groupBy("source", "item", "p", "q").agg(F.count("*").alias("n"))
    )
    half = scratch.write(half)
    both = half.unionByName(half.select(F.col("item").alias("source"), F.col("source").alias("item"), F.col("q").alias("p"), F.col("p").alias("q"), "n"))
    # Every term counts as unused by both at first; the other rows correct that where it is used.
    parts = [
        one.join(other, "lang").withColumn(
            "value", (F.col("vocabulary") - F.col("terms_p") - F.col("terms_q")) * _departure("unused_p", "unused_q")
        ),
        levels.join(other, "lang").withColumn("value", F.col("n") * _departure("p", "unused_q")),
        theirs.join(one, "lang").withColumn("value", F.col("n") * _departure("unused_p", "q")),
        both.join(one, "source").join(other.drop("lang"), "item").withColumn(
            "value",
            F.col("n")
            * (
                _departure("p", "q")
                - _departure("p", "unused_q")
                - _departure("unused_p", "q")
                + _departure("unused_p", "unused_q")
            ),
        ),
    ]
    pairs = None
    for part in parts:
        rows = part.where("source != item").select("source", "item", "value")
        pairs = rows if pairs is None else pairs.unionByName(rows)
    names = groups.select(F.col("source").alias("item"), F.col("name").alias("item_name"))
    pairs = pairs.groupBy("source", "item").agg(F.sum("value").alias("value")).join(names, "item")
    terms = shares.where("p > q").select("source", F.col("term").alias("item_name"), _departure("p", "q").alias("value"))

    best = F.row_number().over(Window.partitionBy("source").orderBy(F.col("value").desc(), "item_name"))
    ranked = pairs.drop("item").withColumns({"rank": best, "part": F.lit("pair")}).unionByName(
        terms.withColumn("rank", best).where(F.col("rank") <= most_terms).withColumn("part", F.lit("term"))
    )
    return ranked.join(groups.select("source", "lang_name", "name"), "source").select(
        F.col("lang_name").alias("lang"), F.col("name").alias("source"), "part", F.col("item_name").alias("item"), "value", "rank"
    )


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """Audit of all documents: which sources, and which of their words, stand out in each language."""
    return audit_sources(spark.read.parquet(f"{folder}/documents.parquet"))

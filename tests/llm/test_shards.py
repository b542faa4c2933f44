"""Shards: nothing lost, near equal sizes, gapless slots, copies kept together, on made-up rows."""

import random
import zlib
from collections import Counter, defaultdict

import pytest

from posrisk.llm.shards import document_shards, range_number, sampled_splitters, shard_records


def check(rows, texts, shards, largest):
    """All laws of a result for the texts by key; ``largest`` is the most that one end of a shard may be off."""
    assert Counter(r.doc_id for r in rows) == Counter(k for k, _ in texts)
    by_key = dict(texts)
    load, slots = Counter(), defaultdict(list)
    for r in rows:
        data = (by_key[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(data) + 16, zlib.crc32(data))
        load[r.shard] += r.size
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    mean = sum(load.values()) / shards
    assert set(load) <= set(range(shards)) and all(abs(load[s] - mean) <= largest for s in range(shards))


@pytest.mark.parametrize("rows_per_range", [500_000, 40])
def test_equal_sizes_with_a_hot_text(spark, rows_per_range):
    rng = random.Random(4)
    texts = [(i, "x" * rng.choice([0, 5, 80, 300]) + str(i) + "é") for i in range(900)]
    texts += [(1000 + i, "copied text") for i in range(450)] + [(2000 + i, f"twice {i % 50}") for i in range(100)]
    texts += [(3000, None), (3001, ""), (3002, "long " * 150)]
    docs = spark.createDataFrame(texts, "doc_id long, text string").repartition(7)
    rows = shard_records(docs, 8, rows_per_range=rows_per_range).collect()
    check(rows, texts, 8, largest=800)
    homes = defaultdict(set)
    for r in rows:
        if 2000 <= r.doc_id < 3000:
            homes[r.text_crc32].add(r.shard)
    if rows_per_range > 1000:
        assert all(len(s) == 1 for s in homes.values())


def test_all_documents_by_bytes(spark, sf0001):
    texts = [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()]
    rows = document_shards(spark, sf0001).collect()
    check(rows, texts, 40, largest=max(len((t or "").encode()) for _, t in texts) + 16)
    assert {(r.law, r.grown_shard) for r in rows} == {("bytes", None)}


def test_odd_rows(spark):
    rows = [(None, None, 1), (None, None, 1), (1, "same", 1), (1, "same", 1), (2, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard int")
    got = shard_records(docs, 3).collect()
    assert Counter(r.doc_id for r in got) == Counter(r[0] for r in rows)
    assert len({(r.shard, r.slot) for r in got}) == 5
    assert shard_records(docs.limit(0), 3).count() == 0


def test_splitters_follow_size_and_isolate_heavy_values(spark):
    rows = [(i, 1) for i in range(1000)] + [(500, 1)] * 1000
    records = spark.createDataFrame(rows, "order long, size long")
    cuts = sampled_splitters(records, "order", "size", 10)
    assert cuts == sorted(set(cuts)) and {500, 501} <= set(cuts)
    found = records.withColumn("part", range_number(records["order"], cuts)).collect()
    assert all(r.part == sum(c <= r.order for c in cuts) for r in found)
    lone = Counter(r.part for r in found)
    assert max(n for p, n in lone.items() if p != sum(c <= 500 for c in cuts)) < 300

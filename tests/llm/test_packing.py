"""Packed sequences: exact ids, full coverage of every document and few sequences."""

import os
import random
import zlib
from collections import defaultdict
from itertools import product

import numpy as np
import pytest

from posrisk.llm import packing
from posrisk.llm.packing import END_ID, best_fit_decreasing, least_bins, pack_documents


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def test_round_trip(spark, sf0001, vocabulary):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(vocabulary.replace(".tiktoken", ".json"))
    tokenizer.encode_special_tokens = True
    rng = random.Random(1)
    marks = [" ", " ", "  ", "\n", "a", "é", "'s", "　", " ", "9", "漢", ".", "\t", " \n", "\x1f", "ß"]
    texts = [r.text for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()]
    texts += [None, "", "x " * 1023, "x " * 1024, "<|endoftext|>"] + ["".join(rng.choices(marks, k=40)) for _ in range(300)]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, piece int")
    rows = pack_documents(docs, vocabulary, with_ids=True).collect()
    parts, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        assert len(r.ids) == r.length <= 1024 and r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes())
        parts[r.doc_id].append((r.piece, r.start, r.ids))
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, text in enumerate(texts):
        want = tokenizer.encode(text or "", add_special_tokens=False).ids + [END_ID]
        found = sorted(parts[i])
        assert [x for _, _, ids in found for x in ids] == want
        assert [p for p, _, _ in found] == list(range(-(-len(want) // 1024)))
        assert [s for _, s, _ in found] == list(np.cumsum([0] + [len(x) for _, _, x in found])[:-1])
    for spans in sequences.values():
        end = 0
        for offset, length in sorted(spans):
            assert offset == end
            end += length
        assert end <= 1024
    assert len(sequences) <= 1.01 * sum(r.length for r in rows) / 1024 + 1
    assert pack_documents(docs.limit(0), vocabulary).count() == 0


def fewest(lengths, capacity):
    """Smallest number of bins by trying every assignment."""
    for n in range(1, len(lengths) + 1):
        for bins in product(range(n), repeat=len(lengths)):
            if max(sum(x for x, b in zip(lengths, bins, strict=True) if b == k) for k in range(n)) <= capacity:
                return n
    return 0


def test_bound_never_exceeds_the_optimum():
    rng = np.random.default_rng(0)
    tight = 0
    for _ in range(60):
        lengths = rng.integers(1, 13, 6)
        best, bound = fewest(lengths.tolist(), 12), least_bins(lengths, 12)
        assert bound <= best <= len(best_fit_decreasing(lengths, 12)[2])
        tight += bound == best
    assert tight > 50


def test_rounds_go_on_while_they_save_sequences(spark, monkeypatch):
    """Made-up lengths in many small groups: several rounds, and never two pieces in one place."""
    monkeypatch.setattr(packing, "PIECES_PER_PARTITION", 12)
    rng = random.Random(9)
    items = spark.createDataFrame([(i, rng.randint(200, 500)) for i in range(600)], "item long, length long")
    rows = packing.pack(items).collect()
    held = defaultdict(list)
    for r in rows:
        held[r.sequence_id].append((r.offset, r.length))
    assert len(rows) == 600
    for parts in held.values():
        parts.sort()
        assert [a for a, _ in parts] == [sum(n for _, n in parts[:i]) for i in range(len(parts))]
        assert sum(n for _, n in parts) <= 1024
    assert max(r.sequence_id >> 48 for r in rows) >= 3

"""Repeated byte strings against a direct search over small texts."""

import hashlib
import random
import re

import pytest

from posrisk.llm.repeats import remove_repeats


def expected(texts, length, keep):
    """Look up every string of the length in a dictionary of all its places."""
    raw = [(t or "").encode() for t in texts]
    places = {}
    for d, b in enumerate(raw):
        for p in range(len(b) - length + 1):
            places.setdefault(b[p : p + length], []).append((d, p))
    out = []
    for d, b in enumerate(raw):
        gone = [False] * len(b)
        for p in range(len(b) - length + 1):
            at = places[b[p : p + length]]
            if len(at) > 1 and (keep == "none" or at[0] != (d, p)):
                gone[p : p + length] = [True] * length
        left = bytes(x for x, g in zip(b, gone, strict=True) if not g)
        spans = sum(g and (i == 0 or not gone[i - 1]) for i, g in enumerate(gone))
        out.append((len(b), sum(gone), spans, hashlib.sha256(left).hexdigest()))
    return out


def sample_texts():
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 7)))
    prose = lambda n: " ".join(word() for _ in range(n))
    shared = [prose(60) for _ in range(3)]
    texts = [None, "", "a", "ab" * 400, "a" * 900, prose(5)]
    for _ in range(40):
        parts = [prose(rng.randint(0, 80)) for _ in range(3)]
        for _ in range(rng.randint(0, 2)):
            s = rng.choice(shared)
            a = rng.randint(0, 60)
            parts.insert(rng.randint(0, 3), s[a : a + rng.randint(90, 400)])
        texts.append("".join(parts))
    texts += [texts[9], texts[9], texts[12][:300] + "x" + texts[12][300:], texts[14][:-1]]
    return texts


@pytest.mark.parametrize("keep", ["none", "first"])
@pytest.mark.parametrize("length", [100, 150])
def test_same_as_direct_search(spark, keep, length):
    texts = sample_texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    got = remove_repeats(docs, length=length, keep=keep).orderBy("doc_id").collect()
    want = expected(texts, length, keep)
    assert [tuple(r)[2:] for r in got] == want
    assert any(w[1] for w in want)


@pytest.mark.parametrize("keep", ["none", "first"])
@pytest.mark.parametrize("least", [2, 12, 51])
def test_words_same_as_direct_search(spark, keep, least):
    texts = [t and t.replace("e", "水").replace(" ", "\n ", 3) for t in sample_texts()]
    split = [[(m[0], m.start()) for m in re.finditer(r"水|[^\s水]+", t or "")] for t in texts]
    places = {}
    for d, w in enumerate(split):
        for p in range(len(w) - least + 1):
            places.setdefault(tuple(x for x, _ in w[p : p + least]), []).append((d, p))
    want = []
    for d, (t, w) in enumerate(zip(texts, split, strict=True)):
        gone = set()
        for p in range(len(w) - least + 1):
            at = places[tuple(x for x, _ in w[p : p + least])]
            if len(at) > 1 and (keep == "none" or at[0] != (d, p)):
                gone |= set(range(p, p + least))
        edges = [x for _, x in w] + [len(t or "")]
        want.append((t or "")[: edges[0]] + "".join(t[edges[k] : edges[k + 1]] for k in range(len(w)) if k not in gone))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    got = remove_repeats(docs, keep=keep, min_words=least).orderBy("doc_id").collect()
    assert [r.text for r in got] == want
    assert any(r.repeat_n_removed for r in got)


def test_empty_table_and_extra_columns(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, chunk string, payload int")
    assert remove_repeats(docs).count() == 0
    docs = spark.createDataFrame([(None, "x" * 500, "c", None)], docs.schema)
    row = remove_repeats(docs, keep="none").first()
    assert row.text == "" and row.chunk == "c" and row.doc_id is None

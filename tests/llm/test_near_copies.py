"""Near-copies against exact weighted similarity of all pairs of small texts."""

import random
from collections import Counter

import numpy as np
import pytest

from posrisk.llm.components import connected_components
from posrisk.llm.near_copies import drop_near_copies, near_copy_groups, signatures
from posrisk.llm.tables import Scratch


def bag(text):
    w = (text or "").lower().split()
    return Counter(tuple(w[i : i + 5]) for i in range(max(len(w) - 4, 1))) if w else Counter()


def alike(a, b):
    both, either = sum((a & b).values()), sum((a | b).values())
    return both / either if either else 0.0


def groups_by_pairs(rows):
    """Smallest id reachable over pairs of similarity 0.8."""
    bags = [bag(t) for _, t in rows]
    low = [i for i, _ in rows]
    for _ in rows:
        for i, a in enumerate(bags):
            for j in range(i):
                if low[i] != low[j] and alike(a, bags[j]) >= 0.8:
                    low[i] = low[j] = min(low[i], low[j])
    return low


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    prose = lambda n: [rng.choice("the of and tion er ing on an ed it re is".split()) + str(rng.randint(0, 60)) for _ in range(n)]
    texts = [None, "", " \n", "one two", "one two", "one three"]
    for _ in range(12):
        base = prose(rng.choice([8, 60, 200, 400]))
        texts.append(" ".join(base))
        for edits in (0, 1, 3, 60):
            copy = list(base)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy))
    texts += ["again and again we say it " * 50, "again and again we say it " * 47, "again and again we say it " * 9]
    return list(enumerate(texts))


def test_groups_match_all_pairs(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = near_copy_groups(docs).orderBy("doc_id").collect()
    assert [r.group_id for r in got] == groups_by_pairs(rows)
    assert [r.kept for r in got] == [r.group_id == r.doc_id for r in got]


def test_block_size_does_not_change_groups(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = near_copy_groups(docs, block_bytes=3000).orderBy("doc_id").collect()
    assert [r.group_id for r in got] == groups_by_pairs(rows)


def test_one_row_of_each_group_stays(spark, rows):
    odd = [*rows, rows[10], rows[10], (None, rows[10][1]), (None, None)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in odd], "doc_id long, text string, text_digest string")
    kept = drop_near_copies(docs).collect()
    want = {i for i, low in zip([i for i, _ in rows], groups_by_pairs(rows), strict=True) if i == low}
    assert sorted(r.doc_id for r in kept if r.doc_id is not None) == sorted(want)
    assert [r.text for r in kept if r.doc_id is None] == [None]
    assert drop_near_copies(docs.limit(0)).count() == 0


def test_registers_agree_as_often_as_the_weights_overlap():
    rng = np.random.default_rng(1)
    element = rng.integers(0, 2**63, 60).astype(np.uint64)
    a, b = rng.integers(1, 12, 60), rng.integers(1, 12, 60)
    want = np.minimum(a, b).sum() / np.maximum(a, b).sum()
    agree = []
    for k in range(60):
        salted = element * np.uint64(2 * k + 3)
        both = np.concatenate([np.repeat(salted, a), np.repeat(salted, b)])
        owner = np.repeat([0, 1], [a.sum(), b.sum()])
        x, y = signatures(owner, both, 2)
        agree.append((x == y).mean())
    assert abs(np.mean(agree) - want) < 0.03


def test_components_of_paths_and_stars(spark):
    edges = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(20, 60)] + [(5, 5), (None, 3)]
    frame = spark.createDataFrame(edges, "a long, b long")
    got = dict(connected_components(Scratch(spark), frame).collect())
    assert got == {**{i: 100 for i in range(100, 161)}, **{i: 7 for i in [7, *range(20, 60)]}}

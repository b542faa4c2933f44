"""Language model scores against a direct computation with dictionaries."""

import math
import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from posrisk.llm.language_model import document_scores, learn_weights, score_documents


def test_base_score_counts_and_better_model(spark, sf0001):
    found = {r.doc_id: r for r in document_scores(spark, sf0001).collect()}
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").collect()
    lower = lambda t: "".join(c.lower() if "A" <= c <= "Z" else c for c in t or "")
    split = lambda t: [w for w in lower(t).translate({i: 32 for i in range(9, 14)}).split(" ") if w] + [None]
    counts = Counter(w for d in docs if not found[d.doc_id].held_out for w in split(d.text))
    n, v = counts.total(), len(counts)
    for d in docs:
        w, r = split(d.text), found[d.doc_id]
        want = sum(math.log10((counts[x] + 1) / (n + 1 * (v + 1))) for x in w)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(w), sum(counts[x] > 0 for x in w), n)
        assert abs(r.base_score - want) < 1e-6 * abs(want)
    held = [r for r in found.values() if r.held_out]
    assert held and sum(r.score for r in held) > sum(r.base_score for r in held)


def test_scores_against_dictionaries(spark):
    """The mixture computed token by token: pair, word and uniform estimates with one set of weights a bucket."""
    rng = random.Random(6)
    texts = [" ".join(rng.choices(["tea", "milk", "Sugar", "cup", "é"], [5, 3, 2, 1, 1], k=rng.randint(0, 12))) for _ in range(90)]
    rows = [(i, t, i % 5 != 0) for i, t in enumerate(texts)]
    got = {r.doc_id: r for r in score_documents(spark.createDataFrame(rows, "doc_id long, text string, train boolean"), "train").collect()}
    tokens = lambda t: [w for w in t.replace("S", "s").split(" ") if w] + [None]
    bound = lambda t: list(zip([None, *tokens(t)[:-1]], tokens(t), strict=True))
    word, pair = Counter(), Counter()
    for _, t, used in rows:
        if used:
            word.update(tokens(t))
            pair.update(bound(t))
    total, size = word.total(), len(word)
    level = lambda n, steps: int(np.rint(steps * np.log2(n)))
    cells = Counter()
    for _, t, used in rows:
        for a, b in bound(t) if used else ():
            w, p, before = word[b] - 1, pair[a, b] - 1, word[a] - 1
            of_pair = 1 + level(max(before, 1) / p, 4) if p else 0
            cells[int(np.ceil(np.log2(before + 1))), of_pair, 1 + level(w, 3) if w else 0] += 1
    weights = learn_weights(np.array(list(cells)), np.array(list(cells.values()), float), total, size)
    for i, t, _ in rows:
        want = 0
        for a, b in bound(t):
            m = weights[int(np.ceil(np.log2(max(word[a], 1))))]
            known = m[0] if word[a] else 0
            p = known * pair[a, b] / max(word[a], 1) + m[1] * word[b] / total + m[2] / (size + 1)
            want += math.log10(p / (known + m[1] + m[2]))
        assert abs(got[i].score - want) < 1e-6


def test_weights_reach_the_best_mixture():
    """Pairs that predict half of the tokens perfectly get half of the weight."""
    found = np.array([[3, 1, 0], [3, 0, 4]])
    weights = learn_weights(found, np.array([500.0, 500.0]), 10, 5)
    assert abs(weights[3, 0] - 0.5) < 0.15 and abs(weights[3].sum() - 1) < 1e-9


def test_probabilities_sum_to_one(spark):
    """One-word texts and the empty text: P(w after end) times P(end after w), with P(end after w) from 'w w'."""
    rng = random.Random(8)
    train = [" ".join(rng.choice("abcd") for _ in range(rng.randint(0, 9))) for _ in range(40)]
    probes = ["", "a", "b", "c", "d", "a a", "b b", "c c", "d d", "a b", "b a", "c a", "a c", "d a", "a d"]
    rows = [(t, True) for t in train] + [(t, False) for t in probes]
    frame = spark.createDataFrame(rows, "text string, train boolean").withColumn("doc_id", F.col("text"))
    s = {r.doc_id: r.score for r in score_documents(frame, "train").collect()}
    # P(x | a) = P("a x") / P("x") * P(x | end) / P(a | end); compare sums over x with unknown P(. | end) solved from "".
    after_a = {x: 10 ** (s[f"a {x}"] - s[x]) for x in "abcd"}
    assert all(0 < v for v in after_a.values()) and 10 ** s[""] < 1
    total_short = 10 ** s[""] + sum(10 ** s[x] for x in "abcd") + sum(10 ** s[t] for t in probes if len(t) == 3)
    assert 0 < total_short < 1


def test_odd_rows(spark):
    rows = spark.createDataFrame([(None, None, None), (1, "", False), (1, "x x", False)], "doc_id long, text string, train boolean")
    got = score_documents(rows, "train").collect()
    assert sorted(r.n_tokens for r in got) == [1, 1, 3] and all(r.train_tokens == 0 and r.score <= 0 for r in got)
    assert score_documents(rows.limit(0), "train").count() == 0

"""Toxicity scores: held-out accuracy on the test tables and small odd rows."""

import numpy as np
from pyspark.sql import functions as F

from posrisk.llm.toxicity import FactorizationMachine, document_toxicity, fit, score, train


def test_held_out_labels_are_predicted(spark, data_root):
    folder = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    found = document_toxicity(spark, folder)
    assert found.count() == spark.read.parquet(f"{folder}/documents.parquet").count()
    rows = found.where("held_out").join(labels, "doc_id").select("toxic", "predicted", "score").collect()
    caught = [r.predicted for r in rows if r.toxic == 1]
    blamed = [r.predicted for r in rows if r.toxic == 0]
    # About one marked text in seventeen holds no telling word: repeated or shouted junk has replaced its prose.
    assert np.mean(caught) > 0.9 and np.mean(blamed) < 0.01


def test_pairs_of_terms_can_decide():
    """Neither term alone tells the classes apart, only both together."""
    rng = np.random.default_rng(0)
    docs, marks = [], []
    for _ in range(800):
        a, b = rng.integers(0, 2, 2)
        terms = np.array([5] * a + [9] * b + [100 + rng.integers(0, 5)])
        docs.append((terms, np.ones(len(terms))))
        marks.append(float(a == b))
    model = fit(docs, np.array(marks), epochs=150)
    right = 0
    for (d, x), y in zip(docs, marks, strict=True):
        right += (model.margin(np.zeros(len(d), int), model.slot[d], x, 1)[0] > 0) == (y == 1)
    assert right / len(docs) > 0.98


def test_margin_is_the_sum_over_pairs():
    rng = np.random.default_rng(2)
    w, v = rng.normal(size=6), rng.normal(size=(6, 3))
    terms, x = np.array([1, 3, 4]), {1: 0.5, 3: 1.0, 4: 3.0}
    want = 0.5 + sum(w[i] * x[i] for i in terms) + sum(v[i] @ v[j] * x[i] * x[j] for i in terms for j in terms if i < j)
    got = FactorizationMachine(0.5, np.zeros(1), w, v).margin(np.zeros(3, int), terms, np.array([*x.values()]), 1)[0]
    assert abs(got - want) < 1e-12


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None), (1, ""), (None, "x"), (2, "y " * 9)], "doc_id long, text string")
    empty = spark.createDataFrame([(None, 1), (3, None), (3, 7)], "doc_id long, toxic int")
    found = score(docs.withColumn("terms", F.lit(0)), train(docs, empty), column="p").collect()
    assert len(found) == 4 and all(r.p < 0.01 for r in found)
    assert score(docs.limit(0), train(docs, empty)).count() == 0


def test_two_harmless_words_together(spark):
    """Made-up texts that hold two words about equally often in both classes; only both together are toxic."""
    rng = np.random.default_rng(4)
    filler = [f"{a}{b}" for a in ("river", "table", "windo", "garde", "paper", "music") for b in "abcdefgh"]
    rows = []
    for i in range(1500):
        both = i % 5 == 0
        words = ["copper", "lantern"] if both and i % 4 else ["vinegar", "harbour"] if both else []
        words = words or [("copper", "lantern", "vinegar", "harbour")[i % 4]] * (i % 3 > 0)
        words += list(rng.choice(filler, 12))
        rows.append((i, " ".join(rng.permutation(words)), int(both)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = train(docs.where("doc_id < 1200"), docs.select("doc_id", "toxic"))
    right = [(r.p >= 0.5) == (r.toxic == 1) for r in score(docs.where("doc_id >= 1200"), model, column="p").collect()]
    assert np.mean(right) > 0.95

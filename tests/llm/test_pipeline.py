"""The stages in order: columns, and what each one removes."""

import corpus_pipeline


def test_stages_keep_columns_and_remove_what_they_name(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    counts, columns = [docs.count()], docs.columns
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, sf001).cache()
        counts.append(docs.count())
        if name != "packing":
            assert docs.columns == columns
    # Toxic documents, copies and leaks are few; cutting passages removes no document.
    assert counts[0] > counts[1] > counts[2] == counts[3] >= counts[4] > 0.7 * counts[0]
    assert docs.select("doc_id").distinct().count() == counts[4]


def test_repeated_passages_count_in_words(spark):
    passage = lambda n: " ".join(f"w{i}" for i in range(n))
    texts = [f"one {passage(51)} end", f"two {passage(51)} end", f"three {passage(49)} other"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    got = corpus_pipeline.without_repeats(spark, docs, "").orderBy("doc_id").collect()
    assert len(texts[0]) < 400 and [r.text for r in got] == [texts[0], "two ", texts[2]]


def test_columns_named_like_those_of_a_stage(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").limit(60)
    docs = docs.selectExpr("*", "1 AS toxicity", "2L AS repeat_n_removed", "'x' AS text_key", "3 AS component")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, sf0001).collect()
        assert 0 < len(kept) <= 60, name
        assert {(r.toxicity, r.repeat_n_removed, r.text_key, r.component) for r in kept} == {(1, 2, "x", 3)}

"""Links between embeddings against all pairs."""

import numpy as np
import pytest

from posrisk.llm import near_vectors
from posrisk.llm.near_vectors import Graph, fit_centres, near_vector_groups, prune, recall


def all_pairs(rows):
    ok = [v is not None and len(v) == 16 and all(x is not None and np.isfinite(x) for x in v) and any(v) for _, v in rows]
    ids = np.array([i for (i, _), k in zip(rows, ok, strict=True) if k])
    x = np.array([v for (_, v), k in zip(rows, ok, strict=True) if k], float)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    linked = x @ x.T >= 0.95
    low = ids.copy()
    for _ in ids:
        new = np.array([low[row].min() for row in linked])
        if (new == low).all():
            break
        low = new
    found = {i: (0, i) for i, _ in rows}
    return found | {i: (n - 1, c) for i, n, c in zip(ids.tolist(), linked.sum(1).tolist(), low.tolist(), strict=True)}


def test_same_as_all_pairs(spark):
    rng = np.random.default_rng(0)
    base = rng.normal(size=(400, 16))
    near = [base[i % 60] + rng.normal(size=16) * rng.uniform(0, 0.4) for i in range(900)]
    hot = [base[7] + rng.normal(size=16) * 0.1 for _ in range(500)]
    vectors = [v.tolist() for v in [*base, *near, *hot, *[base[3]] * 50, base[4] * 7]]
    vectors += [None, [], [0.0] * 16, [float("nan")] * 16, [None] + [1.0] * 15, [float("inf")] + [1.0] * 15]
    rows = [(i, v) for i, v in enumerate(vectors)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = near_vector_groups(frame)
    found = {r.vec_id: r for r in got.collect()}
    want = all_pairs(rows)
    assert set(found) == set(want)
    assert all(r.n_links <= want[i][0] and r.kept == (r.component_id == i) for i, r in found.items())
    assert sum(r.n_links for r in found.values()) >= 0.97 * sum(n for n, _ in want.values())
    assert np.mean([found[i].component_id == c for i, (_, c) in want.items()]) > 0.97
    assert recall(frame.where("vec_id < 1900"), got, every=20) >= 0.95
    assert near_vector_groups(frame.limit(0)).count() == 0


@pytest.mark.parametrize("own", [True, False])
def test_range_search_in_the_graph(own):
    rng = np.random.default_rng(1)
    x = np.repeat(rng.normal(size=(12, 8)), 50, axis=0) + rng.normal(size=(600, 8)) * 0.1
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    graph = Graph(x, *prune(x))
    found = np.zeros((600, 600), bool)
    for a, b in graph.within(x, 0.97, np.arange(600) if own else None):
        found[a, b] = True
    want = x @ x.T >= 0.97
    assert not (found & ~want).any() and found.sum() >= (0.98 if own else 0.5) * want.sum()


def test_a_near_group_larger_than_the_shards_of_a_node(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "SHARD_NODES", 100)
    rng = np.random.default_rng(2)
    group = rng.normal(size=16) + rng.normal(size=(1500, 16)) * 0.1
    rows = [(i, v.tolist()) for i, v in enumerate([*group, *rng.normal(size=(1000, 16))])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = near_vector_groups(frame).cache()
    want = all_pairs(rows)
    found = {r.vec_id: r for r in got.collect()}
    assert all(r.n_links <= want[i][0] for i, r in found.items())
    assert np.mean([found[i].component_id == c for i, (_, c) in want.items()]) > 0.97
    assert recall(frame, got, every=5) >= 0.97


def test_centres_in_two_levels(spark):
    rng = np.random.default_rng(3)
    x = np.repeat(rng.normal(size=(40, 16)), 50, axis=0) + rng.normal(size=(2000, 16)) * 0.05
    found = fit_centres(spark.createDataFrame([(v.tolist(),) for v in x], "v array<double>"), 2000, 100)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    assert 100 <= len(found) <= 111 and np.mean((x @ found.T).max(axis=1) > 0.9) > 0.9

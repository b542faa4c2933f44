"""Vector codes against plain k-means without bounds, on the test tables and on made-up vectors."""

import hashlib
import math
import random
from collections import defaultdict

import numpy as np
import pytest

from posrisk.llm.vector_codes import embedding_codes, fit_codes, shorter_list


def plain(rows, parts=8, entries=16, rounds=6):
    """{id: (codes, error)} and the codebooks, searching every entry for every part in every round."""
    kept = sorted((i, v) for i, v in rows if v is not None and all(x is not None and math.isfinite(x) for x in v))
    x = np.array([[math.floor(4096 * c) for c in v] for _, v in kept], dtype=np.int64).reshape(len(kept), parts, -1)
    books = [x[:entries, p].copy() for p in range(parts)]

    def nearest(p):
        square = ((x[:, p, None] - books[p][None]) ** 2).sum(axis=2)
        return square.argmin(axis=1), square.min(axis=1)

    for _ in range(rounds):
        for p in range(parts):
            own, _ = nearest(p)
            for e in set(own.tolist()):
                books[p][e] = x[own == e, p].sum(axis=0) // (own == e).sum()
    found = [nearest(p) for p in range(parts)]
    codes = {i: bytes(int(f[0][n]) for f in found).hex() for n, (i, _) in enumerate(kept)}
    errors = {i: sum(int(f[1][n]) for f in found) for n, (i, _) in enumerate(kept)}
    return codes, errors, hashlib.sha256(",".join(str(v) for b in books for v in b.ravel()).encode()).hexdigest()


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_same_codes_as_a_full_search(spark, data_root, name):
    folder = f"{data_root}/{name}"
    table = {r.vec_id: r for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect()}
    codes, errors, digest = plain([(i, r.embedding) for i, r in table.items()])
    by_label = defaultdict(int)
    for i, e in errors.items():
        by_label[table[i].label] += e
    got = {r.vec_id: r for r in embedding_codes(spark, folder).collect()}
    assert set(got) == set(codes)
    for i, r in got.items():
        assert (r.code, r.error, r.label_error) == (codes[i], errors[i], by_label[table[i].label])
        assert r.codebooks_sha256 == digest


def test_ties_and_repeated_vectors(spark):
    rng = random.Random(3)
    rows = [(i, [rng.randint(-3, 3) / 4096 for _ in range(16)]) for i in range(800)]
    rows += [(1000 + i, [0.25] * 16) for i in range(300)]
    codes, errors, digest = plain(rows)
    fitted = fit_codes(spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(5))
    assert fitted.sha256 == digest
    assert {r.vec_id: (r.codes.hex(), r.error) for r in fitted.coded.collect()} == {i: (codes[i], errors[i]) for i in codes}


def test_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    rows = [
        (1, [0.5] * 8), (1, [0.5] * 8), (2, [-0.5] * 8), (None, [0.1] * 8),
        (3, None), (4, []), (5, [nan] * 8), (6, [inf] + [0.0] * 7), (7, [None] * 8), (8, [0.0] * 16),
    ]
    frame = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<float>, codes string")
    got = fit_codes(frame).coded.collect()
    assert sorted((r.vec_id or 0, r.error) for r in got) == [(0, 0), (1, 0), (1, 0), (2, 0)]
    assert fit_codes(frame.limit(0)).coded.count() == 0


def test_list_shrinks_only_where_its_end_is_idle():
    assert shorter_list(np.array([990, 6, 3, 0, 0, 1]), 5) == 2
    assert shorter_list(np.array([900, 20, 20, 20, 20, 20]), 5) == 5

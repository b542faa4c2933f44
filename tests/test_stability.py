"""Population stability against a plain computation, and its laws."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from posrisk.operators.stability import population_stability


def plain(base, new):
    """(bins, base mean, new mean, index) of one feature."""
    ordered, n = sorted(base), len(base)
    edges = sorted({ordered[math.ceil(k * n / 10) - 1] for k in range(1, 10)})
    if not new:
        return len(edges) + 1, sum(base) / n, None, None
    place = lambda v: sum(e < v for e in edges)
    share = lambda rows, b: max(sum(place(v) == b for v in rows) / len(rows), 0.0001)
    terms = [(share(new, b) - share(base, b)) * math.log(share(new, b) / share(base, b)) for b in range(len(edges) + 1)]
    return len(edges) + 1, sum(base) / n, sum(new) / len(new), sum(terms)


def test_edges_ignore_new_rows(spark):
    base = spark.range(1000).select((F.col("id") % 37).alias("x"), F.lit(1.5).alias("flat"))
    same = {r.feature: r for r in population_stability(base, base, ["x", "flat"]).collect()}
    assert same["x"].psi == same["flat"].psi == 0 and same["flat"].bins == 2
    far = base.select((F.col("x") + 1000).alias("x"), "flat")
    moved = {r.feature: r for r in population_stability(base, far, ["x", "flat"]).collect()}
    assert moved["x"].bins == same["x"].bins and moved["x"].psi > 1
    none = {r.feature: r for r in population_stability(base, base.limit(0), ["x", "flat"]).collect()}
    assert (none["x"].psi, none["x"].new_mean, none["x"].bins) == (None, None, same["x"].bins)

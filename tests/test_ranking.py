"""Values at given ranks, found without ranking every row."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from posrisk.functions.ranking import values_near
from posrisk.functions.stats import exact_medians
from posrisk.operators.stability import rank_edges


def _table(n):
    rng = np.random.default_rng(n)
    often = np.where(rng.random(n) < 0.3, 7.0, rng.random(n) * 10)  # one value fills a third of the rows
    return pd.DataFrame({"spread": rng.normal(size=n), "few": rng.integers(0, 5, n).astype(float), "often": often})


def test_only_values_near_the_rank_are_counted_one_by_one(spark):
    table = _table(50_000)
    cells = spark.createDataFrame(table.melt(var_name="name")).repartition(5)
    found = values_near(cells, "name", "value", [0.5]).where("name = 'spread'").toPandas()
    assert 0 < len(found) < 500
    ranks = dict(zip(np.sort(table["spread"]), range(len(table))))
    assert [ranks[v] for v in found["value"]] == list(found["_before"])


@pytest.mark.parametrize("n", [1, 2, 11, 30_001])
def test_medians_and_edges_are_exact(spark, n):
    table = _table(n)
    rows = spark.createDataFrame(table).repartition(7)
    assert list(exact_medians(rows, table.columns).first()) == list(table.median())
    edges = {r.feature: r.edges for r in rank_edges(rows, table.columns).collect()}
    for name in table.columns:
        ordered = np.sort(table[name])
        assert edges[name] == sorted({ordered[-(-k * n // 10) - 1] for k in range(1, 10)})

"""Random forests grown level by level from histograms.

Features become bin numbers once, a byte each.  For each level of all trees, tasks
count the rows of every open node by bin and class, for the features that the node
tries; the counts are summed by node, and the best split of each node goes back to
the driver.  So a level is one pass over compact rows, and what is shuffled depends
on the number of nodes, not of rows.

Bootstrap counts follow from the seed and a row's place in its partition.  Rows are
never moved or copied for a tree: their nodes follow from the splits so far.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.ml.linalg import DenseVector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rows handled at once, and nodes whose counts travel together.
BLOCK_ROWS = 1 << 18
NODES_TOGETHER = 32

#: How often a row is drawn, by a 16-bit random number: Poisson with mean 1.
_DRAWS = np.searchsorted(
    np.cumsum(np.exp(-1) / np.cumprod([1, *range(1, 9)])), (np.arange(1 << 16) + 0.5) / (1 << 16)
).astype(np.uint8)


@dataclass
class Tree:
    """Nodes as arrays.  A row goes to ``left``, or to the node after it if its bin lies above ``cut``.

    A leaf leads to itself, so that a row can take any number of steps.
    """

    feature: np.ndarray
    cut: np.ndarray
    left: np.ndarray
    value: np.ndarray
    depth: int = 0

    def nodes(self, bins: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """The node that each of ``rows`` reaches; ``bins`` has a line per feature."""
        flat, start = bins.ravel(), self.feature.astype(np.int64) * bins.shape[1]
        cut, at = self.cut.astype(bins.dtype), np.zeros(len(rows), np.int64)
        for _ in range(self.depth):
            above = flat.take(start.take(at) + rows) > cut.take(at)
            at = self.left.take(at) + above
        return at


@dataclass
class Forest:
    edges: list[np.ndarray]
    trees: list[Tree]
    featureImportances: DenseVector

    def probability(self, cols: Sequence[str]) -> Column:
        """Mean of the trees' default rates for the named features."""
        edges, trees = self.edges, self.trees

        @F.pandas_udf("double")
        def mean_rate(features: pd.DataFrame) -> pd.Series:
            bins = to_bins(features.to_numpy(float).T, edges)
            rows = np.arange(len(features))
            return pd.Series(sum(t.value[t.nodes(bins, rows)] for t in trees) / len(trees))

        return mean_rate(F.struct(*[F.col(c).cast("double").alias(c) for c in cols]))


def to_bins(values: np.ndarray, edges: Sequence[np.ndarray]) -> np.ndarray:
    """Per feature (a line of ``values``) the number of edges strictly below each value."""
    if np.isnan(values).any():
        raise ValueError("features must not have missing values")
    kind = np.uint8 if max(map(len, edges)) < 256 else np.uint16
    return np.stack([np.searchsorted(e, v).astype(kind) for e, v in zip(edges, values, strict=True)])


def bin_edges(rows: DataFrame, cols: Sequence[str], max_bins: int) -> list[np.ndarray]:
    """At most ``max_bins`` - 1 edges per feature: between all its values if they are few, else at its quantiles."""
    shares = [k / max_bins for k in range(1, max_bins)]
    found = rows.agg(
        *[F.approx_count_distinct(c).alias(f"n{i}") for i, c in enumerate(cols)],
        *[F.percentile_approx(c, shares, 10_000).alias(f"q{i}") for i, c in enumerate(cols)],
    ).first()
    few = [i for i in range(len(cols)) if found[f"n{i}"] <= 2 * max_bins]
    values: dict[int, list[float]] = {i: [] for i in few}
    if few:
        cells = ", ".join(f"{i}, CAST(`{cols[i]}` AS DOUBLE)" for i in few)
        for i, value in rows.selectExpr(f"stack({len(few)}, {cells}) AS (i, value)").distinct().collect():
            values[i].append(value)
    edges = []
    for i in range(len(cols)):
        known = np.unique(np.array(values.get(i, []), float))
        if 0 < len(known) <= max_bins:
            edges.append((known[:-1] + known[1:]) / 2)
        else:
            edges.append(np.unique(np.array(found[f"q{i}"] or [], float)))
    return edges


def _blocks(rows: DataFrame, cols: Sequence[str], edges: list[np.ndarray], units: np.ndarray) -> DataFrame:
    """The rows as few blocks of bytes: bins, class, and weight in units of the class."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = []
        for batch in batches:
            if batch.num_rows:
                *x, y, w = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
                y = (y > 0).astype(np.uint8)
                parts.append((to_bins(np.stack(x), edges), y, w / units[y]))
        if parts:
            x, y, w = (np.concatenate(p, axis=-1) for p in zip(*parts, strict=True))
            for k, low in enumerate(range(0, len(y), BLOCK_ROWS)):
                cut = slice(low, low + BLOCK_ROWS)
                data = [[k], [x[:, cut].tobytes()], [y[cut].tobytes()], [w[cut].tobytes()]]
                yield pa.RecordBatch.from_arrays([pa.array(d) for d in data], ["block", "x", "y", "w"])

    return rows.select(*cols, "_y", "_w").mapInArrow(pack, "block long, x binary, y binary, w binary")


def _smallest_kind(cells: np.ndarray) -> np.ndarray:
    """The same numbers in as few bytes as hold them exactly."""
    top = cells.max(initial=0)
    for kind in (np.uint8, np.uint16, np.uint32):
        if top <= np.iinfo(kind).max:
            small = cells.astype(kind)
            return small if (small == cells).all() else cells
    return cells


def _node_counts(
    blocks: DataFrame, trees: list[Tree], tried: list[np.ndarray], opened: list[np.ndarray], bins: int, seed: int | None, kind
) -> DataFrame:
    """Per task, tree and some open nodes: drawn rows, and their weight by tried feature, bin and class."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = []
        for r in (r for b in batches for r in b.to_pylist()):
            y = np.frombuffer(r["y"], np.uint8)
            x = np.frombuffer(r["x"], kind).reshape(-1, len(y))
            cell = (x.astype(np.uint16 if bins <= 1 << 15 else np.uint32) * 2 + y).ravel()
            found.append((r["block"], x, cell, np.frombuffer(r["w"])))
        part = TaskContext.get().partitionId()
        for t, tree in enumerate(trees):
            features = tried[t]
            n, m = features.shape
            if not (n and found):
                continue
            slot_of = np.full(len(tree.left), -1)
            slot_of[opened[t]] = np.arange(n)
            cells, drawn = np.zeros((m, n * bins * 2)), np.zeros(n)
            for number, x, cell, w in found:
                times = np.ones(len(w), np.uint8)
                if seed is not None:
                    random = np.random.default_rng([seed, part, number, t])
                    times = _DRAWS.take(random.integers(0, 1 << 16, len(w), np.uint16))
                rows = np.flatnonzero(times)
                slot = slot_of.take(tree.nodes(x, rows))
                rows, slot = rows[slot >= 0], slot[slot >= 0]
                times = times.take(rows)
                weight = w.take(rows) * times
                drawn += np.bincount(slot, times, n)
                first = slot * (bins * 2)
                for k in range(m):
                    place = (features[:, k] * len(w)).take(slot) + rows
                    cells[k] += np.bincount(first + cell.take(place), weight, n * bins * 2)
            cells = cells.reshape(m, n, -1).swapaxes(0, 1).reshape(n, -1)
            for low in range(0, n, NODES_TOGETHER):
                some = slice(low, low + NODES_TOGETHER)
                small = _smallest_kind(cells[some])
                data = [[t], [low], [part], [small.dtype.str], [small.tobytes()], [drawn[some].tobytes()]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(d, k) for d, k in zip(data, (pa.int32(), pa.int32(), pa.int32(), None, None, None), strict=True)],
                    ["tree", "low", "part", "kind", "cells", "drawn"],
                )

    return blocks.mapInArrow(count, "tree int, low int, part int, kind string, cells binary, drawn binary")


_SPLIT = ["drawn", "tried", "cut", "gain", "left_rows", "left_weight", "left_sum", "right_rows", "right_weight", "right_sum"]


def _best_splits(counts: DataFrame, m: int, bins: int, units: np.ndarray) -> pd.DataFrame:
    """The split of each open node that lowers the variance of its label most."""

    def best(group: pa.Table) -> pa.Table:
        parts = sorted(group.to_pylist(), key=lambda r: r["part"])
        drawn = sum(np.frombuffer(r["drawn"]) for r in parts)
        cells = np.zeros(len(drawn) * m * bins * 2)
        for r in parts:
            cells += np.frombuffer(r["cells"], r["kind"])
        below = cells.reshape(len(drawn), m, bins, 2).cumsum(axis=2)
        above = below[:, :, -1:] - below
        left, right = below * units, above * units
        lw, rw, ls, rs = left.sum(-1), right.sum(-1), left[..., 1], right[..., 1]
        with np.errstate(divide="ignore", invalid="ignore"):
            gain = ls**2 / lw + rs**2 / rw - (ls + rs) ** 2 / (lw + rw)
        gain = np.where((below.sum(-1) > 0) & (above.sum(-1) > 0), gain, -1.0).reshape(len(drawn), -1)
        top = gain.argmax(axis=1)
        pick = lambda a: a.reshape(len(drawn), -1)[np.arange(len(drawn)), top]
        figures = [drawn, top // bins, top % bins, pick(gain), pick(below.sum(-1)), pick(lw), pick(ls)]
        figures += [pick(above.sum(-1)), pick(rw), pick(rs)]
        slots = parts[0]["low"] + np.arange(len(drawn))
        return pa.table(
            [pa.array(np.full(len(drawn), parts[0]["tree"]), pa.int32()), pa.array(slots, pa.int32())]
            + [pa.array(np.asarray(f, float)) for f in figures],
            ["tree", "slot", *_SPLIT],
        )

    schema = "tree int, slot int, " + ", ".join(f"{c} double" for c in _SPLIT)
    return counts.groupBy("tree", "low").applyInArrow(best, schema).toPandas().sort_values(["tree", "slot"])


def grow_forest(
    rows: DataFrame,
    cols: Sequence[str],
    trees: int,
    max_depth: int,
    min_split: int,
    max_bins: int,
    per_split: int,
    seed: int,
    bootstrap: bool = True,
) -> Forest:
    """A forest on ``rows`` with the features, a 0/1 label ``_y`` and a positive weight ``_w``.

    Without ``bootstrap`` every tree takes each row once.  The same rows in the same partitions and order always give the same forest.
    """
    classes = {int(r[0]): r for r in rows.groupBy("_y").agg(F.min("_w"), F.sum("_w")).collect()}
    if not classes:
        raise ValueError("a forest needs training rows")
    # Counted in units of its class, a class weight is 1: counts stay whole numbers, exact and small.
    units = np.array([classes[k][1] if k in classes else 1.0 for k in (0, 1)])
    rate = (classes[1][2] if 1 in classes else 0.0) / sum(r[2] for r in classes.values())
    edges = bin_edges(rows, cols, max_bins)
    bins = max(map(len, edges)) + 1
    kind = np.uint8 if bins <= 256 else np.uint16
    blocks = _blocks(rows, cols, edges, units).persist()
    leaf = np.iinfo(kind).max
    grown = [Tree(np.zeros(1, int), np.array([leaf]), np.zeros(1, int), np.array([rate])) for _ in range(trees)]
    random = np.random.default_rng(seed)
    choose = lambda n: random.random((n, len(cols))).argsort(axis=1)[:, :per_split]
    opened, tried = [np.zeros(1, int)] * trees, [choose(1) for _ in range(trees)]
    gains = np.zeros((trees, len(cols)))
    for depth in range(max_depth):
        if not any(map(len, opened)):
            break
        counts = _node_counts(blocks, grown, tried, opened, bins, seed if bootstrap else None, kind)
        splits = _best_splits(counts, per_split, bins, units)
        of_tree = dict(list(splits.groupby("tree")))
        for t, tree in enumerate(grown):
            found = of_tree.get(t)
            if found is None:
                opened[t], tried[t] = np.zeros(0, int), choose(0)
                continue
            node, features = opened[t][found["slot"]], tried[t][found["slot"]]
            if depth == 0:
                tree.value[0] = (found["left_sum"] + found["right_sum"]).iloc[0] / (found["left_weight"] + found["right_weight"]).iloc[0]
            total = (found["left_weight"] + found["right_weight"]).to_numpy()
            ok = ((found["drawn"] >= min_split) & (found["gain"] > 1e-12 * total)).to_numpy()
            node, features, found = node[ok], features[ok], found[ok]
            n, size = len(node), len(tree.left)
            feature = features[np.arange(n), found["tried"].astype(int)]
            np.add.at(gains[t], feature, found["gain"].to_numpy())
            tree.feature[node], tree.cut[node], tree.left[node] = feature, found["cut"], size + 2 * np.arange(n)
            side = lambda name: found[[f"left_{name}", f"right_{name}"]].to_numpy().ravel()
            value = side("sum") / side("weight")
            tree.feature = np.append(tree.feature, np.zeros(2 * n, int))
            tree.cut = np.append(tree.cut, np.full(2 * n, leaf))
            tree.left = np.append(tree.left, size + np.arange(2 * n))
            tree.value = np.append(tree.value, value)
            tree.depth = depth + 1 if n else tree.depth
            # Weights in units are 1 or more, so they never count fewer rows than there are.
            opened[t] = size + np.flatnonzero((side("rows") >= min_split) & (value > 0) & (value < 1))
            tried[t] = choose(len(opened[t]))
    blocks.unpersist()
    shares = gains / np.maximum(gains.sum(axis=1, keepdims=True), 1e-300)
    return Forest(edges, grown, DenseVector(shares.sum(axis=0) / max(shares.sum(), 1e-300)))

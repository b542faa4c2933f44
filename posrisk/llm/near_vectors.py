"""Links between near-equal embeddings, by search in a robustly pruned flat graph.

Equal vectors are joined into one node first.  Nodes go to the shards of their
nearest cluster centres, several each, so that shards overlap.  In each shard a node
is linked to its nearest nodes, without those that a nearer one already leads to
(robust pruning).  The union of the adjacency lists from all shards is the graph.  A range
search walks it greedily from an entry node to the neighbourhood of the query and then
spreads over all nodes within the range.  Nodes search for themselves, so they are
their own entry; other vectors enter at the medoid.  Every link is verified in double
precision.

A group of near vectors can fill more shards than a node has.  So each vector also visits
every other shard whose angular radius allows a partner within the threshold, and is
compared there with the core: the nodes that have this centre as their nearest, within 45
degrees.  Links to core nodes count in that shard only.  Nodes far from all centres lie in
thinly filled regions and are looked for in shared shards.

The graph can miss links; ``recall`` measures how many, against all pairs of a set of
queries.  Cluster centres are fitted in two levels on samples of fixed size;
everything else covers all vectors.

Defined results: null vectors, zero vectors and vectors with null or non-finite
components have no links; repeated rows count as different vectors.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from posrisk.llm.components import connected_components
from posrisk.llm.tables import Scratch

COSINE = 0.95
SHARD_NODES = 1500
SHARDS_PER_NODE = 4
#: Sampled vectors for the first level of cluster centres, and for each group of the second.
LEVEL_SAMPLE = 10_000
#: Up to this many centres are fitted in one level.
ONE_LEVEL = 64
#: Least cosine of a core node to its centre.
CORE = 0.7071
CANDIDATES = 48
FAR = 8
SLACK = 1.2
_BLOCK = 256
NOWHERE = np.iinfo(np.int64).min


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Vectors of equal length as the rows of a matrix, each of length 1."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)
    flat = flat / np.abs(flat).max(axis=1, keepdims=True)
    return flat / np.linalg.norm(flat, axis=1, keepdims=True)


def centres(sample: np.ndarray, count: int, seed: int = 3) -> np.ndarray:
    """Spherical k-means."""
    rng = np.random.default_rng(seed)
    found = sample[rng.choice(len(sample), min(count, len(sample)), replace=False)]
    for _ in range(6):
        nearest = (sample @ found.T).argmax(axis=1)
        total = np.zeros_like(found)
        np.add.at(total, nearest, sample)
        length = np.linalg.norm(total, axis=1, keepdims=True)
        found = np.where(length > 1e-9, total / np.maximum(length, 1e-9), found)
    return found


def prune(x: np.ndarray, candidates: int = CANDIDATES) -> tuple[np.ndarray, np.ndarray]:
    """Edges (from, to) of the robustly pruned graph over the rows of x."""
    n = len(x)
    k = min(candidates, n - 1)
    sources, targets = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    x32, rng = x.astype(np.float32), np.random.default_rng(n)
    for low in range(0, n if k > 0 else 0, _BLOCK):
        rows = np.arange(low, min(low + _BLOCK, n))
        near = x32[rows] @ x32.T
        near[rows - low, rows] = -2
        chosen = np.argpartition(-near, k - 1, axis=1)[:, :k]
        if n > FAR + k:
            # A few distant nodes keep separate groups within reach of each other.
            chosen = np.concatenate([chosen, (rows[:, None] + rng.integers(1, n, (len(rows), FAR))) % n], axis=1)
        distance = 1 - np.take_along_axis(near, chosen, axis=1)
        order = np.argsort(distance, axis=1, kind="stable")
        chosen, distance = np.take_along_axis(chosen, order, axis=1), np.take_along_axis(distance, order, axis=1)
        between = 1 - x32[chosen] @ x32[chosen].transpose(0, 2, 1)
        alive = np.ones_like(chosen, bool)
        for j in range(chosen.shape[1]):
            # Whoever is nearer to the j-th neighbour than to the node, by the slack, is reached through it.
            covered = SLACK * between[:, j] <= distance
            covered[:, : j + 1] = False
            alive &= ~(covered & alive[:, j : j + 1])
        row, place = np.nonzero(alive)
        sources.append(rows[row])
        targets.append(chosen[row, place])
    return np.concatenate(sources), np.concatenate(targets)


def fit_centres(nodes: DataFrame, number: int, count: int) -> np.ndarray:
    """About ``count`` cluster centres of the ``number`` vectors in column v."""
    top = 1 if count <= ONE_LEVEL else math.ceil(math.sqrt(count))
    ranked = nodes.select("v", F.xxhash64("v").alias("h"))
    first = None
    if top > 1:
        sample = ranked.orderBy("h").limit(LEVEL_SAMPLE)
        scaled = F.expr("transform(v, x -> x / array_max(transform(v, y -> abs(y))))")
        means = KMeans(k=top, seed=3, maxIter=10, initMode="random", distanceMeasure="cosine")
        first = np.array(means.fit(sample.select(array_to_vector(scaled).alias("features"))).clusterCenters())
    share = min(1.0, 1.5 * LEVEL_SAMPLE * top / max(number, 1))

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                group = np.zeros(batch.num_rows, np.int64) if first is None else (matrix(batch.column("v")) @ first.T).argmax(axis=1)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(group)], ["v", "h", "top"])

    chosen = ranked.where(F.pmod(F.xxhash64("h"), F.lit(1_000_000)) < math.ceil(share * 1_000_000))
    chosen = chosen.mapInArrow(split, "v array<double>, h long, top long")
    expected = max(number * share, 1)

    def fit(group: pa.Table) -> pa.Table:
        part = group.take(np.argsort(group.column("h").to_numpy())[:LEVEL_SAMPLE])
        found = centres(matrix(part.column("v")), max(1, math.ceil(count * min(1, group.num_rows / expected))))
        return pa.table({"centre": pa.array(found.tolist(), pa.list_(pa.float64()))})

    fitted = chosen.groupBy("top").applyInArrow(fit, "centre array<double>").toArrow()
    return matrix(fitted.column("centre"))


class Graph:
    """Nodes with their vectors and adjacency lists, edges taken in both directions."""

    def __init__(self, x: np.ndarray, source: np.ndarray, target: np.ndarray):
        self.x = x
        pairs = np.unique(np.concatenate([source * len(x) + target, target * len(x) + source]))
        self.target = pairs % max(len(x), 1)
        self.start = np.searchsorted(pairs, np.arange(len(x) + 1) * len(x))
        self.medoid = int((x @ x.mean(axis=0)).argmax()) if len(x) else 0

    def _beyond(self, query: np.ndarray, node: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All neighbours of each (query, node)."""
        count = self.start[node + 1] - self.start[node]
        offset = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        return np.repeat(query, count), self.target[np.repeat(self.start[node], count) + offset]

    def within(self, queries: np.ndarray, cosine: float, entry: np.ndarray | None = None) -> Iterator[tuple]:
        """Pairs (query, node) at or above a cosine, in blocks of queries."""
        for low in range(0, len(queries), _BLOCK):
            q = queries[low : low + _BLOCK]
            at = np.arange(len(q))
            node = np.full(len(q), self.medoid) if entry is None else entry[low : low + _BLOCK]
            best = np.einsum("ij,ij->i", q, self.x[node])
            moving = at if entry is None else at[:0]
            while len(moving):  # greedy descent towards the query
                owner, near = self._beyond(moving, node[moving])
                value = np.einsum("ij,ij->i", q[owner], self.x[near])
                order = np.lexsort((value, owner))
                last = order[np.flatnonzero(np.diff(owner[order], append=-1))]
                better = last[value[last] > best[owner[last]]]
                moving = owner[better]
                node[moving], best[moving] = near[better], value[better]
            seen = np.zeros((len(q), len(self.x)), bool)
            seen[at, node] = True
            # Where the descent ended outside the range, its neighbourhood is still looked at.
            owner, front, found = at, node, [(at[best >= cosine], node[best >= cosine])]
            while len(owner):
                owner, front = self._beyond(owner, front)
                new = ~seen[owner, front]
                pairs = np.unique(owner[new] * len(self.x) + front[new])
                owner, front = pairs // len(self.x), pairs % len(self.x)
                seen[owner, front] = True
                close = np.concatenate(
                    [np.einsum("ij,ij->i", q[owner[i : i + 65536]], self.x[front[i : i + 65536]]) for i in range(0, len(owner), 65536)]
                    or [np.zeros(0)]
                )
                owner, front = owner[close >= cosine], front[close >= cosine]
                found.append((owner, front))
            owner, front = (np.concatenate(part) for part in zip(*found, strict=True))
            yield owner + low, front


def _merge(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the sets of all pairs; every node then points at the smallest of its set."""
    while True:
        low, high = np.minimum(parent[a], parent[b]), np.maximum(parent[a], parent[b])
        if (low == high).all():
            return
        np.minimum.at(parent, high, low)
        while (parent[parent] != parent).any():
            parent[:] = parent[parent]


def near_vector_groups(rows: DataFrame, cosine: float = COSINE) -> DataFrame:
    """Links and groups of ``rows`` (vec_id, embedding): one row per vector."""
    scratch = Scratch(rows.sparkSession)
    usable = F.expr(
        "embedding is not null and size(embedding) > 0 and not exists(embedding, x -> x is null or isnan(x) "
        "or abs(x) = double('infinity')) and exists(embedding, x -> x != 0)"
    )
    kept = rows.select("vec_id", F.when(F.coalesce(usable, F.lit(False)), F.col("embedding").cast("array<double>")).alias("v"))
    nodes = kept.where("v is not null").groupBy("v").agg(F.count("*").alias("copies"), F.min("vec_id").alias("lowest"))
    nodes = scratch.write(nodes.withColumn("node", F.monotonically_increasing_id()))
    number = nodes.count()
    shards = max(1, -(-number * SHARDS_PER_NODE // (2 * SHARD_NODES)))
    width = nodes.agg(F.max(F.size("v"))).first()[0]
    middle = rows.sparkSession.sparkContext.broadcast(
        fit_centres(nodes.where(F.size("v") == width), number, shards) if number else np.zeros((1, 1))
    )

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = batch.column("v").value_lengths().to_numpy()
            for n in np.unique(size):  # vectors of another length are compared among themselves
                part = batch.filter(pa.array(size == n))
                if n == middle.value.shape[1]:
                    near = matrix(part.column("v")) @ middle.value.T
                    k = min(SHARDS_PER_NODE, near.shape[1])
                    home = np.sort(np.argpartition(-near, k - 1, axis=1)[:, :k], axis=1)
                    close = near.max(axis=1)
                    core = np.where(close >= CORE, near.argmax(axis=1), NOWHERE)
                else:
                    home = np.full((part.num_rows, 1), -int(n))
                    close, core = np.zeros(part.num_rows), np.full(part.num_rows, NOWHERE)
                lists = pa.ListArray.from_arrays(np.arange(0, home.size + 1, home.shape[1], dtype=np.int32), home.ravel())
                yield pa.RecordBatch.from_arrays([*part.columns, lists, pa.array(core), pa.array(close)], [*part.schema.names, "shards", "core", "close"])

    dealt = nodes.drop("lowest").mapInArrow(deal, "v array<double>, copies long, node long, shards array<long>, core long, close double")
    dealt = scratch.write(dealt.withColumn("shard", F.explode("shards")))

    def build(group: pa.Table) -> pa.Table:
        node = group.column("node").to_numpy()
        source, target = prune(matrix(group.column("v")))
        return pa.table({"node": node[source], "near": node[target]})

    graph = dealt.groupBy("shard").applyInArrow(build, "node long, near long").groupBy("node").agg(F.collect_set("near").alias("near"))
    # A node has at most CANDIDATES + FAR neighbours from each of its shards.
    searched = dealt.join(scratch.write(graph), "node", "left")

    def search(group: pa.Table) -> pa.Table:
        node, copies = group.column("node").to_numpy(), group.column("copies").to_numpy()
        order = np.argsort(node)
        near = group.column("near").combine_chunks()
        count = np.nan_to_num(near.value_lengths().to_numpy(zero_copy_only=False)).astype(np.int64)
        source, target = np.repeat(np.arange(len(node)), count), near.flatten().to_numpy()
        place = order[np.minimum(np.searchsorted(node[order], target), len(node) - 1)]
        here = node[place] == target
        x, core = matrix(group.column("v")), group.column("core").to_numpy()
        homes = group.column("shards").combine_chunks().flatten().to_numpy().reshape(len(node), -1)
        shard, links, parent = group.column("shard")[0].as_py(), np.zeros(len(node), np.int64), np.arange(len(node))
        for a, b in Graph(x, source[here], place[here]).within(x, cosine, np.arange(len(node))):
            _merge(parent, a, b)
            # Two nodes that share several shards count their link in the first of them.
            first = np.full(len(a), np.iinfo(np.int64).max)
            for k in range(homes.shape[1]):
                shared = (homes[b] == homes[a, k][:, None]).any(axis=1)
                first = np.where(shared, np.minimum(first, homes[a, k]), first)
            use = (a != b) & (np.where(core[b] == NOWHERE, first, core[b]) == shard)
            links += np.bincount(a[use], copies[b[use]], len(node)).astype(np.int64)
        return pa.table({"node": node, "links": links, "root": node[parent]})

    cores = dealt.where("core = shard")
    # One number for each shard: how near a partner's vector must come to its centre.
    reach = np.full(len(middle.value), 2.0)
    for r in cores.groupBy("shard").agg(F.min("close").alias("close")).collect():
        reach[r.shard] = math.cos(min(math.pi, math.acos(min(r.close, 1.0)) + math.acos(cosine))) - 1e-6

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x, node = matrix(batch.column("v")), batch.column("node").to_numpy()
            allowed = x @ middle.value.T >= reach
            homes = batch.column("shards").flatten().to_numpy().reshape(len(x), -1)
            np.put_along_axis(allowed, homes, False, axis=1)
            for shard in np.flatnonzero(allowed.any(axis=0)):
                guest = allowed[:, shard]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([shard]), pa.array([node[guest].tobytes()]), pa.array([x[guest].tobytes()])], ["shard", "guest", "q"]
                )

    def pack(group: pa.Table) -> pa.Table:
        node, copies = group.column("node").to_numpy(), group.column("copies").to_numpy()
        x = matrix(group.column("v"))
        return pa.table({"shard": group.column("shard")[:1], "node": [node.tobytes()], "copies": [copies.tobytes()], "x": [x.tobytes()]})

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                node, guest, copies = (np.frombuffer(row[c], np.int64) for c in ("node", "guest", "copies"))
                x, q = (np.frombuffer(row[c]).reshape(-1, middle.value.shape[1]) for c in ("x", "q"))
                names, links = np.concatenate([node, guest]), np.zeros(len(node) + len(guest), np.int64)
                parent = np.arange(len(names))
                for low in range(0, len(q), _BLOCK):
                    hits = q[low : low + _BLOCK] @ x.T >= cosine
                    links[len(node) + low : len(node) + low + len(hits)] = hits @ copies
                    order = np.argsort(parent[: len(node)], kind="stable")
                    roots, start = np.unique(parent[order], return_index=True)
                    a, b = np.nonzero(np.logical_or.reduceat(hits[:, order], start, axis=1))
                    _merge(parent, a + len(node) + low, roots[b])
                told = (links > 0) | (parent != np.arange(len(names)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(names[told]), pa.array(links[told]), pa.array(names[parent][told])], ["node", "links", "root"]
                )

    once = dealt.where(f"shard = shards[0] and size(v) = {width or 0}").select("v", "node", "shards")
    guests = once.mapInArrow(visit, "shard long, guest binary, q binary")
    packed = cores.groupBy("shard").applyInArrow(pack, "shard long, node binary, copies binary, x binary")
    outcome = "node long, links long, root long"
    visited = guests.join(packed, "shard").mapInArrow(compare, outcome)
    found = scratch.write(searched.groupBy("shard").applyInArrow(search, outcome).unionByName(visited))
    groups = connected_components(scratch, found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    placed = (
        nodes.join(found.groupBy("node").agg(F.sum("links").alias("links")), "node")
        .join(groups, "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
    )
    lowest = placed.groupBy("component").agg(F.min("lowest").alias("component_id"))
    placed = scratch.write(placed.join(lowest, "component").select("v", "component_id", (F.col("links") + F.col("copies") - 1).alias("n_links")))
    return kept.join(placed, "v", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        F.coalesce(F.col("vec_id") == F.coalesce("component_id", "vec_id"), F.lit(True)).alias("kept"),
    )


def recall(rows: DataFrame, found: DataFrame, every: int = 50, cosine: float = COSINE) -> float:
    """Share of the links of every so-many-th vector that ``found`` counts, against a scan of all vectors.

    The queries are broadcast, so ``every`` must leave a number that fits in memory.
    """
    valid = rows.where("embedding is not null and size(filter(embedding, x -> x is null or isnan(x))) = 0")
    valid = valid.where("exists(embedding, x -> x != 0)")
    queries = valid.where(F.col("vec_id") % every == 0).select("vec_id", "embedding").toArrow()
    if not len(queries):
        return 1.0
    q = rows.sparkSession.sparkContext.broadcast(matrix(queries.column("embedding")))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(q.value), np.int64)
        for batch in batches:
            if batch.num_rows:
                total += (q.value @ matrix(batch.column("embedding")).T >= cosine).sum(axis=1)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["q", "n"])

    counts = valid.select("embedding").mapInArrow(scan, "q long, n long").agg(F.sum("n")).first()[0] - len(queries)
    known = found.where(F.col("vec_id") % every == 0).agg(F.sum("n_links")).first()[0]
    return known / counts if counts else 1.0


def near_vectors(spark, folder: str) -> DataFrame:
    """Links and groups of every row of ``embeddings``."""
    return near_vector_groups(spark.read.parquet(f"{folder}/embeddings.parquet"))

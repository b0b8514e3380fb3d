"""Approximate nearest neighbours by navigable small-world graphs, one for each shard.

The nodes of a shard stand in the order of their levels, so each layer is the start of the
next, and its graph is one flat array of neighbours. Many vectors are searched or inserted
at a time."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlens.llm.tables import stored, table

#: Vectors of a shard, on average; queries that are searched in it at once.
SHARD, QUERIES = 12_000, 10_000
#: Neighbours of a node, candidates kept in a search, and how many are followed at once.
LINKS, KEPT, FOLLOWED = 24, 80, 4
#: Each layer has one in so many nodes of the one below; the top one has no more than that.
THINNING = 24
#: Vectors searched or inserted at a time.
BATCH = 256


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances from each row of a to its own rows of b."""
    return np.einsum("ij,ij->i", a, a)[:, None] + np.einsum("ikj,ikj->ik", b, b) - 2 * np.einsum("ij,ikj->ik", a, b)


def _follow(vectors: np.ndarray, graph: np.ndarray, queries: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest nodes found of one layer, nearest first, from some starting nodes on;
    -1 and an infinite distance where fewer were found."""
    n, rows = len(queries), np.arange(len(queries))[:, None]
    nodes = np.full((n, KEPT), -1)
    far = np.full((n, KEPT), np.inf, np.float32)
    nodes[:, : start.shape[1]] = start
    far[:, : start.shape[1]] = np.where(start >= 0, distances(queries, vectors[start]), np.inf)
    order = np.argsort(far, 1, kind="stable")
    nodes, far, followed = nodes[rows, order], far[rows, order], np.zeros((n, KEPT), bool)
    seen = np.zeros((n, len(graph) + 1), bool)
    seen[rows, nodes] = True
    seen[:, -1] = True
    while True:
        open_ = ~followed & np.isfinite(far)
        active = np.flatnonzero(open_.any(1))
        if not len(active):
            return nodes, far
        pick = np.argsort(~open_[active], 1, kind="stable")[:, :FOLLOWED]
        at = active[:, None]
        usable = open_[at, pick]
        followed[at, pick] = True
        found = np.where(usable[:, :, None], graph[nodes[at, pick]], -1).reshape(len(active), -1)
        found[seen[at, found]] = -1
        # A node that several others lead to counts once.
        found = np.sort(found, 1)
        found[:, 1:][found[:, 1:] == found[:, :-1]] = -1
        seen[at, found] = True
        new = np.where(found >= 0, distances(queries[active], vectors[found]), np.inf).astype(np.float32)
        both = np.concatenate([far[active], new], 1)
        best = np.argpartition(both, KEPT, 1)[:, :KEPT]
        best = np.take_along_axis(best, np.argsort(np.take_along_axis(both, best, 1), 1, kind="stable"), 1)
        far[active] = np.take_along_axis(both, best, 1)
        nodes[active] = np.take_along_axis(np.concatenate([nodes[active], found], 1), best, 1)
        followed[active] = np.take_along_axis(np.concatenate([followed[active], np.zeros(found.shape, bool)], 1), best, 1)


def _spread(vectors: np.ndarray, owners: np.ndarray, nodes: np.ndarray, far: np.ndarray) -> np.ndarray:
    """Up to LINKS neighbours of each owner, near ones first: a node is left out if it lies
    nearer to a chosen one than to the owner, unless there is room at the end."""
    rows = np.arange(len(owners))
    chosen = np.full((len(owners), LINKS), -1)
    count, taken = np.zeros(len(owners), np.int64), np.zeros(nodes.shape, bool)
    for strict in (True, False):
        for k in range(nodes.shape[1]):
            fits = np.isfinite(far[:, k]) & (count < LINKS) & ~taken[:, k]
            if strict and k:
                near = distances(vectors[nodes[:, k]], vectors[chosen])
                fits &= (np.where(chosen >= 0, near, np.inf) > far[:, k : k + 1]).all(1)
            at = rows[fits]
            chosen[at, count[at]] = nodes[at, k]
            count[at] += 1
            taken[at, k] = True
    return chosen


def _insert(vectors: np.ndarray, graph: np.ndarray, first: int, last: int, start: np.ndarray) -> None:
    """Links the nodes first to last - 1 with those before them and with each other."""
    new = np.arange(first, last)
    nodes, far = _follow(vectors, graph[:first], vectors[new], start)
    among = distances(vectors[new], np.broadcast_to(vectors[new], (len(new), *vectors[new].shape)))
    np.fill_diagonal(among, np.inf)
    nodes, far = np.concatenate([nodes, np.tile(new, (len(new), 1))], 1), np.concatenate([far, among], 1)
    order = np.argsort(far, 1, kind="stable")[:, :KEPT]
    graph[new] = _spread(vectors, new, np.take_along_axis(nodes, order, 1), np.take_along_axis(far, order, 1))
    # The chosen ones link back, and keep the best of their old and new neighbours.
    source, target = np.repeat(new, LINKS), graph[new].ravel()
    order = np.argsort(target, kind="stable")
    source, target = source[order], target[order]
    source, target = source[target >= 0], target[target >= 0]
    owners, begin, counts = np.unique(target, return_index=True, return_counts=True)
    place = np.arange(len(target)) - np.repeat(begin, counts)
    nodes = np.full((len(owners), LINKS + int(counts.max(initial=0))), -1)
    nodes[:, :LINKS] = graph[owners]
    nodes[np.repeat(np.arange(len(owners)), counts), LINKS + place] = source
    nodes = np.sort(nodes, 1)
    nodes[:, 1:][nodes[:, 1:] == nodes[:, :-1]] = -1
    far = np.where(nodes >= 0, distances(vectors[owners], vectors[nodes]), np.inf)
    order = np.argsort(far, 1, kind="stable")[:, : 2 * LINKS]
    graph[owners] = _spread(vectors, owners, np.take_along_axis(nodes, order, 1), np.take_along_axis(far, order, 1))


def build(vectors: np.ndarray) -> list[np.ndarray]:
    """The layers of a graph over all vectors, the smallest first. The vectors must come in
    random order: each layer takes the first of them."""
    sizes = [len(vectors)]
    while sizes[0] > THINNING:
        sizes.insert(0, -(-sizes[0] // THINNING))
    layers: list[np.ndarray] = []
    for size in sizes:
        graph = np.full((size, LINKS), -1, np.int32)
        done = 1
        while done < size:
            last = min(size, 2 * done, done + BATCH)
            entries = descend(vectors, layers, vectors[done:last])[0][:, :8] if layers else np.zeros((last - done, 1), np.int64)
            _insert(vectors, graph, done, last, np.where(entries < done, entries, 0)[:, :1] if layers else entries)
            done = last
        layers.append(graph)
    return layers


def descend(vectors: np.ndarray, layers: list[np.ndarray], queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest nodes found of the last layer, searched from the first layer down."""
    nodes, far = np.zeros((len(queries), 1), np.int64), np.zeros((len(queries), 1))
    for graph in layers:
        nodes, far = _follow(vectors, graph, queries, nodes[:, :1])
    return nodes, far


def _index(rows: pa.Table) -> pa.Table:
    """A shard's distinct vectors, their graph, and the ids that each vector has."""
    rows = rows.sort_by("vec_id")
    ids = rows.column("vec_id").to_numpy()
    vectors = np.stack([np.asarray(x, np.float64) for x in rows.column("embedding").to_pylist()])
    distinct, which = np.unique(vectors, axis=0, return_inverse=True)
    place = np.random.default_rng(len(ids)).permutation(len(distinct))
    which, ordered = place[which.ravel()], np.empty_like(distinct)
    ordered[place] = distinct
    order = np.argsort(which, kind="stable")
    starts = np.searchsorted(which[order], np.arange(len(distinct) + 1))
    layers = build(ordered.astype(np.float32))
    return pa.table({"shard": rows.column("shard")[:1], "dims": pa.array([vectors.shape[1]], pa.int32()),
                     "vectors": [ordered.tobytes()], "layers": [[x.tobytes() for x in layers]],
                     "ids": [ids[order].tobytes()], "starts": [starts.astype(np.int64).tobytes()]})


def _search(k: int):
    def search(key: tuple, index: pa.Table, queries: pa.Table) -> pa.Table:
        out = {"query_id": [], "vec_id": [], "score": []}
        for row in index.to_pylist() if len(queries) else []:
            vectors = np.frombuffer(row["vectors"]).reshape(-1, row["dims"])
            layers = [np.frombuffer(x, np.int32).reshape(-1, LINKS) for x in row["layers"]]
            ids, starts = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["starts"], np.int64)
            single = vectors.astype(np.float32)
            asked = np.stack([np.asarray(x, np.float64) for x in queries.column("embedding").to_pylist()])
            names = queries.column("vec_id").to_numpy()
            for at in range(0, len(asked), BATCH):
                nodes, _ = descend(single, layers, asked[at : at + BATCH].astype(np.float32))
                for query, name, found in zip(asked[at : at + BATCH], names[at : at + BATCH], nodes, strict=True):
                    found = found[found >= 0]
                    far = np.sqrt(((vectors[found] - query) ** 2).sum(1))
                    # Of equal vectors, the smallest ids are enough; one may be the query's own.
                    near = [(d, i) for d, node in zip(far, found, strict=True) for i in ids[starts[node] : min(starts[node + 1], starts[node] + k + 1)] if i != name]
                    near = sorted(near)[:k]
                    out["query_id"] += [name] * len(near)
                    out["vec_id"] += [i for _, i in near]
                    out["score"] += [d for d, _ in near]
        return pa.table({"query_id": pa.array(out["query_id"], pa.int64()), "vec_id": pa.array(out["vec_id"], pa.int64()),
                         "score": pa.array(out["score"], pa.float64())})

    return search


def usable(vectors: DataFrame) -> DataFrame:
    """Without null ids and vectors that are null, zero or hold null or non-finite numbers."""
    number = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    return vectors.select("vec_id", "embedding").where(
        F.col("vec_id").isNotNull() & F.forall("embedding", number) & F.exists("embedding", lambda x: x != 0))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` nearest found of each query, by
    Euclidean distance, ties to the smaller id; the query's own id is left out.

    Both tables have ``vec_id`` and ``embedding``. Vectors that are null, zero or not finite
    take no part. Vectors of different lengths are never near. Repeated rows count once.
    Every shard is searched for every query, a block of queries at a time."""
    vectors = usable(vectors).dropDuplicates().withColumn("dims", F.size("embedding"))
    queries = usable(queries).dropDuplicates().withColumn("dims", F.size("embedding"))
    shards = F.ceil(F.col("rows") / SHARD)
    counts = vectors.groupBy("dims").agg(F.count("*").alias("rows")).select("dims", shards.cast("int").alias("shards"))
    blocks = queries.count() // QUERIES + 1
    shard = F.concat_ws("/", "dims", F.pmod(F.xxhash64("vec_id"), F.col("shards")))
    index = stored(vectors.join(counts, "dims").select(shard.alias("shard"), "vec_id", "embedding").groupBy("shard").applyInArrow(
        _index, "shard string, dims int, vectors binary, layers array<binary>, ids binary, starts binary"), "vector_index")
    asked = queries.join(counts, "dims").select(
        F.explode(F.sequence(F.lit(0), F.col("shards") - 1)).alias("n"), "dims", "vec_id", "embedding",
        F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(blocks)).alias("block")).withColumn("shard", F.concat_ws("/", "dims", "n"))
    held = index.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))
    found = held.groupBy("shard", "block").cogroup(asked.select("shard", "block", "vec_id", "embedding").groupBy("shard", "block")).applyInArrow(
        _search(k), "query_id long, vec_id long, score double")
    best = F.slice(F.array_sort(F.collect_set(F.struct("score", "vec_id"))), 1, k)
    return found.groupBy("query_id").agg(best.alias("best")).select("query_id", F.posexplode("best").alias("rank", "x")).select(
        "query_id", (F.col("rank") + 1).alias("rank"), "x.vec_id", "x.score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth vector among all others."""
    vectors = table(spark, data_dir, "embeddings")
    return nearest(vectors, vectors.where("vec_id % 100 = 0"))

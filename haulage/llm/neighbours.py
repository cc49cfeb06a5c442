"""Approximate nearest neighbours by inner product: NN-descent and greedy graph search.

Equal vectors collapse to one node.  Nodes are dealt into shards of bounded
size, and each shard gets a neighbour graph.  It starts at random and improves
by NN-descent: a Spark join finds the neighbours of every node's neighbours,
and the best of them become its neighbours, until few change.  A query starts
at the best of some entry nodes of every shard and follows the graph to ever
closer nodes; the shards' results are ranked together.

Largest inner products are turned into nearest directions by one more
component that gives all nodes the same length.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from haulage.workspace import materialize


def usable(vector: Column) -> Column:
    """Whether a vector takes part: not NULL, not zero, and every component a finite number."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~bad & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    return np.concatenate(vectors.to_numpy()).astype(np.float64).reshape(-1, width) if len(vectors) else np.zeros((0, width))


def _level(matrix: np.ndarray, longest: float) -> np.ndarray:
    rest = np.sqrt(np.maximum(0.0, longest ** 2 - np.einsum("ij,ij->i", matrix, matrix)))
    return np.hstack([matrix, rest[:, None]]).astype(np.float32)


def _best(nodes: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    top = np.argpartition(-scores, k)[:k] if len(scores) > k else np.arange(len(scores))
    return nodes[top]


def build_graph(nodes: DataFrame, width: int, longest: float, count: int, *, degree: int = 20, rounds: int = 8,
                settled: float = 0.05) -> DataFrame:
    """``(shard, node, near)``: about ``degree`` near nodes of the same shard for every row of ``(shard, node, vector)``."""
    schema = "shard int, node long, near array<long>, changed int"

    def start(shard: pd.DataFrame) -> pd.DataFrame:
        ids = np.sort(shard["node"].to_numpy())
        draw = np.random.default_rng(int(shard["shard"].iloc[0]))
        near = [ids[draw.integers(0, len(ids), degree)] for _ in ids]
        return pd.DataFrame({"shard": shard["shard"].iloc[0], "node": ids, "near": near, "changed": degree})

    def improve(shard: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        shard = shard.sort_values("node")
        ids, points = shard["node"].to_numpy(), _level(_matrix(shard["vector"], width), longest)
        rows = []
        for node, near, candidates in zip(found["node"], found["near"], found["candidates"], strict=True):
            at = np.searchsorted(ids, np.unique(np.concatenate([near, candidates])))
            own = np.searchsorted(ids, node)
            at = at[at != own]
            best = ids[_best(at, points[at] @ points[own], degree)]
            rows.append((node, best, len(np.setdiff1d(best, near))))
        out = pd.DataFrame(rows, columns=["node", "near", "changed"])
        out.insert(0, "shard", shard["shard"].iloc[0])
        return out

    graph = materialize(nodes.groupBy("shard").applyInPandas(start, schema), "graph")
    for _ in range(rounds):
        links = graph.select("shard", "node", F.explode("near").alias("via"))
        both = links.unionAll(links.select("shard", F.col("via").alias("node"), F.col("node").alias("via"))).distinct()
        hops = graph.select("shard", F.col("node").alias("via"), F.col("near").alias("beyond"))
        found = (both.join(hops, ["shard", "via"]).groupBy("shard", "node")
                 .agg(F.array_distinct(F.flatten(F.collect_list("beyond"))).alias("candidates")))
        found = found.join(graph.select("shard", "node", "near"), ["shard", "node"])
        graph = materialize(nodes.groupBy("shard").cogroup(found.groupBy("shard")).applyInPandas(improve, schema), "graph")
        if graph.agg(F.sum("changed")).first()[0] < settled * degree * count:
            break
    return graph.drop("changed")


def greedy_search(points: np.ndarray, near: np.ndarray, queries: np.ndarray, k: int, *, beam: int, entries: int,
                  step: int = 8) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` best rows of ``points`` found for each query, and their inner products; -1 where there are fewer.

    Keeps the ``beam`` best nodes seen, and always goes on from the best ``step``
    of them whose neighbours are unseen, until there is none.
    """
    n, m = len(points), len(queries)
    beam = min(max(beam, k), n)
    first = np.random.default_rng(0).permutation(n)[:max(beam, entries)]
    seen = np.zeros((m, n), dtype=bool)
    seen[:, first] = True
    scores = queries @ points[first].T
    top = np.argsort(-scores, axis=1, kind="stable")[:, :beam]
    ids, scores = first[top], np.take_along_axis(scores, top, 1)
    done, rows = np.zeros(ids.shape, dtype=bool), np.arange(m)[:, None]
    while not done.all():
        order = np.argsort(done, axis=1, kind="stable")[:, :step]
        going = ~np.take_along_axis(done, order, 1)
        np.put_along_axis(done, order, True, 1)
        at = np.broadcast_to(rows, order.shape)[going]
        new = near[np.take_along_axis(ids, order, 1)[going]]
        flat = np.unique((at[:, None] * n + new)[new >= 0])
        flat = flat[~seen.ravel()[flat]]
        if not len(flat):
            continue
        seen.ravel()[flat] = True
        query, node = np.divmod(flat, n)
        found = np.einsum("ij,ij->i", queries[query], points[node])
        # Lay the new nodes out beside the beam, as many columns as the busiest query has.
        place = np.arange(len(query)) - np.searchsorted(query, query)
        wide = (m, int(place.max()) + 1)
        more_ids, more_scores = np.full(wide, -1), np.full(wide, -np.inf)
        more_ids[query, place], more_scores[query, place] = node, found
        all_scores = np.hstack([scores, more_scores])
        top = np.argsort(-all_scores, axis=1, kind="stable")[:, :beam]
        scores = np.take_along_axis(all_scores, top, 1)
        ids = np.take_along_axis(np.hstack([ids, more_ids]), top, 1)
        done = np.take_along_axis(np.hstack([done, more_ids < 0]), top, 1)
    return ids[:, :k], scores[:, :k]


def nearest(vectors: DataFrame, queries: DataFrame, *, k: int = 20, shard_size: int = 8192, query_block: int = 1024, degree: int = 20,
            beam: int = 96, entries: int = 512) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: for each query the ``k`` vectors found with the largest inner products.

    Both tables hold ``vec_id`` and ``vector``, an array of one width.  A row is
    no neighbour of the query with its own id.  Ties go to the smaller id.
    Vectors that are NULL, zero or not finite take no part on either side.  An
    id with several vectors counts once, with its largest product.
    """
    known = vectors.where(usable(F.col("vector"))).select("vec_id", "vector")
    asked = queries.where(usable(F.col("vector"))).select(F.col("vec_id").alias("query_id"), F.col("vector").alias("query")).distinct()
    single = known.groupBy("vector").agg(F.min("vec_id").alias("node"))
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x.cast("double") * x.cast("double")))
    single = materialize(single, "nodes")
    count, width, longest = single.agg(F.count("*"), F.max(F.size("vector")), F.max(length)).first()
    if not count:
        return known.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    shards = math.ceil(count / shard_size)
    nodes = materialize(single.withColumn("shard", F.pmod(F.xxhash64("node"), F.lit(shards)).cast("int")), "nodes")
    graph = build_graph(nodes, width, longest, count, degree=degree)
    blocks = math.ceil(asked.count() / query_block) or 1
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    sides = (nodes.join(graph, ["shard", "node"]).withColumn("block", every(blocks)),
             asked.withColumn("block", F.pmod(F.xxhash64("query_id"), F.lit(blocks)).cast("int")).withColumn("shard", every(shards)))

    def search(shard: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        if not len(shard) or not len(block):
            return pd.DataFrame({"query_id": [], "node": [], "score": []})
        shard = shard.sort_values("node")
        ids, points = shard["node"].to_numpy(), _matrix(shard["vector"], width)
        # Links count both ways; the rows of the matrix are filled up with -1.
        to = np.searchsorted(ids, np.concatenate(shard["near"].to_numpy())) if len(ids) > 1 else np.zeros(0, dtype=np.int64)
        of = np.repeat(np.arange(len(ids)), shard["near"].map(len))[:len(to)]
        pairs = np.unique(np.concatenate([of * len(ids) + to, to * len(ids) + of]))
        of, to = np.divmod(pairs, len(ids))
        place = np.arange(len(of)) - np.searchsorted(of, of)
        near = np.full((len(ids), int(place.max()) + 1 if len(of) else 1), -1)
        near[of, place] = to
        # One more than asked for, since a query may meet itself.
        found, scores = greedy_search(points, near, _matrix(block["query"], width), k + 1, beam=beam, entries=entries)
        return pd.DataFrame({"query_id": np.repeat(block["query_id"].to_numpy(), found.shape[1]), "node": ids[found.ravel()],
                             "score": scores.ravel()})[(found >= 0).ravel()]

    hits = sides[0].groupBy("shard", "block").cogroup(sides[1].groupBy("shard", "block")).applyInPandas(
        search, "query_id long, node long, score double")
    ranked = lambda *by: F.row_number().over(Window.partitionBy(*by[0]).orderBy(*by[1]))
    hits = hits.groupBy("query_id", "node").agg(F.max("score").alias("score")).withColumn("n", ranked(["query_id"], [F.desc("score"), "node"])).where(F.col("n") <= k + 1).drop("n")
    # A node stands for all its copies; more than k + 1 of them can't be among the nearest k.
    copies = (known.join(single.withColumnRenamed("vector", "same"), F.col("vector") == F.col("same")).select("node", "vec_id")
              .withColumn("n", ranked(["node"], ["vec_id"])).where(F.col("n") <= k + 1).drop("n"))
    return (hits.join(copies, "node").where("vec_id != query_id").groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
            .withColumn("rank", ranked(["query_id"], [F.desc("score"), "vec_id"])).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))

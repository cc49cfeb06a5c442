"""Connected components of a large undirected graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulage.workspace import materialize


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.col("a").cast("decimal(38,0)")), F.sum(F.col("b").cast("decimal(38,0)"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """``(id, component)`` for every node of the ``(a, b)`` edges; a component is named by its smallest id.

    Alternates two steps until nothing changes: every node links its larger
    neighbours to its smallest one, then every node links its smaller
    neighbours to the smallest.  Both keep the components and the number of
    rounds grows with the logarithm of the longest path, not with its length.  A node's
    smallest neighbour is an aggregate joined back, so no neighbourhood is
    ever gathered.
    """
    edges = materialize(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct(),
                        "edges")
    before, now = None, _state(edges)
    while now != before:
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        large = both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        large = materialize(large, "edges")
        smallest = large.groupBy("a").agg(F.min("b").alias("least"))
        small = (large.join(smallest, "a").select(F.explode(F.array(F.struct("b", "least"), F.struct(F.col("a").alias("b"), "least"))).alias("e"))
                 .select(F.col("e.b").alias("a"), F.col("e.least").alias("b")).where("a != b").distinct())
        edges = materialize(small, "edges")
        before, now = now, _state(edges)
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).unionAll(
        edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())

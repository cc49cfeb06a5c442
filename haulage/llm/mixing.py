"""Mix sources to target weights by a min-cost flow.

Documents may belong to several sources.  They are added up by membership
pattern, the set of sources that hold them, so the flow sees one node per
pattern and not one per document.  Tokens flow from patterns through their
sources into the sources' quotas.  Each further repetition of a pattern costs
more than the one before, so new text is used before any is repeated.  The
flow gives the tokens to take from each pattern: some whole repetitions of all
its documents, and one more of documents in a seeded order until the rest is
filled.

Sources and patterns are a catalogue that fits the driver; documents and their
order never leave the executors.
"""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: The seeded order has 36 bits, found in three steps of 12.
STEP_BITS, STEPS = 12, 3


def target_sizes(sizes: dict, weights: dict, limit: float = 3) -> dict[object, float]:
    """Share the sum of ``sizes`` by weight; no source gets more than ``limit`` times its size.

    What a full source can't take is shared among the others by their weights.
    """
    rest, open_, targets = float(sum(sizes.values())), dict(weights), {}
    while open_:
        total = sum(open_.values())
        full = [s for s in open_ if rest * open_[s] / total > limit * sizes[s]]
        for source in full or list(open_):
            targets[source] = limit * sizes[source] if full else rest * open_[source] / total
        for source in full:
            del open_[source]
        if not full:
            break
        rest = sum(sizes.values()) - sum(targets.values())
    return {s: float(t) for s, t in targets.items()}


def _route(patterns: dict[tuple, int], quotas: dict[object, int], max_repeats: int) -> dict[tuple, int]:
    """Tokens to take from each pattern: successive cheapest paths through the flow network."""
    start, end = "start", "end"
    left: dict[tuple, int] = {}
    cost: dict[tuple, int] = {}
    out = defaultdict(set)

    def arc(a, b, capacity, price):
        left[a, b], left[b, a], cost[a, b], cost[b, a] = capacity, 0, price, -price
        out[a].add(b)
        out[b].add(a)

    for pattern, size in patterns.items():
        for k in range(max_repeats):  # one arc for each repetition, dearer each time
            arc(start, ("copy", k, pattern), size, k * (k + 1) // 2)
            arc(("copy", k, pattern), ("pattern", pattern), size, 0)
        for source in pattern:
            arc(("pattern", pattern), ("source", source), size * max_repeats, 0)
    for source, quota in quotas.items():
        arc(("source", source), end, quota, 0)
    while True:
        best, via, queue = {start: 0}, {}, [start]
        for node in queue:
            for to in out[node]:
                if left[node, to] > 0 and best[node] + cost[node, to] < best.get(to, math.inf):
                    best[to], via[to] = best[node] + cost[node, to], node
                    queue.append(to)
        if end not in best:
            return {p: sum(left[("copy", k, p), start] for k in range(max_repeats)) for p in patterns}
        path = [end]
        while path[-1] != start:
            path.append(via[path[-1]])
        steps = list(zip(path[1:], path, strict=False))
        amount = min(left[step] for step in steps)
        for a, b in steps:
            left[a, b] -= amount
            left[b, a] += amount


def _order(seed: int, key: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), key), 64 - STEP_BITS * STEPS)


def plan_mix(sized: DataFrame, quotas: dict[object, float], *, seed: int = 0, max_repeats: int = 3) -> DataFrame:
    """One row per membership pattern: whole repetitions, and the place in the seeded order up to which one more is taken.

    ``sized`` holds ``members`` (an array of sources), ``size`` and ``key``, and
    is read several times, so pass a written table.
    """
    spark = sized.sparkSession
    sums = {tuple(r.members): r.size for r in sized.groupBy("members").agg(F.sum("size").alias("size")).collect()}
    taken = _route({p: s for p, s in sums.items() if s}, {s: round(q) for s, q in quotas.items()}, max_repeats)
    schema = f"{sized.select('members').schema.simpleString()[7:-1]}, repeats int, rest bigint, cut bigint"
    plan = [(list(p), taken.get(p, 0) // s if s else 0, taken.get(p, 0) % s if s else 0, 0) for p, s in sums.items()]
    ordered = sized.withColumn("place", _order(seed, F.col("key")))
    for step in range(1, STEPS + 1):
        # Within the last range found, which part holds the place where the rest is filled?
        bits = STEP_BITS * (STEPS - step)
        at = F.shiftright("place", bits)
        parts = (ordered.join(F.broadcast(spark.createDataFrame(plan, schema)), "members")
                 .where((F.col("rest") > 0) & (F.shiftright("place", bits + STEP_BITS) == F.col("cut")))
                 .groupBy("members", "repeats", "rest", at.alias("at")).agg(F.sum("size").alias("size")))
        before = F.sum("size").over(Window.partitionBy("members").orderBy("at")) - F.col("size")
        # The last step rounds to the nearer side of the document that crosses the line.
        reach = F.col("before") + (F.col("size") / 2 if step == STEPS else F.lit(0)) <= F.col("rest")
        cuts = {tuple(r.members): (r.at, r.before, r.size) for r in
                parts.withColumn("before", before).where(reach).groupBy("members")
                .agg(F.max_by(F.struct("at", "before", "size"), "at").alias("x")).select("members", "x.*").collect()}
        found = []
        for members, repeats, rest, cut in plan:
            at_, before_, _ = cuts.get(tuple(members), (None, 0, 0))
            if not rest:
                found.append((members, repeats, 0, cut << STEP_BITS))
            elif at_ is None:
                found.append((members, repeats, rest, cut << STEP_BITS))
            else:
                found.append((members, repeats, rest - before_, at_ + (step == STEPS)))
        plan = found
    return spark.createDataFrame([(m, r, rest, cut) for m, r, rest, cut in plan], schema).select("members", "repeats", "cut")


def with_repeats(sized: DataFrame, plan: DataFrame, *, seed: int = 0) -> DataFrame:
    """Add ``repeats``, how often the mix takes each row of ``members`` and ``key``: 0 leaves it out."""
    # The plan has a row per membership pattern: the catalogue that the flow held on the driver.
    extra = (_order(seed, F.col("key")) < F.col("cut")).cast("int")
    return (sized.join(F.broadcast(plan.withColumnRenamed("repeats", "whole")), "members", "left")
            .withColumn("repeats", F.coalesce(F.col("whole") + extra, F.lit(0))).drop("whole", "cut"))

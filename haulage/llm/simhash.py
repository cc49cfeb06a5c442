"""Near-duplicate documents by SimHash, linked through vantage-point trees.

A fingerprint is 64 bits; two documents are linked if their fingerprints differ
in few bits.  Equal fingerprints collapse to one point first.  Two points at
most ``t`` bits apart agree in one of ``t + 1`` equal parts of their bits, so
points are grouped by the leading bits of each part, and only as many of them as
keep the groups at a workable size.

A crowded group is divided by vantage-point trees.  Its close points also differ in at
most ``t // 2`` bits in one of their 32-bit halves, so each half gets a tree
with that smaller search radius.  A level of a tree has a vantage point and a
radius: points within the radius go to the inner side, the others to the outer
side.  By the triangle inequality, a point whose distance to the vantage point
is further from the radius than the search radius has all its neighbours on its
own side.  Only points near the boundary visit both sides.  The sides taken at
all levels name a shard, and each shard compares the points that live there
with those that live there or visit.  The work is exact: no pair within ``t``
bits is missed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulage.llm.components import connected_components
from haulage.llm.text import as_row, from_row
from haulage.workspace import materialize

SEED = 42
HALF = (1 << 32) - 1


def fingerprint(text: str | None, size: int = 3) -> int:
    """The SimHash of a text's word shingles; bit k is 1 if more than half of the shingle hashes have it.

    A text with fewer words than ``size`` is one shingle; one without words has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    count = max(1, len(words) - size + 1)
    shingles = map(b" ".join, zip(*(words[k:] for k in range(size)), strict=False)) if len(words) >= size else [b" ".join(words)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), dtype="<u8", count=count)
    votes = np.zeros(64, dtype=np.int64)
    for part in range(0, count, 1 << 16):
        votes += np.unpackbits(hashes[part:part + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > count, bitorder="little").view("<u8")[0])


def with_fingerprint(docs: DataFrame, size: int = 3, text: str = "text") -> DataFrame:
    """Add the fingerprint of each whole text as the signed long column ``fingerprint``."""

    @F.pandas_udf("long")
    def of(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in texts:
            yield pd.Series(np.array([fingerprint(t, size) for t in part], dtype="<u8").view("<i8"))

    return docs.withColumn("fingerprint", of(F.col(text)))


def _levels(points: DataFrame, depth: int, half: Column, sample: int) -> list[tuple[int, int]]:
    """A vantage point and the median distance to it for each level."""
    known = [row[0] for row in points.orderBy(F.xxhash64("fingerprint")).select(half).limit(sample).collect()]
    vantage = [known[k % len(known)] for k in range(depth)]
    distances = np.bitwise_count(np.array(known, dtype=np.uint64)[None, :] ^ np.array(vantage, dtype=np.uint64)[:, None])
    return [(v, int(np.median(d))) for v, d in zip(vantage, distances, strict=True)]


def _shards(half: Column, levels: list[tuple[int, int]], reach: int, depth: Column) -> tuple[Column, Column]:
    """The shard where a point lives, and all the shards it visits (its own included), in a tree of ``depth`` levels."""
    own, sides, inner = F.lit(0).cast("long"), [], F.lit(0).cast("long")
    for k, (vantage, radius) in enumerate(levels):
        distance, outer = F.bit_count(half.bitwiseXOR(F.lit(vantage))), F.lit(1 << k).cast("long")
        own = own + F.when((depth > k) & (distance > radius), outer).otherwise(inner)
        sides.append(F.when((depth <= k) | (distance <= radius - reach), F.array(inner)).when(distance > radius + reach, F.array(outer))
                     .otherwise(F.array(inner, outer)))
    # Every choice of a side at each level names one shard.
    both = lambda shards, side: F.flatten(F.transform(shards, lambda x: F.transform(side, lambda y: x + y)))
    return own, F.aggregate(F.array(*sides), F.array(inner), both)


def _links(bits: int):
    def inside(group: pd.DataFrame) -> pd.DataFrame:
        """Join the points of a block into trees; each point links to one other, never to all its neighbours."""
        prints, ids = group["fingerprint"].to_numpy().view(np.uint64), group["id"].to_numpy()
        label = np.arange(len(prints))
        for at in np.flatnonzero(group["lives"].to_numpy()):
            near = label[np.bitwise_count(prints ^ prints[at]) <= bits]
            if (near != near[0]).any():
                roots = np.unique(near)
                label[np.isin(label, roots)] = roots[0]
        moved = label != np.arange(len(label))
        return pd.DataFrame({"a": ids[moved], "b": ids[label[moved]]})

    return inside


def _placed(points: DataFrame, bits: int, shard_size: int, sample: int) -> DataFrame:
    """``(id, fingerprint, shard, lives)``: the shards where each point lives or visits."""
    width = 64 // (bits + 1)
    lead = min(width, max(0, math.ceil(math.log2(max(1, points.count()) / shard_size))))
    leading = lambda part: F.shiftrightunsigned("fingerprint", (part + 1) * width - lead).bitwiseAND(F.lit((1 << lead) - 1))
    groups = [F.struct(F.lit(part).alias("part"), leading(part).alias("lead")) for part in range(bits + 1)]
    grouped = points.select("id", "fingerprint", F.explode(F.array(*groups)).alias("group"))
    depth = F.ceil(F.log2(F.count("*") / shard_size)).cast("int")
    crowded = materialize(grouped.groupBy("group").agg(depth.alias("depth")).where("depth > 1"), "crowded")
    deepest = crowded.agg(F.max("depth")).first()[0]
    shard = lambda half, path: F.struct("group", F.lit(half).alias("half"), path.alias("path")).alias("shard")
    if not deepest:
        return grouped.select("id", "fingerprint", shard(0, F.lit(0).cast("long")), F.lit(True).alias("lives"))
    # Each group is one of at most (bits + 1) * 2^width, of which only the crowded ones are sent to all machines.
    known = grouped.join(F.broadcast(crowded), "group", "left")
    placed = known.where("depth is null").select("id", "fingerprint", shard(0, F.lit(0).cast("long")), F.lit(True).alias("lives"))
    for k, half in enumerate((F.col("fingerprint").bitwiseAND(F.lit(HALF)), F.shiftrightunsigned("fingerprint", 32))):
        own, visits = _shards(half, _levels(points, deepest, half, sample), bits // 2, F.col("depth"))
        tree = known.where("depth > 0").select("id", "fingerprint", "group", own.alias("own"), F.explode(visits).alias("path"))
        placed = placed.unionAll(tree.select("id", "fingerprint", shard(k + 1, F.col("path")), (F.col("own") == F.col("path")).alias("lives")))
    return placed


def linked_points(points: DataFrame, bits: int = 3, *, shard_size: int = 2048, block_size: int = 8192,
                  sample: int = 4096) -> DataFrame:
    """Edges ``(a, b)`` that connect all distinct points ``(id, fingerprint)`` at most ``bits`` apart, directly or in a chain.

    ``sample`` fingerprints set the trees' radii.  A shard that holds more than
    ``block_size`` points, as around a text with very many near copies, is
    compared in pairs of blocks by separate tasks.
    """
    placed = _placed(points, bits, shard_size, sample)
    sizes = placed.groupBy("shard").agg(F.ceil(F.count("*") / block_size).cast("int").alias("blocks"))
    dealt = placed.join(sizes, "shard").withColumn("block", F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).cast("int"))
    pairs = dealt.select("id", "fingerprint", "lives", "shard", "block",
                         F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    return (pairs.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
            .groupBy("shard", "low", "high").applyInPandas(_links(bits), "a long, b long"))


def _grouped(docs: DataFrame, size: int, bits: int, doc_id: str, text: str) -> tuple[DataFrame, DataFrame]:
    """``(doc_id, fingerprint, text_key)`` of every row, and ``(fingerprint, first_id, group)`` of every distinct fingerprint.

    Ids may be missing or repeated, so a group is named by its smallest fingerprint.
    """
    printed = materialize(with_fingerprint(docs.select(doc_id, text), size, text)
                          .select(doc_id, "fingerprint", F.xxhash64(text).alias("text_key")), "fingerprints")
    points = materialize(printed.groupBy("fingerprint").agg(F.min(doc_id).cast("long").alias("first_id")), "points")
    components = connected_components(linked_points(points.select(F.col("fingerprint").alias("id"), "fingerprint"), bits))
    return printed, (points.join(components.withColumnRenamed("id", "fingerprint"), "fingerprint", "left")
                     .select("fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("group")))


def near_duplicates(docs: DataFrame, *, size: int = 3, bits: int = 3, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` of every row: documents linked directly or through others share a component.

    A component is named by its smallest document id.  Texts without words have
    fingerprint 0 and are linked like any other.  Rows without an id take part
    and get their component's id; it is NULL where no linked document has one.
    """
    printed, points = _grouped(docs, size, bits, doc_id, text)
    names = points.groupBy("group").agg(F.min("first_id").alias("component_id"))
    return printed.join(points.join(names, "group"), "fingerprint").select(doc_id, "fingerprint", "component_id")


def keep_one_of_each(docs: DataFrame, *, size: int = 3, bits: int = 3, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Only the document with the smallest id of each group of near-duplicates, with all its columns.

    A row without an id stays if no row of its group has one.  Unrelated rows
    all stay, also if their ids are missing or repeated.
    """
    printed, points = _grouped(docs, size, bits, doc_id, text)
    order = F.struct(F.col(doc_id).isNull().alias("missing"), F.col(doc_id).alias("id"), "text_key")
    first = (printed.join(points, "fingerprint").groupBy("group").agg(F.min(order).alias("first"))
             .select(F.col("first.id").alias("_id"), F.col("first.text_key").alias("_first_text")))
    kept = as_row(docs).withColumns({"_key": F.col("_row")[doc_id], "_text": F.xxhash64(F.col("_row")[text])})
    kept = kept.join(first, (F.col("_text") == F.col("_first_text")) & F.col("_key").eqNullSafe(F.col("_id")))
    return from_row(kept.dropDuplicates(["_key", "_text"]))

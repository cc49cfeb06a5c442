"""Global numbering, running totals and key ranges without a single-task window.

A window with no partition key (``row_number() OVER (ORDER BY k)``) runs in
one task.  These operators instead range-partition on the order key, fix the
partition boundaries once by writing the rows to the shared checkpoint folder, number or sum rows
inside each partition, and add per-partition offsets computed from a table
with one row per partition.  Every step is distributed; the only data that
meets in one place is that per-partition table, whose size is bounded by the
number of partitions.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from haulage.workspace import materialize

_PID = "_hl_pid"
_MID = "_hl_mid"
_TIE = "_hl_tie"
_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def _order_cols(order: Sequence[str | Column]) -> list[Column]:
    return [F.col(c).asc_nulls_first() if isinstance(c, str) else c for c in order]


def _ranged(df: DataFrame, order: Sequence[str | Column], num_partitions: int | None) -> DataFrame:
    """Rows range-partitioned and sorted on ``order``, tagged with partition and row ids.

    Ties in ``order`` are broken by each row's position in its input, so a key
    (or a run of identical rows) holding a large share of the data is cut
    across several range partitions instead of landing in one task.
    """
    n = num_partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cols = [*_order_cols(order), F.col(_TIE)]
    ranged = (df.withColumn(_TIE, F.monotonically_increasing_id())
              .repartitionByRange(n, *cols).sortWithinPartitions(*cols).drop(_TIE))
    return (ranged.withColumn(_PID, F.spark_partition_id())
            .withColumn(_MID, F.monotonically_increasing_id()))


def _offsets(counts: DataFrame, value: str, by: Sequence[str] = ()) -> DataFrame:
    """Exclusive prefix sums of per-partition totals, one row per partition (and group).

    Without groups the table has one row per partition, so it is summed on the
    driver (a bounded list); with groups the prefix sums run per group.
    """
    if not by:
        rows = sorted((r[_PID], r[value]) for r in counts.select(_PID, value).collect())
        vtype, out = counts.schema[value].dataType, []
        running = Decimal(0) if isinstance(vtype, T.DecimalType) else 0
        for pid, total in rows:
            out.append((pid, running))
            running += total or 0
        schema = T.StructType([T.StructField(_PID, T.IntegerType()), T.StructField("_hl_offset", vtype)])
        return counts.sparkSession.createDataFrame(out, schema)
    w = Window.partitionBy(*by).orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    return counts.withColumn("_hl_offset", F.coalesce(F.sum(value).over(w), F.lit(0)))


def with_row_number(df: DataFrame, order: Sequence[str | Column], name: str = "rn",
                    num_partitions: int | None = None) -> DataFrame:
    """Add a 1-based global position in ``order`` (ties broken arbitrarily, but fixed).

    The range-partitioned rows are checkpointed so the sampled boundaries used
    for counting are the same ones used for numbering.
    """
    ranged = materialize(_ranged(df, order, num_partitions), "numbered")
    counts = ranged.groupBy(_PID).agg(F.count(F.lit(1)).alias("_hl_n"))
    offsets = _offsets(counts, "_hl_n").select(_PID, "_hl_offset")
    local = F.col(_MID) - F.shiftleft(F.col(_PID).cast("long"), _ROW_BITS)
    # One row per partition: a proven bound, so broadcasting it is safe.
    return (ranged.join(F.broadcast(offsets), _PID)
            .withColumn(name, F.col("_hl_offset") + local + 1)
            .drop(_PID, _MID, "_hl_offset"))


def with_running_sum(df: DataFrame, order: Sequence[str], value: str, name: str,
                     by: Sequence[str] = (), num_partitions: int | None = None,
                     position: str | None = None) -> DataFrame:
    """Add a running sum of ``value`` in ``order`` within each ``by`` group (row frame).

    Unlike ``sum().over(Window.partitionBy(by).orderBy(order))`` a hot group is
    spread over many range partitions instead of landing in one task: the sum
    runs inside each (range partition, group) slice, and per-slice offsets are
    added afterwards.  NULL values count as zero in the running total.
    ``position``, if given, names a kept column that increases with each row's
    place in the (by, order) sequence, so the last row of any run of rows can
    be picked by an aggregation.
    """
    by = list(by)
    ranged = _ranged(df, [*by, *order], num_partitions)
    within = Window.partitionBy(_PID, *by).orderBy(_MID).rowsBetween(Window.unboundedPreceding, 0)
    vcol = F.coalesce(F.col(value), F.lit(0).cast(ranged.schema[value].dataType))
    local = materialize(ranged.withColumn("_hl_local", F.sum(vcol).over(within)), "running")
    totals = local.groupBy(_PID, *by).agg(F.sum(vcol).alias("_hl_t"))
    offsets = _offsets(totals, "_hl_t", by).select(_PID, *by, "_hl_offset")
    if by:
        # One row per (partition, group) slice: small, so AQE broadcasts it.
        # Group keys are matched null-safely: a NULL group is a group too.
        offsets = offsets.select(F.col(_PID).alias("_hl_opid"),
                                 *[F.col(b).alias(f"_hl_o{i}") for i, b in enumerate(by)], "_hl_offset")
        cond = [F.col(_PID) == F.col("_hl_opid")] + [F.col(b).eqNullSafe(F.col(f"_hl_o{i}"))
                                                     for i, b in enumerate(by)]
        joined = local.join(offsets, cond, "left").drop("_hl_opid", *[f"_hl_o{i}" for i in range(len(by))])
    else:
        joined = local.join(F.broadcast(offsets), _PID)
    out_type = local.schema["_hl_local"].dataType
    out = joined.withColumn(name, (F.col("_hl_local") + F.col("_hl_offset")).cast(out_type))
    if position:
        # Range partitions are in order and the id carries the partition in its high bits.
        out = out.withColumn(position, F.col(_MID))
    return out.drop(_PID, _MID, "_hl_local", "_hl_offset")


def _count(ranked: DataFrame) -> int:
    """Row count of a numbered frame: its largest position (one scalar to the driver)."""
    return int(ranked.agg(F.max("_hl_rn")).first()[0] or 0)


def equal_count_shard(rn: Column, total: Column, n: int) -> Column:
    """Shard (1..n) of a 1-based position when N rows are cut into n consecutive groups.

    The first N mod n groups hold ceil(N/n) rows, the rest floor(N/n).
    """
    q = F.floor(total / n)
    rem = total - q * n
    r0 = rn - 1
    big = rem * (q + 1)
    return (F.when(r0 < big, F.floor(r0 / (q + 1)))
            .otherwise(rem + F.floor((r0 - big) / F.greatest(q, F.lit(1)))) + 1).cast("int")


def shard_ranges(df: DataFrame, key: str, n: int) -> DataFrame:
    """Exact equal-count key ranges: shard_no, low_key, high_key, num_rows.

    Rows with a NULL key form their own range (shard_no 0) so that ranges on a
    user key can be turned into half-open predicates for a parallel read.
    """
    if n < 1:
        raise ValueError("need at least one shard")
    keys = df.select(key)
    nulls = keys.where(F.col(key).isNull())
    ranked = with_row_number(keys.where(F.col(key).isNotNull()), [key], "_hl_rn")
    total = _count(ranked)
    tagged = ranked.withColumn("shard_no", equal_count_shard(F.col("_hl_rn"), F.lit(total), n))
    ranges = tagged.groupBy("shard_no").agg(F.min(key).alias("low_key"), F.max(key).alias("high_key"),
                                            F.count(F.lit(1)).alias("num_rows"))
    null_range = nulls.agg(F.lit(0).alias("shard_no"), F.min(key).alias("low_key"),
                           F.max(key).alias("high_key"), F.count(F.lit(1)).alias("num_rows")) \
        .where(F.col("num_rows") > 0)
    return ranges.unionByName(null_range)


def ntile(df: DataFrame, key: str, n: int, name: str = "tile") -> DataFrame:
    """``NTILE(n) OVER (ORDER BY key)`` without funnelling all rows into one task."""
    ranked = with_row_number(df, [key], "_hl_rn")
    total = _count(ranked)
    return (ranked.withColumn(name, equal_count_shard(F.col("_hl_rn"), F.lit(total), n))
            .drop("_hl_rn"))


def approx_shard_ranges(df: DataFrame, key: str, n: int, relative_error: float = 0.001) -> DataFrame:
    """Key ranges of roughly equal size from approximate quantiles, with no sort.

    ``approxQuantile`` returns n - 1 cut points (a driver-side list bounded by
    n); every row is then tagged by comparing its key with the cuts and the
    ranges are summarised by one partial-then-final aggregation.  Quantiles are
    doubles, which hold whole numbers exactly only up to 2^53, so for bigint
    keys they are taken of the distance to the smallest key.
    """
    shares = [i / n for i in range(1, n)]
    if isinstance(df.schema[key].dataType, T.LongType):
        low = df.agg(F.min(key)).first()[0] or 0
        away = df.select((F.col(key).cast("decimal(20,0)") - F.lit(low)).cast("double").alias("away"))
        cuts = [min(low + int(c), 2**63 - 1) for c in away.approxQuantile("away", shares, relative_error)]
    else:
        cuts = df.approxQuantile(key, shares, relative_error)
    shard = F.lit(1)
    for c in cuts:
        shard = shard + F.when(F.col(key) > F.lit(c), 1).otherwise(0)
    tagged = df.where(F.col(key).isNotNull()).select(key, shard.cast("int").alias("shard_no"))
    return tagged.groupBy("shard_no").agg(F.min(key).alias("low_key"), F.max(key).alias("high_key"),
                                          F.count(F.lit(1)).alias("num_rows"))


def weight_groups(df: DataFrame, key: str, weight: Column, n: int) -> DataFrame:
    """Cut rows in key order into contiguous groups of about equal total weight.

    A row's group is ``floor((R - 0.01) / (T / n))`` with R the running weight
    up to and including the row and T the total.  Output: one row per
    non-empty group with group_no, low_key, high_key, num_rows and weight.
    """
    w = df.select(F.col(key), weight.cast("long").alias("_hl_w"))
    run = with_running_sum(w, [key], "_hl_w", "_hl_run")
    total = w.agg(F.sum("_hl_w")).first()[0] or 0
    tagged = run.withColumn(
        "group_no", F.floor((F.col("_hl_run") - F.lit(0.01)) / F.lit(total / n)).cast("long"))
    return tagged.groupBy("group_no").agg(
        F.min(key).alias("low_key"), F.max(key).alias("high_key"),
        F.count(F.lit(1)).alias("num_rows"), F.sum("_hl_w").cast("long").alias("weight"))


def hash_bucket(keys: Sequence[str], buckets: int) -> Column:
    """Bucket id (0..buckets-1) of a row's key; equal keys share a bucket."""
    return F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(buckets)).cast("int")


def any_rows(df: DataFrame, n: int, *, spread: bool = False) -> DataFrame:
    """Any ``n`` rows of a DataFrame (0 means all).

    ``limit`` brings the rows it keeps through one task.  For millions of them
    ask for ``spread``: each row's position within its partition is kept, the
    rows are written once to the shared folder, and rows stay while the
    per-partition offset plus their position is within n.
    """
    if n <= 0:
        return df
    if not spread:
        return df.limit(n)
    tagged = materialize(df.withColumn(_PID, F.spark_partition_id())
                         .withColumn(_MID, F.monotonically_increasing_id()), "any-rows")
    counts = tagged.groupBy(_PID).agg(F.count(F.lit(1)).alias("_hl_n"))
    offsets = _offsets(counts, "_hl_n").select(_PID, "_hl_offset")
    local = F.col(_MID) - F.shiftleft(F.col(_PID).cast("long"), _ROW_BITS)
    # One row per partition: broadcasting it is bounded.
    return (tagged.join(F.broadcast(offsets), _PID).where(F.col("_hl_offset") + local < n)
            .drop(_PID, _MID, "_hl_offset"))


def limit_per_label(df: DataFrame, label: str, n: int, order: Sequence[str], *, spread: bool = False) -> DataFrame:
    """The first ``n`` rows per label value (0 means all rows), for trial copies.

    ``row_number() <= n`` over the label is planned with a partial group limit
    before its shuffle for n up to
    ``spark.sql.optimizer.windowGroupLimitThreshold`` (1000).  For more rows ask
    for ``spread``, which numbers a label over many partitions.
    """
    if n <= 0:
        return df
    if spread:
        ranked = with_running_sum(df.withColumn("_hl_one", F.lit(1).cast("long")), order, "_hl_one", "_hl_rn", by=[label])
        return ranked.where(F.col("_hl_rn") <= n).drop("_hl_rn", "_hl_one")
    w = Window.partitionBy(label).orderBy(*order)
    return df.withColumn("_hl_rn", F.row_number().over(w)).where(F.col("_hl_rn") <= n).drop("_hl_rn")


def rownum_below(n: int) -> int:
    """Rows kept by a ``ROWNUM < n`` condition: n - 1 (never negative)."""
    return max(n - 1, 0)


def page(df: DataFrame, key: str, offset: int, size: int, *, spread: bool = False,
         position: str = "pos") -> DataFrame:
    """Rows ``offset + 1 .. offset + size`` in ``key`` order, with their 1-based position.

    A page is a top-k: each task keeps offset + size rows.  For a page millions
    of rows down ask for ``spread``, which numbers the rows without a
    single-task window and filters the positions.
    """
    if not spread:
        top = df.orderBy(F.col(key).asc_nulls_first()).offset(offset).limit(size)
        # At most ``size`` rows remain, so numbering them in one window is bounded.
        return top.withColumn(position, (F.row_number().over(Window.orderBy(F.col(key).asc_nulls_first()))
                                         + F.lit(offset)).cast("long"))
    numbered = with_row_number(df, [key], position)
    return numbered.where((F.col(position) > offset) & (F.col(position) <= offset + size))


def page_after(df: DataFrame, key: str, last_key: object, size: int) -> DataFrame:
    """The next ``size`` rows after ``last_key`` in key order (keyset paging for deep pages)."""
    return df.where(F.col(key) > F.lit(last_key)).orderBy(key).limit(size)

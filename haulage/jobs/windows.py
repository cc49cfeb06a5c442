"""Window, tiling and sharding jobs, all free of single-task windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulage.operators import numbering
from haulage.sources.tables import read_table


def window_ntile(spark: SparkSession, tables_dir: str, n: int = 8) -> DataFrame:
    """Each fx_trades row's tile (1..n) in oid order."""
    fx = read_table(spark, tables_dir, "fx_trades").select("oid")
    return numbering.ntile(fx, "oid", n).select("oid", "tile")


WINDOW_NTILE_SQL = "select oid, ntile(8) over (order by oid)::int as tile from fx_trades"


def window_running_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running fail amounts per source system in fail_id order, row and range frames.

    The row frame is a distributed running sum over the rows (ties in fail_id
    in an arbitrary but fixed order), so neither a hot source system nor a
    large group of copies of one record lands in one task.  The range frame
    of a row is the row frame at the last of its peers (rows with equal
    src_sys and fail_id): a partial-then-final ``max_by`` per peer group,
    joined back.
    """
    fh = read_table(spark, tables_dir, "fails_history").select("fail_id", "src_sys", "fail_amt")
    # Both frames keep the type of a single sum of fail_amt.
    out_type = fh.agg(F.sum("fail_amt")).schema[0].dataType
    rows = numbering.with_running_sum(fh, ["fail_id"], "fail_amt", "_w", by=["src_sys"], position="_pos")
    ends = rows.groupBy("src_sys", "fail_id").agg(F.max_by("_w", "_pos").alias("run_range"))
    r, g = rows.alias("r"), ends.alias("g")
    keys = F.col("r.src_sys").eqNullSafe(F.col("g.src_sys")) & F.col("r.fail_id").eqNullSafe(F.col("g.fail_id"))
    return (r.join(g, keys)
            .select("r.fail_id", "r.src_sys", "r.fail_amt",
                    F.col("_w").cast(out_type).alias("run_rows"),
                    F.col("run_range").cast(out_type).alias("run_range")))


WINDOW_RUNNING_SUM_SQL = """select fail_id, src_sys, fail_amt,
sum(fail_amt) over (partition by src_sys order by fail_id rows between unbounded preceding and current row) as run_rows,
sum(fail_amt) over (partition by src_sys order by fail_id) as run_range from fails_history"""


def window_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-source and grand totals on every row.

    Both totals are aggregates (partial sums before the shuffle) joined back,
    so a hot source system never becomes one task's window partition.  The
    per-source table has one row per source system, so it is broadcast and the
    facts stay where they are.
    """
    fh = read_table(spark, tables_dir, "fails_history").select("fail_id", "src_sys", "fail_amt")
    per_src = fh.groupBy("src_sys").agg(F.sum("fail_amt").alias("src_total"))
    grand = fh.agg(F.sum("fail_amt")).first()[0]
    gtype = per_src.schema["src_total"].dataType
    f, p = fh.alias("f"), per_src.alias("p")
    return (f.join(F.broadcast(p), F.col("f.src_sys").eqNullSafe(F.col("p.src_sys")), "left")
            .select("fail_id", "f.src_sys", "fail_amt", "src_total",
                    F.lit(grand).cast(gtype).alias("grand_total")))


WINDOW_TOTAL_SQL = """select fail_id, src_sys, fail_amt, sum(fail_amt) over (partition by src_sys) as src_total,
sum(fail_amt) over () as grand_total from fails_history"""


def window_first_last(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last fail_id of each source system over the whole partition."""
    fh = read_table(spark, tables_dir, "fails_history").select("fail_id", "src_sys")
    ends = fh.groupBy("src_sys").agg(F.min("fail_id").alias("first_id"), F.max("fail_id").alias("last_id"))
    f, e = fh.alias("f"), ends.alias("e")
    return (f.join(F.broadcast(e), F.col("f.src_sys").eqNullSafe(F.col("e.src_sys")), "left")
            .select("fail_id", "f.src_sys", "first_id", "last_id"))


WINDOW_FIRST_LAST_SQL = """select fail_id, src_sys,
first_value(fail_id) over (partition by src_sys order by fail_id rows between unbounded preceding and unbounded following) as first_id,
last_value(fail_id) over (partition by src_sys order by fail_id rows between unbounded preceding and unbounded following) as last_id
from fails_history"""


def shard_ranges(spark: SparkSession, tables_dir: str, n: int = 8) -> DataFrame:
    """Eight contiguous oid ranges of equal row count with inclusive bounds."""
    fx = read_table(spark, tables_dir, "fx_trades")
    return numbering.shard_ranges(fx, "oid", n).where(F.col("shard_no") > 0) \
        .select("shard_no", "low_key", "high_key", "num_rows")


SHARD_RANGES_SQL = """select shard_no, min(oid) as low_key, max(oid) as high_key, count(*) as num_rows
from (select oid, ntile(8) over (order by oid)::int as shard_no from fx_trades) group by shard_no"""


def shard_ranges_approx(spark: SparkSession, tables_dir: str, n: int = 8) -> DataFrame:
    """Eight oid ranges of roughly equal size from approximate quantiles, no sort."""
    fx = read_table(spark, tables_dir, "fx_trades")
    return numbering.approx_shard_ranges(fx, "oid", n)


def shard_by_weight(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """landing_lines in line_id order cut into groups of about equal total line length."""
    ll = read_table(spark, tables_dir, "landing_lines")
    return numbering.weight_groups(ll, "line_id", F.char_length("line"), n)


SHARD_BY_WEIGHT_SQL = """with w as (select line_id, length(line) as wt,
  sum(length(line)) over (order by line_id rows between unbounded preceding and current row) as r,
  sum(length(line)) over () as t from landing_lines)
select floor((r - 0.01) / (t / 10.0))::bigint as group_no, min(line_id) as low_key, max(line_id) as high_key,
count(*) as num_rows, sum(wt)::bigint as weight from w group by 1"""

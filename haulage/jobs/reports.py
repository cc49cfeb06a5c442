"""Report jobs: joins, aggregates, ordered reads and the yearly volume report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from haulage.jobs.reads import HALF_MONTHS_2014
from haulage.operators.numbering import page
from haulage.sinks.tables import create_from_query
from haulage.sources.tables import read_table
from haulage.workspace import new_database

VOL_KEY = ["trd_vol_sid", "cob_dt", "src_file_cd"]


def join_composite_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Facts inner-joined to their extension rows on the three-part key."""
    tv = read_table(spark, tables_dir, "trade_volume").select(*VOL_KEY, "usd_amt")
    ext = read_table(spark, tables_dir, "trade_volume_ext").select(*VOL_KEY, "tran_typ_1", "own_cd_2")
    return tv.join(ext, VOL_KEY).select(*VOL_KEY, "usd_amt", "tran_typ_1", "own_cd_2")


JOIN_COMPOSITE_KEY_SQL = """select t.trd_vol_sid, t.cob_dt, t.src_file_cd, t.usd_amt, e.tran_typ_1, e.own_cd_2
from trade_volume t join trade_volume_ext e using (trd_vol_sid, cob_dt, src_file_cd)"""


def _asset_dim(spark: SparkSession, tables_dir: str) -> DataFrame:
    ac = read_table(spark, tables_dir, "asset_class")
    return ac.where(F.col("aset_lvl_0_desc").isin("Equity", "Fixed Income"))


def join_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Facts joined to the asset classes of two top-level classes."""
    tv = read_table(spark, tables_dir, "trade_volume")
    dim = _asset_dim(spark, tables_dir).select("aset_lvl_key", "aset_lvl_0_desc")
    return tv.join(dim, "aset_lvl_key").select("trd_vol_sid", "cob_dt", "aset_lvl_key",
                                                 "aset_lvl_0_desc", "usd_amt")


JOIN_DIMENSION_SQL = """select t.trd_vol_sid, t.cob_dt, t.aset_lvl_key, a.aset_lvl_0_desc, t.usd_amt
from trade_volume t join asset_class a on t.aset_lvl_key = a.aset_lvl_key
where a.aset_lvl_0_desc in ('Equity', 'Fixed Income')"""


def _market_dim(spark: SparkSession, tables_dir: str) -> DataFrame:
    sm = read_table(spark, tables_dir, "settle_market")
    return sm.where((F.col("ctry_desc") != "Dummy") & ~F.col("firm_agt").isin("DUMMY AGENT", "CONTROL"))


def join_left_filtered(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Facts left-joined to settlement markets filtered before the join."""
    tv = read_table(spark, tables_dir, "trade_volume")
    dim = _market_dim(spark, tables_dir).select("fin_insm_key", "firm_agt", "ctry_desc")
    return tv.join(dim, tv.actl_mkt_of_setl_cd == dim.fin_insm_key, "left").select(
        "trd_vol_sid", "cob_dt", "actl_mkt_of_setl_cd", "firm_agt", "ctry_desc")


JOIN_LEFT_FILTERED_SQL = """select t.trd_vol_sid, t.cob_dt, t.actl_mkt_of_setl_cd, s.firm_agt, s.ctry_desc
from trade_volume t left join (select * from settle_market where ctry_desc <> 'Dummy'
  and firm_agt not in ('DUMMY AGENT', 'CONTROL')) s on t.actl_mkt_of_setl_cd = s.fin_insm_key"""


def _entity_dim(spark: SparkSession, tables_dir: str) -> DataFrame:
    xref = read_table(spark, tables_dir, "entity_xref")
    le = read_table(spark, tables_dir, "legal_entity")
    return xref.join(le, "lgl_enty_id", "left").select("lgl_enty_key", "lgl_enty_id", "lgl_enty_nam")


def join_snowflake(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Facts left-joined to the entity cross-reference, itself left-joined to names."""
    tv = read_table(spark, tables_dir, "trade_volume")
    dim = _entity_dim(spark, tables_dir)
    return tv.join(dim, "lgl_enty_key", "left").select(
        "trd_vol_sid", "cob_dt", "lgl_enty_key", "lgl_enty_id", "lgl_enty_nam")


JOIN_SNOWFLAKE_SQL = """select t.trd_vol_sid, t.cob_dt, t.lgl_enty_key, x.lgl_enty_id, x.lgl_enty_nam
from trade_volume t left join (select x.lgl_enty_key, x.lgl_enty_id, l.lgl_enty_nam
  from entity_xref x left join legal_entity l on x.lgl_enty_id = l.lgl_enty_id) x
on t.lgl_enty_key = x.lgl_enty_key"""


def join_cross(spark: SparkSession, tables_dir: str, shards: int = 4) -> DataFrame:
    """Per-partition shard tasks: the June 2015 labels crossed with shard numbers 1..n.

    The shard list has n rows (n is at most 20), so it is broadcast and the
    labels are never paired with anything but those n numbers.
    """
    fh = read_table(spark, tables_dir, "fails_history")
    labels = fh.where((F.col("cob_date") >= "2015-06-01") & (F.col("cob_date") < "2015-07-01")) \
        .select("part_name").distinct()
    numbers = spark.range(1, shards + 1).select(F.col("id").cast("int").alias("shard_no"))
    return labels.crossJoin(F.broadcast(numbers))


JOIN_CROSS_SQL = """select p.part_name, s.shard_no::int as shard_no
from (select distinct part_name from fails_history
      where cob_date >= date '2015-06-01' and cob_date < date '2015-07-01') p
cross join (select unnest(range(1, 5)) as shard_no) s"""


def count_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All fx_trades rows and those with buy_curr exactly 'GBP', in one pass."""
    fx = read_table(spark, tables_dir, "fx_trades")
    return fx.agg(F.count(F.lit(1)).alias("n_all"),
                  F.count(F.when(F.col("buy_curr") == "GBP", 1)).alias("n_gbp"))


COUNT_ROWS_SQL = """select count(*) as n_all, count(*) filter (where buy_curr = 'GBP') as n_gbp
from fx_trades"""


def agg_min_max(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per partition label: smallest and largest record id, row count, latest load time."""
    tv = read_table(spark, tables_dir, "trade_volume")
    return tv.groupBy("part_name").agg(F.min("trd_vol_sid").alias("min_sid"),
                                       F.max("trd_vol_sid").alias("max_sid"),
                                       F.count(F.lit(1)).alias("num_rows"),
                                       F.max("load_ts").alias("max_load_ts"))


AGG_MIN_MAX_SQL = """select part_name, min(trd_vol_sid) as min_sid, max(trd_vol_sid) as max_sid,
count(*) as num_rows, max(load_ts) as max_load_ts from trade_volume group by part_name"""


def select_distinct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (partition label, source feed) pairs, compared exactly."""
    tv = read_table(spark, tables_dir, "trade_volume")
    return tv.select("part_name", "src_file_cd").distinct()


SELECT_DISTINCT_SQL = "select distinct part_name, src_file_cd from trade_volume"


def top_k(spark: SparkSession, tables_dir: str, k: int = 500) -> DataFrame:
    """The first k GBP trades by creation time (ties by oid) with their rank.

    ``orderBy().limit()`` plans a TakeOrderedAndProject: every task keeps its
    own top k and only those meet, so nothing sorts the whole table.
    """
    fx = read_table(spark, tables_dir, "fx_trades")
    top = fx.where(F.col("buy_curr") == "GBP").select("oid", "crtd_ts", "buy_amt") \
        .orderBy("crtd_ts", "oid").limit(k)
    # At most k rows remain, so numbering them in one window is bounded.
    return top.withColumn("rank", F.row_number().over(Window.orderBy("crtd_ts", "oid")).cast("int"))


TOP_K_SQL = """select oid, crtd_ts, buy_amt, rank from (
  select oid, crtd_ts, buy_amt, row_number() over (order by crtd_ts, oid)::int as rank
  from fx_trades where buy_curr = 'GBP') where rank <= 500"""


def page_offset(spark: SparkSession, tables_dir: str, offset: int = 200, size: int = 100) -> DataFrame:
    """One page of fx_trades in oid order after skipping ``offset`` rows."""
    fx = read_table(spark, tables_dir, "fx_trades")
    return page(fx.select("oid", "trade_ref"), "oid", offset, size)


PAGE_OFFSET_SQL = """select oid, trade_ref, pos from (
  select oid, trade_ref, row_number() over (order by oid) as pos from fx_trades)
where pos between 201 and 300"""


REPORT_GROUP = ["cob_dt", "feed_src_sys", "exch", "vol_evnt_typ", "trd_sta", "buy_sell", "lcl_ccy",
                "aset_lvl_one_cd", "tran_typ_1", "own_cd_1", "own_cd_3", "aset_lvl_0_desc",
                "aset_lvl_1_desc", "firm_agt", "ctry_desc", "mnemonic", "lgl_enty_id", "lgl_enty_nam"]
REPORT_SUMS = ["item_cnt", "usd_amt", "calc_usd_amt", "con_usd_amt"]


def volume_report_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The yearly volume report as a DataFrame.

    Plan: one scan of the 24 partitions (an ``IN`` list the scan prunes by),
    a shuffle join with the extension on the three-part key, broadcast joins
    with the fixed-size dimensions (each behind a size check), then a partial
    aggregation by the report columns plus the counterparty *before* the
    accounts join.  The hot counterparty thus reaches that join as a handful
    of pre-summed rows rather than a tenth of the facts; the final
    aggregation re-sums them.
    """
    tv = read_table(spark, tables_dir, "trade_volume").where(
        F.col("part_name").isin(HALF_MONTHS_2014) & F.col("src_file_cd").isin("KITE", "OPAL")
        & (F.col("metrics_cat") == "Volumes"))
    ext = read_table(spark, tables_dir, "trade_volume_ext")
    facts = tv.join(ext, VOL_KEY).where(
        (F.col("aset_lvl_one_cd") != "FNC") & (F.col("vol_evnt_typ") != "Hand Ticket")
        & F.col("tran_typ_1").isin("BUY", "SELL", "PURCHASE", "SALE")
        & (F.col("own_cd_2") != "Prime Brokerage"))
    asset = _asset_dim(spark, tables_dir).select("aset_lvl_key", "aset_lvl_0_desc",
                                                                   "aset_lvl_1_desc")
    market = _market_dim(spark, tables_dir).select("fin_insm_key", "firm_agt", "ctry_desc")
    entity = _entity_dim(spark, tables_dir)
    joined = (facts.join(asset, "aset_lvl_key")
              .join(market, facts.actl_mkt_of_setl_cd == market.fin_insm_key, "left")
              .join(entity, "lgl_enty_key", "left"))
    pre_group = [c for c in REPORT_GROUP if c != "mnemonic"] + ["ctp_uid_grd"]
    pre = joined.groupBy(*pre_group).agg(*[F.sum(c).alias(c) for c in REPORT_SUMS])
    accounts = read_table(spark, tables_dir, "accounts").where(~F.col("mnemonic").isin("HOTMNEM01")) \
        .select("account_id", "mnemonic")
    with_acct = pre.join(accounts, pre.ctp_uid_grd == accounts.account_id, "left")
    # Re-summing partial sums widens the type; the report keeps the single-sum types.
    types = {c: pre.schema[c].dataType for c in REPORT_SUMS}
    return with_acct.groupBy(*REPORT_GROUP).agg(*[F.sum(c).cast(types[c]).alias(f"{c}_sum") for c in REPORT_SUMS])


def volume_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the yearly volume report and load it into a newly created report table."""
    report = volume_report_frame(spark, tables_dir)
    target = f"{new_database(spark, 'reports')}.volume_report"
    create_from_query(report, target)
    return spark.table(target)


VOLUME_REPORT_SQL = """
with facts as (
  select t.*, e.tran_typ_1, e.own_cd_1, e.own_cd_2, e.own_cd_3
  from trade_volume t join trade_volume_ext e using (trd_vol_sid, cob_dt, src_file_cd)
  where regexp_full_match(t.part_name, '[A-Z]{3}_14[12]') and t.src_file_cd in ('KITE', 'OPAL')
    and t.metrics_cat = 'Volumes' and t.aset_lvl_one_cd <> 'FNC' and t.vol_evnt_typ <> 'Hand Ticket'
    and e.tran_typ_1 in ('BUY', 'SELL', 'PURCHASE', 'SALE') and e.own_cd_2 <> 'Prime Brokerage'),
asset as (select * from asset_class where aset_lvl_0_desc in ('Equity', 'Fixed Income')),
market as (select * from settle_market where ctry_desc <> 'Dummy' and firm_agt not in ('DUMMY AGENT', 'CONTROL')),
acct as (select * from accounts where mnemonic not in ('HOTMNEM01')),
ent as (select x.lgl_enty_key, x.lgl_enty_id, l.lgl_enty_nam from entity_xref x
        left join legal_entity l on x.lgl_enty_id = l.lgl_enty_id)
select f.cob_dt, f.feed_src_sys, f.exch, f.vol_evnt_typ, f.trd_sta, f.buy_sell, f.lcl_ccy,
  f.aset_lvl_one_cd, f.tran_typ_1, f.own_cd_1, f.own_cd_3, a.aset_lvl_0_desc, a.aset_lvl_1_desc,
  m.firm_agt, m.ctry_desc, c.mnemonic, n.lgl_enty_id, n.lgl_enty_nam,
  sum(f.item_cnt)::bigint as item_cnt_sum, sum(f.usd_amt) as usd_amt_sum,
  sum(f.calc_usd_amt) as calc_usd_amt_sum, sum(f.con_usd_amt) as con_usd_amt_sum
from facts f join asset a on f.aset_lvl_key = a.aset_lvl_key
left join market m on f.actl_mkt_of_setl_cd = m.fin_insm_key
left join acct c on f.ctp_uid_grd = c.account_id
left join ent n on f.lgl_enty_key = n.lgl_enty_key
group by all
"""

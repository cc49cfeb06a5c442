"""Source jobs: table, query and partition scans, filters and projections."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulage.operators import compare
from haulage.operators.align import describe_columns as describe
from haulage.operators.layout import record_layout as layout
from haulage.operators.numbering import hash_bucket, limit_per_label
from haulage.sources import tables as src

FAIL_COLUMNS = ["fail_id", "cob_date", "src_sys", "part_name", "subpart_name", "trade_ref", "ccy",
                "fail_amt", "age_days", "reason", "crtd_ts"]
FAIL_SELECT = ", ".join(FAIL_COLUMNS)
AS_OF = date(2015, 6, 30)


def scan_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chosen columns of fx_trades, values exactly as stored."""
    fx = src.read_table(spark, tables_dir, "fx_trades")
    return src.scan_table(fx, ["oid", "trade_ref", "buy_curr", "buy_amt"])


SCAN_TABLE_SQL = "select oid, trade_ref, buy_curr, buy_amt from fx_trades"


def scan_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A query text as a source, trailing semicolon dropped, job filter outside it."""
    src.register_views(spark, tables_dir, ["fx_trades"])
    return src.scan_query(spark, "select oid, buy_curr, buy_amt from fx_trades where status = 'LIVE';",
                          where="buy_amt > 1000000.00")


SCAN_QUERY_SQL = """select oid, buy_curr, buy_amt from fx_trades
where status = 'LIVE' and buy_amt > 1000000.00"""


def scan_query_params(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A template whose placeholders are bound as data, the table name as an identifier."""
    src.register_views(spark, tables_dir, ["fails_history"])
    template = "select * from %TABLE_NAME% where src_sys = %SRC% and cob_date = %DAY%"
    return src.scan_query_params(spark, template,
                                 {"TABLE_NAME": "fails_history", "SRC": "ASIA", "DAY": date(2015, 3, 2)},
                                 identifiers=["TABLE_NAME"])


SCAN_QUERY_PARAMS_SQL = f"""select {FAIL_SELECT} from fails_history
where src_sys = 'ASIA' and cob_date = date '2015-03-02'"""


def scan_partition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rows of partition FEB_152 of trade_volume."""
    tv = src.read_table(spark, tables_dir, "trade_volume")
    return src.scan_partition(tv, "part_name", "FEB_152").select(
        "trd_vol_sid", "cob_dt", "src_file_cd", "part_name", "ctp_uid_grd", "usd_amt", "load_ts")


SCAN_PARTITION_SQL = """select trd_vol_sid, cob_dt, src_file_cd, part_name, ctp_uid_grd, usd_amt, load_ts
from trade_volume where part_name = 'FEB_152'"""


def scan_subpartition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rows of day-and-source subpartition P20150203_GSET of fails_history."""
    fh = src.read_table(spark, tables_dir, "fails_history")
    return src.scan_subpartition(fh, "subpart_name", "P20150203_GSET").select(*FAIL_COLUMNS)


SCAN_SUBPARTITION_SQL = f"select {FAIL_SELECT} from fails_history where subpart_name = 'P20150203_GSET'"


def scan_partition_regex(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All fails_history partitions whose label fully matches P2015\\d\\d\\d0."""
    fh = src.read_table(spark, tables_dir, "fails_history")
    return src.scan_partition_regex(fh, "part_name", r"P2015\d\d\d0").select(*FAIL_COLUMNS)


SCAN_PARTITION_REGEX_SQL = f"""select {FAIL_SELECT} from fails_history
where regexp_full_match(part_name, 'P2015\\d\\d\\d0')"""


def scan_recent_partitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day partitions of fails_history 3 to 7 days before 2015-06-30."""
    fh = src.read_table(spark, tables_dir, "fails_history")
    return src.scan_recent_partitions(fh, "part_name", "3:8", AS_OF).select(*FAIL_COLUMNS)


SCAN_RECENT_PARTITIONS_SQL = f"""select {FAIL_SELECT} from fails_history
where cob_date between date '2015-06-23' and date '2015-06-27'"""


def scan_hash_bucket(spark: SparkSession, tables_dir: str) -> DataFrame:
    """trade_volume in 16 hash buckets of its natural key, read in one pass.

    Reading one bucket is ``where(hash_bucket(keys, 16) == b)``; the union of
    all sixteen such scans is the table tagged with its bucket, which one scan
    produces directly.
    """
    tv = src.read_table(spark, tables_dir, "trade_volume")
    return tv.select("trd_vol_sid", "cob_dt", "src_file_cd", "usd_amt",
                     hash_bucket(["trd_vol_sid", "cob_dt", "src_file_cd"], 16).alias("bucket_id"))


def limit_rows(spark: SparkSession, tables_dir: str, n: int = 100) -> DataFrame:
    """Any n rows of each trade_volume partition for a trial copy; n = 0 means all.

    ``row_number() <= n`` per label is planned with a partial group limit
    before the shuffle, so a hot label sends at most n rows per map task.
    """
    tv = src.read_table(spark, tables_dir, "trade_volume") \
        .select("trd_vol_sid", "cob_dt", "src_file_cd", "part_name")
    return limit_per_label(tv, "part_name", n, ["trd_vol_sid", "cob_dt", "src_file_cd"])


def point_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of trade_volume record 10, at most 100."""
    tv = src.read_table(spark, tables_dir, "trade_volume")
    return tv.where(F.col("trd_vol_sid") == 10).select(
        "trd_vol_sid", "cob_dt", "src_file_cd", "usd_amt", "load_ts").limit(100)


POINT_LOOKUP_SQL = """select trd_vol_sid, cob_dt, src_file_cd, usd_amt, load_ts
from trade_volume where trd_vol_sid = 10"""


def filter_latest_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of vol_hierarchy carrying the largest version_id (ties kept)."""
    vh = src.read_table(spark, tables_dir, "vol_hierarchy")
    vh.createOrReplaceTempView("vol_hierarchy")
    return spark.sql("""select row_seq, version_id, child, parent from vol_hierarchy
                        where version_id = (select max(version_id) from vol_hierarchy)""")


FILTER_LATEST_VERSION_SQL = """select row_seq, version_id, child, parent from vol_hierarchy
where version_id = (select max(version_id) from vol_hierarchy)"""


HALF_MONTHS_2014 = [f"{m}_14{h}" for m in ["JAN", "FEB", "MAR", "APR", "MAY", "JUN", "JUL", "AUG",
                                           "SEP", "OCT", "NOV", "DEC"] for h in (1, 2)]


def union_partitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 24 filtered half-month partitions of 2014 together (union all).

    The 24 branches share one filter, so they are one scan with the labels as
    an ``IN`` list instead of 24 scans.
    """
    tv = src.read_table(spark, tables_dir, "trade_volume")
    return tv.where(F.col("part_name").isin(HALF_MONTHS_2014)
                    & F.col("src_file_cd").isin("KITE", "OPAL")
                    & (F.col("metrics_cat") == "Volumes")).select(
        "trd_vol_sid", "cob_dt", "src_file_cd", "part_name", "ctp_uid_grd", "usd_amt")


UNION_PARTITIONS_SQL = """select trd_vol_sid, cob_dt, src_file_cd, part_name, ctp_uid_grd, usd_amt
from trade_volume where regexp_full_match(part_name, '[A-Z]{3}_14[12]') and src_file_cd in ('KITE', 'OPAL')
and metrics_cat = 'Volumes'"""


def project_derived(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All columns of an inline view plus a derived flag and a renamed column."""
    fh = src.read_table(spark, tables_dir, "fails_history")
    a = fh.select("fail_id", "cob_date", "src_sys", "age_days").alias("a")
    return a.select("a.*", F.when(F.col("age_days") > 5, "AGED").otherwise("NEW").alias("age_flag"),
                    F.col("cob_date").alias("business_date"))


PROJECT_DERIVED_SQL = """select a.*, case when age_days > 5 then 'AGED' else 'NEW' end as age_flag,
cob_date as business_date from (select fail_id, cob_date, src_sys, age_days from fails_history) a"""


def filter_expression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A bare SQL predicate from the job, ANDed with the job's other conditions."""
    fx = src.read_table(spark, tables_dir, "fx_trades")
    cond = src.combine_predicates("buy_curr = 'GBP' and deal_rate > 1.5",
                                  F.col("trade_dt") >= F.lit(date(2015, 1, 1)))
    return fx.where(cond).select("oid", "buy_curr", "deal_rate", "trade_dt")


FILTER_EXPRESSION_SQL = """select oid, buy_curr, deal_rate, trade_dt from fx_trades
where buy_curr = 'GBP' and deal_rate > 1.5 and trade_dt >= date '2015-01-01'"""

VOL_FILTER_COLUMNS = ["trd_vol_sid", "cob_dt", "src_file_cd", "exch", "aset_lvl_one_cd", "trd_sta", "usd_amt"]


def filter_compare(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Equality, less-than and not-equal comparisons joined by AND."""
    tv = src.read_table(spark, tables_dir, "trade_volume")
    return tv.where((F.col("src_file_cd") == "OPAL") & (F.col("usd_amt") < 0)
                    & (F.col("trd_sta") != "CANCELLED")).select(*VOL_FILTER_COLUMNS)


FILTER_COMPARE_SQL = f"""select {', '.join(VOL_FILTER_COLUMNS)} from trade_volume
where src_file_cd = 'OPAL' and usd_amt < 0 and trd_sta <> 'CANCELLED'"""


def filter_between(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trades dated within January 2015, both ends included."""
    fx = src.read_table(spark, tables_dir, "fx_trades")
    return fx.where(F.col("trade_dt").between(date(2015, 1, 1), date(2015, 1, 31))) \
        .select("oid", "trade_dt", "buy_curr", "buy_amt")


FILTER_BETWEEN_SQL = """select oid, trade_dt, buy_curr, buy_amt from fx_trades
where trade_dt between date '2015-01-01' and date '2015-01-31'"""


def filter_in_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """IN and NOT IN over literal lists; a NULL operand drops the row."""
    tv = src.read_table(spark, tables_dir, "trade_volume")
    return tv.where(F.col("aset_lvl_one_cd").isin("EQ", "FI") & ~F.col("exch").isin("OTC", "XTKS")) \
        .select(*VOL_FILTER_COLUMNS)


FILTER_IN_LIST_SQL = f"""select {', '.join(VOL_FILTER_COLUMNS)} from trade_volume
where aset_lvl_one_cd in ('EQ', 'FI') and exch not in ('OTC', 'XTKS')"""


def filter_like(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts whose name contains 'Capital' (case-sensitive LIKE)."""
    acc = src.read_table(spark, tables_dir, "accounts")
    return acc.where(F.col("acct_nam").like("%Capital%")).select("account_id", "acct_nam")


FILTER_LIKE_SQL = "select account_id, acct_nam from accounts where acct_nam like '%Capital%'"


def describe_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """trade_volume's columns: name, 1-based position, SQL type and nullability."""
    return describe(spark, src.read_table(spark, tables_dir, "trade_volume"))


DESCRIBE_COLUMNS_SQL = """select column_name, (row_number() over ())::int as ordinal,
case column_type when 'VARCHAR' then 'string' when 'BIGINT' then 'bigint' when 'DATE' then 'date'
  when 'TIMESTAMP' then 'timestamp_ntz' when 'INTEGER' then 'int' else lower(replace(column_type, ' ', '')) end
  as data_type, "null" = 'YES' as nullable from (describe trade_volume)"""


def record_layout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fixed-width layout of fails_history: widths, positions and the record width."""
    return layout(spark, src.read_table(spark, tables_dir, "fails_history"))


RECORD_LAYOUT_SQL = """with m as (select max(length(src_sys)) as src_sys, max(length(part_name)) as part_name,
  max(length(subpart_name)) as subpart_name, max(length(trade_ref)) as trade_ref, max(length(ccy)) as ccy,
  max(length(reason)) as reason from fails_history),
w as (select * from (values
  (1, 'fail_id', 'bigint', 32), (2, 'cob_date', 'date', 28), (3, 'src_sys', 'string', (select src_sys from m)),
  (4, 'part_name', 'string', (select part_name from m)), (5, 'subpart_name', 'string', (select subpart_name from m)),
  (6, 'trade_ref', 'string', (select trade_ref from m)), (7, 'ccy', 'string', (select ccy from m)),
  (8, 'fail_amt', 'decimal(20,2)', 32), (9, 'age_days', 'int', 32), (10, 'reason', 'string', (select reason from m)),
  (11, 'crtd_ts', 'timestamp_ntz', 28)) v(pos, column_name, data_type, width))
select column_name, data_type, width::int as width,
  (sum(width) over (order by pos) - width + 1)::int as start_pos, (sum(width) over (order by pos))::int as end_pos,
  (sum(width) over ())::int as record_width from w"""


def profile_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gaps, blanks, distinct values and the text width needed of every column of trade_volume."""
    return compare.profile_columns(src.read_table(spark, tables_dir, "trade_volume"))


PROFILE_COLUMNS_SQL = " union all ".join(f"""select '{c}' as column_name, count(*) - count({c}) as null_count, count(distinct {c}) as distinct_count,
{f"count(*) filter (where rtrim({c}, ' ') = '')" if text else 'null'} as blank_count, {f'max(length({c}))' if text else 'null'} as max_chars
from trade_volume""" for text, names in {
    True: """src_file_cd part_name metrics_cat feed_src_sys exch vol_evnt_typ trd_sta buy_sell lcl_ccy aset_lvl_key aset_lvl_one_cd
        aset_lvl_one_desc actl_mkt_of_setl_cd ctp_uid_grd ctp_nam lgl_enty_key setl_bank_loc exec_typ tran_typ""",
    False: "trd_vol_sid cob_dt item_cnt usd_amt calc_usd_amt con_usd_amt load_ts"}.items() for c in names.split())

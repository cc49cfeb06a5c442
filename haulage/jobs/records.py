"""Record jobs: scalar conversions, record encoding and landed-file parsing."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulage.functions import formats as fmt
from haulage.sources import landing
from haulage.sources.tables import read_table


def encode_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each account as one record joined by a three-character separator."""
    acc = read_table(spark, tables_dir, "accounts")
    fields = [F.col("account_id"), F.col("mnemonic"), F.col("acct_nam"), F.col("acct_typ"),
              F.date_format("open_dt", "yyyy-MM-dd"), F.date_format("close_dt", "yyyy-MM-dd")]
    return acc.select("account_id", fmt.encode_record(fields, "`^|").alias("record"))


ENCODE_RECORDS_SQL = """select account_id, concat_ws('`^|', coalesce(account_id, ''), coalesce(mnemonic, ''),
coalesce(acct_nam, ''), coalesce(acct_typ, ''), coalesce(strftime(open_dt, '%Y-%m-%d'), ''),
coalesce(strftime(close_dt, '%Y-%m-%d'), '')) as record from accounts"""


def format_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """fails_history dates and timestamps in the copy, export and warehouse presets."""
    fh = read_table(spark, tables_dir, "fails_history")
    return fh.select("fail_id",
                     fmt.format_datetime("cob_date", "copy_date").alias("copy_date"),
                     fmt.format_datetime("cob_date", "export_date").alias("export_date"),
                     fmt.format_datetime("crtd_ts", "export_ts").alias("export_ts"),
                     fmt.format_datetime("cob_date", "wh_date").alias("wh_date"),
                     fmt.format_datetime("crtd_ts", "wh_ts").alias("wh_ts"))


FORMAT_DATES_SQL = """select fail_id, upper(strftime(cob_date, '%d-%b-%y')) as copy_date,
upper(strftime(cob_date, '%d-%b-%Y %I.%M.%S %p')) as export_date,
upper(strftime(crtd_ts, '%d-%b-%Y %I.%M.%S.%f %p')) as export_ts,
strftime(cob_date, '%Y/%m/%d') as wh_date, strftime(crtd_ts, '%Y/%m/%d %H:%M:%S') as wh_ts
from fails_history"""


def _dat_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    ll = read_table(spark, tables_dir, "landing_lines")
    recs = landing.data_records(ll, suffix=".dat", skip_header=True)
    return landing.delimited_fields(recs, "line", "#|", 7)


def read_delimited(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed '.dat' records split on '#|' into seven text fields."""
    return _dat_fields(spark, tables_dir).select("line_id", "n_fields", *[f"f{i}" for i in range(1, 8)])


READ_DELIMITED_SQL = """with r as (select line_id, string_split(regexp_replace(line, '~$', ''), '#|') as p
  from landing_lines where file_name like '%.dat' and line_no <> 1 and length(regexp_replace(line, '~$', '')) > 0)
select line_id, len(p)::int as n_fields,
""" + ",\n".join(f"nullif(p[{i}], '') as f{i}" for i in range(1, 8)) + " from r"


def parse_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trade-date field of each landed record parsed with a two-digit-year pivot of 50."""
    recs = _dat_fields(spark, tables_dir).where(F.col("n_fields") >= 2)
    raw = F.get(landing.split_record(landing.strip_terminator(F.col("line")), "#|"), 1)
    return recs.select("line_id", raw.alias("raw_dt"), fmt.parse_date_text(raw, 50).alias("trade_dt"))


def read_fixed_width(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed '.fix' records cut at positions 1-28, 29-40 and 41-219 and typed."""
    ll = read_table(spark, tables_dir, "landing_lines").where(F.col("file_name").endswith(".fix"))
    line = F.col("line")
    return ll.select("line_id",
                     fmt.parse_timestamp_text(landing.cut_fixed(line, 1, 28)).alias("event_ts"),
                     fmt.parse_signed_integer(landing.cut_fixed(line, 29, 40)).alias("amount"),
                     landing.cut_fixed(line, 41, 219).alias("name"))


READ_FIXED_WIDTH_SQL = """with c as (select line_id,
  nullif(trim(substr(line, 1, 28)), '') as ts, nullif(trim(substr(line, 29, 12)), '') as amt,
  nullif(trim(substr(line, 41, 179)), '') as name from landing_lines where file_name like '%.fix')
select line_id, case when regexp_full_match(ts, '\\d{4}/\\d{2}/\\d{2} \\d{2}:\\d{2}:\\d{2}(\\.\\d{1,6})?')
  then try_strptime(ts, ['%Y/%m/%d %H:%M:%S.%f', '%Y/%m/%d %H:%M:%S']) end as event_ts,
case when regexp_full_match(amt, '[+-]?\\d+') then try_cast(amt as bigint) end as amount, name from c"""


def blank_to_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """setl_bank_loc with empty and all-blank values turned into NULL."""
    tv = read_table(spark, tables_dir, "trade_volume")
    return tv.select("trd_vol_sid", "cob_dt", "src_file_cd", "load_ts",
                     fmt.blank_to_null("setl_bank_loc").alias("setl_bank_loc"))


BLANK_TO_NULL_SQL = """select trd_vol_sid, cob_dt, src_file_cd, load_ts,
case when regexp_full_match(setl_bank_loc, ' *') then null else setl_bank_loc end as setl_bank_loc
from trade_volume"""


def date_offset(spark: SparkSession, tables_dir: str,
                as_of: datetime = datetime(2015, 6, 30, 14, 25)) -> DataFrame:
    """Creation times compared with as_of minus two days, truncated to midnight or not."""
    sr = read_table(spark, tables_dir, "security_ref")
    at = F.lit(as_of.isoformat(sep=" ")).cast("timestamp_ntz")
    trunc_cut = F.date_trunc("day", at).cast("timestamp_ntz") - F.expr("INTERVAL 2 DAYS")
    plain_cut = at - F.expr("INTERVAL 2 DAYS")
    return sr.select("sec_id", "crtd_ts", (F.col("crtd_ts") > trunc_cut).alias("after_trunc"),
                     (F.col("crtd_ts") > plain_cut).alias("after_plain"))


DATE_OFFSET_SQL = """select sec_id, crtd_ts, crtd_ts > timestamp '2015-06-28 00:00:00' as after_trunc,
crtd_ts > timestamp '2015-06-28 14:25:00' as after_plain from security_ref"""


def decode_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """buy_curr codes mapped to labels by an ordered list with a default."""
    fx = read_table(spark, tables_dir, "fx_trades")
    label = fmt.decode("buy_curr", [("USD", "dollar"), ("EUR", "euro"), ("GBP", "sterling"),
                                    (None, "missing")], "other")
    return fx.select("oid", "buy_curr", label.alias("label"))


DECODE_VALUES_SQL = """select oid, buy_curr, case when buy_curr = 'USD' then 'dollar'
when buy_curr = 'EUR' then 'euro' when buy_curr = 'GBP' then 'sterling'
when buy_curr is null then 'missing' else 'other' end as label from fx_trades"""


def string_match(spark: SparkSession, tables_dir: str, prefix: str = "hou") -> DataFrame:
    """Upper-cased LIKE with a computed prefix and an anchored regular expression."""
    acc = read_table(spark, tables_dir, "accounts")
    pattern = F.concat(F.upper(F.lit(prefix)), F.lit("%"))
    return acc.select("account_id", F.like(F.upper("acct_typ"), pattern).alias("is_house"),
                      F.regexp_like("mnemonic", F.lit(r"^[A-Z]+[0-9]{3}$")).alias("mnemonic_ok"))


STRING_MATCH_SQL = """select account_id, upper(acct_typ) like upper('hou') || '%' as is_house,
regexp_full_match(mnemonic, '[A-Z]+[0-9]{3}') as mnemonic_ok from accounts"""


def numeric_bucket(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Integer page numbers and amounts truncated toward zero."""
    fx = read_table(spark, tables_dir, "fx_trades")
    return fx.select("oid", F.expr("oid div 72").alias("page"),
                     (F.expr("cast(buy_amt / 1000 as bigint)") * 1000).alias("amt_bucket"),
                     F.expr("cast(deal_rate * 10000 as bigint)").alias("rate_bp"))


NUMERIC_BUCKET_SQL = """select oid, oid // 72 as page, trunc(buy_amt / 1000)::bigint * 1000 as amt_bucket,
trunc(deal_rate * 10000)::bigint as rate_bp from fx_trades"""


def landing_date_sql(raw: str) -> str:
    """DuckDB statement of ``parse_date_text`` (pivot 50) for comparison queries."""
    abbr = "[" + ", ".join(f"'{m}'" for m in fmt.MONTH_ABBREVIATIONS) + "]"
    full = "[" + ", ".join(f"'{m}'" for m in fmt.MONTH_NAMES) + "]"
    named = r"^(\d{1,2})([- ])([A-Za-z]+)([- ])(\d{2}|\d{4})$"
    iso = r"^(\d{4})/(\d{1,2})/(\d{1,2})$"

    def g(i: int) -> str:
        return f"regexp_extract({raw}, '{named}', {i})"

    a = f"coalesce(list_position({abbr}, upper({g(3)})), 0)"
    f = f"coalesce(list_position({full}, upper({g(3)})), 0)"
    four = f"length({g(5)}) = 4"
    month = (f"case when {g(2)} = '-' and {g(4)} = '-' then (case when {a} > 0 then {a} "
             f"when {four} and {f} > 0 then {f} end) "
             f"when {g(2)} = ' ' and {g(4)} = ' ' and {four} and {a} > 0 then {a} end")
    year = (f"case when {four} then try_cast({g(5)} as int) when try_cast({g(5)} as int) < 50 "
            f"then 2000 + try_cast({g(5)} as int) else 1900 + try_cast({g(5)} as int) end")
    named_date = (f"case when regexp_full_match({raw}, '{named[1:-1]}') and ({month}) is not null then "
                  f"try_cast(printf('%04d-%02d-%02d', {year}, {month}, try_cast({g(1)} as int)) as date) end")
    iso_date = (f"case when regexp_full_match({raw}, '{iso[1:-1]}') then try_cast(printf('%04d-%02d-%02d', "
                f"try_cast(regexp_extract({raw}, '{iso}', 1) as int), try_cast(regexp_extract({raw}, '{iso}', 2) as int), "
                f"try_cast(regexp_extract({raw}, '{iso}', 3) as int)) as date) end")
    return f"coalesce({named_date}, {iso_date})"


LANDING_FIELDS_SQL = """select line_id, file_name, line_no, string_split(regexp_replace(line, '~$', ''), '#|') as f
from landing_lines where file_name like '%.dat' and line_no <> 1 and length(regexp_replace(line, '~$', '')) > 0"""

PARSE_DATES_SQL = f"""with p as ({LANDING_FIELDS_SQL})
select line_id, f[2] as raw_dt, {landing_date_sql('f[2]')} as trade_dt from p where len(f) >= 2"""

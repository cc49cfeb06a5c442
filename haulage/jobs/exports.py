"""Export jobs: each writes text files under the checkpoint root and reads them back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulage.sinks import text
from haulage.sources.tables import partitions_matching, read_table, register_views
from haulage.workspace import scratch_path

FAIL_ALPHABETICAL = ["age_days", "ccy", "cob_date", "crtd_ts", "fail_amt", "fail_id", "part_name",
                     "reason", "src_sys", "subpart_name", "trade_ref"]


def _sql_field(col: str, kind: str) -> str:
    """DuckDB text of one exported field (used by the comparison SQL below)."""
    if kind == "date":
        return f"coalesce(upper(strftime({col}, '%d-%b-%Y %I.%M.%S %p')), '')"
    if kind == "ts":
        return f"coalesce(upper(strftime({col}, '%d-%b-%Y %I.%M.%S.%f %p')), '')"
    return f"coalesce(cast({col} as varchar), '')"


def _sql_line(cols: list[tuple[str, str]], sep: str) -> str:
    return f" || '{sep}' || ".join(_sql_field(c, k) for c, k in cols)


FAIL_KINDS = {"cob_date": "date", "crtd_ts": "ts"}


def export_table_delimited(spark: SparkSession, tables_dir: str) -> DataFrame:
    """fails_history as '|'-separated text, columns in alphabetical order, no header."""
    fh = read_table(spark, tables_dir, "fails_history")
    path = scratch_path(spark, "export-table")
    text.export_delimited(fh.select(*sorted(fh.columns)), path, separator="|")
    return text.read_lines(spark, path).select(F.col("value").alias("line"))


EXPORT_TABLE_DELIMITED_SQL = "select " + _sql_line(
    [(c, FAIL_KINDS.get(c, "")) for c in FAIL_ALPHABETICAL], "|") + " as line from fails_history"

EURO_QUERY = "select fail_id, cob_date, src_sys, fail_amt, reason from fails_history where src_sys = 'EURO'"
EURO_COLUMNS = [("fail_id", ""), ("cob_date", "date"), ("src_sys", ""), ("fail_amt", ""), ("reason", "")]


def export_query_delimited(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A query over fails_history as '#|'-separated text in select-list order."""
    register_views(spark, tables_dir, ["fails_history"])
    path = scratch_path(spark, "export-query")
    text.export_delimited(spark.sql(EURO_QUERY), path, separator="#|")
    return text.read_lines(spark, path).select(F.col("value").alias("line"))


EXPORT_QUERY_DELIMITED_SQL = "select " + _sql_line(EURO_COLUMNS, "#|") + \
    " as line from fails_history where src_sys = 'EURO'"


def export_gzip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same query export, every file gzip-compressed; read back decompressed."""
    register_views(spark, tables_dir, ["fails_history"])
    path = scratch_path(spark, "export-gzip")
    text.export_delimited(spark.sql(EURO_QUERY), path, separator="#|", compression="gzip")
    return text.read_lines(spark, path).select(F.col("value").alias("line"))


EXPORT_GZIP_SQL = EXPORT_QUERY_DELIMITED_SQL

VOL_KINDS = {"cob_dt": "date", "load_ts": "ts"}


def export_partition_files(spark: SparkSession, tables_dir: str, mask: str = "JUN_15[12]") -> DataFrame:
    """Each trade_volume partition matching a mask into its own folder of files."""
    tv = read_table(spark, tables_dir, "trade_volume")
    labels = partitions_matching(tv, "part_name", mask)
    cols = sorted(c for c in tv.columns if c != "part_name")
    path = scratch_path(spark, "export-partitions")
    text.export_delimited(tv.where(F.col("part_name").isin(labels)).select(*cols, "part_name"), path,
                          separator="|", partition_by=["part_name"])
    return text.read_lines(spark, path).select("part_name", F.col("value").alias("line"))


def _vol_sql_columns() -> list[str]:
    return ["trd_vol_sid", "cob_dt", "src_file_cd", "metrics_cat", "feed_src_sys", "exch", "vol_evnt_typ",
            "trd_sta", "buy_sell", "lcl_ccy", "aset_lvl_key", "aset_lvl_one_cd", "aset_lvl_one_desc",
            "actl_mkt_of_setl_cd", "ctp_uid_grd", "ctp_nam", "lgl_enty_key", "setl_bank_loc", "exec_typ",
            "tran_typ", "item_cnt", "usd_amt", "calc_usd_amt", "con_usd_amt", "load_ts"]


EXPORT_PARTITION_FILES_SQL = "select part_name, " + _sql_line(
    [(c, VOL_KINDS.get(c, "")) for c in sorted(_vol_sql_columns())], "|") + \
    " as line from trade_volume where part_name in ('JUN_151', 'JUN_152')"


def export_with_header(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A query over fx_trades with a header line at the top of every file."""
    fx = read_table(spark, tables_dir, "fx_trades")
    path = scratch_path(spark, "export-header")
    text.export_delimited(fx.select("oid", "trade_ref", "buy_curr", "buy_amt"), path, separator="|",
                          header=True)
    lines = text.read_export(spark, path)
    heads = lines.where(F.col("line_in_file") == 1).select("file_name", F.col("line").alias("header"))
    return (lines.where(F.col("line_in_file") > 1).join(heads, "file_name")
            .select("header", "line"))


EXPORT_WITH_HEADER_SQL = "select 'oid|trade_ref|buy_curr|buy_amt' as header, " + _sql_line(
    [("oid", ""), ("trade_ref", ""), ("buy_curr", ""), ("buy_amt", "")], "|") + " as line from fx_trades"

APPEND_COLUMNS = ["oid", "trade_dt", "buy_curr", "buy_amt"]


def export_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two runs into one export: 2014 trades, then 2015 trades appended."""
    fx = read_table(spark, tables_dir, "fx_trades")
    path = scratch_path(spark, "export-append")
    text.export_delimited(fx.where(F.year("trade_dt") == 2014).select(*APPEND_COLUMNS), path, separator="|")
    text.export_delimited(fx.where(F.year("trade_dt") == 2015).select(*APPEND_COLUMNS), path, separator="|",
                          mode="append")
    return text.read_lines(spark, path).select(F.col("value").alias("line"))


EXPORT_APPEND_SQL = "select " + _sql_line([("oid", ""), ("trade_dt", "date"), ("buy_curr", ""),
                                           ("buy_amt", "")], "|") + \
    " as line from fx_trades where year(trade_dt) in (2014, 2015)"


def export_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """fails_history exported with a manifest of columns, types, source and row count."""
    fh = read_table(spark, tables_dir, "fails_history")
    path = scratch_path(spark, "export-manifest")
    text.export_delimited(fh.select(*sorted(fh.columns)), path, separator="|", manifest=True,
                          source_name="fails_history")
    return text.manifest_frame(spark, path)


_FAIL_TYPES = {"age_days": "int", "ccy": "string", "cob_date": "date", "crtd_ts": "timestamp_ntz",
               "fail_amt": "decimal(20,2)", "fail_id": "bigint", "part_name": "string", "reason": "string",
               "src_sys": "string", "subpart_name": "string", "trade_ref": "string"}
EXPORT_MANIFEST_SQL = "select * from (values " + ", ".join(
    f"('{c}', {i + 1}, '{_FAIL_TYPES[c]}')" for i, c in enumerate(FAIL_ALPHABETICAL)) + \
    ") v(column_name, ordinal, data_type), (select 'fails_history' as source_name, count(*) as row_count " \
    "from fails_history)"


def export_fixed_width(spark: SparkSession, tables_dir: str) -> DataFrame:
    """fails_history as 219-character fixed-width records."""
    fh = read_table(spark, tables_dir, "fails_history")
    path = scratch_path(spark, "export-fixed")
    text.export_fixed_width(fh, path, [("crtd_ts", 1, 28, "left"), ("age_days", 29, 40, "right"),
                                       ("reason", 41, 219, "left")],
                            formats={"crtd_ts": "yyyy/MM/dd HH:mm:ss"})
    return text.read_lines(spark, path).select(F.col("value").alias("line"))


EXPORT_FIXED_WIDTH_SQL = """select rpad(coalesce(strftime(crtd_ts, '%Y/%m/%d %H:%M:%S'), ''), 28, ' ')
|| lpad(coalesce(cast(age_days as varchar), ''), 12, ' ') || rpad(coalesce(reason, ''), 179, ' ') as line
from fails_history"""


def export_numbered(spark: SparkSession, tables_dir: str) -> DataFrame:
    """fx_trades lines prefixed by their 1-based number in oid order."""
    fx = read_table(spark, tables_dir, "fx_trades")
    path = scratch_path(spark, "export-numbered")
    text.export_numbered(fx, path, "oid", ["oid", "trade_ref", "buy_curr"])
    lines = text.read_lines(spark, path)
    return lines.select(F.split(F.col("value"), r"\|").getItem(0).cast("long").alias("rn"),
                        F.col("value").alias("line"))


EXPORT_NUMBERED_SQL = """select rn, cast(rn as varchar) || '|' || cast(oid as varchar) || '|' ||
coalesce(trade_ref, '') || '|' || coalesce(buy_curr, '') as line
from (select *, row_number() over (order by oid) as rn from fx_trades)"""


def export_parameter_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source system, June 2015 daily counts and sums in files named after it."""
    register_views(spark, tables_dir, ["fails_history"])
    path = scratch_path(spark, "export-sweep")
    text.export_by_parameters(spark, spark.table("fails_history").select("src_sys"), """
        select concat_ws('|', date_format(cob_date, 'yyyy-MM-dd'), count(*), cast(sum(fail_amt) as decimal(38,2))) from fails_history
        where src_sys <=> p.src_sys and cob_date >= date '2015-06-01' and cob_date < date '2015-07-01' group by cob_date""", path)
    return text.read_by_parameters(spark, path, ["src_sys"])


EXPORT_PARAMETER_SWEEP_SQL = """select src_sys, strftime(cob_date, '%Y-%m-%d') || '|' || count(*) || '|' ||
cast(sum(fail_amt) as varchar) as line from fails_history
where cob_date >= date '2015-06-01' and cob_date < date '2015-07-01' group by src_sys, cob_date"""


def export_parameter_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per currency and book, each trader's number of trades and amount bought, in files named after both."""
    register_views(spark, tables_dir, ["fx_trades"])
    path = scratch_path(spark, "export-pairs")
    text.export_by_parameters(spark, spark.table("fx_trades").select("buy_curr", "book"), """
        select concat(coalesce(trader_cd, ''), '|', count(*), '|', coalesce(cast(cast(sum(buy_amt) as decimal(38,2)) as string), '')) from fx_trades
        where buy_curr <=> p.buy_curr and book <=> p.book group by trader_cd""", path)
    return text.read_by_parameters(spark, path, ["buy_curr", "book"])


EXPORT_PARAMETER_PAIRS_SQL = """select buy_curr, book, coalesce(trader_cd, '') || '|' || count(*) || '|' ||
coalesce(cast(sum(buy_amt) as varchar), '') as line from fx_trades group by buy_curr, book, trader_cd"""


def export_sorted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """fx_trades sorted by sell_amt descending with NULLs last, ties by oid."""
    fx = read_table(spark, tables_dir, "fx_trades")
    path = scratch_path(spark, "export-sorted")
    text.export_delimited(fx.select("oid", "trade_dt", "buy_curr", "sell_amt"), path, separator="|",
                          order_by=[F.col("sell_amt").desc_nulls_last(), F.col("oid").asc()])
    return text.read_export_in_order(spark, path)


EXPORT_SORTED_SQL = "select row_number() over (order by sell_amt desc nulls last, oid) as line_no, " + \
    _sql_line([("oid", ""), ("trade_dt", "date"), ("buy_curr", ""), ("sell_amt", "")], "|") + \
    " as line from fx_trades"


def export_quoted_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """documents exported as quoted CSV and read back: newlines, separators and long texts intact.

    The unquoted record format refuses these texts (newlines, '|'), so
    free text goes through quoted CSV, which has no line-length cap.
    """
    docs = read_table(spark, tables_dir, "documents")
    path = scratch_path(spark, "export-csv")
    text.export_quoted_csv(docs, path, separator="|")
    return text.read_quoted_csv(spark, path, docs.schema, separator="|")


EXPORT_QUOTED_CSV_SQL = "select * from documents"

"""Load, statement and audit jobs that create their own output tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from haulage.jobs.records import LANDING_FIELDS_SQL, landing_date_sql
from haulage.operators.align import schema_diff as diff_schemas
from haulage.operators.rejects import Field, classify, layout_ddl, load_classified
from haulage.plans.audit import RunLog, timed_queries
from haulage.plans.statements import run_statements
from haulage.sources import landing
from haulage.sources.tables import read_table, register_views
from haulage.workspace import new_database

# Declared layout of the landed trade files ('.dat'), in field order.
TRADE_LAYOUT = [Field("trade_ref", "varchar(16)"), Field("trade_dt", "date"), Field("buy_curr", "varchar(3)"),
                Field("buy_amt", "decimal(20,2)"), Field("deal_rate", "double"),
                Field("trader_cd", "varchar(8)"), Field("note", "varchar(2000)")]
TRADE_COLUMNS = [f.name for f in TRADE_LAYOUT]
REJECT_DDL = "file_name string, line_no bigint, line string, reject_reason string"


def classify_landing(lines: DataFrame) -> DataFrame:
    """Parse and validate landed '.dat' records: typed fields plus a reject reason.

    Header lines (line 1 of each file) and empty records are skipped; the
    record is split on the literal '#|' after one trailing '~' is removed.
    """
    recs = landing.data_records(lines, suffix=".dat", skip_header=True)
    fields = landing.delimited_fields(recs, "line", "#|", len(TRADE_LAYOUT), names=TRADE_COLUMNS)
    return classify(fields, TRADE_LAYOUT, keep=["file_name", "line_no", "line"])


def create_trade_target(spark: SparkSession, db: str) -> tuple[str, str]:
    target, rejects = f"{db}.fx_landed", f"{db}.fx_landed_rejects"
    spark.sql(f"CREATE TABLE {target} ({layout_ddl(TRADE_LAYOUT)}) USING parquet")
    spark.sql(f"CREATE TABLE {rejects} ({REJECT_DDL}) USING parquet")
    return target, rejects


def load_delimited_with_rejects(spark: SparkSession, tables_dir: str, budget: int = 1_000_000) -> DataFrame:
    """Load the landed trade files into a typed table, bad records to a reject table."""
    lines = read_table(spark, tables_dir, "landing_lines")
    target, rejects = create_trade_target(spark, new_database(spark, "landed"))
    load_classified(classify_landing(lines), TRADE_LAYOUT, target, rejects, budget=budget)
    return spark.table(target).select(*TRADE_COLUMNS)


def run_sql_statements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create, fill and count a GBP trade table with three user statements."""
    register_views(spark, tables_dir, ["fx_trades"])
    db = new_database(spark, "stmts")
    return run_statements(spark, [
        f"create table {db}.fx_gbp using parquet as select oid, buy_curr, buy_amt from fx_trades "
        "where buy_curr = 'GBP'",
        f"insert into {db}.fx_gbp select oid, buy_curr, buy_amt from fx_trades "
        "where upper(trim(buy_curr)) = 'GBP' and buy_curr <> 'GBP'",
        f"select count(*) from {db}.fx_gbp",
    ])


RUN_SQL_STATEMENTS_SQL = """select 1::int as stmt_no, 'OK' as status, count(*) as num_rows from fx_trades
where buy_curr = 'GBP'
union all select 2, 'OK', count(*) from fx_trades where upper(trim(buy_curr)) = 'GBP' and buy_curr <> 'GBP'
union all select 3, 'OK', 1"""


def run_log_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three logged workers of job 'nightly'; the third fails and is logged as such."""
    db = new_database(spark, "runlog")
    log = RunLog(spark, f"{db}.run_log", "nightly")
    log.ensure()
    fails = read_table(spark, tables_dir, "fails_history")
    fx = read_table(spark, tables_dir, "fx_trades")

    def copy_fails(counted):
        counted(fails).write.format("parquet").saveAsTable(f"{db}.fails_copy")

    def copy_gbp(counted):
        counted(fx.where(F.col("buy_curr") == "GBP")).write.format("parquet").saveAsTable(f"{db}.fx_gbp")

    def bad_step(counted):
        counted(spark.table(f"{db}.no_such_table")).write.format("parquet").saveAsTable(f"{db}.never")

    for name, step in [("copy_fails", copy_fails), ("copy_gbp", copy_gbp), ("bad_step", bad_step)]:
        log.run(name, step)
    return spark.table(log.table).select("etlflow", "worker", "num_rows", "status", "err_msg",
                                         "elapsed_sec", "created_dt")


def timed_query_suite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five timed benchmark queries, each logged with its time and row count."""
    fx = read_table(spark, tables_dir, "fx_trades")
    tv = read_table(spark, tables_dir, "trade_volume")
    gbp = fx.where(F.col("buy_curr") == "GBP")
    log = RunLog(spark, f"{new_database(spark, 'timed')}.run_log", "timed_queries")
    return timed_queries(spark, [
        ("count_all", lambda: fx.agg(F.count(F.lit(1))), True),
        ("count_gbp", lambda: gbp.agg(F.count(F.lit(1))), True),
        ("top_gbp", lambda: gbp.orderBy("crtd_ts", "oid").limit(500), False),
        ("page", lambda: fx.where(F.expr("oid div 72") > 100).limit(500), False),
        ("lookup", lambda: tv.where(F.col("trd_vol_sid") == 10).limit(100), False),
    ], log=log)


def schema_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """trade_volume's columns compared with a target column list, by lower-cased name."""
    tv = read_table(spark, tables_dir, "trade_volume")
    target = T.StructType([T.StructField("TRD_VOL_SID", T.LongType()), T.StructField("COB_DT", T.TimestampType()),
                           T.StructField("src_file_cd", T.StringType()),
                           T.StructField("usd_amt", T.DecimalType(18, 2)), T.StructField("note", T.StringType())])
    return diff_schemas(spark, tv.schema, target)


SCHEMA_DIFF_SQL = """with s as (
  select lower(column_name) as column_name,
    case column_type when 'VARCHAR' then 'string' when 'BIGINT' then 'bigint' when 'DATE' then 'date'
      when 'TIMESTAMP' then 'timestamp_ntz' when 'INTEGER' then 'int'
      else lower(replace(column_type, ' ', '')) end as source_type
  from (describe trade_volume)),
t as (select * from (values ('trd_vol_sid', 'bigint'), ('cob_dt', 'timestamp'), ('src_file_cd', 'string'),
      ('usd_amt', 'decimal(18,2)'), ('note', 'string')) v(column_name, target_type))
select coalesce(s.column_name, t.column_name) as column_name, s.source_type, t.target_type,
  case when s.source_type is null then 'target_only' when t.target_type is null then 'source_only'
       when s.source_type = t.target_type then 'same' else 'type_differs' end as status
from s full join t on s.column_name = t.column_name"""


def _landing_typed_sql() -> str:
    v = {i: f"nullif(f[{i}], '')" for i in range(1, 8)}
    return f"""with p as ({LANDING_FIELDS_SQL}),
t as (select *, {landing_date_sql(v[2])} as dt, try_cast({v[4]} as decimal(20,2)) as amt,
  try_cast({v[5]} as double) as rate from p)
select {v[1]} as trade_ref, dt as trade_dt, {v[3]} as buy_curr, amt as buy_amt, rate as deal_rate,
  {v[6]} as trader_cd, {v[7]} as note
from t where len(f) <= 7 and coalesce(length({v[1]}), 0) <= 16 and coalesce(length({v[3]}), 0) <= 3
  and coalesce(length({v[6]}), 0) <= 8 and coalesce(length({v[7]}), 0) <= 2000
  and not ({v[4]} is not null and amt is null) and not ({v[5]} is not null and rate is null)
  and not ({v[2]} is not null and dt is null)"""


LOAD_DELIMITED_WITH_REJECTS_SQL = _landing_typed_sql()

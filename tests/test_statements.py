from haulage.plans.audit import RunLog, reconcile_counts
from haulage.plans.statements import run_statement, run_statements


def test_delete_and_update_report_rows(spark, db):
    t = f"{db}.acct"
    spark.createDataFrame([(1, "house "), (2, "HOUSE"), (3, None)], "id int, typ string") \
        .write.format("parquet").saveAsTable(t)
    assert run_statement(spark, f"update {t} set typ = upper(trim(typ)) where typ <> upper(trim(typ))") == 1
    assert run_statement(spark, f"update {t} set typ = upper(trim(typ)) where typ <> upper(trim(typ))") == 0
    assert run_statement(spark, f"delete from {t} where typ is null") == 1
    assert sorted(tuple(r) for r in spark.table(t).collect()) == [(1, "HOUSE"), (2, "HOUSE")]


def test_run_statements_stops_at_failure(spark, db):
    report = run_statements(spark, [f"create table {db}.s using parquet as select 1 as x",
                                    f"select * from {db}.missing_table",
                                    f"drop table {db}.s"])
    assert [tuple(r) for r in report.collect()] == [(1, "OK", 1), (2, "FAILED", None)]
    assert spark.catalog.tableExists(f"{db}.s")


def test_run_log_records_failures(spark, db):
    log = RunLog(spark, f"{db}.log", "job")
    log.run("ok", lambda counted: counted(spark.range(4)).write.format("noop").mode("overwrite").save())
    log.run("bad", lambda counted: spark.table(f"{db}.nope"))
    rows = {r.worker: r for r in spark.table(f"{db}.log").collect()}
    assert rows["ok"].num_rows == 4 and rows["ok"].status == "OK" and rows["ok"].err_msg is None
    assert rows["bad"].status == "FAILED" and rows["bad"].num_rows is None and rows["bad"].err_msg


def test_reconcile_flags_missing_target(spark):
    src = spark.range(5)
    report = reconcile_counts(spark, [("a", src, lambda: spark.range(5)), ("b", src, lambda: spark.range(4)),
                                      ("c", src, None)])
    assert sorted(tuple(r) for r in report.collect()) == [("a", 5, 5, True), ("b", 5, 4, False),
                                                         ("c", 5, None, False)]


def test_deferred_run_log_writes_on_flush(spark, db):
    log = RunLog(spark, f"{db}.dlog", "job", deferred=True)
    log.run("ok", lambda counted: counted(spark.range(2)).write.format("noop").mode("overwrite").save())
    assert not spark.catalog.tableExists(f"{db}.dlog")
    log.flush()
    assert spark.table(f"{db}.dlog").count() == 1

"""Merges, comparisons, archives and statements on small tables that the tests build."""

import random
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from haulage.plans.statements import run_script, run_statement, split_script
from haulage.sinks import archive, text
from haulage.sinks import tables as sink
from haulage.workspace import scratch_path, write_small_text

RECORD = "id long, day string, value string, first int, version int"


def rows_of(table):
    return Counter(map(tuple, table.collect()))


@pytest.fixture()
def corrections():
    draw = random.Random(3)
    # A record's day may change with a later version, and its value may become NULL.
    versions = {(draw.randrange(12), draw.randrange(9)): (draw.choice(["a", "b", None]), draw.choice(["x", "y", None])) for _ in range(60)}
    return [(key, day, value, version, version) for (key, version), (day, value) in versions.items() for _ in range(draw.choice([1, 1, 2]))]


@pytest.mark.parametrize("partitioned", [True, False])
def test_merge_does_not_depend_on_order_or_division(spark, db, corrections, partitioned):
    latest = {}
    for key, day, value, first, version in sorted(corrections, key=lambda r: r[4]):
        latest[key] = (key, value, min(first, latest.get(key, (0, 0, first))[2]), version, day)
    for n, cuts in enumerate(([0, None], [0, 5, 9, 30, None])):
        name, mixed = f"{db}.merged_{n}", random.Random(n).sample(corrections, len(corrections))
        spark.sql(f"create table {name} (id long, value string, first int, version int, day string) using parquet" + " partitioned by (day)" * partitioned)
        inserted = 0
        for low, high in zip(cuts, cuts[1:], strict=False):
            inserted += sink.merge_latest(spark.createDataFrame(mixed[low:high], RECORD), name, ["id"], "version", earliest=["first"]).rows_inserted
        assert rows_of(spark.table(name)) == Counter(latest.values()) and inserted == len(latest)
        again = sink.merge_latest(spark.createDataFrame(mixed, RECORD), name, ["id"], "version", earliest=["first"])
        assert (again.rows_written, again.partitions_replaced) == (0, [])


def test_damaged_archive_keeps_its_partition(spark, db):
    table, stored = f"{db}.fails", f"{db}.fails_archive"
    rows = spark.range(300).selectExpr("id", "cast(null as string) reason", "concat('P', id % 3) day")
    rows.write.partitionBy("day").format("parquet").saveAsTable(table)
    before = rows_of(spark.table(table))

    def damage_one(spark, *args):
        path = next(f for f in spark.table(stored).inputFiles() if "day=P1" in f)
        write_small_text(spark, path, "no longer a table file")
        spark.catalog.refreshTable(stored)
        return archive.intact_partitions(spark, *args)

    report = archive.archive_partitions(spark, table, stored, column="day", labels=["P0", "P1", "P9"], check=damage_one)
    assert (report.archived, report.kept, report.rows_archived) == (["P0"], ["P1"], 100)
    assert {r.day for r in spark.table(table).select("day").distinct().collect()} == {"P1", "P2"}
    with pytest.raises(ZeroDivisionError):  # A run that dies after writing leaves nothing twice once the next one ends.
        archive.archive_partitions(spark, table, stored, column="day", labels=["P1"], check=lambda *_: 1 / 0)
    assert archive.archive_partitions(spark, table, stored, column="day", labels=["P0", "P1"]).archived == ["P1"]
    whole = archive.read_archive(spark, stored).unionByName(spark.table(table))
    assert rows_of(whole.select(spark.table(table).columns)) == before


def test_failed_write_leaves_every_old_row(spark, db):
    for name, parts in (("plain", ""), ("parted", " partitioned by (k)")):
        spark.sql(f"create table {db}.{name} (v int, k string) using parquet{parts}")
        spark.sql(f"insert into {db}.{name} values (1, 'a'), (2, null)")
        before, bad = rows_of(spark.table(f"{db}.{name}")), F.when(F.col("id") == 7, F.raise_error(F.lit("last row"))).otherwise(1).cast("int")
        for load in (lambda df, t: sink.replace(df, t), lambda df, t: sink.delete_and_reload(df, t, "v > 0")):
            with pytest.raises(Exception, match="last row"):
                load(spark.range(8).select(bad.alias("v"), F.lit("a").alias("k")), f"{db}.{name}")
            assert rows_of(spark.table(f"{db}.{name}")) == before
        with pytest.raises(Exception, match="checked"):
            sink.replace(spark.range(1).selectExpr("int(id) v", "'z' k"), f"{db}.{name}", validate=lambda rows: (_ for _ in ()).throw(ValueError("checked")))
        assert rows_of(spark.table(f"{db}.{name}")) == before
        assert sink.replace(spark.range(3).selectExpr("int(id) v", "'z' k"), f"{db}.{name}").rows_written == 3
        assert rows_of(spark.table(f"{db}.{name}")) == Counter([(0, "z"), (1, "z"), (2, "z")])


def test_statements_with_subqueries_and_aliases(spark, db):
    t = f"{db}.parted"
    spark.sql(f"create table {t} (id int, s string, day string) using parquet partitioned by (day)")
    spark.sql(f"insert into {t} values (1, 'x', 'a'), (2, 'y', 'a'), (3, null, 'b'), (4, 'it''s; so', 'c'), (5, 'z', null)")
    files = lambda: {f for f in spark.table(t).inputFiles()}
    before = files()
    assert run_statement(spark, f"update {t} as x set x.s = concat('#', x.id, ';''') where x.id in (select max(id) from {t} where day = 'b')") == 1
    assert len(before & files()) >= 3 and sum("day=b" in f for f in before & files()) == 0
    assert run_statement(spark, f"delete from {t} x where x.id = 1 or exists (select 1 from {t} o where o.id = x.id and o.day is null)") == 2
    assert run_statement(spark, f"update {t} set day = 'c' where day = 'a'") == 1
    assert rows_of(spark.table(t)) == Counter([(2, "y", "c"), (3, "#3;'", "b"), (4, "it's; so", "c")])
    assert run_statement(spark, f"delete from {t}") == 3 and spark.table(t).isEmpty()


def test_script_values_are_data(spark, db):
    path = f"{scratch_path(spark, 'script')}/job.sql"
    script = """-- A comment; with %VALUE%
        create table %T% using parquet as select %VALUE% as v, ';' as `é` /* ; */;
        select * from %T% where v = %VALUE%;
        drop table %GONE%; select 1"""
    write_small_text(spark, path, script)
    value = "a'; drop table x; -- \\ %T% \n\"é😀"
    found = run_script(spark, path, {"T": f"{db}.made", "value": value, "GONE": f"{db}.gone"}, identifiers=["T", "GONE"])
    assert [tuple(r) for r in found.collect()] == [(1, "OK", 1), (2, "OK", 1), (3, "FAILED", None)]
    assert spark.table(f"{db}.made").first().v == value
    with pytest.raises(KeyError):
        run_script(spark, path, {"T": f"{db}.other"}, identifiers=["T"])
    assert not spark.catalog.tableExists(f"{db}.other")
    assert split_script(spark, "select 1;\nselect '😀;' -- end;\n;select 3") == ["select 1", "select '😀;'", "select 3"]


def test_parameter_values_come_back_from_file_names(spark):
    names = ["007", "7", " a/b ", None, "", "null", "n", "é=%2F+", "A", "a"]
    spark.createDataFrame([(n, k) for k, n in enumerate(names)], "name string, n int").createOrReplaceTempView("named")
    pairs = spark.table("named").selectExpr("name", "n % 2 as odd")
    path = scratch_path(spark, "pairs")
    text.export_by_parameters(spark, pairs.union(pairs), "select concat(n, '\r|') from named where name <=> p.name and n % 2 = p.odd", path)
    found = {tuple(r) for r in text.read_by_parameters(spark, path, ["name", "odd"]).collect()}
    assert found == {(name, str(k % 2), f"{k}\r|") for k, name in enumerate(names)}


def test_late_rows_refresh_only_their_partitions(spark, db):
    source = spark.createDataFrame([("a", 1, 1), ("a", 2, 9), ("b", 3, 2), ("c", 4, 12)], "part string, v int, loaded int")
    target = f"{db}.late"
    spark.sql(f"create table {target} (v int, loaded int, note string, part string) using parquet partitioned by (part)")
    source.where("loaded < 9").selectExpr("v", "loaded", "'KEPT'", "part").write.insertInto(target)
    sink.save_last_run(spark, target, 9)
    expected = Counter([(1, 1, None, "a"), (2, 9, None, "a"), (3, 2, "KEPT", "b"), (4, 12, None, "c")])
    for _ in range(2):
        sink.refresh_stale_partitions(source, target, column="part", loaded="loaded")
        assert rows_of(spark.table(target)) == expected
    broken = source.union(spark.createDataFrame([("b", 5, 20)], source.schema)).withColumn("v", F.when(F.col("loaded") == 20, F.raise_error(F.lit("lost"))).otherwise(F.col("v")))
    with pytest.raises(Exception, match="lost"):
        sink.refresh_stale_partitions(broken, target, column="part", loaded="loaded")
    assert spark.sql(f"show tblproperties {target} ('{sink.LAST_RUN}')").first().value == "12"


def test_twins_stay_uncompressed(spark, db):
    spark.sql(f"create table {db}.src (a varchar(5), n decimal(9,2), day string) using parquet partitioned by (day)")
    spark.createDataFrame([("x", Decimal("1.50"), "d")] * 9, "a string, n decimal(9,2), day string").write.insertInto(f"{db}.src")
    sink.clone_uncompressed(spark, f"{db}.src", f"{db}.twin")
    for _ in range(2):
        sink.append(spark.table(f"{db}.src"), f"{db}.twin")
    assert sink.compressed_files(spark.table(f"{db}.src")) > 0 and sink.compressed_files(spark.table(f"{db}.twin")) == 0
    assert spark.table(f"{db}.twin").count() == 18 and spark.table(f"{db}.twin").schema == spark.table(f"{db}.src").schema


def test_recovery_does_not_undo_a_partition_swap(spark, db):
    t = f"{db}.swapped"
    spark.range(4).selectExpr("id v", "'a' k").write.partitionBy("k").format("parquet").saveAsTable(t)
    sink.exchange_partition(spark.range(9).selectExpr("id v", "'a' k"), t, column="k", label="a")
    spark.sql(f"alter table {t} recover partitions")
    assert spark.table(t).count() == 9 and len(sink.list_partitions(spark, t)) == 1


def test_tables_published_together_or_not_at_all(spark, db):
    names = [f"{db}.one", f"{db}.two"]
    for name in names:
        spark.range(3).write.format("parquet").saveAsTable(name)
    folders = lambda: {sink.table_location(spark, name) for name in names}
    before, bad = folders(), spark.range(9).select(F.when(F.col("id") == 8, F.raise_error(F.lit("broken"))).otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception, match="broken"):
        sink.switch_together({names[0]: spark.range(9), names[1]: bad})
    assert [spark.table(n).count() for n in names] == [3, 3] and folders() == before
    assert sink.switch_together({names[0]: spark.range(9), names[1]: spark.range(5)}) == dict(zip(names, (9, 5), strict=True))
    assert [spark.table(n).count() for n in names] == [9, 5]
    with pytest.raises(sink.LoadError):
        sink.resolve_target("prod.accounts", to_schema="")


def test_only_differing_partitions_are_repaired(spark, db):
    source = spark.createDataFrame([(1, None, "a"), (1, None, "a"), (2, 0, "b"), (3, 1, "c")], "v int, w int, k string")
    spark.sql(f"create table {db}.copy (v int, w int, note string, k string) using parquet partitioned by (k)")
    spark.sql(f"insert into {db}.copy values (1, null, 'KEPT', 'a'), (2, null, 'KEPT', 'b'), (3, 1, 'KEPT', 'c'), (4, 4, 'KEPT', 'd')")
    assert sink.repair_partitions(source, f"{db}.copy", column="k").partitions_replaced == ["a", "b", "d"]
    assert rows_of(spark.table(f"{db}.copy")) == Counter([(1, None, None, "a"), (1, None, None, "a"), (2, 0, None, "b"), (3, 1, "KEPT", "c")])
    assert sink.repair_partitions(source, f"{db}.copy", column="k").partitions_replaced == []

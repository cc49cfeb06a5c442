"""Slices with their references, archived partitions and tables of another database, on small tables that the tests build."""

import uuid
from collections import Counter

import pytest

from haulage.sinks import tables as sink
from haulage.sinks.partition_files import RestoreFailed, restore_partitions, write_partition_files
from haulage.sinks.slices import Reference, copy_with_references
from haulage.workspace import list_files, scratch_path, write_small_text


def rows_of(table):
    return Counter(map(tuple, table.collect()))


def test_slice_takes_exactly_its_references(spark, db):
    sources = {"town": spark.createDataFrame([("a", "X"), ("A", "X"), ("b ", "Y"), ("c", "Z")], "code string, land string"),
               "land": spark.createDataFrame([("X", 1), ("Y", 2), ("Q", 3)], "land string, n int")}
    trips = spark.createDataFrame([("a", "c"), ("a", None), ("b", "a"), (None, None)], "start string, stop string")
    targets = {name: f"{db}.{name}" for name in ("trip", "town", "land")}
    for name, rows in {"trip": trips, **sources}.items():
        rows.limit(1).write.saveAsTable(targets[name])
    references = [Reference("trip", "start", "town", "code"), Reference("trip", "stop", "town", "code"), Reference("town", "land", "land", "land")]
    for _ in range(2):  # Running again gives the same tables.
        loads, report = copy_with_references(trips, "trip", sources, references, targets)
        assert [r.rows_written for r in loads] == [4, 2, 1]
        assert rows_of(report) == Counter([("town", "a", 3, True), ("town", "b", 1, False), ("town", "c", 1, True), ("land", "X", 1, True), ("land", "Z", 1, False)])
        assert rows_of(spark.table(targets["town"])) == Counter([("a", "X"), ("c", "Z")])
    with pytest.raises(sink.LoadError, match="follow"):
        copy_with_references(trips, "trip", sources, references[::-1], targets)


def test_restored_partitions_take_the_tables_columns(spark, db):
    path, target = scratch_path(spark, "archived"), f"{db}.days"
    write_partition_files(spark.createDataFrame([("7", "P/1"), ("7", "P/1"), (None, "P2"), ("8", "P3")], "n string, day string"), path, "day")
    write_partition_files(spark.createDataFrame([(1, "P4", "x", 9), (1, None, "y", 9)], "extra int, day string, note string, n int"), path, "day")
    spark.sql(f"create table {target} (n int, note string, day string) using parquet partitioned by (day)")
    spark.sql(f"insert into {target} values (0, 'own', 'P3')")
    folder = f"{path}/day=P2"
    # Made-up damage: the partition's only data file no longer holds a table.
    write_small_text(spark, f"{folder}/{list_files(spark, folder)[0]}", "no longer a table file")
    for restored in (["P/1", "P4", "__HIVE_DEFAULT_PARTITION__"], []):
        with pytest.raises(RestoreFailed) as failure:
            restore_partitions(spark, path, target, column="day")
        assert (failure.value.report.restored, failure.value.report.damaged) == (restored, ["P2"])
        assert rows_of(spark.table(target)) == Counter([(7, None, "P/1")] * 2 + [(0, "own", "P3"), (9, "x", "P4"), (9, "y", None)])

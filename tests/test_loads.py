import pytest
from pyspark.sql import functions as F

from haulage.operators.align import align_by_name, align_strict
from haulage.sinks import tables as sink

DDL = "id int, amount int, part string"
TARGET_ROWS = [(1, 10, "A"), (2, None, "A"), (3, 30, "A"), (4, 40, "B")]
SOURCE_ROWS = [(1, 11, "A"), (5, 50, "A"), (6, 60, "B")]


def _target(spark, db, partitioned=True):
    name = f"{db}.t"
    spark.sql(f"CREATE TABLE {name} ({DDL}) USING parquet" + (" PARTITIONED BY (part)" if partitioned else ""))
    spark.createDataFrame(TARGET_ROWS, DDL).write.insertInto(name)
    return name


def _ids(spark, name):
    return sorted(r.id for r in spark.table(name).collect())


def _source(spark):
    return spark.createDataFrame(SOURCE_ROWS, DDL)


def test_append(spark, db):
    t = _target(spark, db)
    report = sink.append(_source(spark), t)
    assert _ids(spark, t) == [1, 1, 2, 3, 4, 5, 6] and report.rows_written == 3


def test_truncate_and_load_is_repeatable(spark, db):
    t = _target(spark, db)
    sink.replace(_source(spark), t)
    sink.replace(_source(spark), t)
    assert _ids(spark, t) == [1, 5, 6]


def test_insert_mode_refuses_non_empty_target(spark, db):
    t = _target(spark, db)
    with pytest.raises(sink.LoadError):
        sink.load(_source(spark), t, "INSERT")
    assert _ids(spark, t) == [1, 2, 3, 4]


def test_failed_validation_keeps_target(spark, db):
    t = _target(spark, db)

    def refuse(staged):
        raise sink.LoadError("made-up validation failure")

    with pytest.raises(sink.LoadError):
        sink.replace(_source(spark), t, validate=refuse)
    assert _ids(spark, t) == [1, 2, 3, 4]


def test_replace_partition(spark, db):
    t = _target(spark, db)
    report = sink.replace_partitions(_source(spark), t, column="part", mask="A")
    assert _ids(spark, t) == [1, 4, 5] and report.partitions_replaced == ["A"]


def test_replace_partition_with_no_rows_left_empties_it(spark, db):
    t = _target(spark, db)
    sink.replace_partitions(_source(spark).where("amount > 99"), t, column="part", labels=["A"])
    assert _ids(spark, t) == [4]


def test_mask_matching_nothing_is_an_error(spark, db):
    t = _target(spark, db)
    with pytest.raises(sink.LoadError):
        sink.replace_partitions(_source(spark), t, column="part", mask="Z.*")
    assert _ids(spark, t) == [1, 2, 3, 4]


def test_delete_and_reload_keeps_null_predicate_rows(spark, db):
    t = _target(spark, db)
    sink.delete_and_reload(_source(spark), t, "amount > 20", column="part", label="A")
    rows = sorted((r.id, r.amount) for r in spark.table(t).collect())
    assert rows == [(1, 10), (2, None), (4, 40), (5, 50)]
    sink.delete_and_reload(_source(spark), t, "amount > 20", column="part", label="A")
    assert sorted((r.id, r.amount) for r in spark.table(t).collect()) == rows


def test_delete_and_reload_unpartitioned(spark, db):
    t = _target(spark, db, partitioned=False)
    sink.delete_and_reload(_source(spark), t, "amount > 20")
    assert _ids(spark, t) == [1, 2, 5, 6]


def test_remap_partition(spark, db):
    t = _target(spark, db)
    sink.replace_partitions(_source(spark), t, column="part", labels=["B"], remap_to="A")
    assert sorted((r.id, r.part) for r in spark.table(t).collect()) == [(4, "B"), (6, "A")]


def test_column_alignment(spark):
    from pyspark.sql import types as T
    src = spark.createDataFrame([], "id int, name string, extra int").schema
    src = T.StructType([src["id"], T.StructField("name", T.StringType(), True,
                                                 {"__CHAR_VARCHAR_TYPE_STRING": "varchar(10)"}), src["extra"]])
    tgt = T.StructType([T.StructField("name", T.StringType(), True, {"__CHAR_VARCHAR_TYPE_STRING": "varchar(20)"}),
                        T.StructField("id", T.IntegerType()), T.StructField("note", T.StringType())])
    strict, by_name = align_strict(src, tgt), align_by_name(src, tgt)
    assert strict.copied == ["id"] and "extra" in strict.dropped
    assert sorted(by_name.copied) == ["id", "name"] and by_name.dropped == ["extra"]
    assert "note" in strict.target_only and "note" in by_name.target_only


def test_exchange_partition_keeps_target_on_failed_validation(spark, db):
    t = _target(spark, db)

    def refuse(side):
        raise sink.LoadError("made-up validation failure")

    with pytest.raises(sink.LoadError):
        sink.exchange_partition(_source(spark), t, column="part", label="A", validate=refuse)
    assert _ids(spark, t) == [1, 2, 3, 4]
    sink.exchange_partition(_source(spark), t, column="part", label="A")
    assert _ids(spark, t) == [1, 4, 5]


def test_staged_append_drops_twin(spark, db):
    t = _target(spark, db)
    sink.staged_append(_source(spark), t)
    assert _ids(spark, t) == [1, 1, 2, 3, 4, 5, 6]
    assert [x.name for x in spark.catalog.listTables(db) if not x.isTemporary] == ["t"]


def test_copy_tables_collapses_names(spark, db):
    for n in ["x", "y"]:
        spark.sql(f"CREATE TABLE {db}.{n} (id int) USING parquet")
    src = {"x": spark.range(3).select(F.col("id").cast("int")), "y": spark.range(5).select(F.col("id").cast("int"))}
    report = sink.copy_tables(spark, ["x", "Y", "x"], lambda n: src[n], lambda n: f"{db}.{n}", parallelism=2)
    assert sorted(tuple(r) for r in report.collect()) == [("x", 3, "OK", [], None), ("y", 5, "OK", [], None)]


def test_copy_tables_failure_mid_list_keeps_old_target(spark, db):
    for n in ["x", "y", "z"]:
        spark.sql(f"CREATE TABLE {db}.{n} (id int) USING parquet")
        spark.createDataFrame([(100,)], "id int").write.insertInto(f"{db}.{n}")
    good = spark.range(4).select(F.col("id").cast("int"))
    # The middle table fails while its rows are being written.
    bad = good.select(F.when(F.col("id") == 2, F.raise_error(F.lit("bad row")).cast("int"))
                      .otherwise(F.col("id")).alias("id"))
    src = {"x": good, "y": bad, "z": good}
    report = sink.copy_tables(spark, ["x", "y", "z"], lambda n: src[n], lambda n: f"{db}.{n}",
                              raise_on_failure=False, parallelism=2)
    assert sorted(tuple(r)[:3] for r in report.collect()) == [("x", 4, "OK"), ("y", None, "FAILED"), ("z", 4, "OK")]
    assert [r.table_name for r in report.collect() if r.error] == ["y"]
    assert _ids(spark, f"{db}.x") == [0, 1, 2, 3] == _ids(spark, f"{db}.z")
    assert _ids(spark, f"{db}.y") == [100]
    with pytest.raises(sink.LoadError):
        sink.copy_tables(spark, ["y"], lambda n: src[n], lambda n: f"{db}.{n}")
    assert _ids(spark, f"{db}.y") == [100]


def test_sharded_copy_equals_plain_copy(spark, db):
    from haulage.operators.numbering import shard_ranges
    df = spark.range(1, 101).select(F.col("id").alias("k"), (F.col("id") * 2).alias("v"))
    spark.sql(f"CREATE TABLE {db}.s (k bigint, v bigint) USING parquet")
    ranges = [(r.shard_no, r.low_key, r.high_key) for r in shard_ranges(df, "k", 8).collect()]
    report = sink.copy_sharded(df, f"{db}.s", key="k", ranges=ranges)
    assert sorted(tuple(r) for r in spark.table(f"{db}.s").collect()) == sorted(tuple(r) for r in df.collect())
    assert sorted(report.rows_per_shard.values()) == [12, 12, 12, 12, 13, 13, 13, 13]


def test_resolve_target():
    assert sink.resolve_target("src.trades") == "src.trades"
    assert sink.resolve_target("src.trades", to_schema="dst") == "dst.trades"
    assert sink.resolve_target("src.trades", to_table="t2") == "src.t2"


def test_partitioned_writes_are_rebalanced(spark, db):
    t = _target(spark, db)
    plan = sink.for_partitioned_write(_source(spark), spark, t)._jdf.queryExecution().optimizedPlan().toString()
    assert "RebalancePartitions" in plan


def test_copied_tables_take_their_own_filter_mask_and_name(spark, db):
    rows = spark.createDataFrame([("JAN_1", 1), ("JAN_2", 2), ("FEB_1", 3)], "part string, k int")
    spark.sql(f"CREATE TABLE {db}.january (part string, k int) USING parquet")
    options = {"sales": sink.CopyOptions(where="k > 1", mask_column="part", mask="JAN_.")}
    sink.copy_tables(spark, ["sales"], lambda n: rows, lambda n: sink.resolve_target(n, to_schema=db, to_table="january"), options=options)
    assert [tuple(r) for r in spark.table(f"{db}.january").collect()] == [("JAN_2", 2)]

"""Plan checks: filters reach the scan, no Python in the data path, no single-task windows."""

from haulage.jobs import reads, reports, windows


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_partition_filter_and_columns_reach_the_scan(spark, data_dir):
    plan = _plan(reads.scan_partition(spark, data_dir))
    assert "PushedFilters: [IsNotNull(part_name), EqualTo(part_name,FEB_152)]" in plan
    assert "ReadSchema: struct<trd_vol_sid:bigint,cob_dt:date,src_file_cd:string,part_name:string," in plan


def test_union_of_partitions_is_one_scan(spark, data_dir):
    plan = _plan(reads.union_partitions(spark, data_dir))
    assert plan.count("FileScan parquet") == 1 and "In(part_name" in plan


def test_report_broadcasts_only_fixed_dimensions(spark, data_dir):
    plan = _plan(reports.volume_report_frame(spark, data_dir))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert plan.count("BroadcastHashJoin") >= 3


def test_top_k_does_not_sort_the_table(spark, data_dir):
    plan = _plan(reports.top_k(spark, data_dir))
    assert "TakeOrderedAndProject" in plan


def test_windows_avoid_single_partition(spark, data_dir):
    for job in (windows.window_total, windows.window_first_last, windows.window_running_sum):
        plan = _plan(job(spark, data_dir))
        assert "SinglePartition" not in plan, job.__name__


def test_limit_rows_uses_partial_group_limit(spark, data_dir):
    plan = _plan(reads.limit_rows(spark, data_dir))
    assert "WindowGroupLimit" in plan


def test_partition_read_prunes_a_partitioned_table(spark, db):
    from haulage.sources.tables import scan_partition
    t = f"{db}.parts"
    spark.sql(f"CREATE TABLE {t} (id int, p string) USING parquet PARTITIONED BY (p)")
    spark.createDataFrame([(1, "A"), (2, "B"), (3, "C")], "id int, p string").write.insertInto(t)
    df = scan_partition(spark.table(t), "p", "B")
    plan = _plan(df)
    assert "PartitionFilters: [isnotnull(p" in plan and "(p#" in plan and "= B)" in plan
    assert [r.id for r in df.collect()] == [2]

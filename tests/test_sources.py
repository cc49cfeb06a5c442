from datetime import date

import pytest

from haulage.sources import tables as src


def test_day_windows_from_as_of():
    as_of = date(2024, 1, 30)
    assert src.window_days("3", as_of) == [date(2024, 1, 30), date(2024, 1, 29), date(2024, 1, 28)]
    assert src.window_days("2:4", as_of) == [date(2024, 1, 28), date(2024, 1, 27)]
    assert len(src.window_days("5:", as_of)) == 745
    assert src.day_labels("1", as_of) == ["P20240130"]


def test_template_values_are_bound_as_data(spark):
    # Made-up value holding a quote that would break pasted SQL.
    spark.createDataFrame([("O'Brien", 1), ("x", 2)], "name string, n int").createOrReplaceTempView("people")
    df = src.scan_query_params(spark, "select n from %T% where name = %NAME%", {"T": "people", "NAME": "O'Brien"},
                               identifiers=["T"])
    assert [r.n for r in df.collect()] == [1]
    with pytest.raises(KeyError):
        src.bind_template("select * from t where a = %MISSING%", {})


def test_query_text_trailing_semicolon_and_outer_filter(spark):
    spark.range(10).createOrReplaceTempView("nums")
    df = src.scan_query(spark, "select id from nums where id < 8 ;; ", where="id > 5")
    assert sorted(r.id for r in df.collect()) == [6, 7]


def test_masks_match_whole_labels(spark):
    df = spark.createDataFrame([("P20150110",), ("P20150111",), ("XP20150120",)], "part_name string")
    assert src.partitions_matching(df, "part_name", r"P2015\d\d\d0") == ["P20150110"]
    with pytest.raises(ValueError):
        src.scan_partition_regex(df, "part_name", "NOPE.*")


def test_partition_and_subpartition_together_is_an_error(spark):
    df = spark.createDataFrame([("a", "a_1")], "p string, s string")
    with pytest.raises(ValueError):
        src.scan_subpartition(df, "s", "a_1", partition="a")


def test_bucket_scans_are_disjoint_and_complete(spark):
    from haulage.operators.numbering import hash_bucket
    df = spark.createDataFrame([(i % 37, f"k{i % 5}") for i in range(500)], "a long, b string")
    parts = [src.scan_bucket(df, ["a", "b"], 4, b).count() for b in range(4)]
    assert sum(parts) == 500
    tagged = df.select("a", "b", hash_bucket(["a", "b"], 4).alias("bucket"))
    assert [tagged.where(f"bucket = {b}").count() for b in range(4)] == parts

import glob
import gzip
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from haulage.sinks import text
from haulage.workspace import scratch_path

DDL = "id bigint, name string, amt decimal(20,2), day date, ts timestamp_ntz"
# Made-up rows with awkward text: blanks, accents, quotes, commas, NULLs.
ROWS = [(1, "  padded  ", Decimal("-12.50"), date(2015, 2, 3), datetime(2015, 4, 9, 19, 25, 36, 120000)),
        (2, None, None, None, None),
        (3, 'quote " and, comma', Decimal("0.00"), date(1999, 12, 31), datetime(2000, 1, 1)),
        (4, "Ünïcödé ß", Decimal("1000000.01"), date(2014, 7, 1), datetime(2014, 7, 1, 12, 0, 0))]


def _local(path):
    return path.replace("file:", "")


def test_round_trip_through_manifest(spark):
    df = spark.createDataFrame(ROWS, DDL).repartition(3)
    path = scratch_path(spark, "rt")
    report = text.export_delimited(df, path, separator="#|", header=True, manifest=True, source_name="rows")
    assert report.rows_written == 4
    back = text.load_export(spark, path)
    assert sorted(back.collect()) == sorted(spark.createDataFrame(ROWS, DDL).collect())
    assert text.manifest_frame(spark, path).count() == 5


def test_header_on_every_file(spark):
    df = spark.createDataFrame(ROWS, DDL).repartition(3)
    path = scratch_path(spark, "hdr")
    text.export_delimited(df.select("id", "name"), path, separator="|", header=True)
    files = glob.glob(_local(path) + "/part-*")
    assert len(files) >= 2
    for f in files:
        lines = open(f, encoding="utf-8").read().split("\n")
        assert lines[0] == "id|name" and lines.count("id|name") == 1


def test_null_is_empty_and_numbers_plain(spark):
    df = spark.createDataFrame(ROWS, DDL)
    path = scratch_path(spark, "plain")
    text.export_delimited(df, path, separator="|")
    lines = sorted(r.value for r in spark.read.text(path).collect())
    assert "2||||" in lines
    assert "1|  padded  |-12.50|03-FEB-2015 12.00.00 AM|09-APR-2015 07.25.36.120000 PM" in lines


def test_separator_or_newline_in_value_fails(spark):
    for bad in ["a|b", "line\nbreak"]:
        df = spark.createDataFrame([(1, bad)], "id bigint, s string")
        with pytest.raises(Exception):
            text.export_delimited(df, scratch_path(spark, "bad"), separator="|")


def test_gzip_files(spark):
    df = spark.createDataFrame(ROWS, DDL)
    path = scratch_path(spark, "gz")
    text.export_delimited(df.select("id"), path, compression="gzip")
    files = glob.glob(_local(path) + "/part-*")
    assert files and all(f.endswith(".gz") for f in files)
    lines = sorted(x for f in files for x in gzip.open(f, "rt").read().splitlines())
    assert lines == ["1", "2", "3", "4"]


def test_append_leaves_earlier_files(spark):
    path = scratch_path(spark, "app")
    text.export_delimited(spark.range(3), path)
    before = {f: open(f).read() for f in glob.glob(_local(path) + "/part-*")}
    text.export_delimited(spark.range(3, 5), path, mode="append", header=True)
    for f, body in before.items():
        assert open(f).read() == body
    assert sorted(int(r.value) for r in spark.read.text(path).collect()) == [0, 1, 2, 3, 4]


def test_fixed_width_checks_lengths(spark):
    df = spark.createDataFrame([("abc", 7), (None, None)], "s string, n int")
    path = scratch_path(spark, "fw")
    text.export_fixed_width(df, path, [("s", 1, 5, "left"), ("n", 6, 9, "right")])
    assert sorted(r.value for r in spark.read.text(path).collect()) == ["         ", "abc     7"]
    with pytest.raises(Exception):
        text.export_fixed_width(spark.createDataFrame([("toolong",)], "s string"), scratch_path(spark, "fw2"),
                                [("s", 1, 3, "left")])


def test_sorted_export_reads_back_in_order(spark):
    df = spark.createDataFrame([(i, None if i % 7 == 0 else (i * 37) % 101) for i in range(300)], "k int, v int")
    path = scratch_path(spark, "sorted")
    text.export_delimited(df, path, order_by=[F.col("v").desc_nulls_last(), F.col("k").asc()])
    got = [r.line for r in sorted(text.read_export_in_order(spark, path).collect(), key=lambda r: r.line_no)]
    expect = sorted(df.collect(), key=lambda r: (r.v is None, -(r.v or 0), r.k))
    assert got == [f"{r.k}|{'' if r.v is None else r.v}" for r in expect]


def test_numbered_export(spark):
    df = spark.createDataFrame([(k, f"r{k}") for k in [5, 3, 9, 1]], "k bigint, s string")
    path = scratch_path(spark, "num")
    text.export_numbered(df, path, "k", ["k", "s"])
    assert sorted(r.value for r in spark.read.text(path).collect()) == ["1|1|r1", "2|3|r3", "3|5|r5", "4|9|r9"]


def test_quoted_csv_round_trip(spark):
    # Made-up text with newlines, quotes, separators, blanks and an empty string.
    rows = ROWS + [(5, 'line1\nline2 "q", |', Decimal("1.00"), date(2020, 1, 1), datetime(2020, 1, 1)),
                   (6, "", Decimal("2.00"), None, None), (7, "x" * 40000, None, None, None)]
    df = spark.createDataFrame(rows, DDL).repartition(3)
    path = scratch_path(spark, "csv")
    assert text.export_quoted_csv(df, path, separator="|").rows_written == len(rows)
    back = text.read_quoted_csv(spark, path, df.schema, separator="|")
    assert sorted(back.collect()) == sorted(spark.createDataFrame(rows, DDL).collect())


def test_unquoted_export_refuses_documents_text(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    with pytest.raises(Exception):
        text.export_delimited(docs.select("doc_id", "text"), scratch_path(spark, "docs"), separator="|")

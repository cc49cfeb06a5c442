from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from haulage.functions import formats as fmt


def test_parse_date_forms(spark):
    cases = {"01-Jul-14": date(2014, 7, 1), "01-jul-14": date(2014, 7, 1), "01-Jul-2014": date(2014, 7, 1),
             "01-July-2014": date(2014, 7, 1), "01 Jul 2014": date(2014, 7, 1), "2014/07/01": date(2014, 7, 1),
             "1-jul-97": date(1997, 7, 1), "24 Oct 2012": date(2012, 10, 24), "01-JUNE-2014": date(2014, 6, 1),
             "31-FEB-15": None, "01-JULY-14": None, "xx": None, "": None, "01 July 2014": None}
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r.s: r.d for r in df.select("s", fmt.parse_date_text("s").alias("d")).collect()}
    assert got == cases


def test_pivot_is_a_parameter(spark):
    df = spark.createDataFrame([("01-JAN-30",)], "s string")
    assert df.select(fmt.parse_date_text("s", pivot=25)).first()[0] == date(1930, 1, 1)
    assert df.select(fmt.parse_date_text("s", pivot=50)).first()[0] == date(2030, 1, 1)


def test_presets(spark):
    df = spark.createDataFrame([(date(2015, 2, 3), datetime(2015, 4, 9, 19, 25, 36))], "d date, t timestamp_ntz")
    r = df.select(*[fmt.format_datetime(c, p).alias(p) for c, p in
                    [("d", "copy_date"), ("d", "export_date"), ("t", "export_ts"), ("d", "wh_date"),
                     ("t", "wh_ts")]]).first()
    assert r.copy_date == "03-FEB-15"
    assert r.export_date == "03-FEB-2015 12.00.00 AM"
    assert r.export_ts == "09-APR-2015 07.25.36.000000 PM"
    assert r.wh_date == "2015/02/03" and r.wh_ts == "2015/04/09 19:25:36"


def test_encode_keeps_field_positions_for_nulls(spark):
    df = spark.createDataFrame([("a", None, "c"), (None, None, None)], "x string, y string, z string")
    out = [r[0] for r in df.select(fmt.encode_record([F.col("x"), F.col("y"), F.col("z")], "`^|")).collect()]
    assert out == ["a`^|`^|c", "`^|`^|"]


def test_plain_numbers(spark):
    df = spark.createDataFrame([(1.0e7, Decimal("-12.50"))], "x double, y decimal(20,2)")
    r = df.select(fmt.render_text(F.col("x"), df.schema["x"].dataType).alias("x"),
                  fmt.render_text(F.col("y"), df.schema["y"].dataType).alias("y")).first()
    assert r.x == "10000000" and r.y == "-12.50"


def test_blank_to_null_and_decode(spark):
    df = spark.createDataFrame([("",), ("   ",), (" x ",), (None,)], "s string")
    assert [r[0] for r in df.select(fmt.blank_to_null("s")).collect()] == [None, None, " x ", None]
    lab = fmt.decode("s", [(" x ", "found"), (None, "missing")], "other")
    assert [r[0] for r in df.select(lab).collect()] == ["other", "other", "found", "missing"]


def test_guard_fails_on_separator(spark):
    # Made-up values: one holds the separator.
    df = spark.createDataFrame([("ok",), ("bad|value",)], "s string")
    rec = fmt.guard_fields(F.col("s"), [("s", F.col("s"))], "|")
    with pytest.raises(Exception, match="separator"):
        df.select(rec).collect()

"""Failed loads keep their target; exports come back whole; partition loads and statements in odd cases."""

from collections import Counter

import pytest

from haulage.plans.statements import run_statements
from haulage.sinks import tables as sink
from haulage.sinks import text


def rows(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.fixture()
def short_codes(spark, db):
    """A table of two rows whose code column takes four characters."""
    name = f"{db}.codes"
    spark.sql(f"CREATE TABLE {name} (id INT, code VARCHAR(4)) USING parquet")
    spark.sql(f"INSERT INTO {name} VALUES (1, 'ab'), (2, 'cd')")
    return name


def test_a_value_too_long_leaves_the_target_as_it_was(spark, short_codes):
    before, long = rows(spark.table(short_codes)), spark.createDataFrame([(3, "too long")], "id int, code string")
    with pytest.raises(Exception, match="longer than"):
        sink.replace(long, short_codes)
    with pytest.raises(Exception, match="longer than"):
        sink.delete_and_reload(long, short_codes, "id > 1")
    assert [r.status for r in run_statements(spark, [f"UPDATE {short_codes} SET code = 'too long' WHERE id = 1"]).collect()] == ["FAILED"]
    assert rows(spark.table(short_codes)) == before


@pytest.mark.parametrize("value", [3e-18, 1.2345678901234567e-5, 1e23, -2.5e-7, 1.7976931348623157e308, 5e-324, 0.0, 12.5])
def test_doubles_survive_an_export(spark, tmp_path, value):
    path = str(tmp_path / "numbers")
    text.export_delimited(spark.createDataFrame([(value, 1)], "v double, n int"), path, manifest=True)
    assert "E" not in spark.read.text(path).first()[0]
    assert text.load_export(spark, path).first().v == value


@pytest.mark.parametrize("compression", [None, "gzip"])
@pytest.mark.parametrize("partitioned", [False, True])
@pytest.mark.parametrize("header", [False, True])
def test_every_export_reloads_whole(spark, tmp_path, header, partitioned, compression):
    df = spark.createDataFrame([(k, None if k % 5 == 0 else f"t{'' if header else chr(13)}{k}", f"00{k % 3}") for k in range(20)], "id int, note string, label string")
    path, parts = str(tmp_path / "all"), ["label"] if partitioned else []
    for mode in ("errorifexists", "append"):
        text.export_delimited(df, path, header=header, partition_by=parts, compression=compression, manifest=True, mode=mode)
    back = text.load_export(spark, path)
    assert back.dtypes == df.dtypes and rows(back) == rows(df.unionAll(df))
    assert text.read_manifest(spark, path)["row_count"] == 40


@pytest.mark.parametrize("header", [False, True])
def test_one_column_keeps_its_empty_rows(spark, tmp_path, header):
    df = spark.createDataFrame([("a",), (None,), ("  ",), ("b",)], "only string")
    text.export_delimited(df, str(tmp_path / "one"), header=header, manifest=True)
    assert rows(text.load_export(spark, str(tmp_path / "one"))) == rows(df)


@pytest.fixture()
def by_part(spark, db):
    name = f"{db}.parts"
    spark.sql(f"CREATE TABLE {name} (id INT, part STRING) USING parquet PARTITIONED BY (part)")
    spark.sql(f"INSERT INTO {name} VALUES (1, 'A'), (2, 'B')")
    return name


def test_partition_loads_in_odd_cases(spark, by_part):
    source = spark.createDataFrame([(7, "A", "x"), (8, "B", "y")], "id int, part string, other string")
    assert sink.append(source.where("id > 100"), by_part).rows_written == 0
    with pytest.raises(sink.LoadError):
        sink.replace_partitions(source, by_part, column="part", labels=["MISSPELT"], remap_to="A")
    assert rows(spark.table(by_part)) == Counter({(1, "A"): 1, (2, "B"): 1})
    moved = source.selectExpr("id", "part as origin")
    sink.replace_partitions(moved, by_part, column="part", source_column="origin", labels=["A"])
    assert rows(spark.table(by_part)) == Counter({(7, "A"): 1, (2, "B"): 1})


def test_a_swapped_partition_lives_in_the_table(spark, by_part):
    sink.exchange_partition(spark.createDataFrame([(9, "A")], "id int, part string"), by_part, column="part", label="A")
    about = {r.col_name: r.data_type for r in spark.sql(f"DESCRIBE TABLE EXTENDED {by_part} PARTITION (part = 'A')").collect()}
    table = {r.col_name: r.data_type for r in spark.sql(f"DESCRIBE TABLE EXTENDED {by_part}").collect()}
    assert about["Location"].startswith(table["Location"])
    assert rows(spark.table(by_part)) == Counter({(9, "A"): 1, (2, "B"): 1})


def test_statements_report_what_they_did(spark, short_codes):
    twin = short_codes + "_twin"
    done = run_statements(spark, [
        f"INSERT OVERWRITE {short_codes} VALUES (1, 'a'), (2, 'b'), (3, 'c')",
        f"CREATE TABLE IF NOT EXISTS {twin} USING parquet AS SELECT * FROM {short_codes}",
        f"UPDATE {twin} SET code = ' where' WHERE id = 9",
        f"UPDATE {short_codes} SET code = 'a,=b' WHERE code IN ('a', 'b') AND id < 2",
        f"DELETE FROM {short_codes} WHERE code = 'b'"]).collect()
    assert [(r.status, r.num_rows) for r in done] == [("OK", 3), ("OK", 3), ("OK", 0), ("OK", 1), ("OK", 1)]


def test_shard_bounds_are_typed_sql():
    from datetime import date
    assert sink.shard_predicates("d", [(0, None, None), (1, date(2015, 1, 1), date(2015, 2, 1)), (2, "a'b", "c")]) == [
        '"d" IS NULL', "\"d\" >= {d '2015-01-01'} AND \"d\" <= {d '2015-02-01'}", "\"d\" >= 'a''b' AND \"d\" <= 'c'"]


def test_cuts_deal_each_key_to_one_range():
    import duckdb

    keys = [None, 1, 2, 2, 2, 3, 7, None]
    ranges = sink.cut_predicates("k", [2, 3])
    con = duckdb.connect()
    con.execute("create table t (k int)")
    con.executemany("insert into t values (?)", [[k] for k in keys])
    assert [con.execute(f"select count(*) from t where {p}").fetchone()[0] for p in ranges] == [4, 1, 1, 2]
    # No cuts: one range of all keys, and the NULL keys.
    assert [con.execute(f"select count(*) from t where {p}").fetchone()[0] for p in sink.cut_predicates("k", [])] == [6, 2]

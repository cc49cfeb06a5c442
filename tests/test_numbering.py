import random
from decimal import Decimal

from pyspark.sql import functions as F

from haulage.operators import numbering


def test_row_number_is_global_and_dense(spark):
    rng = random.Random(7)
    keys = [rng.randint(0, 50) for _ in range(500)] + [7] * 300  # a hot key
    df = spark.createDataFrame([(k, i) for i, k in enumerate(keys)], "k int, i int")
    rows = numbering.with_row_number(df, ["k"], "rn").collect()
    assert sorted(r.rn for r in rows) == list(range(1, len(keys) + 1))
    by_rn = sorted(rows, key=lambda r: r.rn)
    assert [r.k for r in by_rn] == sorted(keys)


def test_shard_ranges_hand_case(spark):
    df = spark.range(1, 11).withColumnRenamed("id", "k")
    got = sorted((r.shard_no, r.low_key, r.high_key, r.num_rows) for r in numbering.shard_ranges(df, "k", 3).collect())
    assert got == [(1, 1, 4, 4), (2, 5, 7, 3), (3, 8, 10, 3)]


def test_shard_ranges_null_key_range(spark):
    df = spark.createDataFrame([(1,), (2,), (None,)], "k long")
    got = sorted((r.shard_no, r.num_rows) for r in numbering.shard_ranges(df, "k", 2).collect())
    assert got == [(0, 1), (1, 1), (2, 1)]


def test_ntile_matches_definition(spark):
    n_rows, n = 37, 8
    df = spark.range(n_rows).withColumnRenamed("id", "k")
    tiles = [r.tile for r in sorted(numbering.ntile(df, "k", n).collect(), key=lambda r: r.k)]
    q, rem = divmod(n_rows, n)
    expected = []
    for t in range(1, n + 1):
        expected += [t] * (q + 1 if t <= rem else q)
    assert tiles == expected


def test_weight_groups_hand_case(spark):
    df = spark.createDataFrame([(i + 1, w) for i, w in enumerate([8, 8, 8, 8, 32])], "k long, w long")
    got = sorted((r.group_no, r.low_key, r.high_key, r.num_rows, r.weight)
                 for r in numbering.weight_groups(df, "k", F.col("w"), 2).collect())
    assert got == [(0, 1, 4, 4, 32), (1, 5, 5, 1, 32)]


def test_running_sum_with_hot_group_matches_brute_force(spark):
    rng = random.Random(3)
    rows = [("hot" if rng.random() < 0.6 else rng.choice("abc"), i, Decimal(rng.randint(-500, 500)) / 100)
            for i in range(2000)]
    rows.append(("a", 5000, None))
    df = spark.createDataFrame(rows, "g string, k long, v decimal(20,2)")
    got = {(r.g, r.k): r.run for r in numbering.with_running_sum(df, ["k"], "v", "run", by=["g"],
                                                                 num_partitions=16).collect()}
    totals, expected = {}, {}
    for g, k, v in sorted(rows, key=lambda r: (r[0], r[1])):
        totals[g] = totals.get(g, 0) + (v or 0)
        expected[(g, k)] = totals[g]
    assert got == expected


def test_approx_ranges_are_complete_and_disjoint(spark):
    n_rows = 10_000
    df = spark.range(n_rows).withColumnRenamed("id", "k")
    ranges = sorted(numbering.approx_shard_ranges(df, "k", 8).collect())
    assert sum(r.num_rows for r in ranges) == n_rows
    assert all(a.high_key < b.low_key for a, b in zip(ranges, ranges[1:]))
    assert all(abs(r.num_rows - n_rows / 8) <= 0.02 * n_rows for r in ranges)


def test_approx_ranges_of_keys_past_double_precision(spark):
    df = spark.range(2**60, 2**60 + 8).withColumnRenamed("id", "k")
    assert [r.num_rows for r in numbering.approx_shard_ranges(df, "k", 8).collect()] == [1] * 8


def test_hash_buckets_are_stable_per_key(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b")], "k long, s string")
    rows = df.select(numbering.hash_bucket(["k", "s"], 16).alias("b"), "k").collect()
    assert rows[0].b == rows[1].b and all(0 <= r.b < 16 for r in rows)


def test_no_single_partition_exchange(spark):
    df = spark.range(1000).withColumnRenamed("id", "k")
    plan = numbering.ntile(df, "k", 8)._jdf.queryExecution().executedPlan().toString()
    assert "SinglePartition" not in plan


def test_record_layout(spark):
    from haulage.operators.layout import record_layout
    df = spark.createDataFrame([("abc", 1, None), ("a", 2, None)], "s string, n int, d date")
    rows = [tuple(r) for r in record_layout(spark, df).collect()]
    assert rows == [("s", "string", 3, 1, 3, 63), ("n", "int", 32, 4, 35, 63), ("d", "date", 28, 36, 63, 63)]


def test_deep_page_and_large_limit_paths(spark):
    df = spark.range(1000).withColumnRenamed("id", "k")
    shallow = [tuple(r) for r in numbering.page(df, "k", 200, 5).collect()]
    deep = [tuple(r) for r in numbering.page(df, "k", 200, 5, spread=True).orderBy("pos").collect()]
    assert shallow == deep == [(200 + i, 201 + i) for i in range(5)]
    assert numbering.any_rows(df, 333, spread=True).count() == 333
    assert [r.k for r in numbering.page_after(df, "k", 990, 3).collect()] == [991, 992, 993]


def test_limit_per_label_and_rownum(spark):
    df = spark.createDataFrame([("a", i) for i in range(50)] + [("b", 1)], "g string, k int")
    got = {r.g: r.n for r in numbering.limit_per_label(df, "g", 10, ["k"]).groupBy("g").count()
           .withColumnRenamed("count", "n").collect()}
    assert got == {"a": 10, "b": 1}
    assert numbering.limit_per_label(df, "g", 0, ["k"]).count() == 51
    spread = numbering.limit_per_label(df, "g", 10, ["k"], spread=True)
    assert sorted(r.k for r in spread.where("g = 'a'").collect()) == list(range(10)) and spread.columns == df.columns
    assert numbering.rownum_below(101) == 100


def test_running_sum_keeps_null_groups(spark):
    rows = [(None, 1, 5), (None, 2, 7), ("a", 1, 1)]
    df = spark.createDataFrame(rows, "g string, k long, v long")
    got = sorted((r.g or "", r.k, r.run) for r in numbering.with_running_sum(df, ["k"], "v", "run", by=["g"]).collect())
    assert got == [("", 1, 5), ("", 2, 12), ("a", 1, 1)]


def test_hot_key_spreads_over_range_partitions(spark):
    # Half the rows share one key and 200 of them are identical copies; the
    # range cut must still split that key across several partitions.
    rows = [(1, 0)] * 200 + [(1, i) for i in range(1, 801)] + [(k, k) for k in range(2, 1002)]
    df = spark.createDataFrame(rows, "k int, v int").repartition(4)
    ranged = numbering._ranged(df, ["k"], 8)
    per_part = {r[0]: r[1] for r in ranged.where(F.col("k") == 1)
                .groupBy(numbering._PID).count().collect()}
    assert len(per_part) >= 3
    assert max(per_part.values()) < 1000
    numbered = numbering.with_row_number(df, ["k"], "rn", num_partitions=8).collect()
    assert sorted(r.rn for r in numbered) == list(range(1, len(rows) + 1))
    assert [r.k for r in sorted(numbered, key=lambda r: r.rn)] == sorted(k for k, _ in rows)


def test_running_sum_position_gives_row_and_range_frames(spark):
    rng = random.Random(5)
    rows = [("g1", 1, 7)] * 150  # many copies of one record
    rows += [(rng.choice(["g1", "g2", None]), rng.randint(0, 20), rng.choice([None, -3, 1, 2, 9]))
             for _ in range(600)]
    df = spark.createDataFrame(rows, "g string, k int, v int")
    out = numbering.with_running_sum(df, ["k"], "v", "run", by=["g"], num_partitions=8, position="pos")
    got = out.collect()
    by_group = {}
    for r in got:
        by_group.setdefault(r.g, []).append(r)
    for g, items in by_group.items():
        items.sort(key=lambda r: r.pos)
        assert [r.k for r in items] == sorted(r.k for r in items)
        total = 0
        for r in items:
            total += r.v or 0
            assert r.run == total
    ends = {(r.g, r.k): r.run_range for r in out.groupBy("g", "k")
            .agg(F.max_by("run", "pos").alias("run_range")).collect()}
    for (g, k), value in ends.items():
        assert value == sum(v or 0 for gg, kk, v in rows if gg == g and kk <= k)

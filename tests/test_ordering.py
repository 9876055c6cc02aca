"""Skew-safe positions, ranks and ids agree with brute-force window functions."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from salaria.operators.ordering import (assign_ids, dense_rank_within, positions_within,
                                        ranks_within)


def _skewed(spark, n=3000, seed=3):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        # One group holds about a third of the rows; salaries tie often; some are NULL.
        g = 50 if rnd.random() < 0.35 else rnd.choice([10, 20, 30, None])
        s = None if rnd.random() < 0.05 else rnd.choice([1000, 1500, 2000, 2500]) + rnd.randint(0, 3)
        rows.append((i, g, s))
    return spark.createDataFrame(rows, "id long, g int, s int")


def test_positions_match_row_number(spark):
    df = _skewed(spark)
    got = positions_within(df, ["g"], [F.desc_nulls_first("s"), F.asc("id")], num_partitions=7)
    w = Window.partitionBy("g").orderBy(F.desc_nulls_first("s"), F.asc("id"))
    want = df.withColumn("position", F.row_number().over(w))
    assert sorted(got.select("id", "position").collect()) == sorted(
        want.select("id", "position").collect())


def test_ranks_match_windows(spark):
    df = _skewed(spark)
    order = F.desc_nulls_first("s")
    got = ranks_within(df, ["g"], "s", order, [F.asc("id")], row_number="rn", rank="rk")
    got = dense_rank_within(got, ["g"], "s", order, name="dr")
    w = Window.partitionBy("g").orderBy(order)
    want = df.select("id", F.rank().over(w).alias("rk"), F.dense_rank().over(w).alias("dr"),
                     F.row_number().over(w.orderBy(order, F.asc("id"))).alias("rn"))
    assert sorted(got.select("id", "rk", "dr", "rn").collect()) == sorted(
        want.select("id", "rk", "dr", "rn").collect())


def test_assign_ids_dense_with_repeated_rows(spark):
    rows = [(1, "a"), (1, "a"), (2, None), (0, "b"), (2, None), (2, "c")]
    df = spark.createDataFrame(rows * 50, "k int, v string")
    got = assign_ids(df, [F.asc("k"), F.asc_nulls_last("v")], start=1, name="sid")
    ids = sorted(r.sid for r in got.collect())
    assert ids == list(range(1, len(rows) * 50 + 1))
    ordered = [(r.k, r.v) for r in got.orderBy("sid").collect()]
    assert ordered == sorted(ordered, key=lambda t: (t[0], t[1] is None, t[1] or ""))


def test_positions_same_under_repartitioning(spark):
    df = _skewed(spark, n=500)
    a = positions_within(df, ["g"], [F.asc("s"), F.asc("id")], num_partitions=3)
    b = positions_within(df.repartition(11), ["g"], [F.asc("s"), F.asc("id")], num_partitions=9)
    assert sorted(a.collect()) == sorted(b.collect())


def test_positions_stay_exact_beyond_the_range_sample(spark):
    rows = spark.range(200_000).select(
        (F.col("id") % 3).alias("g"), F.xxhash64("id").alias("k"), F.sha2(F.col("id").cast("string"), 256)
        .alias("extra"))
    got = positions_within(rows, [], [F.col("k").asc()], name="p").agg(
        F.count("*"), F.count_distinct("p"), F.min("p"), F.max("p"), F.count("extra")).first()
    assert tuple(got) == (200_000, 200_000, 1, 200_000, 200_000)
    for r in (positions_within(rows, ["g"], [F.col("k").asc()], name="p").groupBy("g").agg(
            F.count("*").alias("n"), F.count_distinct("p").alias("d"), F.max("p").alias("m")).collect()):
        assert r.n == r.d == r.m

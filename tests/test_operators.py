"""Distributed operators against brute-force answers, with hot keys and NULLs."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from pedalytics.operators.latest import latest_per_key
from pedalytics.operators.numbering import number_rows
from pedalytics.operators.ranking import count_before


def _skewed(spark, n=3000, seed=7):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        # a third of all rows share one key; some keys are NULL
        k = 5 if i % 3 == 0 else (None if i % 17 == 0 else rnd.randint(0, 50))
        rows.append((i, k, rnd.randint(0, 3)))
    return spark.createDataFrame(rows, "id long, k long, v int")


def test_number_rows_is_gap_free_ordered_and_splits_hot_key(spark):
    df = _skewed(spark)
    out = number_rows(df, [F.col("k").asc_nulls_first(), F.col("v").asc()], "n", num_partitions=8)
    got = out.select("n", "k", "v", F.spark_partition_id().alias("p")).collect()
    ids = sorted(r.n for r in got)
    assert ids == list(range(1, df.count() + 1))
    by_id = sorted(got, key=lambda r: r.n)
    keys = [(-1 if r.k is None else r.k, r.v) for r in by_id]
    assert keys == sorted(keys)
    hot_parts = {r.p for r in got if r.k == 5}
    assert len(hot_parts) > 1, "the hot key should be split across partitions"


def test_number_rows_keeps_rows_spread_over_partitions(spark):
    out = number_rows(_skewed(spark), [F.col("k")], "n", num_partitions=8)
    assert out.rdd.getNumPartitions() == 8
    sizes = [r[1] for r in out.groupBy(F.spark_partition_id()).count().collect()]
    assert max(sizes) < out.count() / 2


def test_count_before_matches_brute_force(spark):
    df = _skewed(spark)
    got = {r.id: (r.c, r.total) for r in count_before(df, "k", "c", total="total", num_partitions=5).collect()}
    values = [r.k for r in df.collect()]
    present = [v for v in values if v is not None]
    for r in df.collect():
        if r.k is None:
            assert got[r.id][0] is None
        else:
            assert got[r.id] == (sum(1 for v in present if v < r.k), len(present))


def test_count_before_descending(spark):
    df = _skewed(spark)
    got = {r.id: r.c for r in count_before(df, "k", "c", descending=True).collect()}
    present = [r.k for r in df.collect() if r.k is not None]
    for r in df.collect():
        if r.k is not None:
            assert got[r.id] == sum(1 for v in present if v > r.k)


def test_latest_per_key_ignores_arrival_order(spark):
    rows = [("a", 1, 10, None), ("a", 1, 10, 3), ("a", 2, 9, 7), ("b", 1, 1, None), ("b", 1, 1, None)]
    rows = rows * 50 + [("c", 1, 1, 1)]
    random.Random(3).shuffle(rows)
    df = spark.createDataFrame(rows, "key string, t int, load int, q int")

    def run(d):
        return sorted(tuple(r) for r in latest_per_key(d, [("key", F.col("key"))], ["load", "q"], ["key", "t", "load", "q"]).collect())

    first = run(df)
    assert first == [("a", 1, 10, 3), ("b", 1, 1, None), ("c", 1, 1, 1)]
    assert run(df.repartition(7)) == first
    assert run(df.orderBy(F.rand(1))) == first


def test_window_free_rank_equals_sql_rank(spark):
    df = _skewed(spark).where(F.col("k").isNotNull())
    ours = count_before(df, "k", "c").select("id", (F.col("c") + 1).alias("r"))
    theirs = df.select("id", F.rank().over(Window.orderBy("k")).alias("r"))
    assert ours.exceptAll(theirs).count() == 0 and theirs.exceptAll(ours).count() == 0


def test_count_before_several_columns_at_once(spark):
    df = _skewed(spark).withColumn("w", (F.col("v") * F.lit(1.5)).cast("decimal(10,2)"))
    out = count_before(df, specs=[("k", "ck", True), ("w", "cw", False)], total="n", num_partitions=4)
    rows = df.collect()
    ks = [r.k for r in rows if r.k is not None]
    ws = [r.w for r in rows]
    for r in out.collect():
        assert r.cw == sum(1 for w in ws if w < r.w)
        if r.k is None:
            assert r.ck is None
        else:
            assert r.ck == sum(1 for k in ks if k > r.k) and r.n == len(ks)

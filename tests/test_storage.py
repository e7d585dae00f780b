"""Layouts of the fact: rows unchanged, few files read, joins without a shuffle."""

from __future__ import annotations

import statistics

import pytest
from pyspark.sql import functions as F

from pedalytics.plans import gold, storage
from pedalytics.session import new_run_folder


def _same(a, b) -> bool:
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def _share_by_hand(stored, column: str) -> tuple[int, float]:
    files = stored.groupBy("_metadata.file_path").agg(F.min(column), F.max(column)).collect()
    values = [r[0] for r in stored.select(column).distinct().collect() if r[0] is not None]
    read = lambda v: sum(low is not None and low <= v <= high for _, low, high in files)
    return len(files), statistics.mean(read(v) for v in values) / len(files)


def test_a_filter_reads_few_files_of_the_clustered_fact(spark, sf001):
    fact = gold.gold_sales_fact(spark, sf001)
    base = new_run_folder(spark, "clustered_test")
    found = {r.column_name: r for r in storage.clustered_sales_fact(spark, sf001, f"{base}/clustered").collect()}
    stored = spark.read.parquet(f"{base}/clustered")
    assert _same(stored.drop("SalesFactID"), fact.drop("SalesFactID")) and stored.select("SalesFactID").distinct().count() == fact.count()
    fact.repartitionByRange(64, "TransactionDate").write.parquet(f"{base}/by-date")
    by_date = spark.read.parquet(f"{base}/by-date")
    for column, r in found.items():
        files, share = _share_by_hand(stored, column)
        assert (r.rows, r.files) == (fact.count(), files) and r.files >= 64
        assert r.share_read == pytest.approx(share) and r.share_read < 0.5
        if column != "TransactionDate":
            assert r.share_read < 0.6 * _share_by_hand(by_date, column)[1]
    sizes = [r[1] for r in stored.groupBy("_metadata.file_path").count().collect()]
    assert max(sizes) < 2 * statistics.mean(sizes)


def test_boxes_stay_even_with_a_value_on_most_rows(spark):
    rows = spark.range(20_000).select("id", F.when(F.col("id") % 3 < 2, 7).otherwise(F.col("id") % 100).alias("a"), F.when(F.col("id") % 2 == 0, F.col("id")).alias("b"))
    sizes = [r[1] for r in storage.box_numbers(rows, ["a", "b"], 4).groupBy("_box").count().collect()]
    assert len(sizes) == 16 and sum(sizes) == 20_000 and max(sizes) < 1.3 * 20_000 / 16


def test_no_rows_have_no_share(spark, tmp_path):
    storage.write_clustered(spark.createDataFrame([], "a long, b date"), ["a", "b"], f"{tmp_path}/none")
    assert storage.share_read(spark.read.parquet(f"{tmp_path}/none"), "b").first().share_read is None


def test_bucketed_tables_join_without_a_shuffle(spark, sf001):
    namespace = "buckets_test"
    storage.bucketed_gold_star(spark, sf001, namespace=namespace)
    report = storage.bucketed_gold_star(spark, sf001, namespace=namespace, buckets=5)  # takes the place of the first
    assert [r.split_keys for r in report.collect()] == [0, 0]
    fact, customers = (spark.table(f"{namespace}.{t}") for t in ("fact_sales", "dim_customers"))
    assert _same(customers, gold.gold_customers_dim(spark, sf001))
    assert _same(fact.drop("SalesFactID"), gold.gold_sales_fact(spark, sf001).drop("SalesFactID"))
    plan = fact.join(customers.hint("merge"), "CustomerKey")._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Exchange" not in plan and "SelectedBucketsCount: 5 out of 5" in plan


def test_boxes_are_cut_without_moving_rows_by_box(spark):
    rows = spark.createDataFrame([(i, i % 7) for i in range(200)], "a long, b long")
    boxed = storage.box_numbers(rows, ["a", "b"], 3)
    plan = boxed._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" not in plan and "ShuffledHashJoin" not in plan
    assert boxed.select("_box").distinct().count() == 9

"""Plan shape: filters reach the scan, only needed columns are read, no Python UDFs."""

from __future__ import annotations

import re

import pytest

from pedalytics.operators import numbering
from pedalytics.plans import analytics, orders


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_equality_filter_reaches_parquet_scan(spark, tiny):
    plan = _plan(analytics.product_sales_lines(spark, tiny, 1477))
    assert "PushedFilters: [IsNotNull(ProductKey), EqualTo(ProductKey,1477)]" in plan


def test_only_needed_columns_are_read(spark, tiny):
    plan = _plan(analytics.top_categories_by_revenue(spark, tiny))
    assert "ReadSchema: struct<OrderNumber:string,ProductKey:bigint,OrderQuantity:int>" in plan


def test_current_lines_are_sorted_only_after_dealing_them_out(spark, tiny):
    steps = [line for line in _plan(orders.dedupe_order_lines(spark, tiny)).splitlines() if "Exchange" in line or "Sort " in line]
    assert "Exchange hashpartitioning(OrderNumber" in steps[-1]
    assert sum("Exchange" in line for line in steps) == 1


def test_distinct_values_are_counted_for_differing_orders_only(spark, tiny):
    plan = _plan(orders.order_consistency_check(spark, tiny))
    assert plan.index("Expand") < plan.index("(combinations") < plan.index("Window")


def test_partitions_of_order_keys_are_not_joined(spark, tiny):
    assert "REPARTITION_BY_NUM" in _plan(orders.basket_size_distribution(spark, tiny))


def test_partitions_of_order_keys_follow_the_rows(spark, tiny, monkeypatch):
    monkeypatch.setattr(numbering, "ROWS_PER_PARTITION", 100)
    rows = spark.read.parquet(f"{tiny}/order_lines.parquet").count()
    dealt = re.search(r"hashpartitioning\(OrderNumber#\d+, (\d+)\), REPARTITION_BY_NUM", _plan(orders.basket_size_distribution(spark, tiny)))
    assert int(dealt[1]) == -(-rows // 100) > 8


def test_partitions_of_baskets_follow_the_rows(spark, tiny, monkeypatch):
    monkeypatch.setattr(numbering, "ROWS_PER_PARTITION", 100)
    dealt = re.findall(r"hashpartitioning\(OrderNumber#\d+, (\d+)\), REPARTITION_BY_NUM", _plan(orders.association_rules(spark, tiny)))
    assert dealt and all(int(n) > 8 for n in dealt)


def test_partitions_of_merged_lines_follow_the_rows(spark, tiny, tmp_path, monkeypatch):
    monkeypatch.setattr(numbering, "ROWS_PER_PARTITION", 100)
    merged = orders.upsert_sales_lines(spark, tiny, str(tmp_path / "lines"), batches=2)
    rows = sum(spark.read.parquet(p.folder).count() for p in orders.LoadedTable(spark, str(tmp_path / "lines")).parts())
    dealt = re.search(r"hashpartitioning\(OrderNumber#\d+, (\d+)\), REPARTITION_BY_NUM", _plan(merged))
    assert dealt and int(dealt[1]) == -(-rows // 100) > 8

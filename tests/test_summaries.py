"""Stored summaries against exact counts and distances."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from pedalytics.functions import line_revenue
from pedalytics.plans import summaries
from pedalytics.plans.analytics import with_price
from pedalytics.plans.silver import type_sales
from pedalytics.session import new_run_folder
from pedalytics.sources.tables import RawTables


@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_buyers_of_any_period(spark, request, dataset):
    folder = request.getfixturevalue(dataset)
    sales = type_sales(RawTables(spark, folder).order_lines).where("OrderDate IS NOT NULL AND CustomerKey IS NOT NULL")
    per_month: dict = {}
    for r in sales.select(F.trunc("OrderDate", "month").alias("m"), "CustomerKey").distinct().collect():
        per_month.setdefault(r.m, set()).add(r.CustomerKey)
    months = sorted(per_month)
    found = {(r.first_month, r.last_month): r for r in summaries.distinct_buyers_any_period(spark, folder).collect()}
    assert set(found) == {(a, b) for a in months for b in months if a <= b}
    for (first, last), r in found.items():
        before = set().union(*[per_month[m] for m in months if m < first])
        buyers = set().union(*[per_month[m] for m in months if first <= m <= last])
        assert r.approx_buyers == pytest.approx(len(buyers), rel=0.05)
        assert abs(r.approx_returning - len(buyers & before)) <= 0.05 * len(buyers | before)


def test_buyers_of_two_periods_from_summaries_alone(spark, sf001):
    out = new_run_folder(spark, "summaries_test")
    summaries.distinct_buyers_any_period(spark, sf001, out)
    sales = type_sales(RawTables(spark, sf001).order_lines)
    bought = lambda a, b: sales.where(F.col("OrderDate").between(a, b)).select("CustomerKey").dropna().distinct()
    exact = bought("2020-01-01", "2020-12-31").intersect(bought("2022-01-01", "2022-03-31")).count()
    stored = spark.read.parquet(f"{out}/months")
    assert summaries.buyers_in_both(stored, ("2020-01-01", "2020-12-01"), ("2022-01-01", "2022-03-01")) == pytest.approx(exact, rel=0.1)


@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_distances_between_loads(spark, request, dataset):
    tables = RawTables(spark, folder := request.getfixturevalue(dataset))
    lines = with_price(type_sales(tables.order_lines, keep_lineage=True), tables.products).select(
        F.to_date("LoadedAt").alias("day"), F.col("OrderQuantity").cast("double").alias("quantity"),
        line_revenue().cast("double").alias("revenue"), F.datediff(F.to_date("LoadedAt"), "OrderDate").cast("double").alias("delay"),
    ).toPandas()
    found = {(r.load_date, r.measure): r for r in summaries.load_drift(spark, folder).collect()}
    expected = 0
    for measure in ("quantity", "revenue", "delay"):
        values = lines[["day", measure]].dropna()
        grid = np.sort(values[measure].unique())
        earlier, seen = np.zeros(len(grid)), 0
        for day, load in values.groupby("day"):
            counts = np.bincount(np.searchsorted(grid, load[measure]), minlength=len(grid)).cumsum()
            if seen:
                expected += 1
                r = found[day, measure]
                assert r.load_values == len(load)
                assert r.approx_distance == pytest.approx(np.abs(counts / len(load) - earlier / seen).max(), abs=0.02)
            earlier, seen = earlier + counts, seen + len(load)
    assert len(found) == expected > 100

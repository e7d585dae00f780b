"""The documented edge cases, on hand-built tables."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from pedalytics.plans import analytics, gold
from pedalytics.plans.silver import type_customers, type_returns, type_sales
from tests.fixture import edge_tables


@pytest.fixture(scope="module")
def t(spark):
    raw = edge_tables(spark)
    raw["sales"] = type_sales(raw["order_lines"])
    raw["returns"] = type_returns(raw["product_returns"])
    return raw


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_daily_lines_count_lines_not_orders_or_units(t):
    got = {r.OrderDate: r.TotalOrderQuantity for r in analytics.order_lines_per_day(t["sales"]).collect()}
    assert got[dt.date(2015, 1, 4)] == 3


def test_top_categories_round_twice_and_keep_unsold(t):
    got = rows(analytics.rank_categories(t["sales"], t["products"], t["product_subcategories"], t["product_categories"]))
    assert got == [("Alpha", 2, Decimal("71")), ("Beta", 2, Decimal("25")), ("Idle", 0, None)]


def test_subcategory_revenue_drops_unsold(t):
    got = rows(analytics.revenue_by_subcategory(t["sales"], t["products"], t["product_subcategories"], t["product_categories"]))
    assert got == [("A-one", 2, Decimal("71")), ("B-one", 2, Decimal("25"))]


def test_margin_over_catalogue(t):
    got = [tuple(r) for r in analytics.rank_base_products_by_margin(t["products"]).collect()]
    assert got == [("Trail-1", Decimal("12.50")), ("Solo", Decimal("5.00")), ("Orphan", Decimal("2.00")), ("Shelf", Decimal("1.00"))]


def test_top_products_repeat_labels_ties_by_key(t):
    got = [tuple(r) for r in analytics.rank_products_by_lines(t["sales"], t["products"]).collect()]
    assert got == [("Solo", 2), ("Trail-1", 1), ("Trail-1", 1), ("Orphan", 1)]


def test_top_k_smaller_than_groups(t):
    got = [tuple(r) for r in analytics.rank_products_by_lines(t["sales"], t["products"], k=2).collect()]
    assert got == [("Solo", 2), ("Trail-1", 1)]


def test_returns_count_rows_not_units(t):
    got = rows(analytics.rank_base_products_by_returns(t["returns"], t["products"]))
    assert got == [("Solo", 2)]


def test_top_customers_keep_unknown_and_null_prefix(t):
    got = rows(analytics.rank_customers_by_lines(t["sales"], type_customers(t["customers"]), t["products"]))
    assert got == [(1, "MS. ANA ROY", 3, Decimal("91")), (2, "BO LIN", 1, Decimal("5")), (9, None, 1, Decimal("3"))]


def test_fact_signed_and_numbered(t):
    fact = gold.sales_fact(t["sales"], t["returns"])
    got = fact.agg(F.count("*"), F.sum("NetQuantity"), F.min("SalesFactID"), F.max("SalesFactID")).first()
    assert tuple(got) == (7, 7, 1, 7)
    ordered = [(r.TransactionDate, r.ProductKey) for r in fact.orderBy("SalesFactID").collect()]
    assert ordered == sorted(ordered)


def test_products_dim_drops_orphans(t):
    assert gold.products_dim(t["products"], t["product_subcategories"], t["product_categories"]).count() == 4


def test_margin_multiplier_null_at_zero_cost(t):
    got = {r.ProductKey: r.MarginMultiplier for r in gold.margins(t["products"], t["product_subcategories"], t["product_categories"]).collect()}
    assert got[200] is None
    assert got[101] == pytest.approx(20 / 12)


def test_pairing_join_fans_out(t):
    got = gold.net_sales_by_product_pairs(t["sales"], t["returns"]).agg(F.count("*"), F.sum("NetQuantity")).first()
    assert tuple(got) == (7, 9)

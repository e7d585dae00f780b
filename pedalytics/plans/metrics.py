"""Dashboard measures over the sales fact: revenue, returns, purchases,
churn, drill-down and period-over-period growth.

Revenue is at list price: a fact row's quantity times its product's
``ProductPrice``; a row whose product is unknown or has no price adds
nothing. The fact carries no price, so the products table is joined in; it
is a small catalogue and Spark broadcasts it when its size allows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pedalytics.functions import exact_sum, line_revenue, order_key, period_index
from pedalytics.plans.analytics import with_price
from pedalytics.plans.gold import products_dim, purchases_of, sales_ledger
from pedalytics.plans.silver import type_returns, type_sales
from pedalytics.sources.tables import RawTables


def _month_keys(date_col: str = "TransactionDate"):
    return [F.year(date_col).alias("Year"), F.month(date_col).alias("Month")]


def _ratio(num, den):
    """``num / den`` as a double, NULL when ``den`` is NULL or 0."""
    d = den.cast("double")
    return F.when(d != 0, num.cast("double") / d)


def monthly_revenue(ledger: DataFrame, products: DataFrame) -> DataFrame:
    """Gross (purchases) and net (returns subtract) list-price revenue per month."""
    priced = with_price(ledger, products)
    purchase = F.col("TransactionType") == "Purchase"
    return priced.groupBy(*_month_keys()).agg(
        exact_sum(F.when(purchase, line_revenue("Quantity"))).alias("gross_revenue"),
        exact_sum(line_revenue("NetQuantity")).alias("net_revenue"),
    )


def monthly_returns(ledger: DataFrame) -> DataFrame:
    """Return rows, returned units, purchased units and their ratio per month."""
    is_return = F.col("TransactionType") == "Return"
    is_purchase = F.col("TransactionType") == "Purchase"
    grouped = ledger.groupBy(*_month_keys()).agg(
        F.count_if(is_return).alias("return_rows"),
        F.coalesce(F.sum(F.when(is_return, F.col("ReturnQuantity"))), F.lit(0)).cast("bigint").alias("returned_units"),
        F.coalesce(F.sum(F.when(is_purchase, F.col("Quantity"))), F.lit(0)).cast("bigint").alias("purchased_units"),
    )
    return grouped.withColumn("return_rate", _ratio(F.col("returned_units"), F.col("purchased_units")))


def monthly_purchases(ledger: DataFrame) -> DataFrame:
    """Purchase lines, units, distinct normalised orders and distinct buyers per month."""
    return purchases_of(ledger).groupBy(*_month_keys()).agg(
        F.count(F.lit(1)).alias("purchase_lines"),
        F.coalesce(F.sum("Quantity"), F.lit(0)).cast("bigint").alias("units"),
        F.count_distinct(order_key("OrderNumber")).alias("distinct_orders"),
        F.count_distinct("CustomerKey").alias("distinct_buyers"),
    )


def buyer_months(ledger: DataFrame) -> DataFrame:
    """Distinct (customer, month index) pairs of purchases."""
    p = purchases_of(ledger).where(F.col("CustomerKey").isNotNull() & F.col("TransactionDate").isNotNull())
    return p.select(
        "CustomerKey",
        period_index(F.year("TransactionDate"), F.month("TransactionDate"), 12).alias("m"),
    ).distinct()


def monthly_churn(ledger: DataFrame) -> DataFrame:
    """Share of each month's buyers with no purchase in the next calendar month.

    The latest month with buyers has no next month in the data and is left
    out; as the data's last month is partial, the churn of the month before
    it reads high.
    """
    following = F.lead("m").over(Window.partitionBy("CustomerKey").orderBy("m"))
    flagged = buyer_months(ledger).withColumn("_stays", F.when(following == F.col("m") + 1, True))
    per_month = flagged.groupBy("m").agg(
        F.count(F.lit(1)).alias("buyers"),
        F.count_if(F.col("_stays").isNull()).alias("churned"),
    )
    # one row per month: the window spans the month table only
    last = F.max("m").over(Window.partitionBy(F.lit(0)))
    return per_month.withColumn("_last", last).where(F.col("m") < F.col("_last")).select(
        F.floor(F.col("m") / 12).cast("int").alias("Year"),
        (F.col("m") % 12 + 1).cast("int").alias("Month"),
        "buyers",
        "churned",
        _ratio(F.col("churned"), F.col("buyers")).alias("churn_rate"),
    )


def drilldown(ledger: DataFrame, dim: DataFrame, products: DataFrame) -> DataFrame:
    """Units and revenue at total, category, subcategory and product level.

    Purchases are first reduced to one row per product; the roll-up then runs
    over the catalogue, not over the fact.
    """
    per_product = (
        with_price(purchases_of(ledger), products)
        .groupBy(F.col("ProductKey").alias("_pk"))
        .agg(
            F.sum("Quantity").alias("_units"),
            F.sum(line_revenue("Quantity")).alias("_revenue"),
        )
    )
    joined = per_product.join(dim, F.col("_pk") == F.col("productkey"))
    rolled = joined.rollup("categoryname", "subcategoryname", "productkey").agg(
        F.coalesce(F.sum("_units"), F.lit(0)).cast("bigint").alias("units"),
        exact_sum("_revenue").alias("revenue"),
        F.grouping_id().alias("_gid"),
    )
    level = (
        F.when(F.col("_gid") == 0, "product")
        .when(F.col("_gid") == 1, "subcategory")
        .when(F.col("_gid") == 3, "category")
        .otherwise("total")
    )
    return rolled.select(level.alias("level"), "categoryname", "subcategoryname", "productkey", "units", "revenue")


def country_purchases(ledger: DataFrame, territories: DataFrame, products: DataFrame) -> DataFrame:
    """Dated purchase rows with their country and list price."""
    p = purchases_of(ledger).where(F.col("TransactionDate").isNotNull())
    t = territories.select("SalesTerritoryKey", "Country")
    return with_price(p.join(t, "SalesTerritoryKey"), products)


def quarterly_by_country(ledger: DataFrame, territories: DataFrame, products: DataFrame) -> DataFrame:
    rows = country_purchases(ledger, territories, products)
    return rows.groupBy(
        "Country", F.year("TransactionDate").alias("Year"), F.quarter("TransactionDate").alias("Quarter")
    ).agg(
        F.coalesce(F.sum("Quantity"), F.lit(0)).cast("bigint").alias("units"),
        exact_sum(line_revenue("Quantity")).alias("revenue"),
    )


def _growth(series: DataFrame, within: list[str], period: str, name: str) -> DataFrame:
    """Growth over the row whose ``period`` is one less, among rows equal in ``within``.

    The window spans the quarterly table. If the row before isn't exactly one
    period back, the prior revenue is NULL, so a gap is never bridged.
    """
    before = Window.partitionBy(*within).orderBy(period)
    adjacent = F.lag(period).over(before) == F.col(period) - 1
    joined = series.withColumn("prior_revenue", F.when(adjacent, F.lag("revenue").over(before)))
    rev, pri = F.col("revenue").cast("double"), F.col("prior_revenue").cast("double")
    return joined.withColumn(name, F.when(pri != 0, (rev - pri) / pri))


def year_over_year(quarterly: DataFrame) -> DataFrame:
    """Growth against the same country and quarter of the previous year."""
    out = _growth(quarterly, ["Country", "Quarter"], "Year", "yoy_growth")
    return out.select("Country", "Year", "Quarter", "revenue", "prior_revenue", "yoy_growth")


def quarter_over_quarter(quarterly: DataFrame) -> DataFrame:
    """Growth against the same country's immediately preceding quarter."""
    series = quarterly.withColumn("_q", period_index("Year", "Quarter", 4))
    out = _growth(series, ["Country"], "_q", "qoq_growth")
    return out.select("Country", "Year", "Quarter", "revenue", "prior_revenue", "qoq_growth")


def year_to_date(ledger: DataFrame, territories: DataFrame, products: DataFrame) -> DataFrame:
    """Monthly revenue per country and its running total within each year."""
    rows = country_purchases(ledger, territories, products)
    monthly = rows.groupBy("Country", *_month_keys()).agg(exact_sum(line_revenue("Quantity")).alias("revenue"))
    w = Window.partitionBy("Country", "Year").orderBy("Month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return monthly.withColumn("ytd_revenue", F.sum("revenue").over(w).cast("decimal(22,4)"))


# ---------------------------------------------------------------- jobs


def _ledger(t: RawTables) -> DataFrame:
    return sales_ledger(type_sales(t.order_lines), type_returns(t.product_returns))


def revenue_kpi(spark: SparkSession, root: str) -> DataFrame:
    t = RawTables(spark, root)
    return monthly_revenue(_ledger(t), t.products)


def returns_kpi(spark: SparkSession, root: str) -> DataFrame:
    return monthly_returns(_ledger(RawTables(spark, root)))


def purchases_kpi(spark: SparkSession, root: str) -> DataFrame:
    return monthly_purchases(_ledger(RawTables(spark, root)))


def customer_churn(spark: SparkSession, root: str) -> DataFrame:
    return monthly_churn(_ledger(RawTables(spark, root)))


def product_drilldown(spark: SparkSession, root: str) -> DataFrame:
    t = RawTables(spark, root)
    dim = products_dim(t.products, t.product_subcategories, t.product_categories)
    return drilldown(_ledger(t), dim, t.products)


def quarterly_sales_by_country(spark: SparkSession, root: str) -> DataFrame:
    t = RawTables(spark, root)
    return quarterly_by_country(_ledger(t), t.territories, t.products)


def yoy_growth(spark: SparkSession, root: str) -> DataFrame:
    return year_over_year(quarterly_sales_by_country(spark, root))


def qoq_growth(spark: SparkSession, root: str) -> DataFrame:
    return quarter_over_quarter(quarterly_sales_by_country(spark, root))


def ytd_revenue(spark: SparkSession, root: str) -> DataFrame:
    t = RawTables(spark, root)
    return year_to_date(_ledger(t), t.territories, t.products)

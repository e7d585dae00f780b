"""Breakdowns of sales by product hierarchy, territory, calendar and time.

Every report reduces the sales lines to the grain it needs (product, day,
country and product, ...) with partial aggregation before it joins the small
lookups, so the shuffle carries aggregates rather than lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pedalytics.functions import exact_sum, line_revenue, parse_mdy
from pedalytics.plans.analytics import with_price
from pedalytics.plans.gold import calendar_dim, product_hierarchy
from pedalytics.plans.silver import type_returns, type_sales
from pedalytics.sources.tables import RawTables


def _units(c: str = "OrderQuantity"):
    return F.coalesce(F.sum(c), F.lit(0)).cast("bigint")


def _share(num, den):
    d = den.cast("double")
    return F.when(d != 0, num.cast("double") / d)


def weekday_sales(sales: DataFrame, calendar: DataFrame, products: DataFrame) -> DataFrame:
    """Lines, units and revenue per weekday of the calendar dimension."""
    cal = calendar.select(F.col("Date").alias("OrderDate"), "DayOfWeekNumber", "DayOfWeekName")
    per_day = with_price(sales, products).groupBy("OrderDate").agg(
        F.count(F.lit(1)).alias("_lines"),
        F.sum("OrderQuantity").alias("_units"),
        F.sum(line_revenue()).alias("_revenue"),
    )
    return per_day.join(cal, "OrderDate").groupBy("DayOfWeekNumber", "DayOfWeekName").agg(
        F.sum("_lines").cast("bigint").alias("lines"),
        _units("_units").alias("units"),
        exact_sum("_revenue").alias("revenue"),
    )


def subcategory_return_rate(sales, returns, products, subcategories) -> DataFrame:
    """Units sold and returned per subcategory, and returned / sold."""
    sold = sales.select("ProductKey", F.col("OrderQuantity").alias("_sold"), F.lit(None).cast("int").alias("_ret"))
    back = returns.select("ProductKey", F.lit(None).cast("int").alias("_sold"), F.col("ReturnQuantity").alias("_ret"))
    per_product = sold.unionByName(back).groupBy("ProductKey").agg(
        F.sum("_sold").alias("_sold"), F.sum("_ret").alias("_ret")
    )
    joined = per_product.join(products.select("ProductKey", "ProductSubcategoryKey"), "ProductKey").join(
        subcategories.select("ProductSubcategoryKey", "SubcategoryName"), "ProductSubcategoryKey"
    )
    grouped = joined.groupBy("ProductSubcategoryKey", "SubcategoryName").agg(
        _units("_sold").alias("sold_units"), _units("_ret").alias("returned_units")
    )
    return grouped.withColumn("return_rate", _share(F.col("returned_units"), F.col("sold_units")))


def country_revenue_share(sales, territories, products) -> DataFrame:
    """Revenue per country and its share of all countries' revenue."""
    per_territory = with_price(sales, products).groupBy("TerritoryKey").agg(F.sum(line_revenue()).alias("_rev"))
    t = territories.select(F.col("SalesTerritoryKey").alias("TerritoryKey"), "Country")
    per_country = per_territory.join(t, "TerritoryKey").groupBy("Country").agg(exact_sum("_rev").alias("revenue"))
    # one row per country: the window spans the country table only
    total = F.sum("revenue").over(Window.partitionBy(F.lit(0)))
    return per_country.withColumn("share", _share(F.col("revenue"), total))


def reconcile_sales_returns(sales: DataFrame, returns: DataFrame) -> DataFrame:
    """Sold, returned and net units per product and month, either side may be missing."""
    s = sales.where(F.col("ProductKey").isNotNull() & F.col("OrderDate").isNotNull()).groupBy(
        "ProductKey", F.year("OrderDate").alias("Year"), F.month("OrderDate").alias("Month")
    ).agg(F.sum("OrderQuantity").alias("_sold"))
    r = returns.where(F.col("ProductKey").isNotNull() & F.col("ReturnDate").isNotNull()).groupBy(
        "ProductKey", F.year("ReturnDate").alias("Year"), F.month("ReturnDate").alias("Month")
    ).agg(F.sum("ReturnQuantity").alias("_ret"))
    both = s.join(r, ["ProductKey", "Year", "Month"], "full")
    sold = F.coalesce(F.col("_sold"), F.lit(0)).cast("bigint")
    ret = F.coalesce(F.col("_ret"), F.lit(0)).cast("bigint")
    return both.select(
        "ProductKey", "Year", "Month", sold.alias("sold_units"), ret.alias("returned_units"),
        (sold - ret).alias("net_units"),
    )


def _hierarchy_sales(sales, products, subcategories, categories) -> DataFrame:
    h = product_hierarchy(products, subcategories, categories).select(
        "ProductKey", "ProductName", "CategoryName", "ProductPrice"
    )
    return sales.join(h, "ProductKey")


def category_month_pivot(sales, products, subcategories, categories) -> DataFrame:
    """Units per category and year across twelve month columns (0 when none)."""
    dated = sales.where(F.col("OrderDate").isNotNull())
    per_product = dated.groupBy("ProductKey", F.year("OrderDate").alias("Year"), F.month("OrderDate").alias("_m")).agg(
        F.sum("OrderQuantity").alias("_q")
    )
    joined = _hierarchy_sales(per_product, products, subcategories, categories)
    months = [
        F.coalesce(F.sum(F.when(F.col("_m") == m, F.col("_q"))), F.lit(0)).cast("bigint").alias(f"m{m:02d}")
        for m in range(1, 13)
    ]
    return joined.groupBy("CategoryName", "Year").agg(*months)


def country_category_year_cube(sales, territories, products, subcategories, categories) -> DataFrame:
    """Units and revenue for all eight combinations of country, category and year."""
    dated = sales.where(F.col("OrderDate").isNotNull())
    fine = (
        with_price(dated, products)
        .groupBy("TerritoryKey", "ProductKey", F.year("OrderDate").alias("Year"))
        .agg(F.sum("OrderQuantity").alias("_q"), F.sum(line_revenue()).alias("_rev"))
    )
    t = territories.select(F.col("SalesTerritoryKey").alias("TerritoryKey"), "Country")
    h = product_hierarchy(products, subcategories, categories).select("ProductKey", "CategoryName")
    base = fine.join(t, "TerritoryKey").join(h, "ProductKey").groupBy("Country", "CategoryName", "Year").agg(
        F.sum("_q").alias("_q"), F.sum("_rev").alias("_rev")
    )
    return base.cube("Country", "CategoryName", "Year").agg(
        _units("_q").alias("units"), exact_sum("_rev").alias("revenue")
    )


def best_products_per_category(sales, products, subcategories, categories, top: int = 5) -> DataFrame:
    """Products of each category by units; rank = 1 + products with more units."""
    per_product = sales.groupBy("ProductKey").agg(F.sum("OrderQuantity").alias("_q"))
    joined = _hierarchy_sales(per_product, products, subcategories, categories)
    ranked = joined.select(
        "CategoryName", "ProductKey", "ProductName", _units_col("_q").alias("units")
    ).withColumn("sales_rank", F.rank().over(Window.partitionBy("CategoryName").orderBy(F.col("units").desc())))
    return ranked.where(F.col("sales_rank") <= top).withColumn("sales_rank", F.col("sales_rank").cast("int"))


def _units_col(c: str):
    return F.coalesce(F.col(c), F.lit(0)).cast("bigint")


def best_products_per_country(sales, territories, top: int = 3) -> DataFrame:
    """Products of each country by units, ties sharing a rank; products need not be known."""
    per = sales.where(F.col("ProductKey").isNotNull()).groupBy("TerritoryKey", "ProductKey").agg(
        F.sum("OrderQuantity").alias("_q")
    )
    t = territories.select(F.col("SalesTerritoryKey").alias("TerritoryKey"), "Country")
    per_country = per.join(t, "TerritoryKey").groupBy("Country", "ProductKey").agg(_units("_q").alias("units"))
    ranked = per_country.withColumn(
        "country_rank", F.rank().over(Window.partitionBy("Country").orderBy(F.col("units").desc())).cast("int")
    )
    return ranked.where(F.col("country_rank") <= top)


def daily_revenue_moving_average(sales, products, calendar_raw, days: int = 7) -> DataFrame:
    """Revenue per calendar day (0 without sales) and its trailing ``days``-day mean."""
    cal = calendar_raw.select(parse_mdy("Date").alias("Date"))
    per_day = with_price(sales.where(F.col("OrderDate").isNotNull()), products).groupBy(
        F.col("OrderDate").alias("Date")
    ).agg(F.sum(line_revenue()).alias("_rev"))
    daily = cal.join(per_day, "Date", "left").select(
        "Date", F.coalesce(F.col("_rev"), F.lit(0)).cast("decimal(22,4)").alias("revenue")
    )
    # the calendar holds one row per day of the sales span, a bounded table
    w = Window.orderBy("Date").rowsBetween(-(days - 1), Window.currentRow)
    return daily.withColumn("avg_7d", F.avg("revenue").over(w).cast("double"))


def stock_lag_by_category(sales, products, subcategories, categories) -> DataFrame:
    """Days from stock receipt to order per category, and lines with stock after the order."""
    dated = sales.where(F.col("OrderDate").isNotNull() & F.col("StockDate").isNotNull()).withColumn(
        "lag_days", F.datediff("OrderDate", "StockDate")
    )
    joined = _hierarchy_sales(dated, products, subcategories, categories)
    return joined.groupBy("CategoryName").agg(
        F.count(F.lit(1)).alias("lines"),
        F.avg("lag_days").cast("double").alias("avg_lag_days"),
        F.min("lag_days").cast("int").alias("min_lag_days"),
        F.max("lag_days").cast("int").alias("max_lag_days"),
        F.count_if(F.col("lag_days") < 0).alias("stock_after_order"),
    )


# ---------------------------------------------------------------- jobs


def sales_by_weekday(spark: SparkSession, root: str) -> DataFrame:
    t = RawTables(spark, root)
    return weekday_sales(type_sales(t.order_lines), calendar_dim(t.calendar_days), t.products)


def return_rate_by_subcategory(spark: SparkSession, root: str) -> DataFrame:
    t = RawTables(spark, root)
    return subcategory_return_rate(
        type_sales(t.order_lines), type_returns(t.product_returns), t.products, t.product_subcategories
    )


def territory_revenue_share(spark: SparkSession, root: str) -> DataFrame:
    t = RawTables(spark, root)
    return country_revenue_share(type_sales(t.order_lines), t.territories, t.products)


def sales_returns_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    t = RawTables(spark, root)
    return reconcile_sales_returns(type_sales(t.order_lines), type_returns(t.product_returns))


def monthly_category_pivot(spark: SparkSession, root: str) -> DataFrame:
    t = RawTables(spark, root)
    return category_month_pivot(type_sales(t.order_lines), t.products, t.product_subcategories, t.product_categories)


def territory_category_year_cube(spark: SparkSession, root: str) -> DataFrame:
    t = RawTables(spark, root)
    return country_category_year_cube(
        type_sales(t.order_lines), t.territories, t.products, t.product_subcategories, t.product_categories
    )


def rank_products_within_category(spark: SparkSession, root: str) -> DataFrame:
    t = RawTables(spark, root)
    return best_products_per_category(
        type_sales(t.order_lines), t.products, t.product_subcategories, t.product_categories
    )


def top_products_per_country(spark: SparkSession, root: str) -> DataFrame:
    t = RawTables(spark, root)
    return best_products_per_country(type_sales(t.order_lines), t.territories)


def moving_average_daily_revenue(spark: SparkSession, root: str) -> DataFrame:
    t = RawTables(spark, root)
    return daily_revenue_moving_average(type_sales(t.order_lines), t.products, t.calendar_days)


def stock_to_order_lag(spark: SparkSession, root: str) -> DataFrame:
    t = RawTables(spark, root)
    return stock_lag_by_category(type_sales(t.order_lines), t.products, t.product_subcategories, t.product_categories)

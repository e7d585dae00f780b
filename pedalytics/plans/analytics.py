"""Ad hoc analyses over the typed sales tables.

Two measures recur. ``TotalTransactions`` counts sales *lines* with an order
number, not orders. ``Revenue`` is ordered quantity times list price, summed
exactly, rounded half up to cents and then to a whole number; it ignores
returns. Sales are aggregated per product before they meet the product
hierarchy, so the joins run on one row per product however large the fact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalytics.functions import base_product, line_revenue, round_revenue
from pedalytics.plans.silver import type_customers, type_returns, type_sales
from pedalytics.schemas import SALES_FILE_COLUMNS
from pedalytics.sources.tables import RawTables

PROFILED_COLUMNS = ["OrderNumber", "ProductKey", "CustomerKey", "TerritoryKey", "OrderLineItem", "OrderQuantity"]


def with_price(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Attach ``ProductPrice``; unknown products get NULL (they add no revenue)."""
    return lines.join(products.select("ProductKey", "ProductPrice"), "ProductKey", "left")


def per_product_sales(sales: DataFrame) -> DataFrame:
    """Lines with an order number and summed quantity per product key."""
    return sales.groupBy("ProductKey").agg(
        F.count("OrderNumber").alias("lines"),
        F.sum("OrderQuantity").alias("quantity"),
    )


def table_shapes(order_lines: DataFrame) -> DataFrame:
    """Rows and data columns per yearly sales folder (text before the first '/')."""
    return order_lines.groupBy(F.substring_index("SourceFile", "/", 1).alias("folder")).agg(
        F.count(F.lit(1)).alias("row_count")
    ).withColumn("column_count", F.lit(len(SALES_FILE_COLUMNS)))


def profile(sales: DataFrame, columns: list[str] = PROFILED_COLUMNS) -> DataFrame:
    """Count, mean, sample stddev, min and max per column, in one pass.

    Numbers are rendered in plain digits; text compares by code point. Mean
    and stddev are NULL for text columns.
    """
    aggs, rows = [], []
    for c in columns:
        numeric = c != "OrderNumber"
        aggs += [
            F.count(c).alias(f"{c}__n"),
            (F.avg(c) if numeric else F.lit(None).cast("double")).alias(f"{c}__mean"),
            (F.stddev_samp(c) if numeric else F.lit(None).cast("double")).alias(f"{c}__sd"),
            F.min(c).cast("string").alias(f"{c}__min"),
            F.max(c).cast("string").alias(f"{c}__max"),
        ]
        rows.append(
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"{c}__n").alias("value_count"),
                F.col(f"{c}__mean").cast("double").alias("mean"),
                F.col(f"{c}__sd").cast("double").alias("stddev"),
                F.col(f"{c}__min").alias("min_value"),
                F.col(f"{c}__max").alias("max_value"),
            )
        )
    return sales.agg(*aggs).select(F.inline(F.array(*rows)))


def order_lines_per_day(sales: DataFrame) -> DataFrame:
    """Lines per order date (a line count despite the column name)."""
    return sales.groupBy("OrderDate").agg(F.count("OrderNumber").alias("TotalOrderQuantity"))


def quantity_per_year(sales: DataFrame) -> DataFrame:
    return sales.groupBy(F.year("OrderDate").alias("year")).agg(
        F.sum("OrderQuantity").cast("bigint").alias("totalquantity")
    )


def lines_of_product(sales: DataFrame, product_key: int) -> DataFrame:
    return sales.where(F.col("ProductKey") == F.lit(product_key).cast("bigint"))


def _catalogue_chain(products: DataFrame, subcategories: DataFrame, categories: DataFrame, sales: DataFrame) -> DataFrame:
    """Categories left-joined down to per-product sales; unsold members stay."""
    per_product = per_product_sales(sales)
    return (
        categories.join(subcategories, "ProductCategoryKey", "left")
        .join(products.select("ProductKey", "ProductSubcategoryKey", "ProductPrice"), "ProductSubcategoryKey", "left")
        .join(per_product, "ProductKey", "left")
        .withColumn("revenue", F.col("quantity").cast("decimal(20,0)") * F.col("ProductPrice"))
    )


def rank_categories(sales, products, subcategories, categories, k: int = 10) -> DataFrame:
    """Top ``k`` categories by revenue with their line counts; unsold ones stay as (0, NULL)."""
    chain = _catalogue_chain(products, subcategories, categories, sales)
    grouped = chain.groupBy(F.col("CategoryName").alias("categoryname")).agg(
        F.coalesce(F.sum("lines"), F.lit(0)).cast("bigint").alias("TotalTransactions"),
        round_revenue(F.sum("revenue")).alias("Revenue"),
    )
    return grouped.orderBy(F.col("Revenue").desc_nulls_last(), F.col("categoryname").asc()).limit(k)


def revenue_by_subcategory(sales, products, subcategories, categories) -> DataFrame:
    """Line counts and revenue per subcategory name, for subcategories that sold."""
    chain = _catalogue_chain(products, subcategories, categories, sales)
    grouped = chain.groupBy(F.col("SubcategoryName").alias("subcategoryname")).agg(
        F.coalesce(F.sum("lines"), F.lit(0)).cast("bigint").alias("TotalTransactions"),
        round_revenue(F.sum("revenue")).alias("Revenue"),
    )
    return grouped.where(F.col("TotalTransactions") > 0)


def rank_base_products_by_margin(products: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` base products by catalogue margin (price minus cost) over variants."""
    margin = F.when(
        F.col("ProductPrice").isNotNull() & F.col("ProductCost").isNotNull(),
        F.col("ProductPrice") - F.col("ProductCost"),
    )
    grouped = products.groupBy(base_product("ProductName").alias("BaseProduct")).agg(
        F.round(F.sum(margin), 2).cast("decimal(18,2)").alias("TotalProfit")
    )
    return grouped.orderBy(F.col("TotalProfit").desc_nulls_last(), F.col("BaseProduct").asc()).limit(k)


def rank_products_by_lines(sales: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` products by line count, labelled by base product (labels can repeat)."""
    counts = sales.groupBy("ProductKey").agg(F.count(F.lit(1)).alias("TotalSales"))
    joined = counts.join(products.select("ProductKey", "ProductName"), "ProductKey")
    top = joined.orderBy(F.col("TotalSales").desc(), F.col("ProductKey").asc()).limit(k)
    return top.select(base_product("ProductName").alias("BaseProduct"), "TotalSales")


def rank_base_products_by_returns(returns: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` base products by number of return rows (not units)."""
    counts = returns.groupBy("ProductKey").agg(F.count(F.lit(1)).alias("n"))
    joined = counts.join(products.select("ProductKey", "ProductName"), "ProductKey")
    grouped = joined.groupBy(base_product("ProductName").alias("BaseProduct")).agg(
        F.sum("n").cast("bigint").alias("TotalReturns")
    )
    return grouped.orderBy(F.col("TotalReturns").desc(), F.col("BaseProduct").asc()).limit(k)


def count_customers(customers: DataFrame) -> DataFrame:
    return customers.agg(F.count(F.lit(1)).alias("TotalCustomers"))


def rank_customers_by_lines(sales, customers_typed, products, k: int = 10) -> DataFrame:
    """Top ``k`` customers by line count, with full name and revenue.

    The ranking runs on one row per customer key (unknown and NULL keys
    included); only the ``k`` winners are joined to the customer table, whose
    key is unique, for their names.
    """
    per_customer = with_price(sales, products).groupBy("CustomerKey").agg(
        F.count("OrderNumber").alias("TotalTransactions"),
        F.sum(line_revenue()).alias("_revenue"),
    )
    top = per_customer.orderBy(F.col("TotalTransactions").desc(), F.col("CustomerKey").asc_nulls_first()).limit(k)
    names = customers_typed.select("CustomerKey", "fullname")
    return top.join(names, "CustomerKey", "left").select(
        F.col("CustomerKey").alias("customerkey"),
        "fullname",
        "TotalTransactions",
        round_revenue(F.col("_revenue")).alias("Revenue"),
    )


# ---------------------------------------------------------------- jobs


def sales_table_shapes(spark: SparkSession, root: str) -> DataFrame:
    return table_shapes(RawTables(spark, root).order_lines)


def sales_profile(spark: SparkSession, root: str) -> DataFrame:
    return profile(type_sales(RawTables(spark, root).order_lines))


def daily_order_lines(spark: SparkSession, root: str) -> DataFrame:
    return order_lines_per_day(type_sales(RawTables(spark, root).order_lines))


def yearly_quantity(spark: SparkSession, root: str) -> DataFrame:
    return quantity_per_year(type_sales(RawTables(spark, root).order_lines))


def product_sales_lines(spark: SparkSession, root: str, product_key: int = 1477) -> DataFrame:
    """Every sales line of one product; the filter reaches the Parquet scan."""
    return lines_of_product(type_sales(RawTables(spark, root).order_lines), product_key)


def top_categories_by_revenue(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    t = RawTables(spark, root)
    return rank_categories(type_sales(t.order_lines), t.products, t.product_subcategories, t.product_categories, k)


def subcategory_revenue(spark: SparkSession, root: str) -> DataFrame:
    t = RawTables(spark, root)
    return revenue_by_subcategory(type_sales(t.order_lines), t.products, t.product_subcategories, t.product_categories)


def top_base_products_by_margin(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    return rank_base_products_by_margin(RawTables(spark, root).products, k)


def top_products_by_lines(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    t = RawTables(spark, root)
    return rank_products_by_lines(type_sales(t.order_lines), t.products, k)


def top_base_products_by_returns(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    t = RawTables(spark, root)
    return rank_base_products_by_returns(type_returns(t.product_returns), t.products, k)


def customer_count(spark: SparkSession, root: str) -> DataFrame:
    return count_customers(RawTables(spark, root).customers)


def top_customers_by_transactions(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    t = RawTables(spark, root)
    return rank_customers_by_lines(type_sales(t.order_lines), type_customers(t.customers), t.products, k)

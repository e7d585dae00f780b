"""Gold layer: the star schema and the tables derived from it.

The fact is one signed ledger of purchases and returns. Returns name no order
and no customer, so those columns are NULL on return rows; ``NetQuantity`` is
the ordered quantity on purchases and minus the returned quantity on returns.
Dimensions keep the source keys; only the fact gets a generated number.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalytics.functions import base_product, parse_mdy
from pedalytics.operators.numbering import number_rows
from pedalytics.plans.silver import type_customers, type_returns, type_sales
from pedalytics.session import new_run_folder
from pedalytics.sources.sinks import needs_writing, open_folders, path_exists, write_once
from pedalytics.sources.tables import RawTables

FACT_COLUMNS = [
    "SalesFactID", "TransactionDate", "OrderNumber", "ProductKey", "CustomerKey",
    "SalesTerritoryKey", "OrderLineItem", "Quantity", "TransactionType", "ReturnDate",
    "ReturnQuantity", "StockDate", "NetQuantity",
]


def sales_ledger(sales: DataFrame, returns: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """Purchases and returns as one signed ledger, without the row number.

    Queries that only aggregate the fact use this directly: numbering needs a
    global order and is only paid for when the number itself is published.
    ``also`` names columns of both tables to keep.
    """
    purchases = sales.select(
        F.col("OrderDate").alias("TransactionDate"),
        "OrderNumber",
        "ProductKey",
        "CustomerKey",
        F.col("TerritoryKey").alias("SalesTerritoryKey"),
        "OrderLineItem",
        F.col("OrderQuantity").alias("Quantity"),
        F.lit("Purchase").alias("TransactionType"),
        F.lit(None).cast("date").alias("ReturnDate"),
        F.lit(0).alias("ReturnQuantity"),
        "StockDate",
        F.col("OrderQuantity").alias("NetQuantity"),
        *also,
    )
    refunds = returns.select(
        F.col("ReturnDate").alias("TransactionDate"),
        F.lit(None).cast("string").alias("OrderNumber"),
        "ProductKey",
        F.lit(None).cast("bigint").alias("CustomerKey"),
        F.col("TerritoryKey").alias("SalesTerritoryKey"),
        F.lit(None).cast("int").alias("OrderLineItem"),
        F.lit(0).alias("Quantity"),
        F.lit("Return").alias("TransactionType"),
        F.col("ReturnDate"),
        F.col("ReturnQuantity"),
        F.lit(None).cast("date").alias("StockDate"),
        (-F.col("ReturnQuantity")).alias("NetQuantity"),
        *also,
    )
    return purchases.unionByName(refunds)


def purchases_of(ledger: DataFrame) -> DataFrame:
    return ledger.where(F.col("TransactionType") == "Purchase")


def sales_fact(sales: DataFrame, returns: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """The ledger numbered 1..N by transaction date, then product, NULLs first."""
    numbered = number_rows(
        sales_ledger(sales, returns),
        [F.col("TransactionDate").asc_nulls_first(), F.col("ProductKey").asc_nulls_first()],
        id_col="SalesFactID",
        num_partitions=num_partitions,
    )
    return numbered.select(FACT_COLUMNS)


def products_dim(products: DataFrame, subcategories: DataFrame, categories: DataFrame) -> DataFrame:
    """Products flattened through subcategory and category; orphans drop out."""
    return (
        products.join(subcategories, "ProductSubcategoryKey")
        .join(categories, "ProductCategoryKey")
        .select(
            F.col("ProductKey").alias("productkey"),
            F.col("ProductName").alias("productname"),
            base_product("ProductName").alias("baseproductname"),
            F.col("CategoryName").alias("categoryname"),
            F.col("SubcategoryName").alias("subcategoryname"),
        )
    )


def product_hierarchy(products: DataFrame, subcategories: DataFrame, categories: DataFrame) -> DataFrame:
    """Product keys with price, cost and the names of their subcategory and category."""
    return (
        products.join(subcategories, "ProductSubcategoryKey")
        .join(categories, "ProductCategoryKey")
        .select(
            "ProductKey", "ProductName", "ProductSubcategoryKey", "SubcategoryName",
            "ProductCategoryKey", "CategoryName", "ProductPrice", "ProductCost",
        )
    )


def customers_dim(customers_typed: DataFrame) -> DataFrame:
    return customers_typed


def territories_dim(territories: DataFrame) -> DataFrame:
    return territories.select("SalesTerritoryKey", "Region", "Country", "Continent")


def calendar_dim(calendar_raw: DataFrame) -> DataFrame:
    """Calendar with weekday (1 = Sunday) and month numbers and English names."""
    return calendar_dim_of_dates(calendar_raw.select(parse_mdy("Date").alias("Date")))


def calendar_dim_of_dates(d: DataFrame) -> DataFrame:
    """The calendar dimension from an already typed ``Date`` column."""
    return d.select(
        "Date",
        F.dayofweek("Date").alias("DayOfWeekNumber"),
        F.date_format("Date", "EEEE").alias("DayOfWeekName"),
        F.month("Date").alias("Month"),
        F.date_format("Date", "MMMM").alias("MonthName"),
        F.year("Date").alias("Year"),
    )


def fiscal_calendar_of(calendar_raw: DataFrame) -> DataFrame:
    """Fiscal quarter (the calendar quarter) and period text such as ``Q1-2021``."""
    d = calendar_raw.select(parse_mdy("Date").alias("Date"))
    q = F.quarter("Date")
    return d.select(
        "Date",
        q.alias("FiscalQuarter"),
        F.when(
            F.col("Date").isNotNull(),
            F.concat(F.lit("Q"), q.cast("string"), F.lit("-"), F.lpad(F.year("Date").cast("string"), 4, "0")),
        ).alias("FiscalPeriod"),
    )


def margins(products: DataFrame, subcategories: DataFrame, categories: DataFrame) -> DataFrame:
    """Price-to-cost multiplier per product in the hierarchy; NULL at zero or NULL cost."""
    h = product_hierarchy(products, subcategories, categories)
    cost = F.col("ProductCost").cast("double")
    return h.select(
        "ProductKey", "ProductName", "CategoryName", "SubcategoryName",
        F.when(cost != 0, F.col("ProductPrice").cast("double") / cost).alias("MarginMultiplier"),
    )


def net_sales_by_product_pairs(sales: DataFrame, returns: DataFrame) -> DataFrame:
    """Every sales line paired with every return of the same product.

    This reproduces a documented but misleading net-quantity join: each line
    repeats once per return of its product, so the output grows as lines x
    returns per product and disagrees with the fact's signed ledger. Nothing
    else builds on it. A hot product's join partition is split by adaptive
    skew handling.
    """
    r = returns.select("ProductKey", "ReturnQuantity")
    # Always dealt out anew: a compact file read by one task would multiply its rows there.
    dealt = sales.repartition(int(sales.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return dealt.join(r, "ProductKey", "left").select(
        "OrderDate",
        "ProductKey",
        "CustomerKey",
        (F.col("OrderQuantity") - F.coalesce(F.col("ReturnQuantity"), F.lit(0))).cast("int").alias("NetQuantity"),
    )


# ---------------------------------------------------------------- jobs


def _fact_inputs(spark: SparkSession, root: str):
    t = RawTables(spark, root)
    return type_sales(t.order_lines), type_returns(t.product_returns)


def gold_sales_fact(spark: SparkSession, root: str) -> DataFrame:
    """The numbered sales-and-returns fact."""
    return sales_fact(*_fact_inputs(spark, root))


def gold_products_dim(spark: SparkSession, root: str) -> DataFrame:
    t = RawTables(spark, root)
    return products_dim(t.products, t.product_subcategories, t.product_categories)


def gold_customers_dim(spark: SparkSession, root: str) -> DataFrame:
    return customers_dim(type_customers(RawTables(spark, root).customers))


def gold_territories_dim(spark: SparkSession, root: str) -> DataFrame:
    return territories_dim(RawTables(spark, root).territories)


def gold_calendar_dim(spark: SparkSession, root: str) -> DataFrame:
    return calendar_dim(RawTables(spark, root).calendar_days)


def fiscal_calendar(spark: SparkSession, root: str) -> DataFrame:
    return fiscal_calendar_of(RawTables(spark, root).calendar_days)


def product_margins(spark: SparkSession, root: str) -> DataFrame:
    t = RawTables(spark, root)
    return margins(t.products, t.product_subcategories, t.product_categories)


def net_sales_by_product_match(spark: SparkSession, root: str) -> DataFrame:
    return net_sales_by_product_pairs(*_fact_inputs(spark, root))


class TableExistsError(RuntimeError):
    pass


def check_free(spark: SparkSession, names: list[str], gold_root: str, namespace: str, overwrite: bool) -> None:
    """Fail if a table can't be published: a managed one of that name never, any other unless ``overwrite`` is set."""
    for name in names:
        full = f"{namespace}.{name}"
        registered = spark.catalog.tableExists(full)
        if registered and spark.catalog.getTable(full).tableType == "MANAGED":
            raise TableExistsError(f"{full} is a managed table; dropping it would delete its data")
        if not overwrite and (registered or path_exists(spark, f"{gold_root}/{name}")):
            raise TableExistsError(f"{full} already exists; pass overwrite to replace it")


def publish_star(
    spark: SparkSession,
    tables: dict[str, Callable[[], DataFrame]],
    gold_root: str,
    namespace: str = "gold",
    mode: str = "errorifexists",
) -> DataFrame:
    """Materialise star tables as Snappy Parquet below ``gold_root`` and register them in ``namespace``.

    ``tables`` maps each name to what builds it, which is only called if the table needs writing.

    ``mode`` is one of those of ``sinks.needs_writing``; ``errorifexists`` also
    fails on a registered table. The catalog turns to a table only once its data
    is complete, so an overwrite that fails leaves the old table readable.
    Catalog entries are external: dropping one never deletes data. Returns row
    counts read from the catalog.
    """
    gold_root = gold_root.rstrip("/")
    check_free(spark, list(tables), gold_root, namespace, overwrite=mode != "errorifexists")
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {namespace} LOCATION '{gold_root}/_namespace'")
    for name, build in tables.items():
        full, path = f"{namespace}.{name}", f"{gold_root}/{name}"
        if needs_writing(spark, path, mode):
            write_once(build(), path, mode)
        spark.sql(f"DROP TABLE IF EXISTS {full}")
        spark.sql(f"CREATE TABLE {full} USING parquet LOCATION '{path}'")
    counts = [
        spark.table(f"{namespace}.{name}").agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), "rows"
        )
        for name in tables
    ]
    return reduce(DataFrame.unionByName, counts)


def write_fact_by_year(fact: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write the fact with one folder per ``TransactionYear`` (NULL in its own)."""
    with open_folders(fact.sparkSession):
        (
            fact.withColumn("TransactionYear", F.year("TransactionDate"))
            .write.mode(mode)
            .partitionBy("TransactionYear")
            .parquet(path)
        )


def fact_partitioned_by_year(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the fact partitioned by year and report rows and net units per year."""
    path = out or f"{new_run_folder(spark, 'fact_by_year')}/fact_sales"
    write_fact_by_year(gold_sales_fact(spark, root), path)
    back = spark.read.parquet(path)
    return back.groupBy(F.col("TransactionYear").cast("int").alias("TransactionYear")).agg(
        F.count(F.lit(1)).alias("rows"), F.sum("NetQuantity").cast("bigint").alias("net_quantity")
    )

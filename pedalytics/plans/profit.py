"""Profit from money actually received, refunded and spent.

Everything that belongs to an order line is reduced to one row per line before it is
joined. The price in force is looked up once per product and day, so a product on
many lines meets its price history only as often as it has days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pedalytics.functions import REVENUE, exact_sum, line_revenue, order_key, parse_mdy
from pedalytics.operators.latest import latest_per_key
from pedalytics.operators.running import total_before
from pedalytics.plans.prices import price_changes, price_on
from pedalytics.session import new_run_folder
from pedalytics.sources.tables import RawTables

LINE = ["OrderNumber", "OrderLineItem"]
MONEY = ["received", "refunded", "cost", "profit"]


def _by_line(df: DataFrame) -> DataFrame:
    return df.withColumn("OrderNumber", order_key("OrderNumber"))


def profit_per_line(
    order_lines: DataFrame, discounts: DataFrame, refunds: DataFrame, products: DataFrame, price_lists: DataFrame
) -> DataFrame:
    """Money received, refunded, spent and earned on each current order line.

    A line was sold at the price of its latest discount entry, else at the list
    price of its day. What can't be known is NULL, and so is the profit then.
    """
    columns = [*LINE, "OrderDate", "ProductKey", "CustomerKey", "OrderQuantity"]
    lines = latest_per_key(
        order_lines.withColumn("OrderDate", parse_mdy("OrderDate")),
        keys=[("OrderNumber", order_key("OrderNumber")), ("OrderLineItem", F.col("OrderLineItem"))],
        rank_by=["LoadedAt", "OrderQuantity", "ProductKey", "CustomerKey", "OrderDate"],
        columns=columns,
    )
    days = order_lines.select("ProductKey", parse_mdy("OrderDate").alias("OrderDate")).dropna().distinct()
    listed = price_on(days, price_changes(price_lists), F.col("OrderDate"), "_listed")
    entry = F.max(F.struct("LoadedAt", (-F.col("UnitPrice")).alias("_less")))
    discounted = _by_line(discounts.where("UnitPrice IS NOT NULL")).groupBy(*LINE).agg((-entry["_less"]).alias("_discounted"))
    repaid = _by_line(refunds.distinct()).groupBy(*LINE).agg(exact_sum("RefundAmount").alias("_repaid"))
    costs = products.select("ProductKey", "ProductCost").distinct()
    joined = lines.join(listed, ["ProductKey", "OrderDate"], "left").join(costs, "ProductKey", "left").join(discounted, LINE, "left").join(repaid, LINE, "left")
    priced = joined.select(
        *columns,
        F.coalesce("_discounted", "_listed").cast("decimal(18,4)").alias("unit_price"),
        F.coalesce("_repaid", F.lit(0)).cast(REVENUE).alias("refunded"),
        line_revenue(price="ProductCost").cast(REVENUE).alias("cost"),
    ).withColumn("received", line_revenue(price="unit_price").cast(REVENUE))
    profit = F.col("received") - F.col("refunded") - F.col("cost")
    return priced.withColumn("profit", profit.cast(REVENUE)).select(*columns, "unit_price", *MONEY)


def statement(lines: DataFrame, products: DataFrame, subcategories: DataFrame, categories: DataFrame) -> DataFrame:
    """Profit per month of sale and category; lines of unknown profit are counted, not summed."""
    names = (
        products.select("ProductKey", "ProductSubcategoryKey").distinct()
        .join(subcategories.select("ProductSubcategoryKey", "ProductCategoryKey").distinct(), "ProductSubcategoryKey")
        .join(categories.select("ProductCategoryKey", "CategoryName").distinct(), "ProductCategoryKey")
        .select("ProductKey", "CategoryName")
    )
    known = F.col("profit").isNotNull()
    sums = lambda value: [exact_sum(value(c)).alias(c) for c in MONEY]
    # Products first: the catalogue then meets a row per product and month.
    monthly = lines.where("OrderDate IS NOT NULL").groupBy("ProductKey", F.year("OrderDate").alias("Year"), F.month("OrderDate").alias("Month")).agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(~known).alias("unknown_lines"), *sums(lambda c: F.when(known, F.col(c)))
    )
    total = monthly.join(names, "ProductKey", "left").groupBy("Year", "Month", "CategoryName").agg(
        F.sum("lines").alias("lines"), F.sum("unknown_lines").alias("unknown_lines"), *sums(F.col)
    )
    margin = F.col("profit").cast("double") / F.nullif(F.col("received").cast("double"), F.lit(0.0))
    return total.withColumn("margin", margin)


def impossible_refunds(refunds: DataFrame, lines: DataFrame) -> DataFrame:
    """Refunds with the first rule they break: no such sale, dated before it, or more than was sold."""
    so_far = Window.partitionBy("_order", "OrderLineItem").orderBy("LoadedAt", "RefundKey").rangeBetween(Window.unboundedPreceding, 0)
    running = refunds.distinct().withColumn("_order", order_key("OrderNumber")).withColumns(
        {"_units": F.sum("RefundQuantity").over(so_far), "_money": F.sum("RefundAmount").over(so_far)}
    )
    sold = lines.select(F.col("OrderNumber").alias("_order"), "OrderLineItem", "OrderDate", "OrderQuantity", "received", F.lit(True).alias("_sold"))
    exception = (
        F.when(F.col("_sold").isNull(), "unknown_line")
        .when(parse_mdy("RefundDate") < F.col("OrderDate"), "before_order")
        .when(F.col("_units") > F.col("OrderQuantity"), "too_many_units")
        .when(F.col("_money") > F.col("received"), "too_much_money")
    )
    judged = running.join(sold, ["_order", "OrderLineItem"], "left").withColumn("exception", exception)
    return judged.where("exception IS NOT NULL").select(*refunds.columns, "exception")


def concentration(lines: DataFrame, share: str = "0.8") -> DataFrame:
    """Customers ranked by profit; ``core`` marks those who bring the first ``share`` of all gains.

    Ranks and sums run over the different profits, in ranges, never in one task.
    """
    spark, path = lines.sparkSession, new_run_folder(lines.sparkSession, "customer-profit")
    known = lines.where("CustomerKey IS NOT NULL AND profit IS NOT NULL")
    known.groupBy("CustomerKey").agg(*(exact_sum(c).alias(c) for c in ("received", "refunded", "profit"))).write.parquet(path)
    customers = spark.read.parquet(path)
    levels = customers.groupBy("profit").agg(F.count(F.lit(1)).alias("_n"), F.sum("profit").alias("_sum"))
    order: list[Column] = [F.col("profit").desc()]
    levels = total_before(total_before(levels, [], order, "_n", "_ahead"), [], order, "_sum", "profit_before")
    gains = customers.where("profit > 0").agg(F.sum("profit")).scalar()
    core = (F.col("profit") > 0) & (F.col("profit_before") < gains * F.lit(share).cast("decimal(3,2)"))
    return customers.join(levels, "profit").select(
        "CustomerKey", "received", "refunded", "profit", (F.col("_ahead") + 1).cast("bigint").alias("profit_rank"),
        F.col("profit_before").cast(REVENUE).alias("profit_before"), F.coalesce(core, F.lit(False)).alias("core"),
    )


# ---------------------------------------------------------------- jobs


def order_line_profit(spark: SparkSession, root: str) -> DataFrame:
    t = RawTables(spark, root)
    return profit_per_line(t.order_lines, t.table("line_discounts"), t.table("refunds"), t.products, t.table("product_price_lists"))


def profit_statement(spark: SparkSession, root: str) -> DataFrame:
    t = RawTables(spark, root)
    return statement(order_line_profit(spark, root), t.products, t.product_subcategories, t.product_categories)


def refund_exceptions(spark: SparkSession, root: str) -> DataFrame:
    return impossible_refunds(RawTables(spark, root).table("refunds"), order_line_profit(spark, root))


def customer_profit_concentration(spark: SparkSession, root: str) -> DataFrame:
    return concentration(order_line_profit(spark, root))

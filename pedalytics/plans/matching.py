"""Returns matched to the sales that they most likely undo.

Return records name no order. Per product and territory, each returned unit goes
to the latest unit sold by its date that is still out, so sales and returns
work like a stack: a sale puts units on top, a return takes them off. What a
sale loses follows from heights alone. The units of one day lie between the
height before it and after it; of these, the lowest height that the stack ever
falls back to is what stays sold. Heights are running sums over days, so no task
holds more than one product's calendar, and pairs of sales and returns are never built.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pedalytics.operators.running import total_before
from pedalytics.plans.gold import purchases_of, sales_ledger
from pedalytics.plans.silver import type_returns, type_sales
from pedalytics.session import new_run_folder
from pedalytics.sources.tables import RawTables

DAY = ["ProductKey", "SalesTerritoryKey", "TransactionDate"]


def match_days(ledger: DataFrame) -> DataFrame:
    """Per product, territory and day: units ``sold`` and ``returned``, how many of those sold
    that day come back in the end (``taken``) and returned units that find no sale (``unmatched``).

    Rows without a date, product or territory and quantities below 1 don't count.
    """
    units = lambda c: F.coalesce(F.sum(F.greatest(F.col(c).cast("bigint"), F.lit(0))), F.lit(0))
    days = ledger.dropna(subset=DAY).groupBy(*DAY).agg(units("Quantity").alias("sold"), units("ReturnQuantity").alias("returned"))
    group = Window.partitionBy("ProductKey", "SalesTerritoryKey")
    product = group.orderBy("TransactionDate")
    so_far = product.rowsBetween(Window.unboundedPreceding, 0)
    # backwards, since a frame that ends with the group is computed anew for every row
    from_now = group.orderBy(F.desc("TransactionDate")).rowsBetween(Window.unboundedPreceding, 0)
    level = days.withColumn("balance", F.sum(F.col("sold") - F.col("returned")).over(so_far))
    # returns beyond what is out find nothing, so the height never falls below zero
    height = level.withColumn("height", F.col("balance") - F.least(F.lit(0), F.min("balance").over(so_far)))
    return (
        height.withColumns({"below": F.lag("height", 1, 0).over(product), "low": F.min("height").over(from_now)})
        .withColumn("taken", F.col("sold") - F.greatest(F.lit(0), F.least(F.col("sold"), F.col("low") - F.col("below"))))
        .withColumn("unmatched", F.col("returned") - (F.col("below") + F.col("sold") - F.col("height")))
        .select(*DAY, "sold", "returned", "taken", "unmatched")
    )


def match_returns(ledger: DataFrame, days: DataFrame) -> DataFrame:
    """Every purchase of ``ledger`` with its ``returned_units`` and the quantity that stays sold.

    Of the sales of one day, those with the smaller order number are taken back
    first, then by line, customer and quantity. Only days of which a part comes
    back need that order.
    """
    taken = days.where("taken > 0").select(*DAY, "taken", (F.col("taken") < F.col("sold")).alias("partly"))
    sales = purchases_of(ledger).join(taken, DAY, "left")
    units = F.greatest(F.coalesce(F.col("Quantity"), F.lit(0)), F.lit(0)).cast("bigint")
    whole = sales.where(~F.coalesce("partly", F.lit(False)))
    whole = whole.withColumn("returned_units", F.when(F.col("taken").isNotNull(), units).otherwise(F.lit(0)))
    order = [F.col(c).asc_nulls_first() for c in ("OrderNumber", "OrderLineItem", "CustomerKey", "Quantity")]
    part = total_before(sales.where("partly").withColumn("_units", units), DAY, order, "_units", "_before")
    part = part.withColumn("returned_units", F.greatest(F.lit(0), F.least(F.col("taken") - F.col("_before"), F.col("_units"))))
    return whole.unionByName(part.drop("_units", "_before")).select(
        F.col("TransactionDate").alias("OrderDate"), "OrderNumber", "OrderLineItem", "ProductKey", "CustomerKey", "Quantity",
        F.col("returned_units").cast("bigint").alias("returned_units"),
        (F.col("Quantity") - F.col("returned_units")).cast("bigint").alias("NetQuantity"),
    )


def returns_matched_to_sales(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The real net quantity of every sales line.

    Below ``out``, ``days`` holds the balance of each product, territory and
    day and ``unmatched_returns`` the returned units that match no sale.
    """
    tables, target = RawTables(spark, root), out or new_run_folder(spark, "matched-returns")
    ledger = sales_ledger(type_sales(tables.order_lines), type_returns(tables.product_returns))
    match_days(ledger).write.parquet(f"{target}/days")
    days = spark.read.parquet(f"{target}/days")
    unmatched = days.where("unmatched > 0").select(*DAY[:2], F.col(DAY[2]).alias("ReturnDate"), "unmatched")
    unmatched.write.parquet(f"{target}/unmatched_returns")
    return match_returns(ledger, days)

"""Monthly dashboard figures kept current from the sales and returns streams.

Each micro-batch adds its sums per month and customer. The figures are put
together when they are read, so no state grows in the stream and a line may come
as late as it likes: it adds to its own month, and the month before sees whether
its buyers came back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pedalytics import schemas
from pedalytics.functions import exact_sum, line_revenue
from pedalytics.plans.analytics import with_price
from pedalytics.plans.gold import sales_ledger
from pedalytics.plans.silver import type_returns, type_sales
from pedalytics.streaming.batches import BatchTable
from pedalytics.streaming.ingest import landed_sales_stream, landed_stream


def customer_months(ledger: DataFrame, products: DataFrame) -> DataFrame:
    """Lines, revenue and returned units per month and customer; returns name no customer."""
    dated = with_price(ledger.where(F.col("TransactionDate").isNotNull()), products)
    bought = F.col("TransactionType") == "Purchase"
    return dated.groupBy(F.trunc("TransactionDate", "month").alias("month"), "CustomerKey").agg(
        F.count_if(bought).alias("purchase_lines"),
        exact_sum(F.when(bought, line_revenue("Quantity"))).alias("revenue"),
        F.coalesce(F.sum("ReturnQuantity"), F.lit(0)).alias("returned_units"),
    )


def summed_months(parts: DataFrame) -> DataFrame:
    return parts.groupBy("month", "CustomerKey").agg(*[F.sum(c).alias(c) for c in ("purchase_lines", "revenue", "returned_units")])


def start_monthly_kpis(
    spark: SparkSession, sales_dir: str, returns_dir: str, products: DataFrame, table_dir: str, checkpoint_dir: str
) -> StreamingQuery:
    """Add what has landed in both folders since the last run to the table, then stop."""
    returns = landed_stream(spark, returns_dir, schemas.RAW_PRODUCT_RETURNS)
    ledger = sales_ledger(type_sales(landed_sales_stream(spark, sales_dir)), type_returns(returns))

    table = BatchTable(spark, table_dir, summed_months)

    def publish(batch: DataFrame, batch_id: int) -> None:
        table.add(customer_months(batch, products), batch_id)

    writer = ledger.writeStream.foreachBatch(publish).option("checkpointLocation", checkpoint_dir)
    return writer.trigger(availableNow=True).start()


def monthly_kpis(spark: SparkSession, table_dir: str) -> DataFrame:
    """The figures of every month with a purchase or a return.

    ``churned`` counts buyers who bought nothing in the next month. It is NULL
    for months without buyers and for the latest with any.
    """
    sums = BatchTable(spark, table_dir, summed_months).read()
    is_buyer = F.col("CustomerKey").isNotNull()
    # Rows without a customer, one per month, share a window with each other only.
    following = F.lead("month").over(Window.partitionBy("CustomerKey").orderBy("month"))
    left = is_buyer & ~F.col("following").eqNullSafe(F.add_months("month", 1))
    months = sums.withColumn("following", following).groupBy("month").agg(
        F.sum("purchase_lines").alias("purchase_lines"),
        F.sum("revenue").cast("decimal(22,4)").alias("revenue"),
        F.sum("returned_units").alias("returned_units"),
        F.count_if(is_buyer).alias("buyers"),
        F.count_if(left).alias("left"),
    )
    latest = F.max(F.when(F.col("buyers") > 0, F.col("month"))).over(Window.partitionBy())  # one row per month
    churned = F.when((F.col("buyers") > 0) & (F.col("month") < latest), F.col("left"))
    return months.select(
        F.year("month").alias("Year"), F.month("month").alias("Month"),
        "purchase_lines", "revenue", "returned_units", "buyers", churned.alias("churned"),
    )

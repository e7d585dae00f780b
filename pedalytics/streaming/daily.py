"""Per-day sales aggregates maintained from the landed sales stream.

``start_daily_revenue`` keeps lines, units and list-price revenue per order
date for every valid date; its state (one row per day, bounded by the
calendar) lives in the checkpoint, so a restart continues where it left off
and a line landing 400 days late still updates its day. Each micro-batch
adds the days it changed, tagged with the batch id; ``daily_revenue``
reads the latest row of every day.

``start_watermarked_daily_lines`` counts lines per order date if they landed
on that day or within ``MAX_LATENESS`` days after it. Later lines, and lines
dated after their own landing, are left out by that rule, so a wrong date can't
push the watermark ahead. The watermark only closes days: once it has passed a
day, the day is emitted and never changes. All files that have landed are read
in one batch, as files of one landing have no order among themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pedalytics.functions import exact_sum, line_revenue
from pedalytics.plans.analytics import with_price
from pedalytics.plans.silver import type_sales
from pedalytics.streaming.batches import BatchTable
from pedalytics.streaming.ingest import landed_sales_stream

MAX_LATENESS = 3


def daily_revenue_of(typed: DataFrame, products: DataFrame) -> DataFrame:
    dated = with_price(typed.where(F.col("OrderDate").isNotNull()), products)
    return dated.groupBy("OrderDate").agg(
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.sum("OrderQuantity"), F.lit(0)).cast("bigint").alias("units"),
        exact_sum(line_revenue()).alias("revenue"),
    )


def start_daily_revenue(
    spark: SparkSession,
    landing_dir: str,
    products: DataFrame,
    table_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    stream = type_sales(landed_sales_stream(spark, landing_dir, max_files_per_trigger))
    agg = daily_revenue_of(stream, products)

    table = BatchTable(spark, table_dir, latest_days)

    def publish(batch: DataFrame, batch_id: int) -> None:
        table.add(batch.withColumn("_batch", F.lit(batch_id).cast("long")), batch_id)

    writer = (
        agg.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(publish)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def latest_days(parts: DataFrame) -> DataFrame:
    """Each day's row from its latest batch."""
    row = ["lines", "units", "revenue", "_batch"]
    return parts.groupBy("OrderDate").agg(F.max_by(F.struct(*row), "_batch").alias("_r")).select("OrderDate", *[f"_r.{c}" for c in row])


def daily_revenue(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current aggregate per day."""
    return BatchTable(spark, table_dir, latest_days).read().drop("_batch")


def on_time(typed: DataFrame, max_lateness: int = MAX_LATENESS) -> DataFrame:
    """Lines that landed 0 to ``max_lateness`` days after their order date."""
    return typed.where(F.datediff(F.to_date("LoadedAt"), "OrderDate").between(0, max_lateness))


def watermarked_lines_of(typed: DataFrame, max_lateness: int = MAX_LATENESS) -> DataFrame:
    timed = on_time(typed, max_lateness).withColumn("event_time", F.col("OrderDate").cast("timestamp"))
    return (
        timed.withWatermark("event_time", f"{max_lateness + 1} days")
        .groupBy(F.window("event_time", "1 day").alias("day"))
        .agg(F.count(F.lit(1)).alias("lines"))
        .select(F.to_date(F.col("day.start")).alias("OrderDate"), "lines")
    )


def start_watermarked_daily_lines(
    spark: SparkSession,
    landing_dir: str,
    table_dir: str,
    checkpoint_dir: str,
    max_lateness: int = MAX_LATENESS,
) -> StreamingQuery:
    stream = type_sales(landed_sales_stream(spark, landing_dir), keep_lineage=True)
    return (
        watermarked_lines_of(stream, max_lateness)
        .writeStream.format("parquet")
        .option("path", table_dir)
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )

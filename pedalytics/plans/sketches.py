"""Approximate answers with stated error bounds, computed in bounded memory.

* Distinct buyers per month use HyperLogLog++ (``approx_count_distinct``)
  with a relative standard deviation well inside the 5% bound.
* Line revenue quantiles per category use Spark's mergeable quantile
  summaries (``percentile_approx``) with a rank error of 1/10000.
* Heavy hitters use a frequent-items sketch (``DataFrame.stat.freqItems``,
  whose per-task state is bounded by 1/support counters) to find
  candidates, then count the few candidates exactly.

All three are partial aggregations: every task summarises its own slice and
only the small summaries are merged, so a category or product holding a
third of all lines is no hot spot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalytics.functions import line_revenue
from pedalytics.plans.gold import product_hierarchy
from pedalytics.plans.silver import type_sales
from pedalytics.sources.tables import RawTables

DISTINCT_RSD = 0.01
QUANTILE_ACCURACY = 10_000
HEAVY_SHARE = 0.01


def approx_buyers_per_month(sales: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    p = sales.where(F.col("OrderDate").isNotNull() & F.col("CustomerKey").isNotNull())
    return p.groupBy(F.year("OrderDate").alias("Year"), F.month("OrderDate").alias("Month")).agg(
        F.approx_count_distinct("CustomerKey", rsd).cast("double").alias("approx_buyers")
    )


def revenue_quantiles_per_category(sales, products, subcategories, categories, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    h = product_hierarchy(products, subcategories, categories).select("ProductKey", "CategoryName", "ProductPrice")
    lines = sales.join(h, "ProductKey").withColumn("rev", line_revenue().cast("double")).where(F.col("rev").isNotNull())
    q = F.percentile_approx("rev", [0.5, 0.9, 0.99], accuracy)
    return lines.groupBy("CategoryName").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "CategoryName", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")
    )


def heavy_hitters(lines: DataFrame, share: float = HEAVY_SHARE, column: str = "ProductKey") -> DataFrame:
    """Keys on at least ``share`` of the rows, with their share of rows.

    The sketch is run with a slightly lower support so that no key at the
    threshold can be missed; candidates (at most 1/support of them) are then
    counted exactly in one filtered aggregation and cut at ``share``.
    """
    keyed = lines.where(F.col(column).isNotNull()).select(column)
    support = share * 0.9
    candidates = sorted(int(c) for c in (keyed.stat.freqItems([column], support).first()[0] or []))
    if not candidates:
        return keyed.sparkSession.createDataFrame([], f"{column} bigint, approx_share double")
    # one pass: the total and one exact counter per candidate
    aggs = [F.count(F.lit(1)).alias("_n")] + [
        F.count_if(F.col(column) == F.lit(c)).alias(f"_c{i}") for i, c in enumerate(candidates)
    ]
    rows = [
        F.struct(F.lit(c).cast("bigint").alias(column), (F.col(f"_c{i}") / F.col("_n")).cast("double").alias("approx_share"))
        for i, c in enumerate(candidates)
    ]
    return keyed.agg(*aggs).select(F.inline(F.array(*rows))).where(F.col("approx_share") >= share)


# ---------------------------------------------------------------- jobs


def approx_distinct_buyers_by_month(spark: SparkSession, root: str) -> DataFrame:
    return approx_buyers_per_month(type_sales(RawTables(spark, root).order_lines))


def approx_line_revenue_quantiles(spark: SparkSession, root: str) -> DataFrame:
    t = RawTables(spark, root)
    return revenue_quantiles_per_category(type_sales(t.order_lines), t.products, t.product_subcategories, t.product_categories)


def heavy_hitter_products(spark: SparkSession, root: str) -> DataFrame:
    return heavy_hitters(RawTables(spark, root).order_lines)

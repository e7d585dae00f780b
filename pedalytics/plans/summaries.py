"""Small stored summaries that answer questions without reading the sales again.

Buyers are kept as one theta sketch per month. Sketches unite and intersect, so
buyers of any months, together or in common, follow from them. Loads are kept as
one quantile sketch per measure, so a new load is compared with all before it
by their summaries alone. The number of summaries follows the calendar, not the sales.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pedalytics.functions import line_revenue
from pedalytics.plans.analytics import with_price
from pedalytics.plans.silver import type_sales
from pedalytics.session import new_run_folder
from pedalytics.sources.tables import RawTables

#: 2^14 entries give a relative standard error below 1%, in 128 kB a month at most.
THETA = 14
#: A rank error below 0.5%, in some 25 kB a load and measure.
KLL = 1000


# ---------------------------------------------------------------- buyers


def monthly_buyers(sales: DataFrame) -> DataFrame:
    """month (its first day) and ``buyers``, a sketch of the customers who bought in it."""
    bought = sales.where(F.col("OrderDate").isNotNull() & F.col("CustomerKey").isNotNull())
    return bought.groupBy(F.to_date(F.trunc("OrderDate", "month")).alias("month")).agg(F.theta_sketch_agg("CustomerKey", THETA).alias("buyers"))


def buyers_in_periods(months: DataFrame) -> DataFrame:
    """Buyers of every period between two of ``months``, and how many of them bought before it."""
    all_before = F.theta_union_agg("buyers", THETA).over(Window.orderBy("month").rowsBetween(Window.unboundedPreceding, -1))
    first = months.select(F.col("month").alias("first_month"), all_before.alias("before"))
    period = F.theta_union_agg("buyers", THETA).over(Window.partitionBy("first_month").orderBy("month"))
    periods = first.join(months, F.col("month") >= F.col("first_month")).withColumn("period", period)
    known = F.theta_sketch_estimate(F.theta_intersection("period", "before"))
    return periods.select(
        "first_month", F.col("month").alias("last_month"),
        F.theta_sketch_estimate("period").cast("double").alias("approx_buyers"),
        F.when(F.col("before").isNull(), 0).otherwise(known).cast("double").alias("approx_returning"),
    )


def buyers_in_both(months: DataFrame, one: tuple[str, str], other: tuple[str, str]) -> float:
    """About how many customers bought in both periods, given by their first and last months (ISO dates)."""
    united = lambda span: F.theta_union_agg(F.when(F.col("month").between(*span), F.col("buyers")), THETA)
    found = months.agg(united(one).alias("a"), united(other).alias("b"))
    return float(found.select(F.theta_sketch_estimate(F.theta_intersection("a", "b"))).first()[0] or 0)


# ---------------------------------------------------------------- loads


def summarize_loads(order_lines: DataFrame, products: DataFrame) -> DataFrame:
    """load_date, measure and ``summary``, a sketch of the measure's values in that load."""
    typed = with_price(type_sales(order_lines, keep_lineage=True), products).withColumn("load_date", F.to_date("LoadedAt"))
    measures = {
        "quantity": F.col("OrderQuantity"), "revenue": line_revenue(), "delay": F.datediff("load_date", "OrderDate"),
    }
    pairs = [F.struct(F.lit(name).alias("measure"), value.cast("double").alias("value")) for name, value in measures.items()]
    values = typed.select("load_date", F.inline(F.array(*pairs))).where(F.col("value").isNotNull())
    return values.groupBy("load_date", "measure").agg(F.kll_sketch_agg_double("value", KLL).alias("summary"))


def compare_loads(summaries: DataFrame, steps: int = 400) -> DataFrame:
    """The Kolmogorov-Smirnov distance of every load from all earlier ones together.

    Each distribution is drawn by its quantiles in ``steps`` equal steps: the
    share of values up to x is the share of steps that end by x, give or take one.
    """
    earlier = Window.partitionBy("measure").orderBy("load_date").rowsBetween(Window.unboundedPreceding, -1)
    both = summaries.withColumn("earlier", F.kll_merge_agg_double("summary").over(earlier)).where(F.kll_sketch_get_n_double("earlier") > 0)
    shares = F.lit([i / steps for i in range(1, steps + 1)])
    ends = lambda sketch, new: F.transform(
        F.kll_sketch_get_quantile_double(sketch, shares), lambda x: F.struct(x.alias("x"), F.lit(new).alias("new"), F.lit(1 - new).alias("old"))
    )
    load = ["load_date", "measure"]
    drawn = both.select(*load, F.inline(F.concat(ends("summary", 1), ends("earlier", 0)))).groupBy(*load, "x").agg(F.sum(F.col("new") - F.col("old")).alias("ahead"))
    so_far = Window.partitionBy(*load).orderBy("x")
    distances = drawn.withColumn("ahead", F.sum("ahead").over(so_far)).groupBy(*load).agg((F.max(F.abs("ahead")) / steps).alias("approx_distance"))
    sizes = both.select(*load, F.kll_sketch_get_n_double("summary").alias("load_values"))
    return sizes.join(distances, load).select(*load, "load_values", "approx_distance")


# ---------------------------------------------------------------- jobs


def _stored(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def distinct_buyers_any_period(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Buyers of every range of months, from one stored summary a month."""
    path = f"{out or new_run_folder(spark, 'buyer-summaries')}/months"
    return buyers_in_periods(_stored(monthly_buyers(type_sales(RawTables(spark, root).order_lines)), path))


def load_drift(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """How differently the values of each nightly load are distributed from those landed before."""
    tables, path = RawTables(spark, root), f"{out or new_run_folder(spark, 'load-summaries')}/loads"
    return compare_loads(_stored(summarize_loads(tables.order_lines, tables.products), path))

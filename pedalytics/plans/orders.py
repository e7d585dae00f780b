"""Order-level jobs: the current row per order line, order totals, basket
sizes, inconsistent orders, products bought together and the nightly merge
of landed lines into a keyed current-state table.

An order line's business key is the order number trimmed and upper-cased
plus the line number. Landed lines repeat (exact copies) and are landed
again by later loads (corrections); the current row is the one loaded last,
and among rows loaded at the same moment the one with the larger quantity.
"""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pedalytics.functions import exact_sum, line_revenue, order_key, parse_mdy
from pedalytics.operators.latest import latest_per_key
from pedalytics.operators.numbering import partitions_for
from pedalytics.plans.analytics import with_price
from pedalytics.schemas import RAW_ORDER_LINES
from pedalytics.session import checkpoint_root, new_run_folder
from pedalytics.sources.loads import LoadedTable
from pedalytics.sources.tables import RawTables

LINE_COLUMNS = [f.name for f in RAW_ORDER_LINES.fields]
MIN_SUPPORT = 0.0005
MIN_CONFIDENCE = 0.05


def current_lines(lines: DataFrame, partitions: int | None = None) -> DataFrame:
    """One row per order line: latest load wins, then the larger quantity.

    The order number comes back normalised; every other column is the
    winning row's, dates still as text. Applying this to its own output
    returns it unchanged.
    """
    return latest_per_key(
        lines,
        keys=[("OrderNumber", order_key("OrderNumber")), ("OrderLineItem", F.col("OrderLineItem"))],
        rank_by=["LoadedAt", "OrderQuantity"],
        columns=LINE_COLUMNS,
        together=["OrderNumber"],
        partitions=partitions,
    )


def _partitions(rows: DataFrame) -> int:
    """Spark's usual number of partitions, or more for many rows.

    Keys shrink a lot on their way, so partitions joined by size would hold very many rows.
    """
    return max(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), partitions_for(rows))


def _partitions_beyond_usual(rows: DataFrame) -> int | None:
    """As many partitions as the rows need if Spark's usual number is too small, else None, so that small ones join."""
    needed = partitions_for(rows)
    return needed if needed > int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")) else None


def totals_per_order(current: DataFrame, products: DataFrame) -> DataFrame:
    """Lines, units, revenue, first valid date and smallest customer per order."""
    return with_price(current, products).groupBy("OrderNumber").agg(
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.sum("OrderQuantity"), F.lit(0)).cast("bigint").alias("units"),
        exact_sum(line_revenue()).alias("revenue"),
        F.min(parse_mdy("OrderDate")).alias("order_date"),
        F.min("CustomerKey").alias("customer_key"),
    )


def basket_sizes(current: DataFrame) -> DataFrame:
    """How many orders have each number of lines."""
    sizes = current.groupBy("OrderNumber").agg(F.count(F.lit(1)).alias("lines_per_order"))
    return sizes.groupBy("lines_per_order").agg(F.count(F.lit(1)).alias("orders"))


def inconsistent_orders(current: DataFrame) -> DataFrame:
    """Orders whose lines disagree on order date, customer or territory.

    Counting distinct values multiplies and moves the rows, so only orders with
    more than one combination of the three get that far.
    """
    found = current.select("OrderNumber", parse_mdy("OrderDate").alias("OrderDate"), "CustomerKey", "TerritoryKey").distinct()
    differing = found.withColumn("combinations", F.count(F.lit(1)).over(Window.partitionBy("OrderNumber"))).where("combinations > 1")
    grouped = differing.groupBy("OrderNumber").agg(
        F.count_distinct("OrderDate").alias("distinct_dates"),
        F.count_distinct("CustomerKey").alias("distinct_customers"),
        F.count_distinct("TerritoryKey").alias("distinct_territories"),
    )
    return grouped.where(
        (F.col("distinct_dates") > 1) | (F.col("distinct_customers") > 1) | (F.col("distinct_territories") > 1)
    )


def baskets(current: DataFrame) -> DataFrame:
    """Distinct (order, product) pairs of lines with a product."""
    return current.where(F.col("ProductKey").isNotNull()).select("OrderNumber", "ProductKey").distinct()


def support_threshold(order_count, min_support: float = MIN_SUPPORT):
    """Baskets a pair must appear in: at least 2 and ``ceil(min_support * T)``.

    ``order_count`` may be a number or a Column; the product is exact decimal.
    """
    if isinstance(order_count, int):
        return max(2, math.ceil(Decimal(str(min_support)) * order_count))
    return F.greatest(F.lit(2), F.ceil(F.lit(Decimal(str(min_support))) * order_count).cast("long"))


def frequent_pairs(current: DataFrame, min_support: float = MIN_SUPPORT):
    """Pairs of products bought together in at least the threshold of baskets.

    A pair can only be frequent if both of its products are, so baskets are
    first cut to frequent products; pairs are then formed within each order
    by an equi-join on the order number, in partitions that follow the number
    of rows. The basket count ``T`` is a scalar subquery of the same plan, so
    nothing is collected to the driver.
    Returns (pairs, item counts, T as a Column).
    """
    # (order, product) pairs feed the basket count, the item counts and the
    # pair join: materialise them once instead of deduplicating lines three times
    checkpoint_root(current.sparkSession)
    b = baskets(current).checkpoint()
    items = b.groupBy("ProductKey").agg(F.count(F.lit(1)).alias("item_orders"))
    order_count = b.select(F.count_distinct("OrderNumber")).scalar()
    threshold = support_threshold(order_count, min_support)
    frequent_items = items.where(F.col("item_orders") >= threshold).select("ProductKey")
    # At most (mean basket size / min_support) products are frequent, however many orders there are.
    kept = b.join(F.broadcast(frequent_items), "ProductKey", "left_semi").repartition(_partitions(b), "OrderNumber")
    left = kept.select("OrderNumber", F.col("ProductKey").alias("product_a"))
    right = kept.select("OrderNumber", F.col("ProductKey").alias("product_b"))
    pairs = (
        left.join(right, "OrderNumber")
        .where(F.col("product_a") < F.col("product_b"))
        .groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("orders"))
        .where(F.col("orders") >= threshold)
        .withColumn("support", (F.col("orders") / order_count.cast("double")).cast("double"))
    )
    return pairs, items, order_count


def rules_from_pairs(pairs: DataFrame, items: DataFrame, order_count, min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """Both rules of each frequent pair with confidence and lift."""
    forward = pairs.select(F.col("product_a").alias("antecedent"), F.col("product_b").alias("consequent"), "orders")
    backward = pairs.select(F.col("product_b").alias("antecedent"), F.col("product_a").alias("consequent"), "orders")
    both = forward.unionByName(backward)
    ante = items.select(F.col("ProductKey").alias("antecedent"), F.col("item_orders").alias("_ante"))
    cons = items.select(F.col("ProductKey").alias("consequent"), F.col("item_orders").alias("_cons"))
    rules = both.join(ante, "antecedent").join(cons, "consequent")
    confidence = F.col("orders") / F.col("_ante")
    lift = confidence / (F.col("_cons") / order_count.cast("double"))
    return rules.select(
        "antecedent", "consequent", "orders", confidence.cast("double").alias("confidence"), lift.cast("double").alias("lift")
    ).where(F.col("confidence") >= min_confidence)


# ---------------------------------------------------------------- keyed merge


def current_version(spark: SparkSession, table_root: str) -> int:
    parts = LoadedTable(spark, table_root).parts()
    return parts[-1].version if parts else 0


def read_state(spark: SparkSession, table_root: str) -> DataFrame | None:
    """The keyed table, or None before the first merge.

    Every part holds one row per key; a key found in several is settled here.
    """
    folders = [p.folder for p in LoadedTable(spark, table_root).parts()]
    if not folders:
        return None
    rows = spark.read.schema(RAW_ORDER_LINES).parquet(*folders)
    return rows if len(folders) == 1 else current_lines(rows, _partitions_beyond_usual(rows))


def merge_loads(spark: SparkSession, table_root: str, incoming: DataFrame) -> int:
    """Merge landed lines into the keyed table at ``table_root``; return its version.

    Lines of loads applied before are skipped, so re-running a load changes
    nothing, and lines that land later the same day still count. A merge writes
    the winners of its own load only. Because the winner of a key does not
    depend on arrival order, merging loads one by one or all at once gives the
    same table.
    """
    table = LoadedTable(spark, table_root)
    rows = table.unapplied(incoming.select(LINE_COLUMNS))
    if rows.isEmpty():
        return current_version(spark, table_root)
    return table.add(current_lines(rows, _partitions_beyond_usual(rows)), rows)


def compact_state(spark: SparkSession, table_root: str) -> int:
    """Write the keyed table as one part, so that reading it has nothing to settle; return its version."""
    return LoadedTable(spark, table_root).replace(read_state(spark, table_root))


def load_batches(lines: DataFrame, batches: int) -> list[tuple]:
    """Split the load dates into ``batches`` consecutive ranges (first, last).

    Only the distinct load dates (one per night) reach the driver.
    """
    dates = sorted(r[0] for r in lines.select(F.to_date("LoadedAt").alias("d")).distinct().collect())
    if not dates:
        return []
    size = max(1, math.ceil(len(dates) / batches))
    return [(dates[i], dates[min(i + size, len(dates)) - 1]) for i in range(0, len(dates), size)]


def apply_nightly_loads(spark: SparkSession, lines: DataFrame, table_root: str, batches: int = 4) -> DataFrame:
    """Apply the loads in date order, ``batches`` merges in all, and read the table."""
    load_date = F.to_date("LoadedAt")
    for first, last in load_batches(lines, batches):
        merge_loads(spark, table_root, lines.where(load_date.between(F.lit(first), F.lit(last))))
    return read_state(spark, table_root)


# ---------------------------------------------------------------- jobs


def _current(spark: SparkSession, root: str) -> DataFrame:
    lines = RawTables(spark, root).order_lines
    return current_lines(lines, _partitions(lines))


def dedupe_order_lines(spark: SparkSession, root: str) -> DataFrame:
    return _current(spark, root)


def order_totals(spark: SparkSession, root: str) -> DataFrame:
    return totals_per_order(_current(spark, root), RawTables(spark, root).products)


def basket_size_distribution(spark: SparkSession, root: str) -> DataFrame:
    return basket_sizes(_current(spark, root))


def order_consistency_check(spark: SparkSession, root: str) -> DataFrame:
    return inconsistent_orders(_current(spark, root))


def frequent_product_pairs(spark: SparkSession, root: str) -> DataFrame:
    pairs, _, _ = frequent_pairs(_current(spark, root))
    return pairs


def association_rules(spark: SparkSession, root: str) -> DataFrame:
    pairs, items, order_count = frequent_pairs(_current(spark, root))
    return rules_from_pairs(pairs, items, order_count)


def upsert_sales_lines(spark: SparkSession, root: str, table_root: str | None = None, batches: int = 4) -> DataFrame:
    """Merge all nightly loads into a keyed table and return the final state."""
    target = table_root or new_run_folder(spark, "sales_lines_current")
    return apply_nightly_loads(spark, RawTables(spark, root).order_lines, target, batches)

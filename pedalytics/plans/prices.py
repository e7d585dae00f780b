"""List prices over time, revenue at the prices of the day and restated revenue.

Sales lines are first reduced to one row per product and day, so that finding
the price in force joins days with price changes, however many lines there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pedalytics.functions import exact_sum, order_key, parse_mdy
from pedalytics.plans.analytics import with_price
from pedalytics.plans.silver import type_sales
from pedalytics.sources.tables import RawTables


def price_changes(price_lists: DataFrame) -> DataFrame:
    """The days between which each list price was in force, per product.

    Entries without a price or a valid date are left out. Of several entries
    for one day the latest landed counts, then the larger price.
    """
    day = parse_mdy("PriceDate")
    entries = price_lists.where(F.col("ListPrice").isNotNull() & day.isNotNull())
    daily = entries.groupBy("ProductKey", day.alias("valid_from")).agg(F.max(F.struct("LoadedAt", "ListPrice")).alias("_last"))
    in_order = Window.partitionBy("ProductKey").orderBy("valid_from")
    price = F.col("_last.ListPrice")
    changes = daily.select(
        "ProductKey", "valid_from", price.alias("list_price"), F.lag(price).over(in_order).alias("previous_price")
    ).where("previous_price IS NULL OR previous_price <> list_price")
    until = F.date_sub(F.lead("valid_from").over(in_order), 1)
    return changes.select("ProductKey", "valid_from", until.alias("valid_to"), "list_price", "previous_price")


def price_on(days: DataFrame, changes: DataFrame, day: Column, name: str) -> DataFrame:
    """``days`` with the price in force on ``day``, NULL before a product's first price."""
    c = changes.select(F.col("ProductKey").alias("_product"), "valid_from", "valid_to", F.col("list_price").alias(name))
    in_force = (day >= F.col("valid_from")) & (F.col("valid_to").isNull() | (day <= F.col("valid_to")))
    return days.join(c, (F.col("ProductKey") == F.col("_product")) & in_force, "left").drop("_product", "valid_from", "valid_to")


def _per_day(sales: DataFrame, *keys: str) -> DataFrame:
    dated = sales.where(F.col("OrderDate").isNotNull())
    return dated.groupBy("ProductKey", "OrderDate", *keys).agg(F.count(F.lit(1)).alias("_lines"), F.sum("OrderQuantity").alias("_units"))


def _revenue(price: Column) -> Column:
    return exact_sum(F.col("_units").cast("decimal(18,0)") * price)


def revenue_by_price_of_day(sales: DataFrame, products: DataFrame, price_lists: DataFrame) -> DataFrame:
    """Monthly revenue at the price of each order date and at today's price."""
    priced = price_on(_per_day(sales), price_changes(price_lists), F.col("OrderDate"), "_price")
    return with_price(priced, products).groupBy(F.year("OrderDate").alias("Year"), F.month("OrderDate").alias("Month")).agg(
        F.sum("_lines").alias("lines"),
        F.coalesce(F.sum(F.when(F.col("_price").isNull(), F.col("_lines"))), F.lit(0)).cast("bigint").alias("unpriced_lines"),
        _revenue(F.col("_price")).alias("historical_revenue"),
        _revenue(F.col("ProductPrice")).alias("current_revenue"),
    )


def split_growth(sales: DataFrame, territories: DataFrame, price_lists: DataFrame) -> DataFrame:
    """Growth over the same quarter a year earlier, split into price and volume.

    The price effect values this year's units at the change of their price; a
    product without a price a year earlier counts as volume.
    """
    countries = territories.select(F.col("SalesTerritoryKey").alias("TerritoryKey"), "Country")
    days = _per_day(sales, "TerritoryKey").join(countries, "TerritoryKey")
    changes = price_changes(price_lists)
    priced = price_on(days, changes, F.col("OrderDate"), "_price")
    priced = price_on(priced, changes, F.add_months("OrderDate", -12), "_earlier")
    quarterly = priced.groupBy("Country", F.year("OrderDate").alias("Year"), F.quarter("OrderDate").alias("Quarter")).agg(
        _revenue(F.col("_price")).alias("revenue"), _revenue(F.col("_price") - F.col("_earlier")).alias("_effect")
    )
    years = Window.partitionBy("Country", "Quarter").orderBy("Year")
    prior = F.when(F.lag("Year").over(years) == F.col("Year") - 1, F.lag("revenue").over(years))
    effect = F.when(F.col("prior_revenue").isNotNull(), F.col("_effect"))
    return quarterly.withColumn("prior_revenue", prior).select(
        "Country", "Year", "Quarter", "revenue", "prior_revenue", effect.alias("price_effect"),
        (F.col("revenue") - F.col("prior_revenue") - F.col("_effect")).cast("decimal(22,4)").alias("volume_effect"),
    )


def restated_revenue(order_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Each order month's revenue as known at the end of every later month.

    An order line's state changes only in months in which it landed. Each change
    adds the new state and takes back the one before; running sums of these give
    every month's view without reducing the lines once per month.
    """
    loaded = F.trunc("LoadedAt", "month")
    state = F.struct("LoadedAt", "OrderQuantity", "ProductKey", parse_mdy("OrderDate").alias("OrderDate"))
    landed = order_lines.where(F.col("LoadedAt").isNotNull()).groupBy(
        order_key("OrderNumber").alias("_order"), "OrderLineItem", loaded.alias("_month")
    ).agg(F.max(state).alias("_state"))
    before = F.lag("_state").over(Window.partitionBy("_order", "OrderLineItem").orderBy("_month"))
    changes = landed.withColumn("_before", before).select(
        "_month",
        F.inline(F.array(
            F.struct(F.lit(1).alias("_sign"), F.col("_state").alias("_s")),
            F.struct(F.lit(-1).alias("_sign"), F.col("_before").alias("_s")),
        )),
    )
    lines = changes.where("_s.OrderDate IS NOT NULL").select("_month", "_sign", "_s.*")
    order_month = F.trunc("OrderDate", "month")
    # Lines that landed before their order month are known from that month on.
    per_product = lines.groupBy(
        "ProductKey", order_month.alias("order_month"), F.greatest("_month", order_month).alias("known_month")
    ).agg(F.sum("_sign").alias("_lines"), F.sum(F.col("_sign") * F.col("OrderQuantity")).alias("_units"))
    deltas = with_price(per_product, products).groupBy("order_month", "known_month").agg(
        F.sum("_lines").alias("_lines"), _revenue(F.col("ProductPrice")).alias("_revenue")
    )
    last = order_lines.agg(F.max(loaded)).scalar()
    months = deltas.select("order_month").distinct().where(F.col("order_month") <= last).select(
        "order_month", F.explode(F.sequence("order_month", last, F.expr("INTERVAL 1 MONTH"))).alias("known_month")
    )
    so_far = Window.partitionBy("order_month").orderBy("known_month")
    known = months.join(deltas, ["order_month", "known_month"], "left").select(
        "order_month", "known_month",
        F.coalesce(F.sum("_lines").over(so_far), F.lit(0)).cast("bigint").alias("lines"),
        F.coalesce(F.sum("_revenue").over(so_far), F.lit(0)).cast("decimal(22,4)").alias("revenue"),
    ).where("lines > 0")
    follows = F.lag("known_month").over(so_far) == F.add_months("known_month", -1)
    change = F.when(follows, F.col("revenue") - F.lag("revenue").over(so_far))
    return known.withColumn("change", change.cast("decimal(22,4)"))


# ---------------------------------------------------------------- jobs


def product_price_history(spark: SparkSession, root: str) -> DataFrame:
    return price_changes(RawTables(spark, root).table("product_price_lists"))


def revenue_at_historical_prices(spark: SparkSession, root: str) -> DataFrame:
    t = RawTables(spark, root)
    return revenue_by_price_of_day(type_sales(t.order_lines), t.products, t.table("product_price_lists"))


def growth_price_volume_split(spark: SparkSession, root: str) -> DataFrame:
    t = RawTables(spark, root)
    return split_growth(type_sales(t.order_lines), t.territories, t.table("product_price_lists"))


def revenue_restatements(spark: SparkSession, root: str) -> DataFrame:
    t = RawTables(spark, root)
    return restated_revenue(t.order_lines, t.products)

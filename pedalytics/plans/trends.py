"""How long customers stay away, and where revenue moved to another level."""

from __future__ import annotations

import math
from fractions import Fraction

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pedalytics.functions import exact_sum
from pedalytics.plans.gold import product_hierarchy
from pedalytics.plans.silver import type_sales
from pedalytics.sources.tables import RawTables


def return_curves(sales: DataFrame) -> DataFrame:
    """The share of each quarter's new customers who haven't bought again after so many days.

    A customer who hasn't come back yet counts as long as they could be watched:
    up to the last day of all purchases (the Kaplan-Meier estimate).
    """
    bought = sales.where(F.col("OrderDate").isNotNull() & F.col("CustomerKey").isNotNull())
    # No more than one date per day of the calendar, reduced before the shuffle.
    days = F.sort_array(F.collect_set("OrderDate"))
    buyers = bought.groupBy("CustomerKey").agg(days[0].alias("first"), F.get(days, F.lit(1)).alias("second"))
    last = bought.agg(F.max("OrderDate")).scalar()
    waits = buyers.groupBy(
        F.year("first").alias("cohort_year"), F.quarter("first").alias("cohort_quarter"),
        F.datediff(F.coalesce("second", last), "first").alias("days"),
    ).agg(F.count(F.lit(1)).alias("members"), F.count("second").alias("returned"))
    cohort = Window.partitionBy("cohort_year", "cohort_quarter")
    at_risk = F.sum("members").over(cohort.orderBy(F.desc("days")))
    still_away = F.product(1 - F.col("returned") / F.col("at_risk")).over(cohort.orderBy("days"))
    return waits.withColumn("at_risk", at_risk).where("returned > 0").select(
        "cohort_year", "cohort_quarter", "days", "at_risk", "returned", still_away.alias("still_away")
    )


def best_runs(values: list[Fraction]) -> list[int]:
    """Where runs of ``values`` start if squared distances from each run's mean plus a price per run are to be smallest.

    The price is ln(n) times the mean squared difference of neighbours. Every
    end is settled in turn from the best ways to reach the places before it. Sums
    are exact, so that ties go to fewer runs, then to earlier cuts.
    """
    n = len(values)
    steps = [(b - a) ** 2 for a, b in zip(values, values[1:])]
    price = Fraction(math.log(n)) * sum(steps) / len(steps) if steps else Fraction(0)
    sums, squares = [Fraction(0)], [Fraction(0)]
    for v in values:
        sums.append(sums[-1] + v)
        squares.append(squares[-1] + v * v)
    apart = lambda a, b: squares[b] - squares[a] - (sums[b] - sums[a]) ** 2 / (b - a)
    best: list[tuple[Fraction, int, list[int]]] = [(Fraction(0), 0, [])]
    for end in range(1, n + 1):
        ways = ((best[a][0] + apart(a, end) + price, best[a][1] + 1, [*best[a][2], a]) for a in range(end))
        best.append(min(ways))
    return best[n][2]


def level_runs(monthly: DataFrame, keys: list[str]) -> DataFrame:
    """Cut each series of ``monthly`` (``keys``, month, revenue) into runs of months on one level.

    A series has one row a month, so each fits a task easily.
    """
    series = ", ".join(f"{k} {monthly.schema[k].dataType.simpleString()}" for k in keys)

    def cut(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("month")
        values, months = [Fraction(v) for v in rows.revenue], rows.month.tolist()
        starts, found, before = best_runs(values), [], None
        for run, (a, b) in enumerate(zip(starts, [*starts[1:], len(values)]), 1):
            mean = sum(values[a:b]) / (b - a)
            found.append((*key, run, months[a], months[b - 1], b - a, float(mean), None if before is None else float(mean - before)))
            before = mean
        return pd.DataFrame(found, columns=[*keys, "run", "first_month", "last_month", "points", "mean_revenue", "change"])

    result = f"{series}, run int, first_month date, last_month date, points int, mean_revenue double, change double"
    return monthly.groupBy(*keys).applyInPandas(cut, result)


# ---------------------------------------------------------------- jobs


def buyer_survival(spark: SparkSession, root: str) -> DataFrame:
    return return_curves(type_sales(RawTables(spark, root).order_lines))


def revenue_change_points(spark: SparkSession, root: str) -> DataFrame:
    """Runs of months on one revenue level, per country and category."""
    t = RawTables(spark, root)
    # One row per territory, product and month meets the lookups.
    month = F.to_date(F.trunc("OrderDate", "month")).alias("month")
    lines = type_sales(t.order_lines).where(F.col("OrderDate").isNotNull())
    sums = lines.groupBy("TerritoryKey", "ProductKey", month).agg(F.sum("OrderQuantity").alias("units"))
    countries = t.territories.select(F.col("SalesTerritoryKey").alias("TerritoryKey"), "Country")
    catalogue = product_hierarchy(t.products, t.product_subcategories, t.product_categories).select("ProductKey", "CategoryName", "ProductPrice")
    revenue = exact_sum(F.col("units").cast("decimal(18,0)") * F.col("ProductPrice"))
    monthly = sums.join(countries, "TerritoryKey").join(catalogue, "ProductKey").groupBy("Country", "CategoryName", "month").agg(revenue.alias("revenue"))
    return level_runs(monthly, ["Country", "CategoryName"])

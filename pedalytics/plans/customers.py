"""Customer analytics: RFM scores, cohorts, first-time buyers, age and income
bands, shared e-mail addresses and cleaned display names.

A purchase is a typed sales line with a valid order date and a customer key;
the key need not exist in the customer table. Per-customer figures are
reduced from the lines with partial aggregation before they meet the
customer table, so a heavy buyer never sends all its lines to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pedalytics.functions import (
    age_in_years,
    exact_sum,
    line_revenue,
    normalize_email,
    order_key,
    parse_income,
    period_index,
    standardize_name_part,
)
from pedalytics.operators.ranking import count_before
from pedalytics.plans.analytics import with_price
from pedalytics.plans.silver import type_customers, type_sales
from pedalytics.session import checkpoint_root
from pedalytics.sources.tables import RawTables

# The day the analyses are measured at: the end of the sales span.
AS_OF = "2022-06-30"


def purchases(sales: DataFrame) -> DataFrame:
    return sales.where(F.col("OrderDate").isNotNull() & F.col("CustomerKey").isNotNull())


def rfm(sales: DataFrame, products: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """Recency, frequency, monetary value and tie-aware 1-5 scores per buyer.

    ``r_score = 1 + floor(5 c / N)`` with ``c`` the buyers with strictly
    larger recency; the frequency and monetary scores count buyers with
    strictly smaller values. Counts are exact and computed without a global
    window (see ``operators.ranking``).
    """
    per = with_price(purchases(sales), products).groupBy("CustomerKey").agg(
        F.max("OrderDate").alias("last_order_date"),
        F.count_distinct(order_key("OrderNumber")).alias("frequency"),
        exact_sum(line_revenue()).alias("monetary"),
    )
    per = per.withColumn("recency_days", F.datediff(F.lit(as_of).cast("date"), "last_order_date").cast("int"))
    # one row per buyer, read three more times below: materialise it once
    # instead of aggregating the sales lines again for each use
    checkpoint_root(per.sparkSession)
    per = per.checkpoint()
    per = count_before(
        per,
        specs=[("recency_days", "_c_r", True), ("frequency", "_c_f", False), ("monetary", "_c_m", False)],
        total="_n",
    )

    def score(c):
        return (F.floor(F.lit(5) * F.col(c) / F.col("_n")) + 1).cast("int")

    return per.select(
        "CustomerKey", "last_order_date", "recency_days", "frequency", "monetary",
        score("_c_r").alias("r_score"), score("_c_f").alias("f_score"), score("_c_m").alias("m_score"),
    )


def _buyer_months(sales: DataFrame) -> DataFrame:
    """One row per buyer and month (``m``) with a purchase, beside the buyer's first month."""
    month = period_index(F.year("OrderDate"), F.month("OrderDate"), 12)
    per = purchases(sales).groupBy("CustomerKey").agg(F.collect_set(month).alias("_months"))
    return per.select("CustomerKey", F.array_min("_months").alias("first_m"), F.explode("_months").alias("m"))


def _year_month(idx: str, year: str, month: str):
    return [F.floor(F.col(idx) / 12).cast("int").alias(year), (F.col(idx) % 12 + 1).cast("int").alias(month)]


def retention_by_cohort(sales: DataFrame) -> DataFrame:
    """Share of each first-purchase month's buyers active ``k`` months later."""
    active = _buyer_months(sales).groupBy("first_m", (F.col("m") - F.col("first_m")).alias("k")).agg(
        F.count(F.lit(1)).alias("active")
    )
    # Everyone is active in their first month. The window spans one row per cohort and month.
    size = F.max(F.when(F.col("k") == 0, F.col("active"))).over(Window.partitionBy("first_m"))
    return active.withColumn("cohort_size", size).select(
        *_year_month("first_m", "cohort_year", "cohort_month"),
        F.col("k").cast("int").alias("months_since"),
        "active",
        "cohort_size",
        (F.col("active") / F.col("cohort_size")).cast("double").alias("retention"),
    )


def first_time_vs_returning(sales: DataFrame) -> DataFrame:
    """Per month, buyers whose first purchase falls in it and buyers seen before."""
    grouped = _buyer_months(sales).groupBy("m").agg(
        F.count_if(F.col("m") == F.col("first_m")).alias("new_buyers"),
        F.count_if(F.col("m") > F.col("first_m")).alias("returning_buyers"),
    )
    return grouped.select(*_year_month("m", "Year", "Month"), "new_buyers", "returning_buyers")


def _per_customer_revenue(sales: DataFrame, products: DataFrame) -> DataFrame:
    return with_price(sales.where(F.col("CustomerKey").isNotNull()), products).groupBy("CustomerKey").agg(
        F.count(F.lit(1)).alias("_lines"), F.sum(line_revenue()).alias("_rev")
    )


def age_band(age):
    return (
        F.when(age.isNull(), "unknown")
        .when(age < 25, "<25")
        .when(age < 35, "25-34")
        .when(age < 45, "35-44")
        .when(age < 55, "45-54")
        .when(age < 65, "55-64")
        .otherwise("65+")
    )


def revenue_by_age_band(sales, customers_typed, products, as_of: str = AS_OF) -> DataFrame:
    """Buyers and revenue by age band (age on ``as_of``) and gender."""
    per = _per_customer_revenue(sales, products)
    c = customers_typed.select(
        "CustomerKey", "Gender", age_band(age_in_years("BirthDate", as_of)).alias("age_band")
    )
    return per.join(c, "CustomerKey").groupBy("age_band", "Gender").agg(
        F.count(F.lit(1)).alias("buyers"), exact_sum("_rev").alias("revenue")
    )


def income_band(income):
    return (
        F.when(income.isNull(), "unknown")
        .when(income < 40000, "<40000")
        .when(income < 80000, "40000-79999")
        .when(income < 120000, "80000-119999")
        .otherwise("120000+")
    )


def revenue_by_income_band(sales, customers, products) -> DataFrame:
    """Customers, buyers and revenue per annual income band."""
    per = _per_customer_revenue(sales, products)
    c = customers.select("CustomerKey", income_band(parse_income("AnnualIncome")).alias("income_band"))
    return c.join(per, "CustomerKey", "left").groupBy("income_band").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count("_lines").alias("buyers"),
        exact_sum("_rev").alias("revenue"),
    )


def shared_emails(customers: DataFrame) -> DataFrame:
    """Addresses (trimmed, lower case) held by two or more customer keys."""
    e = customers.select(normalize_email("EmailAddress").alias("email"), "CustomerKey").where(
        F.col("email").isNotNull()
    )
    grouped = e.groupBy("email").agg(
        F.count_distinct("CustomerKey").alias("customers"),
        F.array_sort(F.collect_set("CustomerKey")).alias("customer_keys"),
    )
    return grouped.where(F.col("customers") >= 2)


def clean_names(customers: DataFrame) -> DataFrame:
    """Display names: parts trimmed and single-spaced, shouting names recased.

    The prefix is never recased. Empty parts are left out of the name.
    """
    parts = [
        standardize_name_part("Prefix", recase=False),
        standardize_name_part("FirstName"),
        standardize_name_part("LastName"),
    ]
    kept = [F.when(p != "", p) for p in parts]
    return customers.select("CustomerKey", F.concat_ws(" ", *kept).alias("clean_name"))


# ---------------------------------------------------------------- jobs


def rfm_scores(spark: SparkSession, root: str) -> DataFrame:
    t = RawTables(spark, root)
    return rfm(type_sales(t.order_lines), t.products)


def cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    return retention_by_cohort(type_sales(RawTables(spark, root).order_lines))


def new_vs_returning_customers(spark: SparkSession, root: str) -> DataFrame:
    return first_time_vs_returning(type_sales(RawTables(spark, root).order_lines))


def customer_age_band_revenue(spark: SparkSession, root: str) -> DataFrame:
    t = RawTables(spark, root)
    return revenue_by_age_band(type_sales(t.order_lines), type_customers(t.customers), t.products)


def income_band_revenue(spark: SparkSession, root: str) -> DataFrame:
    t = RawTables(spark, root)
    return revenue_by_income_band(type_sales(t.order_lines), t.customers, t.products)


def duplicate_customer_emails(spark: SparkSession, root: str) -> DataFrame:
    return shared_emails(RawTables(spark, root).customers)


def standardize_customer_names(spark: SparkSession, root: str) -> DataFrame:
    return clean_names(RawTables(spark, root).customers)

"""Predictive analyses: customer segments, churn scores, demand forecasts
and product recommendations.

Model fitting uses Spark MLlib (distributed k-means and logistic regression);
features are built with DataFrame aggregations
and per-customer windows whose partitions hold one customer's handful of
periods. Only model parameters, a few scalars and k centres ever reach the
driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pedalytics.functions import age_in_years, line_revenue, order_key, period_index
from pedalytics.plans.analytics import with_price
from pedalytics.plans.customers import AS_OF, purchases, rfm
from pedalytics.plans.gold import product_hierarchy
from pedalytics.plans.silver import type_customers, type_sales
from pedalytics.session import checkpoint_root
from pedalytics.sources.tables import RawTables

SEGMENTS = 5
FEATURES = ["f_recency", "f_frequency", "f_monetary"]


def _signed_log1p(c):
    """ln(1 + x) for x >= 0, mirrored for negative x so it stays defined."""
    return F.signum(c) * F.log1p(F.abs(c))


def segment_features(rfm_table: DataFrame) -> DataFrame:
    """Log-scaled recency, frequency and spend, standardised over all buyers."""
    raw = rfm_table.select(
        "CustomerKey",
        _signed_log1p(F.col("recency_days").cast("double")).alias("r"),
        _signed_log1p(F.col("frequency").cast("double")).alias("f"),
        _signed_log1p(F.col("monetary").cast("double")).alias("m"),
    )
    stats = raw.agg(*[F.avg(c).alias(f"mu_{c}") for c in "rfm"], *[F.stddev_pop(c).alias(f"sd_{c}") for c in "rfm"]).first()

    def z(c):
        sd = stats[f"sd_{c}"] or 0.0
        return (F.col(c) - F.lit(stats[f"mu_{c}"])) / F.lit(sd) if sd > 0 else F.lit(0.0)

    return raw.select("CustomerKey", z("r").alias("f_recency"), z("f").alias("f_frequency"), z("m").alias("f_monetary"))


def _assign(features: DataFrame, centres: list[list[float]]) -> DataFrame:
    """Nearest centre by squared Euclidean distance; ties go to the lower index."""
    dists = [
        sum((F.col(f) - F.lit(float(c[i]))) ** 2 for i, f in enumerate(FEATURES)).alias(f"_d{j}")
        for j, c in enumerate(centres)
    ]
    d = features.select("*", *dists)
    best = F.lit(0)
    best_d = F.col("_d0")
    for j in range(1, len(centres)):
        closer = F.col(f"_d{j}") < best_d
        best = F.when(closer, F.lit(j)).otherwise(best)
        best_d = F.least(best_d, F.col(f"_d{j}"))
    return d.withColumn("segment", best.cast("int")).withColumn("_dist", best_d)


def _means(assigned: DataFrame, k: int) -> dict[int, list[float]]:
    rows = assigned.groupBy("segment").agg(*[F.avg(f).alias(f) for f in FEATURES]).collect()
    return {r.segment: [r[f] for f in FEATURES] for r in rows}


def kmeans_segments(features: DataFrame, k: int = SEGMENTS, seed: int = 42, tolerance: float = 1e-9, max_refine: int = 100) -> DataFrame:
    """Segments such that every centre is its members' mean and every buyer is
    nearest its own centre.

    MLlib's k-means (k-means|| start, distributed Lloyd steps) finds the
    centres; exact Lloyd steps then run until no centre moves by more than
    ``tolerance``, so the returned centres are the means of the returned
    members. It is an error if ``max_refine`` steps don't get there. A segment left empty is re-seeded with the buyer farthest from
    its centre. The features are checkpointed once so every pass reads them
    instead of recomputing the RFM table.
    """
    checkpoint_root(features.sparkSession)
    feats = features.checkpoint()
    vec = VectorAssembler(inputCols=FEATURES, outputCol="_v").transform(feats)
    model = KMeans(k=k, seed=seed, featuresCol="_v", maxIter=50, tol=1e-9).fit(vec)
    centres = [list(map(float, c)) for c in model.clusterCenters()]
    while len(centres) < k:
        centres.append(centres[-1])
    for _ in range(max_refine):
        assigned = _assign(feats, centres)
        means = _means(assigned, k)
        new = []
        for j in range(k):
            if j in means:
                new.append(means[j])
            else:
                far = assigned.orderBy(F.col("_dist").desc(), F.col("CustomerKey")).select(*FEATURES).first()
                new.append([far[f] for f in FEATURES])
        moved = max(abs(a - b) for old, now in zip(centres, new) for a, b in zip(old, now))
        centres = new
        if moved <= tolerance:
            break
    else:
        raise RuntimeError(f"the segments still moved after {max_refine} steps")
    out = _assign(feats, centres)
    for i, f in enumerate(["c_recency", "c_frequency", "c_monetary"]):
        pick = F.lit(None).cast("double")
        for j, c in enumerate(centres):
            pick = F.when(F.col("segment") == j, F.lit(float(c[i]))).otherwise(pick)
        out = out.withColumn(f, pick)
    return out.select("CustomerKey", *FEATURES, "segment", "c_recency", "c_frequency", "c_monetary")


# ---------------------------------------------------------------- churn


def quarterly_snapshots(sales: DataFrame, products: DataFrame, customers_typed: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """One row per buyer and quarter from the first purchase to the last quarter.

    Features describe the buyer at the end of the quarter; ``churned`` is 1
    when the buyer makes no purchase in the following quarter (NULL for the
    last quarter, whose future is unknown).
    """
    p = with_price(purchases(sales), products)
    q = period_index(F.year("OrderDate"), F.quarter("OrderDate"), 4)
    activity = p.groupBy("CustomerKey", q.alias("qi")).agg(
        F.count_distinct(order_key("OrderNumber")).alias("orders"),
        F.coalesce(F.sum(line_revenue()), F.lit(0)).cast("double").alias("revenue"),
    )
    last_q = activity.select(F.max("qi")).scalar()
    spans = activity.groupBy("CustomerKey").agg(F.min("qi").alias("first_q")).select(
        "CustomerKey", "first_q", F.explode(F.sequence(F.col("first_q"), last_q)).alias("qi")
    )
    grid = spans.join(activity, ["CustomerKey", "qi"], "left").fillna({"orders": 0, "revenue": 0.0})
    w = Window.partitionBy("CustomerKey").orderBy("qi")
    last4 = w.rowsBetween(-3, 0)
    active = F.col("orders") > 0
    feats = grid.select(
        "CustomerKey",
        "qi",
        (F.col("qi") - F.col("first_q")).cast("double").alias("tenure_q"),
        F.sum(active.cast("int")).over(w.rowsBetween(Window.unboundedPreceding, 0)).cast("double").alias("active_quarters"),
        (F.col("qi") - F.max(F.when(active, F.col("qi"))).over(w.rowsBetween(Window.unboundedPreceding, 0))).cast("double").alias("quarters_since"),
        F.sum("orders").over(last4).cast("double").alias("orders_4q"),
        F.sum("revenue").over(last4).alias("revenue_4q"),
        F.when(F.lead("orders").over(w).isNull(), F.lit(None)).otherwise((F.lead("orders").over(w) == 0).cast("double")).alias("churned"),
    )
    ages = customers_typed.select("CustomerKey", age_in_years("BirthDate", as_of).cast("double").alias("age"))
    return feats.join(ages, "CustomerKey", "left").withColumn("age_known", F.col("age").isNotNull().cast("double")).fillna(
        {"age": 0.0}
    )


CHURN_FEATURES = ["tenure_q", "active_quarters", "quarters_since", "orders_4q", "revenue_4q", "age", "age_known"]


def churn_model():
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=CHURN_FEATURES, outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="_x", withMean=True, withStd=True),
            LogisticRegression(featuresCol="_x", labelCol="churned", maxIter=25, regParam=0.01),
        ]
    )


def churn_scores(snapshots: DataFrame) -> DataFrame:
    """Fit on every quarter with a known outcome and score the latest quarter.

    The snapshot table is checkpointed once (to the session's shared
    checkpoint folder): fitting reads it several times and scoring once more.
    """
    checkpoint_root(snapshots.sparkSession)
    snaps = snapshots.checkpoint()
    train = snaps.where(F.col("churned").isNotNull())
    model = churn_model().fit(train)
    latest = model.transform(snaps.where(F.col("churned").isNull()))
    return latest.select(
        "CustomerKey",
        F.floor(F.col("qi") / 4).cast("int").alias("as_of_year"),
        (F.col("qi") % 4 + 1).cast("int").alias("as_of_quarter"),
        vector_to_array("probability")[1].alias("churn_probability"),
    )


# ---------------------------------------------------------------- demand


HORIZON = 6


def monthly_units(sales, products, subcategories, categories, territories) -> DataFrame:
    dated = sales.where(F.col("OrderDate").isNotNull())
    m = period_index(F.year("OrderDate"), F.month("OrderDate"), 12)
    per = dated.groupBy("ProductKey", "TerritoryKey", m.alias("mi")).agg(F.sum("OrderQuantity").alias("_q"))
    h = product_hierarchy(products, subcategories, categories).select("ProductKey", "CategoryName")
    t = territories.select(F.col("SalesTerritoryKey").alias("TerritoryKey"), "Country")
    return per.join(h, "ProductKey").join(t, "TerritoryKey").groupBy("CategoryName", "Country", "mi").agg(
        F.coalesce(F.sum("_q"), F.lit(0)).cast("double").alias("units")
    )


def seasonal_forecast(units: DataFrame, horizon: int = HORIZON, history_end: int | None = None) -> DataFrame:
    """Forecast all demand of a month, then share it out among the series.

    A single category and country sells too little for a season of its own, so
    the season comes from all of them together: a month is forecast as the mean
    of the same month a year earlier and the average of the latest three
    months. Each category and country gets its share of the last twelve months.
    Missing months count as zero. ``history_end`` (a month index) cuts the
    history, which is how the forecast is back-tested.
    """
    if history_end is not None:
        units = units.where(F.col("mi") <= history_end)
    end = F.lit(history_end) if history_end is not None else units.select(F.max("mi")).scalar()
    year = units.where(F.col("mi") > end - F.lit(12))
    all_units = F.sum("units")
    recent = year.agg(F.coalesce(F.sum(F.when(F.col("mi") > end - F.lit(3), F.col("units"))), F.lit(0.0)) / 3).scalar()
    whole = year.agg(all_units).scalar()
    series = year.groupBy("CategoryName", "Country").agg(F.coalesce(F.try_divide(all_units, whole), F.lit(0.0)).alias("_share"))
    last_year = year.groupBy((F.col("mi") + 12).alias("mi")).agg(all_units.alias("_last_year"))
    targets = series.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("horizon")).withColumn(
        "mi", end + F.col("horizon")
    )
    return targets.join(last_year, "mi", "left").select(
        "CategoryName", "Country",
        F.floor(F.col("mi") / 12).cast("int").alias("Year"),
        (F.col("mi") % 12 + 1).cast("int").alias("Month"),
        F.col("horizon").cast("int").alias("horizon"),
        (F.col("_share") * (F.coalesce("_last_year", F.lit(0.0)) + recent) / 2).alias("forecast_units"),
    )


# ---------------------------------------------------------------- recommendations


def purchase_strength(sales: DataFrame) -> DataFrame:
    """Sales lines per known (customer, product) pair."""
    p = sales.where(F.col("CustomerKey").isNotNull() & F.col("ProductKey").isNotNull())
    return p.groupBy("CustomerKey", "ProductKey").agg(F.count(F.lit(1)).alias("strength"))


def recommendations(strength: DataFrame, k: int = 10, prior: int = 1000) -> DataFrame:
    """The ``k`` products each customer is most likely to buy next.

    ``score`` is the expected share of a product in the customer's next lines:
    their own purchases, smoothed by ``prior`` lines bought like everybody's.
    A product the customer never bought ranks by its popularity alone, so the
    ``k`` most popular products and the customer's own are all the candidates
    there can be. Ties go to the smaller key.
    """
    checkpoint_root(strength.sparkSession)
    strength = strength.checkpoint()
    lines = strength.agg(F.sum("strength")).scalar()
    shares = strength.groupBy("ProductKey").agg((F.sum("strength") / lines).alias("share"))
    candidate = F.struct("ProductKey", "share", "strength")
    popular = shares.orderBy(F.desc("share"), "ProductKey").limit(k).withColumn("strength", F.lit(0).cast("long"))
    per = strength.join(shares, "ProductKey").groupBy("CustomerKey").agg(
        F.sum("strength").alias("_lines"), F.collect_list(candidate).alias("_own")
    ).withColumn("_popular", popular.agg(F.collect_list(candidate)).scalar())
    owned = F.transform("_own", lambda x: x["ProductKey"])
    others = F.filter("_popular", lambda x: ~F.array_contains(owned, x["ProductKey"]))
    scored = F.transform(
        F.concat("_own", others),
        lambda x: F.struct(
            (-(x["strength"] + prior * x["share"]) / (F.col("_lines") + prior)).alias("cost"), x["ProductKey"].alias("ProductKey")
        ),
    )
    best = per.select("CustomerKey", F.posexplode(F.slice(F.array_sort(scored), 1, k)).alias("pos", "r"))
    return best.select(
        "CustomerKey", "r.ProductKey", (-F.col("r.cost")).alias("score"), (F.col("pos") + 1).cast("int").alias("rank")
    )


# ---------------------------------------------------------------- jobs


def customer_segments_kmeans(spark: SparkSession, root: str) -> DataFrame:
    t = RawTables(spark, root)
    return kmeans_segments(segment_features(rfm(type_sales(t.order_lines), t.products)))


def churn_prediction(spark: SparkSession, root: str) -> DataFrame:
    t = RawTables(spark, root)
    return churn_scores(quarterly_snapshots(type_sales(t.order_lines), t.products, type_customers(t.customers)))


def demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    t = RawTables(spark, root)
    units = monthly_units(
        type_sales(t.order_lines), t.products, t.product_subcategories, t.product_categories, t.territories
    )
    return seasonal_forecast(units)


def product_recommendations(spark: SparkSession, root: str) -> DataFrame:
    return recommendations(purchase_strength(type_sales(RawTables(spark, root).order_lines)))

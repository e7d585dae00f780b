"""Laws of queries whose answers are not fixed by a SQL statement."""

from __future__ import annotations

import math
import re
import unicodedata

import pandas as pd
import pytest
from pyspark.sql import functions as F

from pedalytics.plans import customers, fact_loads, gold, orders, predictive, sketches
from pedalytics.plans.silver import type_sales
from pedalytics.session import new_run_folder
from pedalytics.sources.loads import LoadedTable
from pedalytics.sources.tables import RawTables
from tests.oracle import duck_rows

DATASETS = ["sf001", "odd"]


@pytest.mark.parametrize("dataset", DATASETS)
def test_sales_fact_numbers_rows_in_order(spark, request, dataset):
    folder = request.getfixturevalue(dataset)
    t = RawTables(spark, folder)
    fact = gold.gold_sales_fact(spark, folder)
    pdf = fact.select("SalesFactID", "TransactionDate", "ProductKey", "NetQuantity").toPandas()
    assert len(pdf) == t.order_lines.count() + t.product_returns.count()
    assert sorted(pdf.SalesFactID) == list(range(1, len(pdf) + 1))
    pdf = pdf.sort_values("SalesFactID")
    key = list(zip(pdf.TransactionDate.map(lambda d: (d is not None and not pd.isna(d), d if d is not None and not pd.isna(d) else None)),
                   pdf.ProductKey.map(lambda k: (not pd.isna(k), 0 if pd.isna(k) else int(k)))))
    flat = [(a[0], a[1] or pd.Timestamp.min.date(), b[0], b[1]) for a, b in key]
    assert flat == sorted(flat)
    sums = t.order_lines.agg(F.sum("OrderQuantity")).first()[0] - t.product_returns.agg(F.sum("ReturnQuantity")).first()[0]
    assert int(pdf.NetQuantity.sum()) == sums
    assert fact.rdd.getNumPartitions() > 1


@pytest.mark.parametrize("dataset", DATASETS)
def test_dedupe_laws(spark, request, dataset):
    folder = request.getfixturevalue(dataset)
    lines = RawTables(spark, folder).order_lines
    cur = orders.current_lines(lines)
    keys = cur.select("OrderNumber", "OrderLineItem")
    assert keys.count() == keys.distinct().count()
    wanted = lines.select(F.upper(F.trim("OrderNumber")).alias("OrderNumber"), "OrderLineItem").distinct()
    assert wanted.exceptAll(keys).count() == 0
    assert cur.count() <= lines.count()
    again = orders.current_lines(cur)
    assert again.exceptAll(cur).count() == 0 and cur.exceptAll(again).count() == 0


def test_upsert_one_merge_equals_many_and_reruns_are_no_ops(spark, sf001):
    lines = RawTables(spark, sf001).order_lines
    one = new_run_folder(spark, "upsert_test")
    many = new_run_folder(spark, "upsert_test")
    orders.merge_loads(spark, one, lines)
    single = orders.read_state(spark, one)
    multi = orders.apply_nightly_loads(spark, lines, many, batches=6)
    assert single.exceptAll(multi).count() == 0 and multi.exceptAll(single).count() == 0
    version = orders.current_version(spark, many)
    last_load = lines.where(F.to_date("LoadedAt") == lines.select(F.max(F.to_date("LoadedAt"))).first()[0])
    assert orders.merge_loads(spark, many, last_load) == version
    assert orders.merge_loads(spark, many, lines) == version
    assert orders.read_state(spark, many).exceptAll(multi).count() == 0
    dedupe = orders.current_lines(lines)
    assert dedupe.exceptAll(multi).count() == 0 and multi.exceptAll(dedupe).count() == 0
    orders.compact_state(spark, many)
    assert len(LoadedTable(spark, many).parts()) == 1
    assert orders.read_state(spark, many).exceptAll(multi).count() == 0
    assert orders.merge_loads(spark, many, lines) == version + 1


def test_fact_numbers_stay_when_loads_are_appended(spark, tiny):
    ledger = fact_loads.dated_ledger(RawTables(spark, tiny))
    one, many = new_run_folder(spark, "fact_test"), new_run_folder(spark, "fact_test")
    fact_loads.append_loads(spark, one, ledger)
    loads = orders.load_batches(ledger, 3)
    seen = None
    for first, last in loads:
        load = ledger.where(F.to_date("LoadedAt").between(F.lit(first), F.lit(last)))
        for _ in range(2):  # applying a load again changes nothing
            fact_loads.append_loads(spark, many, load)
        fact = fact_loads.read_fact(spark, many)
        assert seen is None or seen.exceptAll(fact).count() == 0
        seen = fact
    ids = sorted((r.SalesFactID, r.load_date) for r in fact.select("SalesFactID", "load_date").collect())
    assert [i for i, _ in ids] == list(range(1, ledger.count() + 1))
    assert [d for _, d in ids] == sorted(d for _, d in ids)
    order = ["SalesFactID", "load_date", "TransactionDate", "ProductKey"]
    assert fact_loads.read_fact(spark, one).select(order).exceptAll(fact.select(order)).count() == 0
    plain = ledger.drop(*fact_loads.LINEAGE)
    assert fact.select(plain.columns).exceptAll(plain).count() == 0


@pytest.mark.parametrize("dataset", DATASETS)
def test_approx_distinct_buyers_within_five_percent(spark, request, dataset):
    folder = request.getfixturevalue(dataset)
    got = {(r.Year, r.Month): r.approx_buyers for r in sketches.approx_distinct_buyers_by_month(spark, folder).collect()}
    sales = type_sales(RawTables(spark, folder).order_lines).where(F.col("OrderDate").isNotNull() & F.col("CustomerKey").isNotNull())
    exact = {(r.y, r.m): r.n for r in sales.groupBy(F.year("OrderDate").alias("y"), F.month("OrderDate").alias("m")).agg(F.count_distinct("CustomerKey").alias("n")).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= 0.05 * n


@pytest.mark.parametrize("dataset", DATASETS)
def test_quantiles_within_rank_error(spark, request, dataset):
    folder = request.getfixturevalue(dataset)
    got = {r.CategoryName: r for r in sketches.approx_line_revenue_quantiles(spark, folder).collect()}
    names, rows = duck_rows(folder, """
        SELECT c.CategoryName, CAST(o.OrderQuantity * p.ProductPrice AS DOUBLE) AS rev
        FROM order_lines o JOIN products p ON p.ProductKey = o.ProductKey
        JOIN product_subcategories s ON s.ProductSubcategoryKey = p.ProductSubcategoryKey
        JOIN product_categories c ON c.ProductCategoryKey = s.ProductCategoryKey
        WHERE o.OrderQuantity IS NOT NULL AND p.ProductPrice IS NOT NULL""")
    by_cat: dict[str, list[float]] = {}
    for cat, rev in rows:
        by_cat.setdefault(cat, []).append(rev)
    assert set(got) == set(by_cat)
    for cat, values in by_cat.items():
        values.sort()
        n = len(values)
        assert got[cat].n == n
        for q, est in ((0.5, got[cat].p50), (0.9, got[cat].p90), (0.99, got[cat].p99)):
            lo = values[max(1, math.floor((q - 0.01) * n)) - 1]
            hi = values[min(n, math.ceil((q + 0.01) * n)) - 1]
            assert lo <= est <= hi


@pytest.mark.parametrize("dataset", DATASETS)
def test_heavy_hitters_complete_and_accurate(spark, request, dataset):
    folder = request.getfixturevalue(dataset)
    got = {r.ProductKey: r.approx_share for r in sketches.heavy_hitter_products(spark, folder).collect()}
    lines = RawTables(spark, folder).order_lines.where(F.col("ProductKey").isNotNull())
    n = lines.count()
    exact = {r.ProductKey: r.c / n for r in lines.groupBy("ProductKey").agg(F.count("*").alias("c")).collect()}
    assert {k for k, s in exact.items() if s >= 0.01} <= set(got)
    for k, s in got.items():
        assert exact[k] >= 0.009 and abs(s - exact[k]) <= 0.001


def _clean_part(text, recase):
    if text is None:
        return None
    text = re.sub(r"[ \t\n\x0b\f\r]+", " ", text).strip(" ")
    letters = [ch for ch in text if unicodedata.category(ch).startswith("L")]
    if recase and len(letters) >= 2 and all(unicodedata.category(ch) == "Lu" for ch in letters):
        out, start = [], True
        for ch in text:
            out.append(ch.upper() if start else ch.lower())
            start = ch in " -'"
        text = "".join(out)
    return text


def _clean_name(prefix, first, last):
    parts = [_clean_part(prefix, False), _clean_part(first, True), _clean_part(last, True)]
    return " ".join(p for p in parts if p)


@pytest.mark.parametrize("dataset", DATASETS)
def test_clean_names_match_brute_force(spark, request, dataset):
    folder = request.getfixturevalue(dataset)
    raw = RawTables(spark, folder).customers
    got = {r.CustomerKey: r.clean_name for r in customers.clean_names(raw).collect()}
    for r in raw.select("CustomerKey", "Prefix", "FirstName", "LastName").collect():
        assert got[r.CustomerKey] == _clean_name(r.Prefix, r.FirstName, r.LastName), r


def test_clean_names_edge_cases(spark):
    # made-up names covering padding, shouting, hyphens, apostrophes and uncased scripts
    rows = [
        (1, "  MR. ", "  JOHN  ", "O'NEIL-SMITH "),
        (2, None, "Anna", "van der BERG"),
        (3, "MS.", "ŁUCJA", "ŻÓŁĆ"),
        (4, None, "王", "小明"),
        (5, None, None, None),
        (6, "MRS.", "", "A"),
        (7, None, "JEAN\tPAUL", "ÇELİK"),
        (8, "\tMR.", "\tLEE\t", " KIM\n"),
    ]
    df = spark.createDataFrame(rows, "CustomerKey long, Prefix string, FirstName string, LastName string")
    got = {r.CustomerKey: r.clean_name for r in customers.clean_names(df).collect()}
    assert got[1] == "MR. John O'Neil-Smith"
    assert got[2] == "Anna van der BERG"
    assert got[3] == "MS. Łucja Żółć"
    assert got[4] == "王 小明"
    assert got[5] == ""
    assert got[6] == "MRS. A"
    assert got[7] == _clean_name(None, "JEAN\tPAUL", "ÇELİK")
    assert got[8] == "MR. Lee Kim"


def test_kmeans_laws(spark, sf001):
    pdf = predictive.customer_segments_kmeans(spark, sf001).toPandas()
    feats = ["f_recency", "f_frequency", "f_monetary"]
    cents = ["c_recency", "c_frequency", "c_monetary"]
    assert sorted(pdf.segment.unique()) == [0, 1, 2, 3, 4]
    centres = pdf.groupby("segment")[cents].first()
    means = pdf.groupby("segment")[feats].mean()
    assert (abs(centres.values - means.values) < 1e-6).all()
    x = pdf[feats].values
    d = ((x[:, None, :] - centres.values[None, :, :]) ** 2).sum(axis=2)
    own = d[range(len(pdf)), pdf.segment.values]
    assert (own <= d.min(axis=1) + 1e-6).all()
    assert abs(pdf[feats].mean()).max() < 1e-6
    assert (abs(pdf[feats].std(ddof=0) - 1) < 1e-6).all()


def test_churn_model_beats_chance_on_a_held_out_quarter(spark, sf001):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    t = RawTables(spark, sf001)
    snaps = predictive.quarterly_snapshots(type_sales(t.order_lines), t.products, customers.type_customers(t.customers))
    labelled = snaps.where(F.col("churned").isNotNull())
    held_out_q = labelled.agg(F.max("qi")).first()[0]
    model = predictive.churn_model().fit(labelled.where(F.col("qi") < held_out_q))
    scored = model.transform(labelled.where(F.col("qi") == held_out_q))
    auc = BinaryClassificationEvaluator(labelCol="churned", rawPredictionCol="rawPrediction").evaluate(scored)
    assert auc > 0.6
    out = predictive.churn_prediction(spark, sf001)
    assert out.where((F.col("churn_probability") < 0) | (F.col("churn_probability") > 1)).count() == 0


def test_demand_forecast_backtest(spark, sf001):
    t = RawTables(spark, sf001)
    units = predictive.monthly_units(type_sales(t.order_lines), t.products, t.product_subcategories, t.product_categories, t.territories)
    end = units.agg(F.max("mi")).first()[0]
    history = units.toPandas().pivot_table(index=["CategoryName", "Country"], columns="mi", values="units", fill_value=0.0)
    error, last_year, recent = 0.0, 0.0, 0.0
    fc = predictive.seasonal_forecast(units, history_end=end - 6).toPandas()
    for r in fc.itertuples():
        series = history.loc[(r.CategoryName, r.Country)]
        month = end - 6 + r.horizon
        error += abs(r.forecast_units - series[month])
        last_year += abs(series[month - 12] - series[month])
        recent += abs(series[end - 8 : end - 6].mean() - series[month])
    assert error < min(last_year, recent)
    assert predictive.demand_forecast(spark, sf001).agg(F.max("horizon")).first()[0] == 6


def test_recommendations_match_popularity_on_held_out_purchases(spark, sf001):
    t = RawTables(spark, sf001)
    sales = type_sales(t.order_lines).where(F.col("OrderDate").isNotNull())
    cut = sales.agg(F.max("OrderDate")).first()[0]
    train = sales.where(F.col("OrderDate") <= F.date_sub(F.lit(cut), 90))
    test = sales.where(F.col("OrderDate") > F.date_sub(F.lit(cut), 90)).select("CustomerKey", "ProductKey").distinct()
    strength = predictive.purchase_strength(train)
    recs = predictive.recommendations(strength)
    popular = strength.groupBy("ProductKey").agg(F.sum("strength").alias("n")).orderBy(F.desc("n"), "ProductKey").limit(10)
    known = test.join(strength.select("CustomerKey").distinct(), "CustomerKey")
    hits = recs.join(test, ["CustomerKey", "ProductKey"]).count()
    assert hits >= known.join(popular, "ProductKey").count()
    assert recs.groupBy("CustomerKey").count().where("count <> 10").isEmpty()


def test_own_purchases_outweigh_popularity_and_long_keys_work(spark):
    far = 1 << 40
    rows = [(far, 1, 500), (far, far, 2000), (7, 2, 3000), (7, 3, 3000)]
    recs = predictive.recommendations(spark.createDataFrame(rows, "CustomerKey long, ProductKey long, strength long"), k=2)
    found = {(r.CustomerKey, r["rank"]): r.ProductKey for r in recs.collect()}
    assert found == {(far, 1): far, (far, 2): 1, (7, 1): 2, (7, 2): 3}


def test_lines_that_land_later_the_same_day_are_merged(spark, tiny):
    lines = RawTables(spark, tiny).order_lines
    day = lines.groupBy(F.to_date("LoadedAt").alias("d")).count().orderBy(F.desc("count")).first().d
    loaded = lines.where(F.to_date("LoadedAt") == day)
    times = sorted(r.LoadedAt for r in loaded.select("LoadedAt").distinct().collect())
    noon = times[len(times) // 2 - 1]
    root = new_run_folder(spark, "upsert_test")
    orders.merge_loads(spark, root, loaded.where(F.col("LoadedAt") <= F.lit(noon)))
    orders.merge_loads(spark, root, loaded)
    want, got = orders.current_lines(loaded), orders.read_state(spark, root)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_merge_ignores_a_half_written_version(spark, tiny):
    import os

    lines = RawTables(spark, tiny).order_lines
    root = new_run_folder(spark, "upsert_test")
    local = root[len("file:"):] if root.startswith("file:") else root
    # a folder left behind by a merge that died before recording itself
    os.makedirs(f"{local}/version=000001-abandoned")
    assert orders.read_state(spark, root) is None
    assert orders.merge_loads(spark, root, lines) == 1
    state = orders.read_state(spark, root)
    want = orders.current_lines(lines)
    assert state.exceptAll(want).count() == 0 and want.exceptAll(state).count() == 0

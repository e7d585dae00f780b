"""Returns matched to sales: against a walk through every unit, and its laws."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

from pyspark.sql import functions as F

from pedalytics.operators.running import total_before
from pedalytics.plans import matching
from pedalytics.plans.gold import sales_ledger
from pedalytics.session import new_run_folder

SALES = "OrderDate date, StockDate date, OrderNumber string, ProductKey long, CustomerKey long, TerritoryKey int, OrderLineItem int, OrderQuantity int"
RETURNS = "ReturnDate date, TerritoryKey int, ProductKey long, ReturnQuantity int"


def _odd(rng: random.Random, value, share: float = 0.06):
    return None if rng.random() < share else value


def _tables(seed: int):
    rng = random.Random(seed)
    day = lambda: _odd(rng, dt.date(2021, 1, 1) + dt.timedelta(rng.randrange(12)))
    sales = [
        (day(), None, f"SO{rng.randrange(30)}", _odd(rng, rng.randrange(3)), _odd(rng, rng.randrange(9)), _odd(rng, 1), rng.randrange(3), _odd(rng, rng.randrange(-1, 6)))
        for _ in range(160)
    ]
    returns = [(day(), _odd(rng, 1), _odd(rng, rng.randrange(3)), _odd(rng, rng.randrange(-1, 4))) for _ in range(110)]
    return sales + sales[:9], returns + returns[:5]


def _brute_force(sales: list, returns: list) -> tuple[Counter, int]:
    """Hand out the returned units one by one."""
    low = lambda v: (v is not None, v)
    taken, unmatched = [0] * len(sales), 0
    usable = lambda *parts: None not in parts
    for date, territory, product, units in sorted((r for r in returns if usable(*r) and r[3] > 0), key=lambda r: r[0]):
        for _ in range(units):
            open_sales = [
                (s[0], i) for i, s in enumerate(sales)
                if usable(s[0], s[3], s[5], s[7]) and (s[3], s[5]) == (product, territory) and s[0] <= date and s[7] > taken[i]
            ]
            if not open_sales:
                unmatched += 1
                continue
            latest = max(d for d, _ in open_sales)
            first = min((i for d, i in open_sales if d == latest), key=lambda i: [low(sales[i][c]) for c in (2, 6, 4, 7)])
            taken[first] += 1
    rows = ((s[0], s[2], s[6], s[3], s[4], s[7], n, None if s[7] is None else s[7] - n) for s, n in zip(sales, taken))
    return Counter(rows), unmatched


def test_matching_equals_handing_out_units(spark):
    for seed in range(4):
        sales, returns = _tables(seed)
        ledger = sales_ledger(spark.createDataFrame(sales, SALES), spark.createDataFrame(returns, RETURNS))
        days = matching.match_days(ledger)
        expected, unmatched = _brute_force(sales, returns)
        assert Counter(tuple(r) for r in matching.match_returns(ledger, days).collect()) == expected
        total = days.agg(F.sum("taken"), F.sum("unmatched"), F.sum("returned")).first()
        assert total[1] == unmatched and total[0] + total[1] == total[2]


def test_no_sales_or_no_returns(spark):
    sales, returns = _tables(9)
    none = sales_ledger(spark.createDataFrame(sales, SALES), spark.createDataFrame([], RETURNS))
    assert {r.returned_units for r in matching.match_returns(none, matching.match_days(none)).collect()} == {0}
    alone = sales_ledger(spark.createDataFrame([], SALES), spark.createDataFrame(returns, RETURNS))
    assert matching.match_returns(alone, matching.match_days(alone)).isEmpty()


def test_unmatched_returns_are_written(spark, tiny):
    out = new_run_folder(spark, "matching_test")
    lines = matching.returns_matched_to_sales(spark, tiny, out)
    days = spark.read.parquet(f"{out}/days").agg(F.sum("returned"), F.sum("unmatched")).first()
    lost = spark.read.parquet(f"{out}/unmatched_returns").agg(F.sum("unmatched")).first()[0]
    assert lost == days[1] and lines.agg(F.sum("returned_units")).first()[0] == days[0] - lost


def test_running_totals_of_a_key_across_partitions(spark):
    rows = spark.range(5_000).select("id", (F.when(F.col("id") % 3 == 0, F.col("id") % 7).otherwise(99)).alias("k"), (F.col("id") % 11).alias("v"))
    found = total_before(rows, ["k"], [F.col("id").desc()], "v", "before", num_partitions=13).collect()
    sums = Counter()
    expected = {}
    for r in sorted(found, key=lambda r: -r.id):
        expected[r.id] = sums[r.k]
        sums[r.k] += r.v
    assert len(found) == 5_000 and {r.id: r.before for r in found} == expected

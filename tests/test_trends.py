"""Survival of buyers and changes of level, each against a version that tries everything."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random
from decimal import Decimal
from fractions import Fraction

import pytest

from pedalytics.plans import trends


def test_return_curves_by_hand(spark):
    day = lambda n: dt.date(2021, 1, 1) + dt.timedelta(n)
    sales = [(1, 0), (1, 0), (1, 5), (1, 9), (2, 1), (2, 6), (3, 2), (4, 40), (5, 3), (5, 60), (None, 70), (6, 100), (6, None)]
    rows = spark.createDataFrame([(c, None if n is None else day(n)) for c, n in sales], "CustomerKey long, OrderDate date")
    found = [tuple(r) for r in trends.return_curves(rows).orderBy("cohort_year", "cohort_quarter", "days").collect()]
    # five customers start in the first quarter; day 100 belongs to the second and ends the watch
    assert [r[:5] for r in found] == [(2021, 1, 5, 5, 2), (2021, 1, 57, 3, 1)]
    assert [r[5] for r in found] == pytest.approx([3 / 5, 3 / 5 * 2 / 3])
    assert trends.return_curves(rows.limit(0)).isEmpty()


def _every_cut(values: list[Fraction]) -> list[int]:
    n = len(values)
    steps = [(b - a) ** 2 for a, b in zip(values, values[1:])]
    price = Fraction(math.log(n)) * sum(steps) / len(steps) if steps else 0
    ways = []
    for cuts in itertools.chain.from_iterable(itertools.combinations(range(1, n), k) for k in range(n)):
        runs = [values[a:b] for a, b in zip((0, *cuts), (*cuts, n))]
        apart = sum(sum((v - sum(r) / len(r)) ** 2 for v in r) for r in runs)
        ways.append((apart + price * len(runs), len(runs), [0, *cuts]))
    return min(ways)[2]


def test_runs_equal_the_best_of_all_cuts():
    rng = random.Random(4)
    series = [[5], [5, 5, 5, 5], [1, 2], [0, 0, 0, 9, 9, 9], [0, 9, 0, 9]]
    series += [[rng.choice([10, 50]) + rng.randrange(8) for _ in range(rng.randrange(2, 11))] for _ in range(60)]
    for values in series:
        assert trends.best_runs([Fraction(v) for v in values]) == _every_cut([Fraction(v) for v in values])


def test_levels_of_two_series(spark):
    month = lambda n: dt.date(2021, n, 1)
    rows = [("a", month(n), Decimal(v)) for n, v in zip((1, 2, 4, 5, 6, 7), (10, 11, 10, 90, 91, 90))] + [("b", month(3), Decimal("2.5"))]
    found = trends.level_runs(spark.createDataFrame(rows, "k string, month date, revenue decimal(22,4)"), ["k"]).orderBy("k", "run").collect()
    assert [tuple(r)[:5] for r in found] == [("a", 1, month(1), month(4), 3), ("a", 2, month(5), month(7), 3), ("b", 1, month(3), month(3), 1)]
    assert found[0].change is None and found[1].change == pytest.approx(80)

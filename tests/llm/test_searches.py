"""Exact searches against versions that score every pair, on made-up rows with odd cases."""

from __future__ import annotations

import math
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from pedalytics.llm import hard_negatives, lexical, voronoi
from tests.llm.rows import documents

VECTORS = "vec_id long, embedding array<float>, label int, score double, rank string, point string"


def odd_vectors(seed: int, rows: int = 260, dims: int = 6, spread: float = 0.2) -> list[tuple]:
    """Vectors around a few centres, of which every fifth is the same, and rows that take no part."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(4, dims))
    found = []
    for i in range(rows):
        v = centres[0] if i % 5 == 0 else centres[i % 4] * rng.uniform(0.2, 2) + rng.normal(scale=spread, size=dims)
        found.append((i, v.astype("float32").tolist(), None if i % 31 == 3 else i % 3))
    found += [(900, None, 1), (1000, [None] * dims, 1), (1100, [float("nan")] * dims, 1), (1200, [float("inf")] * dims, 1), (None, [0.5] * dims, 1)]
    found += [(1300, [1.0] * (dims - 1), 0), (1400, [0.0] * dims, 1), (1500, [0.0] * dims, 2), found[7], found[7]]
    return [(*r, 0.5, "x", "y") for r in found]


def sound(rows: list[tuple], scale: int, dims: int = 6) -> dict[int, tuple[list[int], int]]:
    fits = lambda v: v is not None and len(v) == dims and all(x is not None and math.isfinite(x) for x in v)
    return {i: ([math.floor(scale * x) for x in v], label) for i, v, label, *_ in rows if i is not None and fits(v)}


def product(a: list[int], b: list[int]) -> int:
    return sum(x * y for x, y in zip(a, b))


@pytest.mark.parametrize("sizes", [{}, {"block_rows": 40, "query_rows": 7, "pivots": 9}])
def test_largest_products_equal_scoring_every_pair(spark, sizes):
    for seed, spread in ((1, 0.2), (2, 0.01)):
        rows = odd_vectors(seed, spread=spread)
        points = sound(rows, 1024)
        expected = set()
        for q in (i for i in points if i % 20 == 0):
            best = sorted((-product(points[q][0], p), i) for i, (p, _) in points.items() if i != q)[:10]
            expected |= {(q, n, i, -s) for n, (s, i) in enumerate(best, 1)}
        found = voronoi.largest_products(spark.createDataFrame(rows, VECTORS), F.col("vec_id") % 20 == 0, **sizes)
        got = [tuple(r) for r in found.collect()]
        assert set(got) == expected and len(got) == len(expected)


def test_cells_that_cannot_matter_are_left_out():
    """Far cells get an empty range; near ones keep every row that can be among the nearest."""
    rng = np.random.default_rng(5)
    centres = np.array([[0.0, 0], [10, 0], [200, 0]])
    data = [c + rng.normal(size=(50, 2)) for c in centres]
    between = voronoi.distances(centres, centres)
    closest = [np.sort(np.linalg.norm(d - c, axis=1))[:4].tolist() for d, c in zip(data, centres)]
    low, high = voronoi.needed_ranges(between, np.array([2.0, -1, -1]), closest, 4, slack=1e-9)
    assert low[0, 2] > np.linalg.norm(data[2] - centres[2], axis=1).max()  # nothing of the far cell is copied
    for query in 2 * rng.uniform(-0.7, 0.7, size=(30, 2)):
        everything = sorted((np.linalg.norm(query - x), j, np.linalg.norm(x - centres[j])) for j, d in enumerate(data) for x in d)
        assert all(low[0, j] <= away <= high[0, j] for _, j, away in everything[:4])


@pytest.mark.parametrize("sizes", [{}, {"block_rows": 30, "anchor_rows": 5, "references": 3}])
def test_hard_negatives_equal_scoring_every_pair(spark, sizes):
    for seed, spread in ((3, 0.2), (4, 0.9)):
        rows = odd_vectors(seed, spread=spread)
        points = {i: p for i, p in sound(rows, 256).items() if p[1] is not None}
        expected = set()
        for a in (i for i in points if i % 10 == 0):
            scored = sorted((-product(points[a][0], p), i, label) for i, (p, label) in points.items() if i != a)
            for minus, positive, _ in [s for s in scored if s[2] == points[a][1]][:5]:
                fits = [s for s in scored if s[2] != points[a][1] and 30 * -minus <= 100 * -s[0] <= 90 * -minus]
                expected |= {(a, positive, n, i, -minus, -s) for n, (s, i, _) in enumerate(fits[:10], 1)}
        found = hard_negatives.hard_negatives(spark.createDataFrame(rows, VECTORS), F.col("label"), F.col("vec_id") % 10 == 0, **sizes)
        got = [tuple(r) for r in found.collect()]
        assert expected and set(got) == expected and len(got) == len(expected)


def test_score_bounds_hold_and_leave_rows_out():
    rng = np.random.default_rng(8)
    points = np.floor(256 * np.concatenate([rng.normal(size=(200, 5)), np.eye(5), np.zeros((1, 5)), -np.eye(5)]))
    units, lengths = hard_negatives.unit_rows(list(points))
    angles = np.arccos(np.clip(units @ units[:3].T, -1, 1))
    narrow = 0
    for i in range(len(points)):
        low, high = hard_negatives.score_bounds(angles[i], lengths[i], angles, lengths)
        exact = points @ points[i]
        assert (low <= exact).all() and (exact <= high).all()
        narrow += (high < 0.5 * lengths[i] * lengths).sum()
    assert narrow > 1000


def test_searches_of_too_few_rows(spark):
    none = spark.createDataFrame([], VECTORS)
    one = spark.createDataFrame([(0, [1.0, 2.0], 1, 0.0, "", "")], VECTORS)
    zeros = spark.createDataFrame([(i, [0.0, 0.0], i % 2, 0.0, "", "") for i in range(4)], VECTORS)
    every = F.col("vec_id") >= 0
    for rows in (none, one):
        assert voronoi.largest_products(rows, every).isEmpty()
        assert hard_negatives.hard_negatives(rows, F.col("label"), every).isEmpty()
    assert voronoi.largest_products(zeros, every).count() == 12
    assert hard_negatives.hard_negatives(zeros, F.col("label"), every).count() == 8  # all scores are 0, which fits
    docs = documents(spark)
    items = spark.createDataFrame([(1, None), (2, " ,;"), (None, "one")], "item_id long, text string")
    assert lexical.search_documents(docs, items).isEmpty()
    assert lexical.search_documents(docs, items.limit(0)).isEmpty()
    assert lexical.search_documents(docs.limit(0), spark.createDataFrame([(1, "one")], items.schema)).isEmpty()


def ranked(docs: list[tuple], items: list[tuple], k: int = 10) -> set[tuple]:
    """Every document scored for every item."""
    pattern = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    terms = lambda text: pattern.findall((text or "").translate(lower))
    counted = [(i, t) for i, text in docs if (t := terms(text))]
    n, length = len(counted), sum(len(t) for _, t in counted)
    asked: dict[int, set[str]] = {}
    for item, text in items:
        asked.setdefault(item, set()).update(terms(text))
    expected = set()
    for item, words in asked.items():
        weight = {w: math.floor(1000 * math.log((2 * n + 2) / (2 * sum(w in t for _, t in counted) + 1))) for w in words}
        hits = []
        for doc, t in counted:
            m = 100 - 90 + (90 * len(t) * n) // length
            score = sum(weight[w] * ((1000000000 * t.count(w)) // (1000 * t.count(w) + 8 * m)) for w in words)
            hits += [(-score, doc)] if score > 0 and doc is not None else []
        expected |= {(item, rank, doc, -s) for rank, (s, doc) in enumerate(sorted(hits)[:k], 1)}
    return expected


def test_ranked_search_equals_scoring_every_document(spark):
    rng = np.random.default_rng(6)
    words = ["Éa", "ÉA", "éa", "x1", "K", "k", "ſ", "漢字", "don", "t", *(f"w{i}" for i in range(60))]
    common = 1 / np.arange(1, len(words) + 1)
    text = lambda n: " ,.-_\n'"[rng.integers(7)].join(rng.choice(words, n, p=common / common.sum()))
    docs = [(i, text(int(rng.integers(1, 60)))) for i in range(500)]
    docs += [(500 + i, docs[3][1]) for i in range(40)] + [(None, docs[3][1]), (600, None), (601, ""), (602, "--- ..."), docs[4], (603, text(40_000))]
    items = [(i, text(12)) for i in range(25)] + [(3, text(4)), (90, "unknown words"), (91, docs[3][1].upper())]
    found = lexical.search_documents(documents(spark, docs).repartition(3), spark.createDataFrame(items, "item_id long, text string"), items_at_once=11)
    rows = [tuple(r) for r in found.collect()]
    # made-up rows repeat document 4, so a rank decides between two equal hits
    assert len(rows) == len(set(rows)) and set(rows) == ranked(docs, items)


def test_no_accumulators_beyond_reach():
    """A common term that can't lift a new document to the k-th score only updates documents found before."""
    import pyarrow as pa

    terms = [[0, 1]] * 3 + [[1]] * 50
    lists = lambda rows: pa.array(rows, pa.list_(pa.int32()))
    batch = pa.RecordBatch.from_arrays(
        [pa.array(range(53)), pa.array([100] * 53), lists(terms), lists([[1] * len(t) for t in terms])], ["doc_id", "m", "terms", "counts"]
    )
    block = lexical.Block(batch, np.array([5000, 10]))
    assert block.search(np.array([0, 1]), 3, 0) == [(i, 5010 * (1_000_000_000 // 1800)) for i in range(3)]
    assert block.search(np.array([0, 1]), 3, 10**12) == []

"""Exact top-k search by inner product, as a Voronoi join.

Adding one coordinate to every vector brings all to the same length; then the
largest inner products with a query are its nearest neighbours. Vectors and
queries are dealt to cells around pivots. From small summaries of the cells
(sizes, reaches and the distances of the members closest to each pivot) follows
how far the k-th neighbour of any query of a cell can be, and from that which
members of every other cell can matter. Only those are copied to the cell's
queries, and each group is then solved on its own.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pedalytics.llm.tables import corpus_table, stored
from pedalytics.llm.vectors import equal_vectors, exact_products, squared_length, whole_vectors

RESULT = "query_id long, rank int, vec_id long, score long"
AT = "struct<cell:int,away:double>"


def lifted(points: list | pd.Series, largest: float | None) -> np.ndarray:
    """The points with the coordinate that makes their squared length ``largest``, or with 0 for queries."""
    raw = np.array([np.asarray(p, float) for p in points])
    more = np.zeros(len(raw)) if largest is None else np.sqrt(np.maximum(largest - (raw * raw).sum(axis=1), 0))
    return np.column_stack([raw, more])


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    squares = (a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1) - 2 * a @ b.T
    return np.sqrt(np.maximum(squares, 0))


def needed_ranges(between: np.ndarray, reach: np.ndarray, closest: list[list[float]], count: int, slack: float):
    """For every query cell and data cell, the distances to the data pivot at which members can matter.

    ``between`` holds the distances of the pivots, ``reach`` the farthest query
    of each cell and ``closest`` the smallest distances in each data cell.
    ``count`` members lie within the returned range of each query, whichever it is.
    """
    low, high = np.full(between.shape, np.inf), np.full(between.shape, -np.inf)
    for i in np.flatnonzero(reach >= 0):
        ends = np.sort(np.concatenate([between[i, j] + np.asarray(c) for j, c in enumerate(closest)])) + reach[i]
        radius = ends[count - 1] if len(ends) >= count else math.inf
        low[i], high[i] = between[i] - reach[i] - radius - slack, between[i] + reach[i] + radius + slack
    return low, high


def grouped_cells(between: np.ndarray, queries: np.ndarray, limit: int) -> list[list[int]]:
    """Cells with queries, put together with their nearest while a group has at most ``limit`` queries."""
    left, groups = set(np.flatnonzero(queries).tolist()), []
    while left:
        first = max(left, key=lambda i: (queries[i], -i))
        group, total = [], 0
        for i in sorted(left, key=lambda j: (j != first, between[first, j], j)):
            if group and total + queries[i] > limit:
                break
            group.append(i)
            total += queries[i]
        groups.append(group)
        left -= set(group)
    return groups


def largest_products(
    vectors: DataFrame, is_query: Column, k: int = 10, scale: int = 1024, pivots: int = 256, block_rows: int = 20_000, query_rows: int = 2_000
) -> DataFrame:
    """The ``k`` rows of ``vectors`` (vec_id, embedding) with the largest inner product with each row that ``is_query`` selects.

    Components are first turned into floor(scale * x). Returns query_id, rank,
    vec_id and score; ties go to the smaller vec_id. With fewer than ``k``
    other rows all are returned; without queries or others, nothing is. See
    ``whole_vectors`` for rows that take no part. Repeated rows count once; rows
    that share an id but not the vector compete as rows of their own, and as
    queries they are answered together. Other columns are ignored.

    A group of queries and the rows copied to it are cut into blocks of at most
    about ``query_rows`` and ``block_rows``, compared in separate tasks.
    """
    spark = vectors.sparkSession
    rows = whole_vectors(vectors, scale, is_query.alias("asks"))
    points = stored(equal_vectors(rows, ["point"], k + 1), "voronoi-points")
    largest, count = points.agg(F.max(squared_length()), F.count(F.lit(1))).first()
    if largest is None:
        return spark.createDataFrame([], RESULT)
    sample = points.orderBy(F.xxhash64("point"), "point").limit(min(pivots, max(1, round(math.sqrt(count) / 2))))
    centres = lifted([r.point for r in sample.collect()], largest)

    def placed(largest: float | None):
        @F.pandas_udf(AT)
        def at(found: pd.Series) -> pd.DataFrame:
            away = distances(lifted(found, largest), centres)
            return pd.DataFrame({"cell": away.argmin(axis=1).astype("int32"), "away": away.min(axis=1)})

        return at("point")

    index = stored(points.withColumn("at", placed(largest)).select("point", "ids", "at.*"), "voronoi-index")
    asked = rows.where("asks").select(F.col("vec_id").alias("query_id"), "point").distinct()
    asked = stored(asked.withColumn("at", placed(None)).select("query_id", "point", "at.*"), "voronoi-queries")

    # One row per cell, and the k + 1 members closest to each of at most `pivots` pivots.
    sizes, queries, reach = np.zeros(len(centres)), np.zeros(len(centres), int), np.full(len(centres), -1.0)
    closest: list[list[float]] = [[] for _ in centres]
    for r in index.groupBy("cell").count().collect():
        sizes[r.cell] = r["count"]
    for r in asked.groupBy("cell").agg(F.count(F.lit(1)).alias("n"), F.max("away").alias("away")).collect():
        queries[r.cell], reach[r.cell] = r.n, r.away
    nearest = F.row_number().over(Window.partitionBy("cell").orderBy("away"))
    for r in index.select("cell", "away", nearest.alias("n")).where(F.col("n") <= k + 1).collect():
        closest[r.cell].append(r.away)

    between = distances(centres, centres)
    low, high = needed_ranges(between, reach, closest, k + 1, slack=1e-6 * math.sqrt(largest) + 1e-6)
    copies, homes = [], []
    for g, cells in enumerate(grouped_cells(between, queries, query_rows)):
        least, most = low[cells].min(axis=0), high[cells].max(axis=0)
        turns, parts = math.ceil(queries[cells].sum() / query_rows), math.ceil(sizes.sum() / block_rows)
        copies += [(j, g, float(least[j]), float(most[j]), turns, parts) for j in np.flatnonzero(sizes).tolist()]
        homes += [(i, g, turns, parts) for i in cells]
    if not homes:
        return spark.createDataFrame([], RESULT)
    # At most pivots x pivots rows.
    where_to = F.broadcast(spark.createDataFrame(copies, "cell int, grp int, least double, most double, turns int, parts int"))
    home = F.broadcast(spark.createDataFrame(homes, "cell int, grp int, turns int, parts int"))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    mine = lambda n, key: F.pmod(F.xxhash64(key), F.col(n)).cast("int")
    held = index.join(where_to, "cell").where("away between least and most")
    held = held.withColumn("part", mine("parts", "point")).withColumn("turn", every("turns")).select("grp", "part", "turn", "point", "ids")
    asking = asked.join(home, "cell").withColumn("turn", mine("turns", "query_id")).withColumn("part", every("parts"))

    def solve(asking: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(asking) and len(held):
            own, data = np.stack(asking.point), np.stack(held.point)
            members = held.ids.tolist()
            for start in range(0, len(own), 64):
                scores = exact_products(own[start : start + 64], data, largest)
                for query, row in zip(asking.query_id[start : start + 64], scores):
                    # One of the best k + 1 vectors may belong to the query alone.
                    limit = np.partition(row, -k - 1)[-k - 1] if len(row) > k + 1 else row.min()
                    top = sorted((-row[i], v) for i in np.flatnonzero(row >= limit) for v in members[i] if v != query)
                    found += [(query, v, -s) for s, v in top[:k]]
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    key = ["grp", "part", "turn"]
    found = asking.select(*key, "query_id", "point").groupBy(*key).cogroup(held.groupBy(*key)).applyInPandas(solve, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embeddings_with_largest_products(spark: SparkSession, root: str) -> DataFrame:
    """The ten embeddings with the largest inner product with every hundredth one."""
    return largest_products(corpus_table(spark, root, "embeddings"), F.col("vec_id") % 100 == 0)

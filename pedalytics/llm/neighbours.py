"""Nearest neighbours by an adaptive scan of dimensions.

Vectors are scaled to length one, turned by a random rotation and dealt to
lists around centres. A query scans the lists nearest to it. Distances are
summed over blocks of columns; after a rotation, the part seen so far predicts
the whole with a known error, so a test after each block drops candidates that
are too far with high probability. The rest are ranked by their exact cosine.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pedalytics.llm.tables import corpus_table, stored

FOUND = "query_id long, vec_id long, score double"


def usable(vector: Column) -> Column:
    """Not NULL, no NULL or non-finite component, and not zero."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    return F.coalesce(F.forall(vector, finite) & F.exists(vector, lambda x: x != 0), F.lit(False))


def _units(vectors: pd.Series | list) -> tuple[np.ndarray, np.ndarray]:
    """The vectors in double precision, and scaled to length one."""
    raw = np.array([np.asarray(v, float) for v in vectors])
    return raw, raw / np.linalg.norm(raw, axis=1, keepdims=True)


def fit_centres(vectors: DataFrame, lists: int, sample: int = 20_000, turns: int = 8, seed: int = 3) -> np.ndarray:
    """Centres by k-means on at most ``sample`` vectors, chosen by hash."""
    some = vectors.orderBy(F.xxhash64("embedding"), "embedding").limit(sample).collect()
    _, points = _units([r.embedding for r in some])
    rng = np.random.default_rng(seed)
    centres = points[rng.permutation(len(points))[:lists]]
    for _ in range(turns):
        home = (points @ centres.T).argmax(axis=1)
        for i in range(len(centres)):
            if len(own := points[home == i]) and (norm := np.linalg.norm(total := own.sum(axis=0))) > 0:
                centres[i] = total / norm
    return centres


def scan(query: np.ndarray, candidates: np.ndarray, k: int, block: int = 16, error: float = 2.1) -> np.ndarray:
    """Indexes of the candidates that may be among the ``k`` nearest; all are rotated unit vectors."""
    dims, survivors, distances = len(query), [], []
    best = np.empty(0)
    edges = [0, *range(min(64, len(candidates)), len(candidates), 1024), len(candidates)]  # a few set the first limit
    for start, end in zip(edges, edges[1:]):
        alive = np.arange(start, end)
        so_far = np.zeros(len(alive))
        limit = np.partition(best, k - 1)[k - 1] if len(best) >= k else math.inf
        for low in range(0, dims, block):
            high = min(low + block, dims)
            so_far += ((candidates[alive, low:high] - query[low:high]) ** 2).sum(axis=1)
            # The last block has seen everything: what stays within the limit is kept.
            slack = (1 + error / math.sqrt(high)) ** 2 * high / dims if high < dims else 1 + 1e-9
            near = so_far <= limit * slack + 1e-12
            alive, so_far = alive[near], so_far[near]
        survivors.append(alive)
        distances.append(so_far)
        best = np.sort(np.concatenate([best, so_far]))[:k]
    found, so_far = np.concatenate(survivors), np.concatenate(distances)
    # Only what ties with the last of the k or beats it goes on to exact scores.
    return found[so_far <= best[-1] * (1 + 1e-9) + 1e-12] if len(best) else found


def nearest(vectors: DataFrame, is_query: Column, k: int = 5, share: float = 0.75, block_rows: int = 20_000) -> DataFrame:
    """The ``k`` nearest rows of ``vectors`` (vec_id, embedding) to each row that ``is_query`` selects.

    Returns query_id, rank, vec_id and score, the cosine of the original
    vectors; equal scores go by vec_id. Unusable vectors (see ``usable``), rows
    without an id and vectors of another length than most take no part. With
    fewer than ``k`` other rows all are returned; without any, nothing is.

    Each query scans the nearest ``share`` of the lists, and more until they
    hold ``k`` others. Equal vectors are searched as one, with only the ids that
    can be returned. A list beyond ``block_rows``, and the queries to it, are
    cut into blocks that are compared in separate tasks.
    """
    rows = vectors.where(usable(F.col("embedding")) & F.col("vec_id").isNotNull()).select("vec_id", "embedding").distinct()
    rows = stored(rows, "neighbour-vectors")
    usual = rows.groupBy(F.size("embedding").alias("dims")).count().orderBy(F.desc("count"), "dims").first()
    if usual is None:
        return rows.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows = rows.where(F.size("embedding") == usual.dims)
    # The limit applies before the shuffle, so a vector that most rows share stays small.
    place = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    classes = rows.withColumn("_n", place).where(F.col("_n") <= k + 1)
    classes = stored(classes.groupBy("embedding").agg(F.collect_list("vec_id").alias("ids")), "neighbour-classes")

    centres = fit_centres(classes.select("embedding"), min(4096, max(1, round(math.sqrt(classes.count()) / 2))))
    turn = np.linalg.qr(np.random.default_rng(11).normal(size=(usual.dims, usual.dims)))[0]

    @F.pandas_udf("int")
    def home(embeddings: pd.Series) -> pd.Series:
        return pd.Series((_units(embeddings)[1] @ centres.T).argmax(axis=1))

    index = stored(classes.withColumn("list", home("embedding")), "neighbour-index")
    # One row per list, of which there are 4096 at most.
    sizes = {r.list: (r.n, r.ids) for r in index.groupBy("list").agg(F.count(F.lit(1)).alias("n"), F.sum(F.size("ids")).alias("ids")).collect()}
    ids = np.array([sizes.get(i, (0, 0))[1] for i in range(len(centres))])
    probes = math.ceil(share * len(centres))

    @F.pandas_udf("array<int>")
    def nearest_lists(embeddings: pd.Series) -> pd.Series:
        order = (-(_units(embeddings)[1] @ centres.T)).argsort(axis=1, kind="stable")
        enough = (ids[order].cumsum(axis=1) <= k).sum(axis=1) + 1
        return pd.Series([o[: max(probes, n)] for o, n in zip(order, enough)])

    queries = rows.where(is_query).select(F.col("vec_id").alias("query_id"), "embedding")
    asked = stored(queries.withColumn("list", F.explode(nearest_lists("embedding"))), "neighbour-queries")
    blocks = lambda n: math.ceil(n / block_rows)
    cuts = {r.list: (blocks(sizes[r.list][0]), blocks(r["count"])) for r in asked.groupBy("list").count().collect() if r.list in sizes}
    if not cuts:
        return rows.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    shape = [(i, a, b) for i, (a, b) in cuts.items()]
    plan = lambda: F.broadcast(rows.sparkSession.createDataFrame(shape, "list int, parts int, turns int"))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    mine = lambda n, key: F.pmod(F.xxhash64(key), F.col(n)).cast("int")
    left = asked.join(plan(), "list").withColumn("turn", mine("turns", "query_id")).withColumn("part", every("parts"))
    right = index.join(plan(), "list").withColumn("part", mine("parts", "embedding")).withColumn("turn", every("turns"))

    def compare(asking: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(asking) and len(held):
            (raw_q, unit_q), (raw, unit) = _units(asking.embedding), _units(held.embedding)
            unit_q, unit, norms = unit_q @ turn, unit @ turn, np.sqrt((raw * raw).sum(axis=1))
            members = [np.sort(x) for x in held.ids]
            for query, q, u in zip(asking.query_id, raw_q, unit_q):
                near = scan(u, unit, k + 1)
                scores = (raw[near] * q).sum(axis=1) / (norms[near] * math.sqrt((q * q).sum()))
                top = sorted((-s, v) for s, i in zip(scores, near) for v in members[i] if v != query)[:k]
                found += [(query, v, -s) for s, v in top]
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    key = ["list", "part", "turn"]
    found = left.groupBy(*key).cogroup(right.groupBy(*key)).applyInPandas(compare, FOUND)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest embeddings to every fiftieth one."""
    return nearest(corpus_table(spark, root, "embeddings"), F.col("vec_id") % 50 == 0)

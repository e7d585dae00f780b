"""Hard negatives by angular triangle filtering.

Every vector is stored with its length and its angles to a few reference
directions. The angle between two vectors is at least the difference of their
angles to any reference and at most their sum, which gives an interval for the
cosine and, times both lengths, for the score. Only rows whose interval reaches
into the wanted window of scores have their exact score computed.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pedalytics.llm.tables import corpus_table, stored
from pedalytics.llm.vectors import equal_vectors, exact_products, squared_length, whole_vectors

RESULT = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def unit_rows(points: list | pd.Series) -> tuple[np.ndarray, np.ndarray]:
    """The points scaled to length one (zero stays zero), and their lengths."""
    raw = np.array([np.asarray(p, float) for p in points])
    lengths = np.sqrt((raw * raw).sum(axis=1))
    return raw / np.where(lengths > 0, lengths, 1)[:, None], lengths


def score_bounds(angles: np.ndarray, length: float, other_angles: np.ndarray, other_lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The least and the largest score that one vector can have with each of the others.

    Angles from arc cosines are good to about 1e-8, so they get some slack, as do the products.
    """
    least = np.abs(other_angles - angles).max(axis=1) - 1e-7
    total = other_angles + angles
    most = np.minimum(total, 2 * math.pi - total).min(axis=1) + 1e-7
    lengths = length * other_lengths
    slack = 1 + 1e-9 * lengths
    return np.cos(np.minimum(most, math.pi)) * lengths - slack, np.cos(np.maximum(least, 0)) * lengths + slack


def at_least(values: np.ndarray, count: int) -> float:
    """A value that ``count`` of ``values`` reach, or minus infinity."""
    return np.partition(values, -count)[-count] if len(values) >= count else -math.inf


def best_ids(scores: np.ndarray, members: list, count: int, without: int) -> list[tuple[int, int]]:
    """The first ``count`` (score, id) by falling score and rising id, ``without`` left out."""
    limit = at_least(scores, count + 1)  # one of these vectors may belong to ``without`` alone
    top = sorted((-scores[i], v) for i in np.flatnonzero(scores >= limit) for v in members[i] if v != without)
    return [(-s, v) for s, v in top[:count]]


def hard_negatives(
    vectors: DataFrame, label: Column, is_anchor: Column, positives: int = 5, negatives: int = 10, window: tuple[int, int] = (30, 90),
    scale: int = 256, references: int = 8, block_rows: int = 20_000, anchor_rows: int = 2_000,
) -> DataFrame:
    """Rows of other labels that score high with an anchor, but clearly below its positives.

    Components of ``vectors`` (vec_id, embedding) become floor(scale * x), and
    the score of two rows is their inner product. An anchor's positives are its
    ``positives`` best other rows of the same ``label``. For each, the first
    ``negatives`` rows of other labels are returned whose score is within
    ``window``, in percent of the positive's score. Ties go to the smaller id;
    with fewer rows all are returned, without any, nothing is. See
    ``whole_vectors`` for rows that take no part; rows without a label don't
    either. Repeated rows count once. Other columns are ignored.

    Anchors and rows are cut into blocks that are compared in separate tasks.
    """
    spark = vectors.sparkSession
    rows = whole_vectors(vectors, scale, label.alias("label"), is_anchor.alias("asks")).where("label IS NOT NULL")
    classes = stored(equal_vectors(rows, ["label", "point"], max(positives, negatives) + 1), "negatives-rows")
    largest, count = classes.agg(F.max(squared_length()), F.count(F.lit(1))).first()
    if largest is None:
        return spark.createDataFrame([], RESULT)
    some = classes.where(squared_length() > 0).orderBy(F.xxhash64("point"), "point", "label").limit(references).collect()
    directions = unit_rows([r.point for r in some])[0] if some else np.eye(1, len(classes.first().point))

    @F.pandas_udf("struct<angles:array<double>,length:double>")
    def seen_from(points: pd.Series) -> pd.DataFrame:
        units, lengths = unit_rows(points)
        return pd.DataFrame({"angles": list(np.arccos(np.clip(units @ directions.T, -1, 1))), "length": lengths})

    anchors = rows.where("asks").select(F.col("vec_id").alias("anchor_id"), "label", "point").distinct()
    anchors = stored(anchors.withColumn("at", seen_from("point")).select("anchor_id", "label", "point", "at.*"), "negatives-anchors")
    parts, turns = math.ceil(count / block_rows), math.ceil(anchors.count() / anchor_rows)
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    block = lambda n, *key: F.pmod(F.xxhash64(*key), F.lit(n)).cast("int")
    held = classes.withColumn("at", seen_from("point")).select("label", "point", "ids", "at.*", block(parts, "point", "label").alias("part"))
    held = stored(held, "negatives-angles")

    def compare(asking: DataFrame, solve, schema: str) -> DataFrame:
        def both(asking: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
            found = []
            if len(asking) and len(held):
                points, angles = np.stack(held.point), np.stack(held.angles)
                lengths, labels, members = held.length.to_numpy(), held.label.to_numpy(), held.ids.to_numpy()
                for a in asking.itertuples():
                    low, high = score_bounds(np.asarray(a.angles), a.length, angles, lengths)
                    scored = lambda which: exact_products(points[which], np.asarray(a.point)[None], largest)[:, 0]
                    found += solve(a, labels == a.label, low, high, scored, members)
            return pd.DataFrame(found, columns=[c.split()[0] for c in schema.split(", ")])

        left = asking.withColumn("turn", block(turns, "anchor_id")).withColumn("part", every(parts))
        right = held.withColumn("turn", every(turns))
        return left.groupBy("part", "turn").cogroup(right.groupBy("part", "turn")).applyInPandas(both, schema)

    def find_positives(a, same, low, high, scored, members) -> list[tuple]:
        near = np.flatnonzero(same)
        near = near[high[near] >= at_least(low[near], positives + 1)]
        return [(a.anchor_id, v, int(s)) for s, v in best_ids(scored(near), members[near], positives, a.anchor_id)] if len(near) else []

    def find_negatives(a, same, low, high, scored, members) -> list[tuple]:
        windows = [(v, s, -(-window[0] * s // 100), window[1] * s // 100) for v, s in zip(a.positives.tolist(), a.scores.tolist())]
        wanted = np.zeros(len(same), bool)
        for _, _, least, most in windows:
            surely = ~same & (low >= least) & (high <= most)
            wanted |= ~same & (low <= most) & (high >= max(least, at_least(low[surely], negatives + 1)))
        near = np.flatnonzero(wanted)
        scores, found = scored(near), []
        for positive, score, least, most in windows:
            inside = (scores >= least) & (scores <= most)
            best = best_ids(scores[inside], members[near[inside]], negatives, a.anchor_id)
            found += [(a.anchor_id, positive, score, v, int(s)) for s, v in best]
        return found

    def first(df: DataFrame, per: list[str], score: str, then: str, count: int) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy(*per).orderBy(F.desc(score), then))
        return df.withColumn("rank", rank).where(F.col("rank") <= count)

    close = compare(anchors, find_positives, "anchor_id long, positive_id long, score long")
    close = first(close, ["anchor_id"], "score", "positive_id", positives).groupBy("anchor_id").agg(F.collect_list(F.struct("positive_id", "score")).alias("p"))
    asking = anchors.join(close, "anchor_id").select(anchors.columns + [F.col("p.positive_id").alias("positives"), F.col("p.score").alias("scores")])
    asking = stored(asking, "negatives-positives")
    found = compare(asking, find_negatives, "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    best = first(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives)
    return best.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def hard_negative_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Hard negatives for every hundredth embedding; the label of every seventh is moved on by one."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(corpus_table(spark, root, "embeddings"), label, F.col("vec_id") % 100 == 0)

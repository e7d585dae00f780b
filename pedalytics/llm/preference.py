"""A quality score learned from pairs of documents (Bradley-Terry).

In every pair a good document is preferred to a bad one. The model gives each
document a strength ``w . x`` and is fitted by the logistic loss on the
difference of the two feature vectors. The preferred side is known, so no
intercept exists; a quantile of the strengths of all training documents, taken
at the share of bad ones among them, divides good from bad.
"""

from __future__ import annotations

from collections.abc import Iterator
from operator import eq
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalytics.llm.tables import corpus_table, stored

FEATURES = (
    "log_words", "mean_word", "same_as_previous", "distinct", "capital_words", "symbols",
    "shouts", "digits", "punctuation", "lone_symbols", "dup_lines", "line_words",
)


def _features(text: str | None) -> tuple[float, ...]:
    text = text or ""
    words, raw = text.split(), text.encode()
    n, size = max(len(words), 1), max(len(raw), 1)
    lines = [x for x in text.split("\n") if x]
    share = lambda chars: (len(raw) - len(raw.translate(None, chars))) / size
    return (
        np.log1p(len(words)), min(size / n, 40.0) / 10, sum(map(eq, words, words[1:])) / n,
        len(set(words)) / n, sum(map(str.isupper, words)) / n, share(b"#*$%&|<>") * 5,
        share(b"!?") * 5, share(b"0123456789") * 5, share(b".,;:") * 5, words.count("|") / n,
        1 - len(set(lines)) / max(len(lines), 1), np.log1p(n / max(len(lines), 1)),
    )


def text_features(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """The ``FEATURES`` of each whole text; a NULL text counts as empty."""
    for batch in texts:
        yield pd.Series([np.array(_features(t), "float32") for t in batch], dtype=object)


class Ranking(NamedTuple):
    """Feature weights and the strength that divides good from bad."""

    weights: list[float]
    cutoff: float

    def score(self, features: Column) -> Column:
        """0 to 1; a half lies at the cutoff."""
        return 1 / (1 + F.exp(self.cutoff - strength(features, self.weights)))


def strength(features: Column, weights: list[float]) -> Column:
    products = F.zip_with(features, F.array(*map(F.lit, weights)), lambda x, w: x * w)
    return F.aggregate(products, F.lit(0.0), lambda a, b: a + b)


def value_at(values: DataFrame, place: int, bins: int = 1000) -> float:
    """The ``value`` with ``place`` others before it in order.

    Each pass counts the values in equal steps of the range and goes on within
    the step that holds the place, so no task or driver holds more than the steps.
    """
    low, high = values.agg(F.min("value"), F.max("value")).first()
    while low < high:
        step = F.least(F.floor((F.col("value") - low) / (high - low) * bins), F.lit(bins - 1))
        inside = values.where(F.col("value").between(low, high)).groupBy(step.alias("step"))
        for r in inside.agg(F.count("value").alias("n"), F.min("value").alias("low"), F.max("value").alias("high")).orderBy("step").collect():
            if place < r.n:
                low, high = r.low, r.high
                break
            place -= r.n
    return low


def fit_ranking(
    labelled: DataFrame, max_rows: int = 20_000, pairs_per_row: int = 8, penalty: float = 1e-3, seed: int = 5
) -> Ranking:
    """Fit on ``labelled`` (doc_id, quality, features).

    The weights come from at most ``max_rows`` labelled rows of each kind, chosen
    by a hash of their ids; that bounds what the model fit holds in memory. The
    cutoff comes from all labelled rows: as many lie below it as are bad. If one kind is
    missing there is nothing to compare and every score is a half.
    """
    order = F.xxhash64(F.lit(seed), "doc_id")
    kinds = []
    for quality in (1, 0):
        rows = labelled.where(F.col("quality") == quality).orderBy(order, "doc_id", "features").limit(max_rows)
        kinds.append(np.array([r.features for r in rows.select("features").collect()], float))
    good, bad = kinds
    if not len(good) or not len(bad):
        return Ranking([0.0] * len(FEATURES), 0.0)
    scale = np.concatenate(kinds).std(axis=0) + 1e-6
    good, bad = good / scale, bad / scale
    rng, n = np.random.default_rng(seed), pairs_per_row * max(len(good), len(bad))
    step = good[rng.integers(len(good), size=n)] - bad[rng.integers(len(bad), size=n)]
    w = np.zeros(step.shape[1])
    for _ in range(30):  # Newton's method; the penalised loss is strictly convex
        wrong = 1 / (1 + np.exp(np.clip(step @ w, -500, 500)))
        gradient = penalty * w - step.T @ wrong / n
        curve = (step * (wrong * (1 - wrong))[:, None]).T @ step / n + penalty * np.eye(len(w))
        move = np.linalg.solve(curve, gradient)
        w -= move
        if np.abs(move).max() < 1e-6:
            break
    weights = (w / scale).tolist()
    judged = labelled.where("quality IN (0, 1)").select("quality", strength(F.col("features"), weights).alias("value"))
    judged = stored(judged, "quality-strengths")
    return Ranking(weights, value_at(judged, judged.where("quality = 0").count()))


def held_out() -> Column:
    """Documents whose labels the fit never sees: a third, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))


def _learn(known: DataFrame, labels: DataFrame) -> Ranking:
    seen = labels.where("quality IN (0, 1)").select("doc_id", "quality").where(~held_out())
    return fit_ranking(known.join(seen, "doc_id"))


def features_of(text: str) -> Column:
    return F.pandas_udf(text_features, "array<float>")(text)


def rank_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every row of ``docs`` (doc_id, text), learning from ``labels`` (doc_id, quality).

    Returns doc_id, held_out, score (0 to 1, higher is better) and predicted
    (1 if the score is at least a half). NULL and empty texts are scored as
    texts without words. Labels that are NULL or lack a document are ignored.
    Repeated rows get equal scores; an empty table gives no rows.
    """
    known = stored(docs.select("doc_id", features_of("text").alias("features")), "quality-features")
    score = _learn(known, labels).score(F.col("features"))
    scored = known.select("doc_id", held_out().alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` (doc_id, text and any others) that score a half or more."""
    known = stored(docs.select("doc_id", features_of("text").alias("features")), "quality-features")
    return docs.where(_learn(known, labels).score(features_of("text")) >= 0.5)


def score_quality(spark: SparkSession, root: str) -> DataFrame:
    """A quality score for every document."""
    return rank_quality(corpus_table(spark, root, "documents"), corpus_table(spark, root, "labels"))

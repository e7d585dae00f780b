"""Vectors of whole numbers, equal ones held once, and their exact products."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pedalytics.llm.tables import stored


def whole_vectors(vectors: DataFrame, scale: int, *also: Column) -> DataFrame:
    """vec_id, ``also`` and ``point``: floor(scale * x) of each component of ``embedding``, as array<long>.

    Rows without an id, NULL vectors, vectors with a NULL or non-finite
    component and vectors of another length than most are left out.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    sound = F.col("vec_id").isNotNull() & F.coalesce(F.forall("embedding", finite), F.lit(False))
    point = F.transform("embedding", lambda x: F.floor(F.lit(float(scale)) * x.cast("double")))
    rows = stored(vectors.where(sound).select("vec_id", *also, point.alias("point")), "whole-vectors")
    usual = rows.groupBy(F.size("point").alias("dims")).count().orderBy(F.desc("count"), "dims").first()
    return rows.where(F.size("point") == (usual.dims if usual else 0))


def equal_vectors(rows: DataFrame, by: list[str], keep: int) -> DataFrame:
    """One row for all that agree in ``by``, with ``ids``, their ``keep`` smallest ids.

    Among equal vectors the smaller id wins every tie, so no result of fewer
    than ``keep`` rows needs more. Ranks are limited before the shuffle, so a
    vector that most rows share stays small.
    """
    place = F.dense_rank().over(Window.partitionBy(*by).orderBy("vec_id"))
    return rows.withColumn("_place", place).where(F.col("_place") <= keep).groupBy(*by).agg(F.collect_set("vec_id").alias("ids"))


def squared_length() -> Column:
    return F.aggregate("point", F.lit(0.0), lambda total, x: total + x.cast("double") * x)


def exact_products(left: np.ndarray, right: np.ndarray, largest: float) -> np.ndarray:
    """Inner products of whole numbers; ``largest`` bounds every squared length.

    Doubles are exact, and much faster, while no sum can reach 2^53.
    """
    if largest < 2.0**53:
        return (left.astype(float) @ right.T.astype(float)).astype(np.int64)
    if largest >= 2.0**63:
        raise OverflowError("inner products of these vectors don't fit 64 bits")
    return left @ right.T

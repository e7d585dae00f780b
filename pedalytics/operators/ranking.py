"""Exact rank counts over a whole DataFrame without a global window.

``count_before`` gives every row, for one or more value columns, the number
of rows whose value sorts strictly before its own (smaller, or larger when
descending) and the total row count. Ties therefore share a count, which is
what score buckets such as ``1 + floor(5 * c / N)`` need.

The work is done on the table of distinct values with their multiplicity,
reduced with partial aggregation so that a value held by a third of all rows
is a single row. Several columns are ranked in one pass: their distinct
values are stacked into one table keyed by column. That table is
range-partitioned and checkpointed, so that every later use sees the same
partitions; each partition computes running sums over its own slice, and the
per-partition totals (a few rows per partition) are turned into offsets and
broadcast back. Rows then pick up their counts with equi-joins on the values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pedalytics.session import checkpoint_root


def _common_key_type(df: DataFrame, columns: list[str]) -> str:
    kinds = [df.schema[c].dataType for c in columns]
    if any(isinstance(k, (T.FloatType, T.DoubleType)) for k in kinds):
        return "double"
    scale = max((k.scale for k in kinds if isinstance(k, T.DecimalType)), default=0)
    return f"decimal(38,{scale})"


def count_before(
    df: DataFrame,
    value: str | None = None,
    out: str | None = None,
    total: str | None = None,
    descending: bool = False,
    num_partitions: int | None = None,
    specs: list[tuple[str, str, bool]] | None = None,
) -> DataFrame:
    """Append counts of rows with a value strictly before each row's value.

    Either name one ``value`` column with its ``out`` column (and
    ``descending``), or pass ``specs`` as (value, out, descending) triples to
    rank several numeric columns at once. NULL values get NULL counts and are
    not counted. ``total``, when given, names a column holding the number of
    rows with a non-NULL value in the first ranked column.
    """
    specs = specs or [(value, out, descending)]
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    key_type = _common_key_type(df, [v for v, _, _ in specs])

    def key_of(v: str, desc: bool):
        k = F.col(v).cast(key_type)
        return -k if desc else k

    stacked = None
    for i, (v, _, desc) in enumerate(specs):
        part = df.where(F.col(v).isNotNull()).select(F.lit(i).alias("_rk_m"), key_of(v, desc).alias("_rk_key"))
        stacked = part if stacked is None else stacked.unionByName(part)
    values = stacked.groupBy("_rk_m", "_rk_key").agg(F.count(F.lit(1)).alias("_rk_n"))
    # range bounds are sampled per exchange: fix one partitioning for both uses below
    checkpoint_root(spark)
    ranged = (
        values.repartitionByRange(n, "_rk_m", "_rk_key").checkpoint().withColumn("_rk_part", F.spark_partition_id())
    )
    inside = Window.partitionBy("_rk_part", "_rk_m").orderBy("_rk_key").rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("_rk_local", F.coalesce(F.sum("_rk_n").over(inside), F.lit(0)))
    sizes = ranged.groupBy("_rk_part", "_rk_m").agg(F.sum("_rk_n").alias("_rk_size"))
    # a few rows per range partition
    per_column = Window.partitionBy("_rk_m")
    offsets = sizes.select(
        "_rk_part",
        "_rk_m",
        F.coalesce(
            F.sum("_rk_size").over(per_column.orderBy("_rk_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_rk_offset"),
        F.sum("_rk_size").over(per_column).alias("_rk_total"),
    )
    counted = local.join(F.broadcast(offsets), ["_rk_part", "_rk_m"]).select(
        "_rk_m",
        "_rk_key",
        (F.col("_rk_offset") + F.col("_rk_local")).cast("long").alias("_rk_c"),
        F.col("_rk_total").cast("long").alias("_rk_total"),
    )
    result = df
    for i, (v, o, desc) in enumerate(specs):
        mine = counted.where(F.col("_rk_m") == i).select(
            F.col("_rk_key").alias(f"_rk_k{i}"),
            F.col("_rk_c").alias(o),
            F.col("_rk_total").alias(f"_rk_t{i}"),
        )
        result = result.withColumn(f"_rk_k{i}", key_of(v, desc)).join(mine, f"_rk_k{i}", "left").drop(f"_rk_k{i}")
    if total:
        result = result.withColumnRenamed("_rk_t0", total)
    return result.drop(*[f"_rk_t{i}" for i in range(len(specs)) if not (total and i == 0)])

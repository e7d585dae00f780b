"""Running totals per key that no single task has to walk through.

A window over a key sends all of its rows to one task, however many there are.
Here the rows are range-partitioned by key and order, so a large key spreads over
many partitions. Each adds up its own rows, and the totals of a key's earlier
partitions, one row each, are added on top.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pedalytics.operators.numbering import partitions_for
from pedalytics.session import new_run_folder

_TIE, _PART, _POS, _EARLIER = "_rt_tie", "_rt_part", "_rt_pos", "_rt_earlier"


def total_before(
    df: DataFrame, keys: list[str], order_by: list[Column], value: str, out: str, num_partitions: int | None = None
) -> DataFrame:
    """Append ``out``, the sum of ``value`` over the rows of the same ``keys`` that come before this one.

    Rows that tie on ``order_by`` follow each other in some fixed order. Keys
    may not be NULL; NULL values count as 0. The sorted rows are written once,
    since sampled range bounds could differ between two evaluations.
    """
    spark = df.sparkSession
    order = [*[F.col(k).asc() for k in keys], *order_by, F.col(_TIE).asc()]
    keyed = df.withColumn(_TIE, F.monotonically_increasing_id())
    ranged = keyed.repartitionByRange(num_partitions or partitions_for(df), *order).sortWithinPartitions(*order)
    path = new_run_folder(spark, "running-totals")
    ranged.drop(_TIE).withColumns({_PART: F.spark_partition_id(), _POS: F.monotonically_increasing_id()}).write.parquet(path)
    ranged = spark.read.parquet(path)

    before = lambda w: w.rowsBetween(Window.unboundedPreceding, -1)
    sums = ranged.groupBy(_PART, *keys).agg(F.sum(value).alias("_rt_sum"))
    earlier = F.coalesce(F.sum("_rt_sum").over(before(Window.partitionBy(*keys).orderBy(_PART))), F.lit(0))
    inside = F.coalesce(F.sum(value).over(before(Window.partitionBy(_PART, *keys).orderBy(_POS))), F.lit(0))
    return (
        ranged.withColumn(out, inside)
        .join(sums.select(_PART, *keys, earlier.alias(_EARLIER)), [_PART, *keys])
        .withColumn(out, F.col(out) + F.col(_EARLIER))
        .select(*df.columns, out)
    )

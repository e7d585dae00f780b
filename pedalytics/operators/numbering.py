"""Gap-free numbering of a whole DataFrame in a given order, without one task.

``ROW_NUMBER() OVER (ORDER BY ...)`` with no partition makes Spark move every
row into a single task. Here the rows are range-partitioned on the ordering
columns plus a per-row tie breaker, so even a key holding a third of all rows
is split across partitions. Each partition is sorted, rows are counted per
partition (a table with one row per partition), the running offsets of that
small table are broadcast back, and each row's number is its partition's
offset plus its position inside the partition.

The sorted rows are written once, with their partition and position, below the
session's shared checkpoint folder. Range bounds are sampled per exchange, so
two evaluations could cut the partitions differently; sizes and numbers both
come from the one written copy, also when an executor is lost and work is
redone. Counting reads the partition column alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pedalytics.session import new_run_folder

_TIE, _PART, _POS, _OFFSET = "_nb_tie", "_nb_part", "_nb_pos", "_nb_offset"
ROWS_PER_PARTITION = 2_000_000


def partitions_for(df: DataFrame) -> int:
    """One partition per core, or more to hold at most about ``ROWS_PER_PARTITION`` rows each.

    Counting the rows reads no columns.
    """
    return max(df.sparkSession.sparkContext.defaultParallelism, -(-df.count() // ROWS_PER_PARTITION))


def number_rows(
    df: DataFrame,
    order_by: list[Column],
    id_col: str = "row_id",
    num_partitions: int | None = None,
) -> DataFrame:
    """Append ``id_col`` numbering all rows 1..N in ``order_by`` order.

    Rows that tie on ``order_by`` get consecutive numbers in an unspecified
    but stable order. The range-sorted rows are written when this function is
    called; the returned DataFrame reads that copy. ``num_partitions`` follows
    the size of ``df`` unless given.
    """
    spark = df.sparkSession
    keyed = df.withColumn(_TIE, F.monotonically_increasing_id())
    sort_cols = [*order_by, F.col(_TIE).asc()]
    ranged = keyed.repartitionByRange(num_partitions or partitions_for(df), *sort_cols).sortWithinPartitions(*sort_cols)
    part = F.spark_partition_id()
    position = F.monotonically_increasing_id() - F.shiftleft(part.cast("long"), 33)
    path = new_run_folder(spark, "numbering")
    ranged.drop(_TIE).withColumns({_PART: part, _POS: position}).write.parquet(path)
    ranged = spark.read.parquet(path)
    sizes = ranged.groupBy(_PART).agg(F.count(F.lit(1)).alias("_nb_rows"))
    # One row per partition: the running sum runs over that many rows.
    offsets = sizes.select(
        _PART,
        F.coalesce(
            F.sum("_nb_rows").over(
                Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias(_OFFSET),
    )
    numbered = ranged.join(F.broadcast(offsets), _PART).withColumn(
        id_col, (F.col(_OFFSET) + F.col(_POS) + 1).cast("long")
    )
    return numbered.drop(_PART, _POS, _OFFSET)

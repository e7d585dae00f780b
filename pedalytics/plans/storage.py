"""Layouts of the sales fact that let later queries read or move less of it.

``clustered_sales_fact`` cuts the fact into boxes over date, product and customer,
one file each, so a filter on any of the three skips most files by their
smallest and largest values. ``bucketed_gold_star`` deals fact and customers into
the same buckets by customer, so joining them moves no rows.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalytics.operators.numbering import number_rows
from pedalytics.plans import gold
from pedalytics.session import new_run_folder

ROWS_PER_FILE = 2_000_000
CLUSTERED_BY = ["TransactionDate", "ProductKey", "CustomerKey"]


# ---------------------------------------------------------------- clustering


def _place(df: DataFrame, column: str) -> Column:
    """The value as a whole number, NULL lowest, with a hash behind it that tells equal values apart.

    So a value on many rows can be cut like any other.
    """
    value = F.unix_date(column) if df.schema[column].dataType.typeName() == "date" else F.col(column)
    return F.coalesce(value.cast("long"), F.lit(-1)) * 65536 + F.shiftrightunsigned(F.xxhash64(*df.columns), 48)


def box_numbers(df: DataFrame, columns: list[str], cuts: int) -> DataFrame:
    """Append ``_box``, from 0 to ``cuts`` ** len(columns) - 1; each box holds about as many rows.

    All rows are cut by the first column, each of these slices by the second and
    so on. The cut points are approximate quantiles, ``cuts`` - 1 for each slice.
    """
    boxed = df.withColumn("_box", F.lit(0))
    shares = [i / cuts for i in range(1, cuts)]
    for column in columns:
        placed = boxed.withColumn("_place", _place(df, column))
        points = placed.groupBy("_box").agg(F.percentile_approx("_place", shares, 100 * cuts).alias("_points"))
        slice_ = F.size(F.filter("_points", lambda p: p < F.col("_place")))
        # One row per box; joined by shuffle, all rows of a box would meet in one task.
        boxed = placed.join(F.broadcast(points), "_box").withColumn("_box", F.col("_box") * cuts + slice_).select(*df.columns, "_box")
    return boxed


def write_clustered(df: DataFrame, columns: list[str], path: str, least_files: int = 64) -> None:
    """Write ``df`` as one file for each box over ``columns``, at least ``least_files`` and more as the rows grow."""
    files, cuts = max(least_files, -(-df.count() // ROWS_PER_FILE)), 1
    while cuts ** len(columns) < files:
        cuts += 1
    boxed = box_numbers(df, columns, cuts).repartitionById(cuts ** len(columns), F.col("_box"))
    boxed.sortWithinPartitions(*columns).drop("_box").write.parquet(path)


def share_read(stored: DataFrame, column: str) -> DataFrame:
    """Of the files behind ``stored``, the share that a filter on one value of ``column`` has to read, on average.

    A file is read for each value between its smallest and its largest. Counting
    the values between both, file by file, avoids comparing every value with every file.
    """
    files = stored.groupBy("_metadata.file_path").agg(F.count(F.lit(1)).alias("n"), F.min(column).alias("low"), F.max(column).alias("high"))
    values = number_rows(stored.where(F.col(column).isNotNull()).select(column).distinct(), [F.col(column)], "number")
    number = lambda end: values.select(F.col(column).alias(end), F.col("number").alias(f"{end}_number"))
    spans = files.join(number("low"), "low", "left").join(number("high"), "high", "left")
    total = values.agg(F.count(F.lit(1))).scalar()
    return spans.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("rows"), F.count(F.lit(1)).alias("files"),
        (F.sum(F.col("high_number") - F.col("low_number") + 1) / F.count(F.lit(1)) / total).alias("share_read"),
    ).select(F.lit(column).alias("column_name"), "rows", "files", "share_read")


# ---------------------------------------------------------------- buckets


def save_bucketed(df: DataFrame, table: str, path: str, key: str, buckets: int) -> None:
    """Store ``df`` at ``path`` in ``buckets`` by ``key``, one file each, and register it as ``table``.

    A table of that name is replaced once the new one is complete; its files
    stay. Rows without a key belong to one bucket but are written by many tasks.
    """
    spark, fresh = df.sparkSession, f"{table}_{uuid.uuid4().hex}"
    spread = F.coalesce(F.col(key), -1 - F.pmod(F.xxhash64(*df.columns), F.lit(buckets)))
    dealt = df.repartition(buckets, spread).sortWithinPartitions(key)
    dealt.write.bucketBy(buckets, key).sortBy(key).option("path", path).saveAsTable(fresh)
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    spark.sql(f"ALTER TABLE {fresh} RENAME TO {table}")


def bucket_report(spark: SparkSession, tables: list[str], key: str) -> DataFrame:
    """Rows of both bucketed ``tables``, keys that aren't in the same single bucket of each, and rows with a partner."""
    bucket = F.regexp_extract("_metadata.file_name", r"_(\d+)(?:\..*)?$", 1).cast("int")
    keyed = [spark.table(t).where(F.col(key).isNotNull()).select(key, bucket.alias("bucket")) for t in tables]
    split = reduce(DataFrame.unionByName, keyed).groupBy(key).agg(F.min("bucket").alias("a"), F.max("bucket").alias("b"))
    parts = []
    for table, other in zip(tables, reversed(tables)):
        there = spark.table(other).select(key).withColumn("_there", F.lit(True)).dropDuplicates([key])
        joined = spark.table(table).select(key).join(there.hint("merge"), key, "left")
        parts.append(joined.agg(F.count(F.lit(1)).alias("rows"), F.count("_there").alias("matched_rows")).select(
            F.lit(table.split(".")[-1]).alias("table_name"), "rows", split.agg(F.count_if(F.col("a") != F.col("b"))).scalar().alias("split_keys"), "matched_rows"
        ))
    return reduce(DataFrame.unionByName, parts)


# ---------------------------------------------------------------- jobs


def clustered_sales_fact(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the fact clustered by date, product and customer and report how much a filter on each has to read."""
    path = out or f"{new_run_folder(spark, 'clustered-fact')}/fact_sales"
    write_clustered(gold.gold_sales_fact(spark, root), CLUSTERED_BY, path)
    stored = spark.read.parquet(path)
    return reduce(DataFrame.unionByName, [share_read(stored, column) for column in CLUSTERED_BY])


def bucketed_gold_star(
    spark: SparkSession, root: str, out: str | None = None, namespace: str = "gold_by_customer", buckets: int | None = None
) -> DataFrame:
    """Store the fact and the customers in buckets by customer, as tables of ``namespace``."""
    path = (out or new_run_folder(spark, "bucketed-star")).rstrip("/")
    fact = gold.gold_sales_fact(spark, root)
    buckets = buckets or max(spark.sparkContext.defaultParallelism, -(-fact.count() // ROWS_PER_FILE))
    stars = {"fact_sales": fact, "dim_customers": gold.gold_customers_dim(spark, root)}
    gold.check_free(spark, list(stars), path, namespace, overwrite=True)
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {namespace} LOCATION '{path}/_namespace'")
    for name, df in stars.items():
        save_bucketed(df, f"{namespace}.{name}", f"{path}/{name}", "CustomerKey", buckets)
    return bucket_report(spark, [f"{namespace}.{name}" for name in stars], "CustomerKey")

"""The sales fact kept up to date load by load.

A rebuilt fact numbers all its rows anew, so a late line shifts the numbers
after it. Here a number, once given, stays with its row: each load appends its
own rows and goes on counting where the last one stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalytics.operators.numbering import number_rows
from pedalytics.plans.gold import FACT_COLUMNS, sales_ledger
from pedalytics.plans.orders import load_batches
from pedalytics.plans.silver import type_returns, type_sales
from pedalytics.session import new_run_folder
from pedalytics.sources.loads import LoadedTable
from pedalytics.sources.tables import RawTables

LINEAGE = ["SourceFile", "LoadedAt"]


def append_loads(spark: SparkSession, table_root: str, ledger: DataFrame) -> None:
    """Append the rows of ``ledger`` (with ``LINEAGE``) that are new to the fact at ``table_root``.

    They are numbered by load date, then transaction date, then product, NULLs
    first. The highest number so far is in the last part, so no other is read.
    """
    table = LoadedTable(spark, table_root)
    rows = table.unapplied(ledger)
    if rows.isEmpty():
        return
    parts = table.parts()
    last = spark.read.parquet(parts[-1].folder).agg(F.max("SalesFactID")).first()[0] if parts else 0
    order = [F.col(c).asc_nulls_first() for c in ("load_date", "TransactionDate", "ProductKey")]
    numbered = number_rows(rows.withColumn("load_date", F.to_date("LoadedAt")), order, "SalesFactID")
    numbered = numbered.withColumn("SalesFactID", F.col("SalesFactID") + last)
    table.add(numbered.select(*FACT_COLUMNS, "load_date"), rows)


def read_fact(spark: SparkSession, table_root: str) -> DataFrame:
    return spark.read.parquet(*[p.folder for p in LoadedTable(spark, table_root).parts()])


def dated_ledger(tables: RawTables) -> DataFrame:
    """Purchases and returns with the file they came from and when it landed."""
    return sales_ledger(
        type_sales(tables.order_lines, keep_lineage=True), type_returns(tables.product_returns, keep_lineage=True), LINEAGE
    )


def append_sales_fact_loads(
    spark: SparkSession, root: str, table_root: str | None = None, batches: int = 3
) -> DataFrame:
    """Append all loads in date order, in ``batches`` runs, and read the fact."""
    target = table_root or new_run_folder(spark, "sales_fact_loads")
    ledger, load_date = dated_ledger(RawTables(spark, root)), F.to_date("LoadedAt")
    for first, last in load_batches(ledger, batches):
        append_loads(spark, target, ledger.where(load_date.between(F.lit(first), F.lit(last))))
    return read_fact(spark, target)

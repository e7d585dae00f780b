"""Silver layer: type the raw tables and write each as Parquet once.

Typing never filters, cleans or deduplicates: exact repeats, re-landed copies
and orphans all stay. Dates are parsed from ``M/d/yyyy`` (invalid give NULL),
the calendar gains month and year numbers and customers gain a full name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalytics import schemas
from pedalytics.functions import parse_mdy
from pedalytics.session import new_run_folder
from pedalytics.sources.sinks import WriteReport, data_files, merge_files, write_once
from pedalytics.sources.tables import RawTables


def _cast_to(df: DataFrame, schema) -> DataFrame:
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def type_sales(raw: DataFrame, keep_lineage: bool = False) -> DataFrame:
    """Typed sales lines: both dates parsed, every other value unchanged."""
    cols = [
        parse_mdy("OrderDate").alias("OrderDate"),
        parse_mdy("StockDate").alias("StockDate"),
        F.col("OrderNumber").cast("string").alias("OrderNumber"),
        F.col("ProductKey").cast("bigint").alias("ProductKey"),
        F.col("CustomerKey").cast("bigint").alias("CustomerKey"),
        F.col("TerritoryKey").cast("int").alias("TerritoryKey"),
        F.col("OrderLineItem").cast("int").alias("OrderLineItem"),
        F.col("OrderQuantity").cast("int").alias("OrderQuantity"),
    ]
    if keep_lineage:
        cols += [F.col("SourceFile"), F.col("LoadedAt").cast("timestamp_ntz").alias("LoadedAt")]
    return raw.select(cols)


def type_returns(raw: DataFrame, keep_lineage: bool = False) -> DataFrame:
    """Typed return records, with or without their lineage columns."""
    return raw.select(
        parse_mdy("ReturnDate").alias("ReturnDate"),
        F.col("TerritoryKey").cast("int").alias("TerritoryKey"),
        F.col("ProductKey").cast("bigint").alias("ProductKey"),
        F.col("ReturnQuantity").cast("int").alias("ReturnQuantity"),
        *([F.col("SourceFile"), F.col("LoadedAt").cast("timestamp_ntz").alias("LoadedAt")] if keep_lineage else []),
    )


def type_calendar(raw: DataFrame) -> DataFrame:
    """Calendar with the parsed date and its month and year numbers."""
    d = parse_mdy("Date")
    return raw.select(d.alias("Date")).select(
        "Date", F.month("Date").alias("Month"), F.year("Date").alias("Year")
    )


def type_customers(raw: DataFrame) -> DataFrame:
    """Customers with the birth date parsed and ``fullname`` appended.

    ``fullname`` joins prefix, first and last name with one space and skips
    NULL parts; text is kept exactly as stored (no trimming or recasing).
    """
    cols = []
    for f in schemas.RAW_CUSTOMERS.fields:
        if f.name == "BirthDate":
            cols.append(parse_mdy("BirthDate").alias("BirthDate"))
        else:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
    return raw.select(cols).withColumn(
        "fullname", F.concat_ws(" ", "Prefix", "FirstName", "LastName")
    )


def type_products(raw: DataFrame) -> DataFrame:
    return _cast_to(raw, schemas.PRODUCTS)


def type_categories(raw: DataFrame) -> DataFrame:
    return _cast_to(raw, schemas.PRODUCT_CATEGORIES)


def type_subcategories(raw: DataFrame) -> DataFrame:
    return _cast_to(raw, schemas.PRODUCT_SUBCATEGORIES)


def type_territories(raw: DataFrame) -> DataFrame:
    return _cast_to(raw, schemas.TERRITORIES)


# Silver table name -> (raw table, typing function)
SILVER_TABLES = {
    "calendar": ("calendar_days", type_calendar),
    "customers": ("customers", type_customers),
    "products": ("products", type_products),
    "product_categories": ("product_categories", type_categories),
    "product_subcategories": ("product_subcategories", type_subcategories),
    "territories": ("territories", type_territories),
    "returns": ("product_returns", type_returns),
    "sales": ("order_lines", type_sales),
}


# Rows per Silver output file: large tables are split into many files by the
# writing tasks and, within a task, at this many rows.
MAX_ROWS_PER_FILE = 2_000_000


def write_silver_table(
    df: DataFrame, silver_root: str, name: str, mode: str = "ignore", fmt: str = "parquet"
) -> WriteReport:
    """Write one Silver table below ``silver_root``; skipped if it exists."""
    return write_once(
        df, f"{silver_root.rstrip('/')}/{name}", mode=mode, fmt=fmt, max_records_per_file=MAX_ROWS_PER_FILE
    )


def build_silver(tables: RawTables, silver_root: str, mode: str = "ignore") -> dict[str, WriteReport]:
    """Type and write all eight Silver tables from one set of raw tables."""
    reports = {}
    for name, (raw_name, typer) in SILVER_TABLES.items():
        reports[name] = write_silver_table(typer(tables.table(raw_name)), silver_root, name, mode)
    return reports


def compact_table(spark: SparkSession, source: str, folder: str, target_bytes: int = 128 << 20) -> DataFrame:
    """Merge the files of a Silver table into a new folder and report what came of it."""
    merged = data_files(spark.read.parquet(merge_files(spark, source, folder, target_bytes)))
    before = data_files(spark.read.parquet(source)).agg(F.count(F.lit(1))).scalar()
    return merged.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows"),
        before.alias("files_before"),
        F.count(F.lit(1)).alias("files_after"),
        F.count_if(F.col("file_size") < target_bytes / 2).alias("undersized_files"),
        F.count_if(F.col("file_size") > 2 * target_bytes).alias("oversized_files"),
    )


def _silver_job(spark: SparkSession, root: str, name: str, silver_root: str | None) -> DataFrame:
    raw_name, typer = SILVER_TABLES[name]
    target_root = silver_root or new_run_folder(spark, "silver")
    report = write_silver_table(typer(RawTables(spark, root).table(raw_name)), target_root, name)
    return spark.read.parquet(report.path)


def silver_calendar(spark: SparkSession, root: str, silver_root: str | None = None) -> DataFrame:
    """Typed calendar (date, month, year), written once and read back."""
    return _silver_job(spark, root, "calendar", silver_root)


def silver_customers(spark: SparkSession, root: str, silver_root: str | None = None) -> DataFrame:
    """Typed customers with full name, written once and read back."""
    return _silver_job(spark, root, "customers", silver_root)


def silver_products(spark: SparkSession, root: str, silver_root: str | None = None) -> DataFrame:
    """The product catalogue as is, written once and read back."""
    return _silver_job(spark, root, "products", silver_root)


def silver_product_categories(spark: SparkSession, root: str, silver_root: str | None = None) -> DataFrame:
    return _silver_job(spark, root, "product_categories", silver_root)


def silver_product_subcategories(spark: SparkSession, root: str, silver_root: str | None = None) -> DataFrame:
    return _silver_job(spark, root, "product_subcategories", silver_root)


def silver_territories(spark: SparkSession, root: str, silver_root: str | None = None) -> DataFrame:
    return _silver_job(spark, root, "territories", silver_root)


def silver_returns(spark: SparkSession, root: str, silver_root: str | None = None) -> DataFrame:
    """Typed return records, repeats and orphans kept."""
    return _silver_job(spark, root, "returns", silver_root)

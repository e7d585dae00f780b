"""Access to the raw tables of one data set folder.

Each raw table is a Parquet file or folder named after the table under a
root folder, for example ``<root>/order_lines.parquet``. Reads pass the
declared schema, so no footer sampling or type inference takes place and a
file whose types drifted fails instead of silently changing the plan.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from pedalytics import schemas


class RawTables:
    """Lazy handles on the raw tables below ``root``."""

    def __init__(self, spark: SparkSession, root: str, suffix: str = ".parquet"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.suffix = suffix

    def path(self, name: str) -> str:
        return f"{self.root}/{name}{self.suffix}"

    def table(self, name: str) -> DataFrame:
        reader = self.spark.read
        schema = schemas.RAW_SCHEMAS.get(name)
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self.path(name))

    @cached_property
    def order_lines(self) -> DataFrame:
        return self.table("order_lines")

    @cached_property
    def product_returns(self) -> DataFrame:
        return self.table("product_returns")

    @cached_property
    def products(self) -> DataFrame:
        return self.table("products")

    @cached_property
    def product_categories(self) -> DataFrame:
        return self.table("product_categories")

    @cached_property
    def product_subcategories(self) -> DataFrame:
        return self.table("product_subcategories")

    @cached_property
    def territories(self) -> DataFrame:
        return self.table("territories")

    @cached_property
    def calendar_days(self) -> DataFrame:
        return self.table("calendar_days")

    @cached_property
    def customers(self) -> DataFrame:
        return self.table("customers")

    @cached_property
    def source_manifest(self) -> DataFrame:
        return self.table("source_manifest")

    def register_views(self, names: list[str] | None = None) -> list[str]:
        """Register raw tables as temporary views so they can be queried with SQL."""
        registered = []
        for name in names or list(schemas.RAW_SCHEMAS):
            self.table(name).createOrReplaceTempView(name)
            registered.append(name)
        return registered

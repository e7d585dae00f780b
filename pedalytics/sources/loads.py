"""Tables that grow load by load, with every load applied once.

A table is a set of Parquet folders, one per merge, and a log. The log holds,
per landed file, the latest ``LoadedAt`` applied and the folder its rows went
to. Rows are written first and logged after, so a merge that dies half way
leaves a folder that nobody reads, and the retry writes another.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from pedalytics.sources.sinks import path_exists


class LoadedTable:
    """The table below ``root``; its rows come from files named in ``SourceFile``, landed at ``LoadedAt``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.log_path = f"{self.root}/_applied_loads"

    def _log(self) -> DataFrame | None:
        return self.spark.read.parquet(self.log_path) if path_exists(self.spark, self.log_path) else None

    def parts(self) -> list[Row]:
        """version, whole and folder of each merge that counts, oldest first: the last whole copy and what came after."""
        log = self._log()
        if log is None:
            return []
        merges = sorted(log.select("version", "whole", "folder").distinct().collect())
        return merges[max((i for i, m in enumerate(merges) if m.whole), default=0) :]

    def unapplied(self, rows: DataFrame) -> DataFrame:
        """The ``rows`` that no earlier merge has applied."""
        log = self._log()
        if log is None:
            return rows
        applied = log.groupBy("SourceFile").agg(F.max("loaded_until").alias("_until"))
        new = F.col("_until").isNull() | (F.col("LoadedAt") > F.col("_until"))
        return rows.join(applied, "SourceFile", "left").where(new).select(rows.columns)

    def add(self, content: DataFrame, applied: DataFrame) -> int:
        """Write ``content``, log the loads of ``applied`` as done and return the new version."""
        loads = applied.groupBy("SourceFile").agg(F.max("LoadedAt").alias("loaded_until"))
        return self._write(content, loads, whole=False)

    def replace(self, content: DataFrame) -> int:
        """Let ``content`` stand for everything merged so far; earlier folders stay, unread."""
        loads = self._log().groupBy("SourceFile").agg(F.max("loaded_until").alias("loaded_until"))
        return self._write(content, loads, whole=True)

    def _write(self, content: DataFrame, loads: DataFrame, whole: bool) -> int:
        parts = self.parts()
        version = parts[-1].version + 1 if parts else 1
        folder = f"{self.root}/version={version:06d}-{uuid.uuid4().hex[:12]}"
        content.write.parquet(folder)
        named = {"version": F.lit(version), "whole": F.lit(whole), "folder": F.lit(folder)}
        loads.withColumns(named).write.mode("append").parquet(self.log_path)
        return version

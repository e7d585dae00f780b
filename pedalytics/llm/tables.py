"""Reading corpus tables and keeping intermediate results in the shared folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalytics.session import new_run_folder

#: A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def corpus_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One Parquet table below ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once to the shared working folder and read it back.

    Later steps then read a fixed copy that survives lost executors, instead
    of computing the rows again each time.
    """
    path = new_run_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_or_empty(name: str = "text") -> Column:
    return F.coalesce(F.col(name), F.lit(""))


def let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` evaluated once per row, however often it is used."""
    return F.transform(F.array(value), use)[0]

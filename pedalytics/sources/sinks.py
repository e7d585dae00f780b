"""Writes that count only once they are complete, sized output files and merged files.

Spark marks a finished write with a file named ``_SUCCESS``. A folder without
it comes from a write that broke off, so some of its files may be missing, or it
was left by a tool that sets no marker. Nothing here deletes data: a folder that
gives way to a new one is moved to ``_replaced`` beside it, which reads skip.
Moving a folder is a rename on HDFS and a copy within the store on object stores.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MARKER = "_SUCCESS"
OPEN_FOLDERS = 32


class UnfinishedWriteError(RuntimeError):
    """A folder exists, but nothing shows that the write behind it finished."""


@dataclass(frozen=True)
class WriteReport:
    """What a write did: the target path and whether data was written."""

    path: str
    written: bool

    @property
    def skipped(self) -> bool:
        return not self.written


def hadoop_path(spark: SparkSession, path: str):
    """``path`` and its (Hadoop-compatible) file system."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), found


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, found = hadoop_path(spark, path)
    return bool(fs.exists(found))


def is_finished(spark: SparkSession, path: str) -> bool:
    return path_exists(spark, f"{path}/{MARKER}")


def mark_finished(spark: SparkSession, path: str) -> None:
    fs, marker = hadoop_path(spark, f"{path}/{MARKER}")
    fs.create(marker, True).close()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Give the folder ``source`` the name ``target``, which must be free."""
    fs, old = hadoop_path(spark, source)
    new = hadoop_path(spark, target)[1]
    if fs.exists(new):
        raise FileExistsError(target)
    fs.mkdirs(new.getParent())
    if not fs.rename(old, new):
        raise OSError(f"cannot move {source} to {target}")


def beside(path: str, purpose: str) -> str:
    """A new, hidden place beside ``path`` that keeps its name."""
    parent, name = path.rstrip("/").rsplit("/", 1)
    return f"{parent}/_{purpose}/{uuid.uuid4().hex}/{name}"


def needs_writing(spark: SparkSession, path: str, mode: str) -> bool:
    """Whether a write in ``mode`` has anything to do at ``path``.

    ``errorifexists`` fails on any existing folder. ``ignore`` keeps a finished
    one and fails on an unfinished one, which may be another tool's. ``resume``,
    for folders that only this library writes, keeps a finished one and writes
    an unfinished one again. ``overwrite`` always writes.
    """
    if mode not in ("errorifexists", "ignore", "resume", "overwrite"):
        raise ValueError(f"unknown mode {mode}")
    if mode == "overwrite" or not path_exists(spark, path):
        return True
    if mode == "errorifexists":
        raise FileExistsError(f"{path} exists")
    if is_finished(spark, path):
        return False
    if mode == "ignore":
        raise UnfinishedWriteError(f"{path} has no {MARKER}; write it again or mark it as finished")
    return True


def install(spark: SparkSession, written: str, path: str) -> None:
    """Put the finished folder ``written`` in the place of whatever is at ``path``."""
    if path_exists(spark, path):
        move(spark, path, beside(path, "replaced"))
    move(spark, written, path)


@contextmanager
def open_folders(spark: SparkSession, most: int = OPEN_FOLDERS) -> Iterator[None]:
    """Let the tasks of a partitioned write keep up to ``most`` folders open at once.

    Otherwise each task first sorts its rows by folder, which holds all of them
    in memory. A task that meets more folders sorts only what is left.
    """
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting, None)
    spark.conf.set(setting, most)
    try:
        yield
    finally:
        spark.conf.unset(setting) if before is None else spark.conf.set(setting, before)


def write_folder(spark: SparkSession, path: str, mode: str, save: Callable[[str], None]) -> bool:
    """Let ``save`` write the folder ``path`` if ``needs_writing``; returns whether it did.

    Where something is there already, the new folder is written beside it and
    takes its place when complete, so a write that fails leaves the old one readable.
    """
    if not needs_writing(spark, path, mode):
        return False
    if not path_exists(spark, path):
        save(path)
    else:
        fresh = beside(path, "new")
        save(fresh)
        install(spark, fresh, path)
    return True


def write_once(
    df: DataFrame,
    path: str,
    mode: str = "ignore",
    partition_by: list[str] | None = None,
    max_records_per_file: int | None = None,
    compression: str = "snappy",
    fmt: str = "parquet",
) -> WriteReport:
    """Write ``df`` as Parquet unless a finished table is there already.

    ``mode`` is one of those of ``needs_writing``; pass ``"overwrite"`` to
    refresh. Output files are sized by Spark's own file-size settings plus an
    optional row cap per file, never by squeezing the table through one task.
    ``fmt`` names the data source (Parquet by default; a table format such as
    Delta works when its library is on the classpath).
    """

    def save(target: str) -> None:
        writer = df.write.format(fmt).option("compression", compression)
        if max_records_per_file:
            writer = writer.option("maxRecordsPerFile", max_records_per_file)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        with open_folders(df.sparkSession):
            writer.save(target)

    return WriteReport(path, written=write_folder(df.sparkSession, path, mode, save))


def read_table(spark: SparkSession, path: str, schema=None, fmt: str = "parquet") -> DataFrame:
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def data_files(df: DataFrame) -> DataFrame:
    """The files behind ``df`` that hold rows: file_path, file_size and rows ``n``."""
    return df.groupBy("_metadata.file_path", "_metadata.file_size").agg(F.count(F.lit(1)).alias("n"))


def merge_files(spark: SparkSession, source: str, folder: str, target_bytes: int) -> str:
    """Rewrite the Parquet table at ``source`` as files of about ``target_bytes``; returns where.

    The result goes to a new folder below ``folder``; ``source`` stays as it is,
    so readers can go on until the merge is done. Many small files take more
    room than the same rows together, so a first result of small files is merged
    once more by its own size.
    """
    path, count = source, None
    while True:
        rows = spark.read.parquet(path)
        size = data_files(rows).agg(F.coalesce(F.sum("file_size"), F.lit(0))).first()[0]
        if count == 1 or (count and size >= count * target_bytes * 0.7):
            return path
        wanted = max(1, round(size / target_bytes))
        count = min(wanted, count - 1) if count else wanted
        path = f"{folder.rstrip('/')}/{count}-files"
        rows.repartition(count).write.parquet(path)

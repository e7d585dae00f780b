"""Landing, Silver, publishing and partitioned writes."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pedalytics.plans import gold, silver
from pedalytics.session import new_run_folder
from pedalytics.sources.sinks import UnfinishedWriteError, open_folders, write_once
from pedalytics.sources.tables import RawTables

OPEN_WRITERS = "spark.sql.maxConcurrentOutputFileWriters"


def _local(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def test_write_once_skips_finished_tables_only(spark):
    base = new_run_folder(spark, "write_once_test")
    df = spark.range(5)
    assert write_once(df, f"{base}/t").written
    again = write_once(spark.range(50), f"{base}/t")
    assert again.skipped and spark.read.parquet(f"{base}/t").count() == 5
    os.makedirs(_local(f"{base}/empty"))
    with pytest.raises(UnfinishedWriteError):  # it may be another tool's
        write_once(df, f"{base}/empty")
    assert write_once(df, f"{base}/empty", mode="resume").written and spark.read.parquet(f"{base}/empty").count() == 5


def test_a_failed_overwrite_leaves_the_old_table(spark):
    path = f"{new_run_folder(spark, 'overwrite_test')}/t"
    write_once(spark.range(5), path)
    with pytest.raises(Exception):
        write_once(spark.range(9).select(F.raise_error(F.lit("made up")).alias("id")), path, mode="overwrite")
    assert spark.read.parquet(path).count() == 5
    write_once(spark.read.parquet(path).union(spark.range(2)), path, mode="overwrite")  # reads what it replaces
    assert spark.read.parquet(path).count() == 7


def test_publish_fails_on_existing_tables_unless_overwrite(spark, tiny):
    root = new_run_folder(spark, "gold_test")
    tables = {"dim_territories": lambda: gold.gold_territories_dim(spark, tiny)}
    counts = gold.publish_star(spark, tables, root, "gold_publish_test")
    assert counts.collect()[0].rows == 10
    with pytest.raises(gold.TableExistsError):
        gold.publish_star(spark, tables, new_run_folder(spark, "gold_test"), "gold_publish_test")
    broken = {"dim_territories": lambda: spark.range(3).select(F.raise_error(F.lit("made up")).alias("id"))}
    with pytest.raises(Exception, match="made up"):
        gold.publish_star(spark, broken, root, "gold_publish_test", mode="overwrite")
    assert spark.table("gold_publish_test.dim_territories").count() == 10
    gold.publish_star(spark, {"dim_territories": lambda: spark.range(3)}, root, "gold_publish_test", mode="overwrite")
    assert spark.table("gold_publish_test.dim_territories").count() == 3
    moved = new_run_folder(spark, "gold_test")
    gold.publish_star(spark, tables, moved, "gold_publish_test", mode="resume")
    assert os.path.isdir(_local(f"{root}/dim_territories")) and os.path.isdir(_local(f"{moved}/dim_territories"))


def test_fact_partitioned_by_year_prunes_partitions(spark, sf001):
    path = f"{new_run_folder(spark, 'fact_year_test')}/fact"
    fact = gold.gold_sales_fact(spark, sf001)
    gold.write_fact_by_year(fact, path)
    folders = sorted(d for d in os.listdir(_local(path)) if d.startswith("TransactionYear="))
    assert "TransactionYear=__HIVE_DEFAULT_PARTITION__" in folders
    back = spark.read.parquet(path)
    only = back.where(F.col("TransactionYear") == 2021)
    plan = only._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(TransactionYear" in plan and "(TransactionYear#" in plan
    assert only.count() == fact.where(F.year("TransactionDate") == 2021).count()
    assert back.drop("TransactionYear").exceptAll(fact).count() == 0
    assert fact.exceptAll(back.drop("TransactionYear")).count() == 0


def _break_off(folder: str) -> None:
    """Leave ``folder`` as a write that died while its files were published: no marker, one file short."""
    os.remove(f"{folder}/_SUCCESS")
    os.remove(min(glob.glob(f"{folder}/part-*")))


def _content(spark, base: str) -> dict[str, int]:
    """A hash of the rows of every Silver and Gold table, the fact's numbers left out."""
    found = {}
    for path in glob.glob(f"{_local(base)}/silver/[!_]*") + glob.glob(f"{_local(base)}/gold/[!_]*"):
        rows = spark.read.parquet(path).drop("SalesFactID")
        found["/".join(path.split("/")[-2:])] = rows.agg(F.sum(F.xxhash64(*rows.columns).cast("decimal(38,0)"))).first()[0]
    return found


def test_raw_tables_as_sql_views(spark, tiny):
    t = RawTables(spark, tiny)
    t.register_views(["products", "product_subcategories"])
    got = spark.sql(
        "SELECT COUNT(*) AS n FROM products p JOIN product_subcategories s USING (ProductSubcategoryKey)"
    ).first().n
    assert got == t.products.join(t.product_subcategories, "ProductSubcategoryKey").count()


def test_publishing_never_drops_a_managed_table(spark):
    spark.sql("CREATE NAMESPACE IF NOT EXISTS owned")
    spark.range(3).write.mode("overwrite").saveAsTable("owned.dim_x")
    with pytest.raises(gold.TableExistsError):
        gold.publish_star(spark, {"dim_x": lambda: spark.range(1)}, new_run_folder(spark, "gold"), "owned", mode="overwrite")
    assert spark.table("owned.dim_x").count() == 3


def test_merging_files_keeps_rows_and_reaches_the_size(spark, tiny):
    base = new_run_folder(spark, "merge_test")
    lines = RawTables(spark, tiny).order_lines
    lines.repartition(60).write.parquet(f"{base}/small")
    target = 40_000
    report = silver.compact_table(spark, f"{base}/small", f"{base}/merged", target).first()
    assert (report.rows, report.files_before, report.oversized_files) == (lines.count(), 60, 0)
    assert report.undersized_files <= 1 and 1 < report.files_after < 60
    back = spark.read.parquet(f"{base}/merged/{report.files_after}-files")
    assert back.exceptAll(lines).isEmpty() and lines.exceptAll(back).isEmpty()


def _settings_of_partitioned_writes(spark, monkeypatch) -> list[str]:
    """What each later write split into folders finds as its number of open folders."""
    seen, split = [], DataFrameWriter.partitionBy

    def noting(self, *columns):
        if columns:
            seen.append(spark.conf.get(OPEN_WRITERS, "0"))
        return split(self, *columns)

    monkeypatch.setattr(DataFrameWriter, "partitionBy", noting)
    return seen


def test_open_folders_spare_the_sort_by_folder(spark):
    spark.sql(f"CREATE TABLE split_rows (id BIGINT, part BIGINT) USING parquet PARTITIONED BY (part) LOCATION '{new_run_folder(spark, 'split')}'")
    plan = lambda: spark.sql("EXPLAIN INSERT INTO split_rows SELECT id, id % 3 FROM range(9)").first()[0]
    assert "Sort" in plan()
    with open_folders(spark):
        assert "Sort" not in plan()
    assert "Sort" in plan()
    spark.sql("DROP TABLE split_rows")


def test_fact_by_year_writes_all_years_at_once(spark, monkeypatch):
    seen, path = _settings_of_partitioned_writes(spark, monkeypatch), new_run_folder(spark, "fact_test")
    days = [dt.date(2020 + i % 3, 1, 1) if i % 4 else None for i in range(24)]
    gold.write_fact_by_year(spark.createDataFrame([(d,) for d in days], "TransactionDate date"), path)
    assert int(seen[0]) >= 4
    assert sorted(r.TransactionYear or 0 for r in spark.read.parquet(path).collect()) == sorted(d.year if d else 0 for d in days)

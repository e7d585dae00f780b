"""Session construction and the shared working folder for written outputs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(
    app_name: str = "pedalytics",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Build (or reuse) a session with the settings the queries are written for.

    Adaptive execution stays on so that joins against small lookups turn into
    broadcast joins at run time, skewed join partitions (the hot product) are
    split, and shuffle partitions are coalesced to the data actually produced.
    The session time zone is pinned to UTC; all date logic is zone-free anyway.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared folder the cluster names for checkpoints.

    The folder comes from ``spark.checkpoint.dir`` (or an earlier
    ``setCheckpointDir``). Only a local-mode session without that setting gets
    a fresh private folder, because on a real cluster a machine-local folder
    would not be visible to the executors.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rsplit("/", 1)[0] if _looks_generated(current) else current
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder for checkpoints "
            "and job outputs before running jobs that write"
        )
    folder = tempfile.mkdtemp(prefix="pedalytics-")
    sc.setCheckpointDir(folder)
    return folder


def _looks_generated(path: str) -> bool:
    # setCheckpointDir appends a random UUID folder below the configured root.
    last = path.rstrip("/").rsplit("/", 1)[-1]
    try:
        uuid.UUID(last)
    except ValueError:
        return False
    return True


def new_run_folder(spark: SparkSession, job: str, root: str | None = None) -> str:
    """A fresh, never reused folder for one run of a writing job."""
    base = (root or checkpoint_root(spark)).rstrip("/")
    return f"{base}/pedalytics-runs/{job}/{uuid.uuid4().hex}"

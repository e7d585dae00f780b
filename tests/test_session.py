"""The shared output folder comes from the session's checkpoint setting."""

from __future__ import annotations

from pedalytics.session import checkpoint_root, new_run_folder


def test_run_folders_live_below_the_checkpoint_root(spark):
    root = checkpoint_root(spark)
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        assert root == configured.rstrip("/")
    a, b = new_run_folder(spark, "job"), new_run_folder(spark, "job")
    assert a != b
    assert a.startswith(f"{root}/pedalytics-runs/job/")
    assert spark.sparkContext.getCheckpointDir()

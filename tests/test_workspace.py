"""Where jobs put outputs and checkpoints."""

from __future__ import annotations

from window_metrics.plans.workspace import fresh_folder, shared_folder


def test_fresh_folders_are_new_and_under_the_shared_folder(spark):
    base = shared_folder(spark)
    assert base == spark.conf.get("spark.checkpoint.dir").rstrip("/")
    first, second = fresh_folder(spark, "job"), fresh_folder(spark, "job")
    assert first != second
    assert first.startswith(f"{base}/job-") and second.startswith(f"{base}/job-")

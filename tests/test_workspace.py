"""Run folders come from the session's checkpoint folder."""

from __future__ import annotations

from tarmac import workspace


def test_run_dirs_live_under_the_checkpoint_folder(spark):
    root = spark.conf.get("spark.checkpoint.dir")
    a, b = workspace.new_run_dir(spark, "x"), workspace.new_run_dir(spark, "x")
    assert a.startswith(root) and b.startswith(root) and a != b

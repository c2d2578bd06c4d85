"""Shared folders: jobs write under the session's checkpoint folder, in new run folders."""

from __future__ import annotations

from lexigraph.session import new_run_dir, shared_dir


def test_shared_dir_is_the_session_checkpoint_folder(spark):
    # Spark keeps checkpoints in a new sub-folder of the configured folder.
    configured = spark.conf.get("spark.checkpoint.dir").rstrip("/")
    assert configured in shared_dir(spark)


def test_run_dirs_are_new_and_under_the_shared_folder(spark):
    a, b = new_run_dir(spark, "job"), new_run_dir(spark, "job")
    assert a != b
    assert a.startswith(shared_dir(spark)) and b.startswith(shared_dir(spark))

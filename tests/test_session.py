"""Shared storage locations come from the session's checkpoint folder."""

from __future__ import annotations

from sunfleet.session import checkpoint_root, new_workspace


def test_workspaces_are_unique_folders_under_the_checkpoint_root(spark):
    root = checkpoint_root(spark)
    assert root == spark.sparkContext.getCheckpointDir()
    first, second = new_workspace(spark, "job"), new_workspace(spark, "job")
    assert first != second
    assert first.startswith(root.rstrip("/") + "/job-") and second.startswith(root.rstrip("/") + "/job-")

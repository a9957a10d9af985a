"""Scratch folders come from the session's checkpoint folder and are fresh per call."""

from __future__ import annotations

import time

from skyspark.session import FREE_SHUFFLES, checkpointed, ensure_checkpoint_dir, scratch_path


def test_scratch_paths_are_unique_and_shared(spark):
    root = ensure_checkpoint_dir(spark)
    a, b = scratch_path(spark, "job"), scratch_path(spark, "job")
    assert a != b
    assert a.startswith(root.rstrip("/")) and b.startswith(root.rstrip("/"))
    assert spark.sparkContext.getCheckpointDir()


def test_a_checkpoint_leaves_no_shuffle_files(spark):
    manager = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffle_files():
        blocks = manager.getAllBlocks()
        return {str(blocks.apply(i)) for i in range(blocks.size()) if blocks.apply(i).isShuffle()}

    setting, before = spark.conf.get(FREE_SHUFFLES), shuffle_files()
    counts = checkpointed(spark.range(1000).selectExpr("id % 7 as k").groupBy("k").count())
    deadline = time.monotonic() + 10  # files are removed in the background
    while not shuffle_files() <= before and time.monotonic() < deadline:
        time.sleep(0.1)
    assert shuffle_files() <= before
    assert sorted(r["count"] for r in counts.collect()) == [142, 143, 143, 143, 143, 143, 143]
    assert spark.conf.get(FREE_SHUFFLES) == setting

"""Spark session settings and the shared scratch folder used by the jobs."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC timestamps, adaptive execution with skew
# splitting, and no web UI.
BASE_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}

FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "skyspark") -> SparkSession:
    """A local session for development and tests."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for k, v in BASE_CONF.items():
        builder = builder.config(k, v)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    # Listing a partitioned folder tree runs as a Spark job; on one machine a
    # task per folder costs more than the listing itself.
    builder = builder.config("spark.sql.sources.parallelPartitionDiscovery.parallelism", "32")
    builder = builder.config("spark.driver.memory", "8g")
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder named by ``spark.checkpoint.dir``.

    On a cluster the folder must be set by the deployment (a shared file
    system); jobs never fall back to a machine-local folder there. Only a
    local-mode session without the setting gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return sc.getCheckpointDir() or current
    if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder before running jobs"
        )
    folder = tempfile.mkdtemp(prefix="skyspark-ckpt-")
    sc.setCheckpointDir(folder)
    spark.conf.set("spark.checkpoint.dir", folder)
    return sc.getCheckpointDir() or folder


def checkpointed(frame: DataFrame) -> DataFrame:
    """``frame`` as written to the checkpoint folder, without the shuffle files that led there.

    Nothing reads them any more. Otherwise they stay on the workers' disks until the
    driver happens to collect its garbage, so the steps of a long job add up.
    """
    conf = frame.sparkSession.conf
    before = conf.get(FREE_SHUFFLES, None)
    conf.set(FREE_SHUFFLES, "true")
    try:
        return frame.select("*").checkpoint()  # a new frame, as the setting is read when one is made
    finally:
        if before is None:
            conf.unset(FREE_SHUFFLES)
        else:
            conf.set(FREE_SHUFFLES, before)


def lasting_path(spark: SparkSession, name: str) -> str:
    """A folder in the shared location that later runs and sessions find again.

    It lies beside the folders that single sessions make for their checkpoints.
    """
    session_folder = ensure_checkpoint_dir(spark)
    root = spark.conf.get("spark.checkpoint.dir", None) or session_folder
    return os.path.join(root.rstrip("/"), "lasting", name)


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared checkpoint folder.

    Jobs that must write intermediate or demonstration output (and then read
    it back) write there. Each call names a fresh folder, so a run never
    touches output of another run.
    """
    root = ensure_checkpoint_dir(spark)
    return os.path.join(root.rstrip("/"), "jobs", f"{name}-{uuid.uuid4().hex[:12]}")

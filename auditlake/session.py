"""Session settings and the shared work folder.

Jobs that store tables (loads, cleanups, streams, checkpoints) write below the
folder named by ``spark.checkpoint.dir``, which a cluster points at shared storage.
Spark reads that setting when a session starts, so it has to be given then: in the
cluster's configuration, or as the ``work_dir`` of ``build_session``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"

# Settings the jobs are written for: AQE for runtime re-planning, partition
# coalescing and skew splits; scan and shuffle partitions of about 256 MB so
# that a task's share fits executor memory at any data size; UTC as the session
# zone so that displayed timestamps are UTC.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "auditlake", master: str | None = None,
                  conf: dict[str, str] | None = None,
                  work_dir: str | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings.

    ``work_dir`` becomes ``spark.checkpoint.dir``, the folder for checkpoints and
    stored tables. Leave it out where the cluster's configuration names one.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {**RECOMMENDED_CONF, **(conf or {})}
    if work_dir:
        settings[CHECKPOINT_DIR_CONF] = work_dir
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and stored tables, from ``spark.checkpoint.dir``."""
    root = spark.sparkContext.getConf().get(CHECKPOINT_DIR_CONF) or spark.conf.get(
        CHECKPOINT_DIR_CONF, None)
    if not root:
        raise ValueError(
            f"this job stores intermediate tables: start the session with {CHECKPOINT_DIR_CONF} "
            "set to a folder that all executors share, or pass work_dir to build_session")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_path(spark: SparkSession, name: str) -> str:
    """A fresh folder below the checkpoint root, unique to this run."""
    return f"{checkpoint_root(spark)}/auditlake/{name}-{uuid.uuid4().hex[:12]}"

"""Session helpers.

Jobs take a caller's ``SparkSession``; these helpers only build a sensible
local session for tests and command-line runs and resolve the shared folder
that jobs use to cut lineage and to persist resumable state.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "aspectra", extra: dict | None = None) -> SparkSession:
    """Return a session tuned for this library: AQE on, UTC, Arrow batches, no UI."""
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint directory).
    Jobs never fall back to a machine-local folder: on a cluster every
    executor must see the same path.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise ValueError(
            "spark.checkpoint.dir is not set; point it at a folder that every "
            "executor can read and write (HDFS, S3, a shared mount)")
    return root.rstrip("/")


def scratch_path(spark: SparkSession, *parts: str) -> str:
    """A fresh path under the checkpoint root for one job's intermediate tables."""
    return "/".join([checkpoint_root(spark), "aspectra", *parts, uuid.uuid4().hex])


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` to a fresh folder under the checkpoint root and read it back.

    Cuts lineage like ``checkpoint()``, but the size estimates that Spark plans
    joins with start again from the files.  After a checkpoint they go on
    multiplying, which stalls the planner in loops of many joins.
    """
    path = scratch_path(df.sparkSession, "steps")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)

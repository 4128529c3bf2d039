"""Session helpers: where jobs keep their tables and checkpoints."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

_CONF_KEY = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared folder the cluster names in ``spark.checkpoint.dir``.

    The setting is read from the session.  Only a local-mode session (one
    machine, as in tests) may run without it; it then gets a fresh folder of
    its own, which is also registered as the checkpoint directory.
    """
    sc = spark.sparkContext
    # The configured folder is shared by every application; the context's
    # checkpoint directory is a per-application subfolder of it, so jobs keep
    # their tables under the configured one and a restarted application finds
    # them again.
    root = spark.conf.get(_CONF_KEY, None) or sc.getConf().get(_CONF_KEY, None) or sc.getCheckpointDir()
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs need a folder that every executor can reach"
        )
    root = tempfile.mkdtemp(prefix="starling-")
    sc.setCheckpointDir(root)
    return root


def job_folder(spark: SparkSession, *parts: str) -> str:
    """A folder for a job's written tables, under the checkpoint root."""
    return "/".join([checkpoint_root(spark), "starling", *parts])


def scale_settings(input_bytes: int, target_partition_bytes: int = 256 * 1024 * 1024) -> dict[str, str]:
    """Spark settings sized for an input of ``input_bytes``.

    Shuffle partitions start at one per ``target_partition_bytes`` of input
    (adaptive execution then coalesces small ones and splits skewed ones), so
    a shuffle partition stays far below executor memory even when a single
    key holds a large share of the rows.  Apply them when building the
    session; they only size execution and never change results.
    """
    partitions = max(200, min(200_000, -(-input_bytes // target_partition_bytes)))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(128 * 1024 * 1024),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(256 * 1024 * 1024),
        "spark.sql.autoBroadcastJoinThreshold": str(64 * 1024 * 1024),
    }


def empty_frame(spark: SparkSession, schema: str):
    """An empty DataFrame of ``schema`` with no partitions, so using it starts no tasks."""
    return spark.createDataFrame(spark.sparkContext.emptyRDD(), schema)

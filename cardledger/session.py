"""Session settings and shared storage locations."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the jobs rely on: adaptive execution (runtime broadcast choice, partition
# coalescing, skewed-join splitting) and a fixed session time zone, since every
# timestamp is zone-less. Rows take some ten times their shuffled size when they are
# sorted, so partitions of 16 MB keep a task's memory to a few hundred MB.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "static",
}
ROWS_PER_PARTITION = 200_000


def configure(spark: SparkSession) -> SparkSession:
    for k, v in RECOMMENDED_CONF.items():
        spark.conf.set(k, v)
    return spark


def fit_partitions(spark: SparkSession, rows: int) -> None:
    """Let shuffles start with enough partitions for a table of ``rows`` rows.

    With a fixed number, a task's share and its memory grow with the table. Adaptive
    execution joins partitions that turn out small.
    """
    key = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    now = spark.conf.get(key, None) or spark.conf.get("spark.sql.shuffle.partitions")
    if rows // ROWS_PER_PARTITION > int(now):
        spark.conf.set(key, str(rows // ROWS_PER_PARTITION))


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and job state (``spark.checkpoint.dir``)."""
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        d = spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    return d.rstrip("/")


def new_workspace(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared folder, unique to this run."""
    return f"{shared_dir(spark)}/cardledger/{purpose}-{uuid.uuid4().hex[:12]}"

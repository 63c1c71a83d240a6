"""Session helpers: where a job may write its intermediate data."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def work_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this is a location every executor can reach (HDFS, object store),
    so intermediate tables written under it survive the loss of an executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            return current
        if spark.sparkContext.master.startswith("local"):
            # One machine runs every task, so a folder of its own is shared by all of them.
            spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="sparkmart-work-"))
            return spark.sparkContext.getCheckpointDir()
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder before running jobs "
            "that stage intermediate data"
        )
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` use the session's shared checkpoint folder."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(work_root(spark))


def new_work_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared work root for one run of one job."""
    return f"{work_root(spark)}/sparkmart/{name}-{uuid.uuid4().hex[:12]}"


def scale_settings(shuffle_partitions: int = 8000, advisory_partition_mb: int = 256) -> dict[str, str]:
    """Session settings suited to large inputs on a many-executor cluster.

    Adaptive execution coalesces small shuffle partitions, splits skewed join partitions
    and turns joins into broadcasts only when a side's measured size is small.  The
    RocksDB state store keeps streaming state (seen vote ids, per-key counts) off the
    JVM heap.  Pass them to ``SparkSession.builder.config`` or ``spark.conf.set``.
    """
    mb = 1024 * 1024
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(advisory_partition_mb * mb),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": str(64 * mb),
        "spark.sql.autoBroadcastJoinThreshold": str(64 * mb),
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.sql.files.maxPartitionBytes": str(256 * mb),
        "spark.sql.parquet.filterPushdown": "true",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }

"""Size limits read from the Spark session config. They affect how a job runs, never its results."""

from __future__ import annotations

from pyspark.sql import SparkSession

GROUP_ROWS = "spark.gapsmith.groupRows"
BROADCAST_BYTES = "spark.gapsmith.broadcastBytes"
BATCH_BYTES = "spark.gapsmith.batchBytes"
MAX_TASKS = "spark.gapsmith.maxTasks"


def get_max_group_rows(spark: SparkSession) -> int:
    """Return the approximate row limit for one group in a single task; larger groups are split."""
    return int(spark.conf.get(GROUP_ROWS, "50000"))


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, at which a lookup table is broadcast."""
    return int(spark.conf.get(BROADCAST_BYTES, str(32 * 2**20)))


def get_compute_partitions(spark: SparkSession) -> int:
    """Return the partition count for compute-intensive stages, which must not be coalesced by size."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_max_tasks(spark: SparkSession) -> int:
    """Return the maximum number of tasks for a stage whose bucket count grows with the data."""
    return int(spark.conf.get(MAX_TASKS, "100000"))


def get_batch_bytes(spark: SparkSession) -> int:
    """Return the approximate input limit, in bytes, per streaming micro-batch; a single file may exceed it."""
    return int(spark.conf.get(BATCH_BYTES, str(2**30)))

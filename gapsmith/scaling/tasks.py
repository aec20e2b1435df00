"""Partitioning helpers that balance parallelism against task scheduling overhead."""

from __future__ import annotations

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from gapsmith.scaling.settings import get_max_tasks
from gapsmith.scaling.workspace import store


def repartition_for_parallelism(df: DataFrame, min_rows: int = 2_000) -> DataFrame:
    """Repartition a file-backed DataFrame if needed, so that expensive transformations can use all cores.

    A Parquet row group or gzip file is read by a single task regardless of size. If that leaves more than half
    the cores idle while a partition exceeds `min_rows`, the data is rewritten in even partitions. Otherwise
    `df` is returned unchanged. The check does not read any columns.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    n_nonempty_partitions, max_partition_rows = (
        df.groupBy(spark_partition_id()).count().agg(count("*"), F.max("count")).first()
    )
    if 2 * n_nonempty_partitions >= n_cores or (max_partition_rows or 0) <= min_rows:
        return df
    return store(df.repartition(n_cores))


def group_by_bucket(df: DataFrame, bucket_column: str, n_buckets: int) -> GroupedData:
    """Group `df` by `bucket_column`, which holds the consecutive integer IDs of similarly sized buckets.

    Buckets are assigned to partitions round-robin, which is more even than hash partitioning. Above the
    `get_max_tasks` limit, a task processes multiple buckets, so bucket size never has to grow with the data.
    """
    return df.repartitionById(
        min(n_buckets, get_max_tasks(df.sparkSession)), bucket_column
    ).groupBy(bucket_column)

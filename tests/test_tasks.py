"""Test that partitioning creates enough tasks for the available cores without exceeding the task limit."""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.sql.functions import spark_partition_id

from gapsmith.scaling.settings import MAX_TASKS
from gapsmith.scaling.tasks import group_by_bucket, repartition_for_parallelism
from tests.support import session_settings


def make_numbers_table(spark, base_dir, n_rows: int, n_files: int):
    spark.range(0, n_rows, 1, n_files).selectExpr(
        "nullif(id % 3, 0) AS count"
    ).write.parquet(f"{base_dir}/numbers")
    return spark.read.parquet(f"{base_dir}/numbers")


def test_repartition_splits_single_row_group_and_preserves_duplicates(spark, tmp_path):
    n_cores = spark.sparkContext.defaultParallelism
    if n_cores < 3:
        pytest.skip("one task already uses half the cores")
    rows = (
        repartition_for_parallelism(make_numbers_table(spark, tmp_path, 3000, 1))
        .select("count", spark_partition_id())
        .collect()
    )
    assert Counter(value for value, _ in rows) == {None: 1000, 1: 1000, 2: 1000}
    assert 2 * len({partition_id for _, partition_id in rows}) >= n_cores


@pytest.mark.parametrize("n_rows", [0, 100])
def test_small_table_is_not_repartitioned(spark, tmp_path, n_rows):
    df = make_numbers_table(spark, tmp_path, n_rows, 1)
    assert repartition_for_parallelism(df) is df


def test_table_with_many_files_is_not_repartitioned(spark, tmp_path):
    df = make_numbers_table(
        spark, tmp_path, 3000, 2 * spark.sparkContext.defaultParallelism
    )
    assert repartition_for_parallelism(df, min_rows=1) is df


@pytest.mark.parametrize(("limit", "buckets_per_task"), [(100, [1] * 12), (4, [3] * 4)])
def test_buckets_are_balanced_across_tasks_without_splitting(
    spark, limit, buckets_per_task
):
    def summarize_bucket(bucket):
        return pa.table(
            {"task": [TaskContext.get().partitionId()], "n_rows": [len(bucket)]}
        )

    df = spark.range(120).selectExpr("int(id % 12 - 6) AS bucket")
    with session_settings(spark, {MAX_TASKS: str(limit)}):
        buckets = (
            group_by_bucket(df, "bucket", 12)
            .applyInArrow(summarize_bucket, "task bigint, n_rows bigint")
            .collect()
        )
    assert [bucket.n_rows for bucket in buckets] == [10] * 12
    assert list(Counter(bucket.task for bucket in buckets).values()) == buckets_per_task

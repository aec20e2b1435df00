"""Test that the skew-safe primitives return exact results and distribute a hot key across tasks."""

from __future__ import annotations

import random
from collections import Counter
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import desc, spark_partition_id

from gapsmith.scaling.numbering import add_row_number, add_row_number_by_group
from gapsmith.scaling.settings import BROADCAST_BYTES, GROUP_ROWS
from gapsmith.scaling.skew import (
    can_broadcast,
    heavy_key_filter,
    lookup,
    with_group_aggregates,
    with_global_aggregates,
)
from gapsmith.scaling.workspace import (
    make_temp_path,
    run_concurrently,
    get_checkpoint_dir,
)
from tests.support import assert_same_rows, table_with_row_ids, session_settings, table

SKEWED_KEYS = random.Random(0).choices(
    ["hot"] * 30 + [None] * 20 + [f"k{i}" for i in range(50)], k=300
)


@pytest.fixture
def skewed(spark):
    return table_with_row_ids(
        spark, "`the key` string", [(key,) for key in SKEWED_KEYS]
    ).repartition(5)


def test_group_aggregates(skewed, any_limits):
    group_sizes = Counter(SKEWED_KEYS)
    aggregated_df = with_group_aggregates(
        skewed, ["the key"], size="count(*)", first="min(row_id)"
    )
    assert_same_rows(
        aggregated_df,
        [
            (i, key, group_sizes[key], SKEWED_KEYS.index(key))
            for i, key in enumerate(SKEWED_KEYS)
        ],
    )


def test_global_aggregates(skewed):
    assert with_global_aggregates(skewed, size="count(*)", last="max(row_id)").select(
        "size", "last"
    ).distinct().collect() == [(300, 299)]


def test_row_numbers_by_group(skewed, any_limits):
    group_sizes = Counter(SKEWED_KEYS)
    expected = [
        (i, key, SKEWED_KEYS[: i + 1].count(key), group_sizes[key])
        for i, key in enumerate(SKEWED_KEYS)
    ]
    assert_same_rows(
        add_row_number_by_group(
            skewed, ["the key"], ["row_id"], "place", size_name="size"
        ),
        expected,
    )


def test_global_row_numbers(skewed):
    assert_same_rows(
        add_row_number(skewed, [desc("row_id")], "place"),
        [(i, key, 300 - i) for i, key in enumerate(SKEWED_KEYS)],
    )
    assert add_row_number(skewed.limit(0), ["row_id"], "place").count() == 0


def test_row_numbers_are_contiguous_across_partitions(spark):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        numbered_df = add_row_number(
            spark.range(10_000).repartition(3), ["id"], "place"
        )
    assert numbered_df.select(spark_partition_id()).distinct().count() > 1
    assert numbered_df.filter("place != id + 1").isEmpty()


@pytest.mark.parametrize("how", ["left", "inner"])
def test_lookup(spark, skewed, any_limits, how):
    entries = {"hot": [1, 2], None: [3], "k1": [4], "absent": [5]}
    lookup_df = table(
        spark,
        "`the key` string, entry int",
        [(key, entry) for key in entries for entry in entries[key]],
    )
    unmatched = [None] if how == "left" else []
    expected = [
        (i, key, entry)
        for i, key in enumerate(SKEWED_KEYS)
        for entry in entries.get(key, unmatched)
    ]
    assert_same_rows(lookup(skewed, lookup_df, ["the key"], how), expected)


def test_lookup_rejects_mismatched_join_key_types(spark):
    with pytest.raises(TypeError, match="same type"):
        lookup(spark.range(3), table(spark, "id int", [(1,)]), ["id"])


def test_broadcast_check_accounts_for_variable_length_values(spark):
    with session_settings(spark, {BROADCAST_BYTES: "1000"}):
        assert can_broadcast(table(spark, "a string", [("short",), (None,)]))
        assert not can_broadcast(table(spark, "a string", [("x" * 2000,)]))
        assert not can_broadcast(table(spark, "a array<int>", [(list(range(1000)),)]))


def test_heavy_key_filter_matches_only_large_groups(spark):
    df = spark.range(300_000).selectExpr("if(id % 3 = 0, -1, id) AS key")
    assert df.filter(heavy_key_filter(df, ["key"])).distinct().collect() == [(-1,)]
    assert heavy_key_filter(spark.range(300_000), ["id"]) is None


@pytest.mark.parametrize(
    "operation",
    [
        lambda df: with_group_aggregates(df, ["key"], size="count(*)"),
        lambda df: add_row_number_by_group(df, ["key"], ["id"], "place"),
        lambda df: lookup(df, df.selectExpr("id - 1 AS key", "1 AS entry"), ["key"]),
        lambda df: lookup(
            df.select("key"), df.selectExpr("id - 1 AS key", "1 AS entry"), ["key"]
        ),
    ],
    ids=["totals", "numbering", "lookup", "lookup of identical rows"],
)
def test_hot_key_is_distributed_across_tasks(spark, operation):
    df = spark.range(0, 60_000, numPartitions=64).selectExpr(
        "id", "if(id % 3 = 0, -1, id) AS key"
    )
    conf = {
        GROUP_ROWS: "2000",
        BROADCAST_BYTES: "0",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, conf):
        partition_ids = (
            operation(df)
            .withColumn("task", spark_partition_id())
            .toArrow()["task"]
            .to_pylist()
        )
    assert len(partition_ids) == 60_000
    assert max(Counter(partition_ids).values()) < 10_000


def test_temp_paths_are_unique_and_under_checkpoint_dir(spark):
    first_path = make_temp_path(spark, "job")
    second_path = make_temp_path(spark, "job")
    assert first_path != second_path
    assert first_path.startswith(get_checkpoint_dir(spark))


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_explicit_checkpoint_dir(master):
    fake_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(fake_spark)


def test_run_concurrently_returns_results_by_name_and_propagates_errors(spark):
    assert run_concurrently(
        spark, {"a": spark.range(2).count, "b": spark.range(3).count}
    ) == {"a": 2, "b": 3}
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, {"a": lambda: 1 / 0})


def test_lookup_supports_struct_keys_in_parquet_table(spark, tmp_path):
    df = spark.range(4).selectExpr("struct(id) AS key")
    df.filter("key.id < 3").write.parquet(f"{tmp_path}/known")
    assert lookup(
        df, spark.read.parquet(f"{tmp_path}/known"), ["key"], "anti"
    ).collect() == [((3,),)]

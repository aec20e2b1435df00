"""Test row-level operators on schemas other than those used by the built-in jobs."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql.functions import unwrap_udt
from hypothesis import given, settings
from hypothesis import strategies as st

from gapsmith.operators import (
    cleaning,
    duplicates,
    features,
    joins,
    profiling,
    quality,
    relational,
)
from tests.support import assert_same_rows, table_with_row_ids, table

SPEC = cleaning.CleaningSpec(numbers=["unit.price"], codes={"bin code": {}})
RECORD_SCHEMA = "`item id` int, `unit.price` string, `bin code` string"
RECORDS_STRATEGY = st.lists(
    st.tuples(
        st.none() | st.integers(0, 2),
        st.sampled_from([None, "5", "5.0", "ten", "?"]),
        st.sampled_from([None, "", "a", "B"]),
    ),
    min_size=8,
)


@settings(max_examples=4, deadline=None, database=None)
@given(RECORDS_STRATEGY)
def test_single_shuffle_cleaning_matches_stepwise_and_coalescing_is_idempotent(
    spark, records
):
    raw_df = table_with_row_ids(spark, RECORD_SCHEMA, records).repartition(3)
    stepwise_df = duplicates.coalesce_records(
        cleaning.clean_cells(duplicates.drop_duplicates(raw_df), SPEC), "item id"
    )
    assert_same_rows(cleaning.clean_table(raw_df, SPEC, "item id"), stepwise_df)
    assert_same_rows(duplicates.coalesce_records(stepwise_df, "item id"), stepwise_df)


def test_coalesce_records_takes_first_non_null_value_per_column(spark):
    df = table_with_row_ids(
        spark,
        "key int, a int, b int",
        [(1, None, 5), (None, 7, 7), (1, 2, 6), (None, 7, 7), (1, 2, None)],
    )
    merged_df = duplicates.coalesce_records(
        df.orderBy("row_id", ascending=False), "key", conflicts_as="disputed"
    )
    assert sorted(merged_df.collect()) == [
        (0, 1, 2, 5, ["b"]),
        (1, None, 7, 7, []),
        (3, None, 7, 7, []),
    ]


def test_coalesce_records_raises_on_conflict_in_error_mode(spark):
    df = table_with_row_ids(spark, "key int, a int", [(1, None), (1, 2), (1, 3)])
    assert duplicates.coalesce_records(
        df.filter("row_id < 2"), "key", on_conflict="error"
    ).collect() == [(0, 1, 2)]
    with pytest.raises(Exception, match=r"records of 1 disagree about \[a\]"):
        duplicates.coalesce_records(df, "key", on_conflict="error").collect()


def test_find_key_conflicts_lists_all_conflicting_values(spark, any_limits):
    day = dt.date(2020, 1, 1)
    rows = [
        *((1, i % 20, day) for i in range(40)),
        (2, 5, day),
        (2, None, day.replace(day=2)),
        (3, 1, day),
        (None, 1, day),
        (None, 2, day),
    ]
    expected = [(1, "size", i, None, float(i), None, 20, i == 0) for i in range(20)]
    expected += [
        (2, "made on", 40, None, None, day, 2, True),
        (2, "made on", 41, None, None, day.replace(day=2), 2, False),
    ]
    assert_same_rows(
        duplicates.find_key_conflicts(
            table_with_row_ids(spark, "`item id` int, size int, `made on` date", rows),
            "item id",
        ),
        expected,
    )


def test_null_keys_count_as_duplicates_only_with_include_null(spark):
    df = table_with_row_ids(spark, "key int", [(None,), (1,), (None,), (1,), (2,)])
    assert_same_rows(
        duplicates.find_duplicate_keys(df, "key"), [(1, 1, 1, 2), (3, 1, 2, 2)]
    )
    assert duplicates.find_duplicate_keys(df, "key", include_null=True).count() == 4


def test_marks_finds_and_drops_duplicate_rows(spark):
    df = table_with_row_ids(
        spark,
        "a double, b string",
        [(1.0, None), (2.0, "x"), (1.0, None), (1.0, ""), (1.0, None), (2.0, "x")],
    )
    assert duplicates.mark_duplicates(df).filter("is_duplicate").count() == 3
    assert duplicates.find_duplicate_groups(df).count() == 5
    assert sorted(row.row_id for row in duplicates.drop_duplicates(df).collect()) == [
        0,
        1,
        3,
    ]
    assert sorted(duplicates.drop_duplicates(df, ["a"]).collect()) == [
        (0, 1.0, None),
        (1, 2.0, "x"),
    ]


def test_inequality_filter_keeps_null_keys(spark):
    df = table_with_row_ids(spark, "`item id` int", [(1,), (2,), (None,)])
    assert sorted(relational.filter_rows(df, unequal={"item id": 2}).collect()) == [
        (0, 1),
        (2, None),
    ]


def test_non_finite_values_become_null_and_types_are_preserved(spark):
    df = table_with_row_ids(
        spark, "a float, b double", [(0.5, 0.1), (math.nan, -math.inf), (None, 1.7e308)]
    )
    cleaned_df = relational.nullify_non_finite(df)
    assert cleaned_df.dtypes == df.dtypes
    assert sorted(cleaned_df.collect()) == [
        (0, 0.5, 0.1),
        (1, None, None),
        (2, None, 1.7e308),
    ]


def test_projection_by_name_and_position(spark):
    assert relational.project(
        table_with_row_ids(spark, "`a.b` int, c int", [(1, 2)]), [-1, "a.b"], flag=False
    ).collect() == [(2, 1, False)]


def test_arg_min_returns_first_row_on_tie(spark):
    assert relational.arg_min(
        table_with_row_ids(spark, "a int", [(None,), (3,), (1,), (1,)]), ["a"]
    ).collect() == [("a", 1, 2)]


def test_feature_target_split_round_trips(spark):
    df = table_with_row_ids(spark, "size int, kind string", [(1, "a"), (2, None)])
    assert_same_rows(
        joins.align_columns(*profiling.split_features_and_targets(df, ["kind"])), df
    )


def test_patching_values_is_idempotent(spark):
    df = table_with_row_ids(spark, "`net worth` double", [(1.0,), (None,), (None,)])
    patches_df = table(
        spark,
        "row_id bigint, field_name string, amount double",
        [(0, "net worth", 9.0), (1, "net worth", 8.0), (2, "other", 7.0)],
    )
    patched_df = joins.patch_cells(df, patches_df, {"net worth": "patched"}, "amount")
    assert sorted(patched_df.collect()) == [
        (0, 1.0, False),
        (1, 8.0, True),
        (2, None, False),
    ]
    assert_same_rows(
        joins.patch_cells(
            patched_df, patches_df, {"net worth": "patched"}, "amount"
        ).drop("patched"),
        patched_df.drop("patched"),
    )


def test_quality_checks_report_violations(spark):
    df = table_with_row_ids(
        spark, "key int, size int", [(1, 0), (1, 0), (1, 11), (None, 10), (None, None)]
    )
    checks_df = quality.validate_table(
        df, [quality.RangeRule("size_in_range", "size", 0, 10)], "key"
    )
    assert dict(checks_df.select("check_name", "violations").collect()) == {
        "size_in_range": 1,
        "missing_cells": 3,
        "duplicate_rows": 1,
        "duplicate_ids": 2,
    }
    assert [
        row.passed
        for row in quality.check_types(
            df, {"key": "int", "size": "double", "other": "int"}
        ).collect()
    ] == [True, False, False]


def test_indicators_are_zero_for_null_unseen_and_dropped_categories(spark):
    df = table_with_row_ids(spark, "kind string", [("b",), ("a",), (None,), ("it's",)])
    assert features.one_hot(df, "kind").columns[2:] == ["kind_a", "kind_b", "kind_it's"]
    encoding = features.OneHotEncoding.fit(
        df.filter("row_id < 3"), "kind", drop_first=True
    )
    assert [row[2:] for row in sorted(encoding.with_indicators(df).collect())] == [
        (1,),
        (0,),
        (0,),
        (0,),
    ]


def test_flag_encoding_supports_high_cardinality(spark):
    df = spark.range(10_500).selectExpr("id", "format_string('%05d', id) AS code")
    encoded_df = features.OneHotEncoding.fit(
        df.filter("id < 10400"), "code", drop_first=True
    ).with_flags(df)
    is_correct = "length(code_flags) = 10399 AND instr(code_flags, '1') = if(seen, id, 0) AND seen = (id < 10400)"
    assert encoded_df.filter(is_correct).count() == 10_500


def test_high_cardinality_one_hot_requires_sparse_output(spark):
    df = spark.range(100_000).selectExpr("id", "format_string('%05d', id) AS code")
    vectors_df = features.one_hot(df, "code", sparse=True).select(
        "id", unwrap_udt("code_vector").alias("v")
    )
    assert (
        vectors_df.filter(
            "v.size = 100000 AND v.indices = array(int(id)) AND v.values = array(1D)"
        ).count()
        == 100_000
    )
    with pytest.raises(ValueError, match="100000 categories"):
        features.one_hot(df, "code")


def test_feature_vector_orders_numeric_columns_before_indicators(spark, any_limits):
    rows = [(0.1 + 0.2, "b", 7), (None, "a", 8), (0.0, None, 7), (-1e300, "unseen", 8)]
    df = table_with_row_ids(spark, "`a.b` double, kind string, shop bigint", rows)
    encoding = features.VectorEncoding.fit(
        df.filter("row_id < 3"), ["a.b"], ["kind", "shop"], drop_first=True
    )
    assert_same_rows(
        encoding.positions(spark),
        [(0, "a.b", None), (1, "kind", "b"), (2, "shop", "8")],
    )
    vectors = [
        row.features.toArray()
        for row in encoding.with_vector(df).orderBy("row_id").collect()
    ]
    np.testing.assert_array_equal(
        vectors, [[0.1 + 0.2, 1, 0], [np.nan, 0, 1], [0, 0, 0], [-1e300, 0, 1]]
    )


def test_days_since_min_returns_fractional_days(spark):
    start = dt.datetime(2020, 2, 28, 6, tzinfo=dt.timezone.utc)
    df = table_with_row_ids(
        spark, "at timestamp", [(start + dt.timedelta(hours=60),), (start,), (None,)]
    )
    assert [
        row.at_days for row in sorted(features.days_since_min(df, "at").collect())
    ] == [2.5, 0, None]

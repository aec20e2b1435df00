"""Helpers for building small test DataFrames and comparing results."""

from __future__ import annotations

import importlib
import math
from collections.abc import Iterable, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gapsmith.catalog import JOBS


def table(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from `rows` via Arrow, so later actions don't need a Python worker to read it."""
    struct = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(struct.names, row)) for row in rows], to_arrow_schema(struct)
        ),
        struct,
    )


def table_with_row_ids(
    spark: SparkSession, schema: str, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a DataFrame like `table`, prepending a zero-based `row_id` column."""
    return table(
        spark,
        f"row_id bigint, {schema}",
        [(row_id, *row) for row_id, row in enumerate(rows)],
    )


def collect_by_key(df: DataFrame, *keys: str) -> dict:
    """Collect `df` into a dict of rows indexed by the key columns, asserting that each key is unique."""
    rows = df.collect()
    rows_by_key = {
        row[keys[0]] if len(keys) == 1 else tuple(row[key] for key in keys): row
        for row in rows
    }
    assert len(rows_by_key) == len(rows), f"{keys} is not unique"
    return rows_by_key


@contextmanager
def session_settings(spark: SparkSession, settings: Mapping[str, str]):
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def assert_same_rows(
    actual, expected, rel: float = 1e-7, absolute: float = 1e-7
) -> None:
    """Assert that two DataFrames, Arrow tables or row lists match, ignoring row order and with a float tolerance."""
    actual_rows = _sorted_rows(actual)
    expected_rows = _sorted_rows(expected)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"

    def is_close(a, b) -> bool:
        if isinstance(a, float) and isinstance(b, (float, int)):
            return math.isclose(a, b, rel_tol=rel, abs_tol=absolute)
        return a == b

    diffs = [
        (a, b)
        for a, b in zip(actual_rows, expected_rows)
        if len(a) != len(b) or not all(map(is_close, a, b))
    ]
    assert (
        not diffs
    ), f"{len(diffs)} of {len(actual_rows)} rows differ; got {diffs[0][0]} for {diffs[0][1]}"


def _sorted_rows(rows) -> list[tuple]:
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*(column.to_pylist() for column in rows.columns))

    def floats_last_sort_key(row: tuple):
        non_floats = [repr(cell) for cell in row if not isinstance(cell, float)]
        return (
            non_floats,
            [cell is None for cell in row],
            [cell for cell in row if isinstance(cell, float)],
        )

    return sorted(map(tuple, rows), key=floats_last_sort_key)


def get_expected_sql(job: str) -> str | None:
    """Return the job's reference SQL query, or None if its result cannot be expressed in SQL."""
    return getattr(
        importlib.import_module(f"{JOBS[job].__module__}_sql"), job.upper(), None
    )


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run `query` in DuckDB, with each table in `data_dir` registered as a view."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            conn.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return conn.sql(query).to_arrow_table()


def assert_matches_sql(result: DataFrame | pa.Table, job: str, data_dir: str) -> None:
    expected = run_sql(data_dir, get_expected_sql(job))
    assert result.schema.names == expected.column_names
    assert_same_rows(result, expected)


def df_from_array(
    spark: SparkSession, values: np.ndarray, columns: Sequence[str]
) -> DataFrame:
    """Create a DataFrame of doubles with a `row_id` column, converting NaN to null."""
    rows = [
        [None if math.isnan(cell) else cell for cell in row] for row in values.tolist()
    ]
    return table_with_row_ids(
        spark, ", ".join(f"`{name}` double" for name in columns), rows
    )

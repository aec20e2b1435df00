"""Skew-resistant joins and per-group aggregations.

Heavy keys, which are necessarily few, are detected by sampling. Their rows are never shuffled to a
single task: they use a size-checked broadcast join or are salted across all tasks. All other keys
use a regular window or shuffle join. Every strategy returns exact results, so sampling only
affects performance.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import AtomicType, BinaryType, StringType

from gapsmith.functions.columns import (
    with_exprs,
    named_exprs,
    over,
    quote_identifier,
    quote_identifiers,
)
from gapsmith.scaling.settings import (
    get_broadcast_threshold,
    get_compute_partitions,
    get_max_group_rows,
)
from gapsmith.scaling.workspace import materialize

MAX_HEAVY_KEYS = 5_000
"""Maximum number of heavy keys to collect. Any key beyond this limit has at most about 1/5,000 of the rows."""

_SAMPLED_ROWS_PER_HEAVY_KEY = 100
_BYTES_PER_CELL = 16
# Salts are hash-partitioned, so with only one per task, some tasks would get several and others none.
_SALTS_PER_TASK = 8

Transform = Callable[[DataFrame], DataFrame]
AddAggregates = Callable[..., DataFrame]
"""`totals_by_window` or `totals_by_broadcast`."""


def heavy_key_sample_fraction(spark: SparkSession) -> float:
    """Return a sampling fraction large enough to detect every heavy key with high probability."""
    return min(1.0, _SAMPLED_ROWS_PER_HEAVY_KEY / get_max_group_rows(spark))


def heavy_key_filter(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate matching rows with heavy keys, or None if no skew is detected."""
    max_group_rows = get_max_group_rows(df.sparkSession)
    fraction = heavy_key_sample_fraction(df.sparkSession)
    key_hash = f"xxhash64({', '.join(quote_identifiers(keys))})"
    heavy_keys = (
        df.select(*quote_identifiers(keys))
        .sample(fraction, seed=0)
        .groupBy(*named_exprs(digest=key_hash))
        .count()
        .filter(f"count > {fraction * max_group_rows}")
        .orderBy(desc("count"))
        .limit(MAX_HEAVY_KEYS)
        .collect()
    )
    if not heavy_keys:
        return None
    return expr(f"{key_hash} IN ({', '.join(f'{row.digest}L' for row in heavy_keys)})")


def route_by_group_size(
    df: DataFrame, keys: Sequence[str], ordinary: Transform, heavy: Transform
) -> DataFrame:
    """Apply `heavy` to rows with heavy keys and `ordinary` to the rest, then union the results."""
    is_heavy = heavy_key_filter(df, keys)
    if is_heavy is None:
        return ordinary(df)
    return ordinary(df.filter(~is_heavy)).unionByName(heavy(df.filter(is_heavy)))


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on `keys` using null-safe equality. Supports inner, left, semi and anti joins."""
    aliases = {key: f"_right_{position}" for position, key in enumerate(keys)}
    operators = {
        key: "<=>" if left.schema[key].nullable and right.schema[key].nullable else "="
        for key in keys
    }
    condition = " AND ".join(
        f"{quote_identifier(key)} {operators[key]} {alias}"
        for key, alias in aliases.items()
    )
    return left.join(right.withColumnsRenamed(aliases), expr(condition), how).drop(
        *aliases.values()
    )


def can_broadcast(df: DataFrame) -> bool:
    """Check whether `df` fits within the broadcast threshold, including its variable-length columns."""
    size_exprs = [f"{_BYTES_PER_CELL * (len(df.columns) + 1)}L"]
    for field in df.schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            size_exprs.append(
                f"coalesce(octet_length({quote_identifier(field.name)}), 0)"
            )
        elif not isinstance(field.dataType, AtomicType):
            size_exprs.append(
                f"coalesce(octet_length(string({quote_identifier(field.name)})), 0)"
            )
    (size_bytes,) = df.selectExpr(f"sum({' + '.join(size_exprs)})").first()
    return (size_bytes or 0) <= get_broadcast_threshold(df.sparkSession)


def lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `df`, whose keys may be skewed, to a lookup table with one or a few rows per key.

    Broadcasts `lookup_df` if it is small enough, and otherwise falls back to `salted_join`.
    The join is null-safe. `lookup_df` is evaluated more than once, so materialize it if it is expensive.
    """
    for key in keys:
        if (
            df.schema[key].dataType.simpleString()
            != lookup_df.schema[key].dataType.simpleString()
        ):
            raise TypeError(f"key {key!r} must have the same type in both tables")
    if can_broadcast(lookup_df):
        return null_safe_join(df, broadcast(lookup_df), keys, how)
    return salted_join(df, lookup_df, keys, how)


def salted_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Run a shuffle join that salts heavy keys across all tasks and replicates their lookup rows for each salt."""
    is_heavy = heavy_key_filter(df, keys)
    if is_heavy is None:
        return null_safe_join(df, lookup_df.hint("merge"), keys, how)
    n_salts = min(
        _SALTS_PER_TASK * get_compute_partitions(df.sparkSession),
        get_max_group_rows(df.sparkSession),
    )
    salts_per_key = when(is_heavy, n_salts).otherwise(1).cast("bigint")
    hashable_columns = [
        field.name for field in df.schema if "map<" not in field.dataType.simpleString()
    ]
    # The partition ID spreads duplicate rows across salts and, unlike a counter, is stable across task retries.
    salted_df = df.withColumn(
        "_salt",
        pmod(
            xxhash64(*quote_identifiers(hashable_columns)) % salts_per_key
            + spark_partition_id(),
            salts_per_key,
        ),
    )
    replicated_df = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), salts_per_key - 1))
    )
    return null_safe_join(
        salted_df, replicated_df.hint("merge"), [*keys, "_salt"], how
    ).drop("_salt")


def totals_by_window(
    df: DataFrame, keys: Sequence[str], /, **aggregates: str
) -> DataFrame:
    """Add group aggregates to each row with a window. Use when every group is known to be small."""
    return with_exprs(
        df,
        **{name: f"{aggregate} {over(keys)}" for name, aggregate in aggregates.items()},
    )


def totals_by_broadcast(
    df: DataFrame, keys: Sequence[str], /, **aggregates: str
) -> DataFrame:
    """Add group aggregates to each row with a lookup join. Use when key cardinality is known to be low."""
    return lookup(
        df,
        materialize(
            df.groupBy(*quote_identifiers(keys)).agg(*named_exprs(**aggregates))
        ),
        keys,
        "inner",
    )


def with_salted_aggregates(
    df: DataFrame, keys: Sequence[str], salt_by: str, /, **aggregates: str
) -> DataFrame:
    """Add group aggregates to each row, for groups of any number and size, without triggering a Spark job.

    Every group is salted by a hash of the `salt_by` column, and its aggregates are replicated for each salt.
    """
    salted_df = with_exprs(
        df,
        _salt=f"pmod(xxhash64({quote_identifier(salt_by)}), {get_compute_partitions(df.sparkSession)})",
    )
    aggregated_df = salted_df.groupBy(*quote_identifiers(keys)).agg(
        *named_exprs(**aggregates, _salt="collect_set(_salt)")
    )
    replicated_df = with_exprs(aggregated_df, _salt="explode(_salt)")
    return null_safe_join(
        salted_df, replicated_df.hint("merge"), [*keys, "_salt"]
    ).drop("_salt")


def compute_per_group(
    df: DataFrame,
    keys: Sequence[str],
    compute: Callable[[DataFrame, AddAggregates], DataFrame],
) -> DataFrame:
    """Run `compute` separately on heavy and ordinary keys, passing it the aggregation strategy for each.

    Use for computations that add group aggregates more than once.
    """
    return route_by_group_size(
        df,
        keys,
        ordinary=lambda ordinary_df: compute(ordinary_df, totals_by_window),
        heavy=lambda heavy_df: compute(heavy_df, totals_by_broadcast),
    )


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], /, **aggregates: str
) -> DataFrame:
    """Add group aggregates to each row, regardless of key cardinality or skew.

    Each aggregate must be a single aggregate function call, such as `min(row_id)`.
    """
    return compute_per_group(
        df,
        keys,
        lambda subset_df, add_aggregates: add_aggregates(subset_df, keys, **aggregates),
    )


def with_global_aggregates(df: DataFrame, /, **aggregates: str) -> DataFrame:
    """Add table-wide aggregates to each row using a scalar subquery."""
    subquery = df.agg(struct(*named_exprs(**aggregates))).scalar()
    return df.withColumn("_totals", subquery).select(
        *quote_identifiers(df.columns), "_totals.*"
    )

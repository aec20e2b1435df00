"""Consecutive row numbering without shuffling an entire table or large group to one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get

from gapsmith.functions.columns import (
    ColumnOrName,
    array_literal,
    with_exprs,
    named_exprs,
    over,
    quote_identifier,
    quote_identifiers,
)
from gapsmith.scaling.skew import (
    route_by_group_size,
    totals_by_broadcast,
    totals_by_window,
)
from gapsmith.scaling.workspace import materialize

_WINDOW_GROUP_LIMIT_THRESHOLD = "spark.sql.optimizer.windowGroupLimitThreshold"


def add_row_number(
    df: DataFrame, order_by: Sequence[ColumnOrName], output_col: str
) -> DataFrame:
    """Add a 1-based row number ordered by `order_by`, which must have no ties.

    Rows are range-partitioned, then sorted and numbered within each partition. Only one summary row
    per partition is collected, to compute the offsets from local ids to global row numbers.
    """
    partitioned = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    partitioned = materialize(
        with_exprs(
            partitioned,
            _slice="spark_partition_id()",
            _slot="monotonically_increasing_id()",
        )
    )
    partition_stats = sorted(
        partitioned.groupBy("_slice")
        .agg(*named_exprs(first="min(_slot)", size="count(*)"))
        .collect()
    )

    offsets = [0] * (partition_stats[-1]["_slice"] + 1 if partition_stats else 1)
    next_row_number = 1
    for partition_id, first_id, row_count in partition_stats:
        offsets[partition_id] = next_row_number - first_id
        next_row_number += row_count
    offset = get(array_literal(offsets, "bigint"), "_slice")
    return partitioned.withColumn(output_col, col("_slot") + offset).drop(
        "_slice", "_slot"
    )


def add_row_number_by_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    output_col: str,
    size_name: str | None = None,
) -> DataFrame:
    """Add a 1-based row number per group ordered by `order_by`, and the group size if `size_name` is given."""

    def number_small_groups(rows: DataFrame) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*quote_identifiers(keys)).orderBy(*order_by)
        )
        return totals_by_window(
            rows.withColumn(output_col, row_number.cast("bigint")),
            keys,
            _group_size="count(*)",
        )

    def number_large_groups(rows: DataFrame) -> DataFrame:
        numbered = add_row_number(
            rows, [*quote_identifiers(keys), *order_by], output_col
        )
        numbered = totals_by_broadcast(
            numbered,
            keys,
            _group_start=f"min({quote_identifier(output_col)})",
            _group_size="count(*)",
        )
        return with_exprs(
            numbered,
            **{output_col: f"{quote_identifier(output_col)} - _group_start + 1"},
        ).drop("_group_start")

    numbered = route_by_group_size(df, keys, number_small_groups, number_large_groups)
    return (
        numbered.withColumnRenamed("_group_size", size_name)
        if size_name
        else numbered.drop("_group_size")
    )


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: str, limit: int, output_col: str
) -> DataFrame:
    """Return the first `limit` rows per group, ordered by the SQL expression `order_by` and numbered from 1.

    Spark applies limits up to its window group limit threshold before the shuffle, so no task gets a whole large group.
    """
    max_limit = int(df.sparkSession.conf.get(_WINDOW_GROUP_LIMIT_THRESHOLD))
    if not 1 <= limit <= max_limit:
        raise ValueError(
            f"the number of rows per group must lie between 1 and {max_limit}; see {_WINDOW_GROUP_LIMIT_THRESHOLD}"
        )
    return with_exprs(
        df, **{output_col: f"row_number() {over(keys, order_by)}"}
    ).filter(f"{quote_identifier(output_col)} <= {limit}")

"""Size-limited sampling of labelled rows for training small models."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    lit,
    shiftrightunsigned,
    xxhash64,
)

from gapsmith.scaling.skew import lookup
from gapsmith.scaling.workspace import store


def content_sample_key(content: Column | str, seed: int = 0) -> Column:
    """Hash `content` to a deterministic pseudorandom sampling key in [0, 2^63), aliased as `draw`."""
    return shiftrightunsigned(xxhash64(lit(seed), content), 1).alias("draw")


def balanced_sample(df: DataFrame, label_col: str, max_rows: int) -> pa.Table:
    """Return up to `max_rows` distinct rows, roughly balanced across `label_col` and sorted by label and `draw`.

    A row's rank within its label is estimated from its `content_sample_key` without sorting, so only the
    sampled rows are shuffled.
    """
    label_counts = store(
        df.groupBy(label_col).agg(approx_count_distinct("draw").alias("n_distinct"))
    )
    ranked = lookup(df, label_counts, [label_col], "inner").withColumn(
        "rank", col("draw") / 2.0**63 * col("n_distinct")
    )
    candidates = ranked.filter(
        col("rank") <= max_rows / max(1, label_counts.count())
    ).distinct()
    sample = (
        candidates.orderBy("rank", label_col)
        .limit(max_rows)
        .select(*df.columns)
        .toArrow()
    )
    return sample.sort_by([(label_col, "ascending"), ("draw", "ascending")])

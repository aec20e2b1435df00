"""Mixing sources to target weights, exact to the word, in built-in functions only.

Every document gets a hash as its random key. The key space of each source is cut into ranges, so that a
large source is sorted by many tasks. The sizes of earlier ranges plus a running sum within its own tell a
document how many words come before it, and so how much of it the source's budget takes. Only keys and sizes
are sorted: to the texts, the plan comes down to each source's number of epochs and the key at which it is cut.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    explode,
    expr,
    get,
    lit,
    when,
    xxhash64,
)

from gapsmith.functions.columns import (
    array_literal,
    with_exprs,
    named_exprs,
    number_literal,
)
from gapsmith.llm.texts import (
    WORD_PATTERN,
    first_words,
    sanitized_text,
    row_struct,
    word_count,
)
from gapsmith.scaling.numbering import add_row_number
from gapsmith.scaling.settings import get_compute_partitions
from gapsmith.scaling.skew import null_safe_join, lookup
from gapsmith.scaling.workspace import store

_RANGE_BITS = 31


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Decide how many words of each row `doc_id, text, source` a mix takes, repeats counted.

    The sources divide `share` of all words by `weights`, a table of `source, weight`. No target exceeds
    `max_epochs` times its source's size; the excess goes to the other sources by weight. A source gives its
    target, to the nearest word: as many whole epochs as fit, then documents in random order, the last of
    them in part. Returns `doc_id, size, source_size, target, taken, source`, the same on every run.

    Null is a source like any other. A source's positive weights add up, and without any it gives nothing.
    A null or blank text has size 0. Null ids and repeated rows are documents of their own, and ties in the
    random order go by id and size. Other columns are ignored, and no rows give no rows.
    """
    plan = _allocate_word_budgets(docs, weights, share, max_epochs, seed)
    taken = named_exprs(taken="size * epochs + greatest(0, least(size, wanted))")
    return plan.select(
        "doc_id", "size", "source_size", "target", *taken, "key_range.source"
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """The mix of `plan_mix` itself: each row of `docs`, with all its columns, once per epoch that takes it.

    In at most one row per source, `text` is cut after the word that meets the budget. Rows without a word add
    nothing to a mix and are left out.
    """
    plan = _allocate_word_budgets(docs, weights, share, max_epochs, seed)
    ends = named_exprs(
        epochs="max(epochs)", cut="max(if(wanted > 0, struct(key, wanted), NULL))"
    )
    cuts = store(plan.groupBy("key_range.source").agg(*ends))
    rows = docs.select(row_struct(docs), "doc_id", "source", _key(seed))

    copies = when(
        sanitized_text("row.text").rlike(WORD_PATTERN),
        expr("int(epochs) + if(key < cut.key, 1, 0)"),
    )
    whole = lookup(rows, cuts, ["source"], "inner").select(
        "row", explode(array_repeat(lit(0), copies))
    )
    at_cut = lookup(rows, cuts.select("source", "cut.*"), ["source", "key"], "inner")
    return whole.select("row.*").union(_truncate_to_budget(at_cut))


def cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Weights that repeat `cycle` along the sources of `docs` in code point order, null last."""
    sources = add_row_number(
        docs.select("source").distinct(), [col("source").asc_nulls_last()], "position"
    )
    place = ((col("position") - 1) % len(cycle)).cast("int")
    return sources.select(
        "source", get(array_literal(cycle, "double"), place).alias("weight")
    )


def _key(seed: int) -> Column:
    return xxhash64(lit(seed), "doc_id", sanitized_text()).alias("key")


def _preceding_word_count(*group: str) -> Column:
    """The sizes of the rows that come earlier in the random order of their `group`."""
    in_order = Window.partitionBy(*group).orderBy("key", "doc_id", "size")
    return F.sum("size").over(
        in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ) - col("size")


def _truncate_to_budget(at_cut: DataFrame) -> DataFrame:
    """Take the words still `wanted` from the rows that have the last key of their source, one row after another."""
    sized = at_cut.withColumn("size", word_count(sanitized_text("row.text")))
    rows = sized.withColumn(
        "wanted", col("wanted") - _preceding_word_count("source")
    ).filter("wanted > 0 AND size > 0")
    text, wanted = col("row.text"), col("wanted")
    cut = when(wanted < col("size"), first_words(text, wanted)).otherwise(text)
    return rows.select(col("row").withField("text", cut).alias("row")).select("row.*")


def _allocate_word_budgets(
    docs: DataFrame, weights: DataFrame, share: float, max_epochs: int, seed: int
) -> DataFrame:
    """Each row's size and key, its source's whole `epochs`, and the words `wanted` of the last epoch at its turn."""
    if share < 0 or max_epochs < 1:
        raise ValueError(
            "the share must not be negative, and at least one epoch must be allowed"
        )
    rows = store(
        docs.select(
            "doc_id", "source", word_count(sanitized_text()).alias("size"), _key(seed)
        )
    )
    n_ranges = get_compute_partitions(docs.sparkSession)
    place = (
        f"shiftright(shiftright(key, {64 - _RANGE_BITS}) * {n_ranges}, {_RANGE_BITS})"
    )
    rows = with_exprs(rows, key_range=f"struct(source, {place} AS place)").drop(
        "source"
    )

    range_sizes = store(
        rows.groupBy("key_range")
        .agg(F.sum("size").alias("range_size"))
        .select("*", "key_range.*")
    )
    source_sizes = range_sizes.groupBy("source").agg(
        F.sum("range_size").alias("source_size")
    )
    ranges = null_safe_join(
        range_sizes, _targets(source_sizes, weights, share, max_epochs), ["source"]
    ).selectExpr(
        *("key_range", "source_size", "target", "bigint(round(target)) AS budget"),
        "sum(range_size) OVER (PARTITION BY source ORDER BY place) - range_size AS before_range",
    )

    return with_exprs(
        rows.withColumn("before_row", _preceding_word_count("key_range")).join(
            ranges, "key_range"
        ),
        epochs="budget DIV greatest(source_size, 1)",
        wanted="budget % greatest(source_size, 1) - before_range - before_row",
    )


def _targets(
    source_sizes: DataFrame, weights: DataFrame, share: float, max_epochs: int
) -> DataFrame:
    """Raise the words per unit of weight until the sources that are not yet full take up all the excess."""
    weights = (
        weights.filter("weight > 0 AND NOT isnan(weight)")
        .groupBy("source")
        .agg(F.sum("weight").alias("weight"))
    )
    sources = null_safe_join(source_sizes, weights, ["source"], "left")
    sources = store(
        with_exprs(
            sources,
            weight="double(coalesce(weight, 0))",
            most=f"source_size * {max_epochs}",
        )
    )

    level, known_full = 0.0, None
    while True:
        is_full = f"weight * {number_literal(level)} >= most"
        totals = named_exprs(
            size="sum(source_size)",
            full=f"count_if({is_full})",
            full_words=f"sum(if({is_full}, most, 0))",
            open_weight=f"sum(if({is_full}, 0, weight))",
        )
        size, full, full_words, open_weight = sources.agg(*totals).first()
        if full == known_full or not open_weight:
            return with_exprs(
                sources, target=f"least(weight * {number_literal(level)}, double(most))"
            )
        level = max(level, (share * size - full_words) / open_weight)
        known_full = full

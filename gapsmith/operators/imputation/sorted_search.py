"""Approximate nearest-neighbour donor search for wide tables, at linear rather than quadratic cost in the row count.

Distance is a mean over the columns observed in both rows, so a close donor must be close in at least one of them.
Rows are therefore sorted by each of their non-null columns, and a receiver is compared only with nearby rows in those
sort orders. A pilot pass over a few columns sets a search radius, so the rest only emit donors that are at least as close.
Missing cells that still have too few donors, such as those in a sparse column, fall back to the exact search.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from gapsmith.functions.columns import ROW_ID, with_exprs, named_exprs
from gapsmith.operators.imputation import block_search
from gapsmith.scaling.numbering import add_row_number
from gapsmith.scaling.workspace import store

_IS_PILOT_GROUP = "_group % 8 = 0"


def approx_donor_means(
    df: DataFrame,
    columns: Sequence[str],
    should_impute: Sequence[str],
    k: int,
    window: int,
) -> DataFrame:
    """Approximate `block_search.compute_donor_means`, searching at least `window` rows on each side in every sort order."""
    n_columns = len(columns)
    search_df = store(block_search.prepare_search_rows(df, columns, should_impute))

    def search_blocks(ranked_df: DataFrame, group_filter: str) -> DataFrame:
        return block_search.search_cells(
            _assign_range_blocks(ranked_df, window).filter(group_filter), n_columns, k
        )

    def keep_nearest(candidates_df: DataFrame) -> DataFrame:
        return store(
            block_search.select_nearest_donors(
                candidates_df.repartition(ROW_ID, "_field").distinct(), k
            )
        )

    ranked_df = store(_with_sort_positions(search_df))
    donors_df = keep_nearest(search_blocks(ranked_df, _IS_PILOT_GROUP))
    donors_df = keep_nearest(
        donors_df.union(
            search_blocks(
                block_search.with_search_radius(ranked_df, donors_df, k),
                f"NOT ({_IS_PILOT_GROUP})",
            )
        )
    )
    unresolved_df = _filter_short_of_donors(search_df, donors_df, k)
    unresolved_cells_df = unresolved_df.selectExpr(
        "posexplode(_wanted) AS (_field, _is_open)"
    ).filter("_is_open")
    if fields := [
        field for (field,) in unresolved_cells_df.select("_field").distinct().collect()
    ]:
        donors_df = donors_df.union(
            _search_by_field(search_df, unresolved_df, fields, n_columns, k)
        ).distinct()
    return block_search.aggregate_nearest_donors(donors_df, k)


def _with_sort_positions(search_df: DataFrame) -> DataFrame:
    """Add `_places`: the row's `_position` in the sort order of each of its non-null columns, indexed by `_group`.

    Ties are broken by a hash, so equal values are spread across blocks and get different neighbours in each column.
    """
    cells_df = search_df.selectExpr(
        ROW_ID, "posexplode(_values) AS (_group, _value)"
    ).filter("NOT isnan(_value)")
    cells_df = with_exprs(cells_df, _draw=f"xxhash64({ROW_ID}, _group)")
    cells_df = add_row_number(
        cells_df, ["_group", "_value", "_draw", ROW_ID], "_position"
    )
    positions_df = cells_df.groupBy(ROW_ID).agg(
        *named_exprs(_places="collect_list(struct(_group, _position))")
    )
    return search_df.drop("_group").join(positions_df.hint("merge"), ROW_ID)


def _assign_range_blocks(ranked_df: DataFrame, window: int) -> DataFrame:
    """Split each column's sort order into range blocks.

    A row is a receiver in its own block, and a donor in both that block and the closer adjacent one.
    """
    exploded_df = ranked_df.selectExpr("*", "inline(_places)").drop("_places")
    role_exprs = (
        f"struct({is_donor} AS _is_donor, (_position + {2 * window + offset}) DIV {2 * window} AS _cell)"
        for is_donor, offset in (("false", 0), ("true", -window), ("true", window))
    )
    exploded_df = exploded_df.selectExpr("*", f"inline(array({', '.join(role_exprs)}))")
    return exploded_df.filter(f"_is_donor OR {block_search.IS_RECEIVER}")


def _filter_short_of_donors(
    search_df: DataFrame, donors_df: DataFrame, k: int
) -> DataFrame:
    """Return the rows with missing cells that have fewer than `k` donors, with `_wanted` restricted to those cells."""
    receivers_df = block_search.with_search_radius(
        search_df.filter(block_search.IS_RECEIVER), donors_df, k
    )
    return store(
        with_exprs(receivers_df, _wanted="_short")
        .filter(block_search.IS_RECEIVER)
        .select(*search_df.columns)
    )


def _search_by_field(
    search_df: DataFrame,
    unresolved_df: DataFrame,
    fields: Sequence[int],
    n_columns: int,
    k: int,
) -> DataFrame:
    """Run the exact search per field, so a sparse field's many receivers are compared only with its few donors."""
    is_donor = "NOT isnan(_values[_group])"
    combined_df = with_exprs(
        search_df, _wanted=f"array_repeat(false, {n_columns})", _gives="true"
    ).union(with_exprs(unresolved_df, _gives="false"))
    combined_df = with_exprs(
        combined_df, _group=f"explode(array({', '.join(map(str, fields))}))"
    )
    combined_df = combined_df.filter(f"if(_gives, {is_donor}, _wanted[_group])")
    combined_df = with_exprs(
        combined_df,
        _wanted="transform(_wanted, (is_wanted, field) -> is_wanted AND field = _group)",
    )
    return block_search.search_all_blocks(combined_df, n_columns, k, is_donor)

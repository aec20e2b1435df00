"""Exact blocked k-nearest-neighbour search for wide tables, which have too many missingness patterns to search each.

Each task compares a block of receivers (rows to impute) with a block of donors, regardless of pattern. A receiver's
search radius is the distance to its k-th nearest donor so far. A k-d tree prunes most donors outside that radius, and
a masked matrix product prefilters the rest. Distances are computed directly only for the remaining candidates, so the
result is exact, and a task emits at most k donors per missing value.

Rows with many missing values have few columns to differ in, so they are often the nearest. They are searched first,
along with a random sample of the other rows, so that the remaining donors are searched with a small radius.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from gapsmith.functions.columns import (
    ROW_ID,
    with_exprs,
    named_exprs,
    quote_identifiers,
)
from gapsmith.operators.imputation.donor_tree import (
    Tree,
    build_tree,
    find_leaves_in_radius,
)
from gapsmith.operators.relational import count_missing
from gapsmith.scaling.numbering import top_n_per_group
from gapsmith.scaling.settings import (
    get_compute_partitions,
    get_max_group_rows,
    get_max_tasks,
)
from gapsmith.scaling.shipping import register_pickle_by_value
from gapsmith.scaling.skew import lookup
from gapsmith.scaling.workspace import materialize, store

register_pickle_by_value(__name__)

_CELLS_PER_BLOCK = 2**23
_MIN_RECEIVERS = 256
_CENTRE_SAMPLE_SIZE = 256
_CELLS_PER_BATCH = 2**20
_PRODUCTS_PER_BATCH = 2**16
_PAIRS_PER_BATCH = 2**12
_FIRST_TIER_DONORS = 8
_TIER_GROWTH = 4
_MAX_TIER_GROWTH = 8

IS_RECEIVER = "array_contains(_wanted, true)"
_NEIGHBOR_SCHEMA = (
    f"{ROW_ID} bigint, _field bigint, distance double, donor_id bigint, value double"
)
_EMPTY_NEIGHBORS = (np.zeros(0, int), np.zeros(0, int), np.zeros(0), np.zeros(0, int))

IndexPairs = tuple[np.ndarray, np.ndarray]


def compute_donor_means(
    df: DataFrame,
    columns: Sequence[str],
    impute_conditions: Sequence[str],
    k: int,
    by: Sequence[str],
) -> DataFrame:
    """Compute `_n_donors` and `_donor_mean` over the `k` nearest donors of each missing value that has any.

    The result is keyed by `row_id` and the column index `_field`. `impute_conditions` holds one SQL predicate per
    column, which is true where the value is missing and should be imputed.
    """
    return aggregate_nearest_donors(
        search_all_blocks(
            prepare_search_rows(df, columns, impute_conditions, by), len(columns), k
        ),
        k,
    )


def prepare_search_rows(
    df: DataFrame,
    columns: Sequence[str],
    impute_conditions: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Build the `_group` key, `_values` array (NaN if missing) and `_wanted` imputation mask, dropping all-missing rows."""
    return df.select(
        *named_exprs(
            row_id=f"bigint({ROW_ID})",
            _group=f"struct({', '.join(quote_identifiers(by))})" if by else "0",
            _values=f"""array({", ".join(f"nvl(double({name}), double('NaN'))" for name in quote_identifiers(columns))})""",
            _gaps=count_missing(columns),
            _wanted=f"array({', '.join(impute_conditions)})",
        )
    ).filter(f"_gaps < {len(columns)}")


def search_all_blocks(
    df: DataFrame, n_columns: int, k: int, is_donor: str = "true"
) -> DataFrame:
    """Run `search_cells` on every pair of receiver and donor blocks within each group.

    Tree pruning is more effective on large blocks, so a block holds up to seven times the usual group row limit.
    """
    block_rows = min(
        7 * get_max_group_rows(df.sparkSession), _CELLS_PER_BLOCK // n_columns
    )
    grids_df = materialize(_compute_block_grids(df, block_rows, is_donor))
    cell_count_exprs = (
        f"nvl(sum(_n_receivers * {n_blocks}) DIV {block_rows}, 0)"
        for n_blocks in ("1", "(_across - 1)")
    )
    first_pass_cells, second_pass_cells, needs_second_pass = grids_df.selectExpr(
        *cell_count_exprs, "any(_across > 1)"
    ).first()
    df = lookup(df, grids_df, ["_group"], "inner")

    def hash_bucket_expr(n_blocks: str) -> str:
        return f"pmod(xxhash64({ROW_ID}), {n_blocks})"

    def search(
        receivers_df: DataFrame, donors_df: DataFrame, n_cells: int
    ) -> DataFrame:
        receivers_df = with_exprs(
            receivers_df, _is_donor="false", _line=hash_bucket_expr("_down")
        )
        # Among duplicate donors, only the first k can ever be selected.
        donors_df = top_n_per_group(
            donors_df.drop("_wanted"), ["_group", "_values"], ROW_ID, k, "_arrival"
        )
        donors_df = with_exprs(
            donors_df, _is_donor="true", _line="explode(sequence(0, _down - 1))"
        )
        cells_df = with_exprs(
            receivers_df.unionByName(donors_df, allowMissingColumns=True),
            _cell="_column * _down + _line",
        )
        return search_cells(cells_df, n_columns, k, n_cells)

    receivers_df = df.filter(IS_RECEIVER)
    donors_df = with_exprs(
        df.filter(is_donor),
        _column=f"if(_gaps >= _many_gaps, 0, {hash_bucket_expr('_across')})",
    )
    neighbours_df = search(
        with_exprs(receivers_df, _column="0L"),
        donors_df.filter("_column = 0"),
        first_pass_cells,
    )
    if not needs_second_pass:
        return neighbours_df
    neighbours_df = store(neighbours_df)
    receivers_df = with_search_radius(
        receivers_df.filter("_across > 1"), neighbours_df, k
    )
    receivers_df = with_exprs(receivers_df, _column="explode(sequence(1, _across - 1))")
    return neighbours_df.union(
        search(receivers_df, donors_df.filter("_column > 0"), second_pass_cells)
    )


def _compute_block_grids(df: DataFrame, block_rows: int, is_donor: str) -> DataFrame:
    """Compute each group's number of receiver blocks (`_down`) and donor blocks (`_across`).

    `_many_gaps` is a missing-count threshold, chosen so that the donors at or above it fill at most half a block.
    """
    count_exprs = named_exprs(
        _receivers=f"count_if({IS_RECEIVER})", _donors=f"count_if({is_donor})"
    )
    cumulative_donors = "sum(_donors) OVER (PARTITION BY _group ORDER BY _gaps DESC)"
    counts_df = with_exprs(
        df.groupBy("_group", "_gaps").agg(*count_exprs), _as_sparse=cumulative_donors
    )

    # Split receivers into more blocks than memory requires if that makes use of idle cores.
    n_cores = min(
        get_compute_partitions(df.sparkSession),
        df.sparkSession.sparkContext.defaultParallelism,
    )
    min_receiver_blocks = f"least({n_cores}, sum(_receivers) DIV {_MIN_RECEIVERS})"
    grid_exprs = named_exprs(
        _n_receivers="sum(_receivers)",
        _down=f"greatest(ceil(sum(_receivers) / {block_rows}), {min_receiver_blocks})",
        _across=f"ceil(sum(_donors) / {block_rows})",
        _many_gaps=f"min(if(2 * _as_sparse <= {block_rows}, _gaps, NULL))",
    )
    return (
        counts_df.groupBy("_group").agg(*grid_exprs).filter("_down > 0 AND _across > 0")
    )


def with_search_radius(df: DataFrame, neighbours_df: DataFrame, k: int) -> DataFrame:
    """Add the mask `_short` of missing values with fewer than `k` donors so far, and the search radius `_reach`.

    The radius is the distance to the row's farthest donor, or null if any of its missing values needs more donors.
    """
    field_stats_df = neighbours_df.groupBy(ROW_ID, "_field").agg(
        *named_exprs(_n_donors="count(*)", _reach="max(distance)")
    )
    row_aggs = named_exprs(_served="collect_list(_field)", _reach="max(_reach)")
    radius_df = (
        field_stats_df.filter(f"_n_donors >= {k}").groupBy(ROW_ID).agg(*row_aggs)
    )
    needs_donors = "transform(_wanted, (is_wanted, field) -> is_wanted AND NOT nvl(array_contains(_served, field), false))"
    df = with_exprs(
        df.join(radius_df.hint("merge"), ROW_ID, "left"), _short=needs_donors
    )
    return with_exprs(df, _reach="if(array_contains(_short, true), NULL, _reach)").drop(
        "_served"
    )


def search_cells(
    cells_df: DataFrame, n_columns: int, k: int, min_tasks: int = 1
) -> DataFrame:
    """Find the `k` nearest donors (`distance, donor_id, value`) of each missing value within each `_group, _cell`.

    If a receiver has a search radius `_reach`, donors beyond it are excluded.
    """
    spark = cells_df.sparkSession
    n_partitions = max(
        get_compute_partitions(spark), min(min_tasks, get_max_tasks(spark))
    )
    cells_df = with_exprs(
        cells_df,
        _task=f"int(pmod(shiftright(xxhash64(_group), 1) + _cell, {n_partitions}))",
    )

    def search(cell: pa.Table) -> pa.Table:
        return _search_cell(cell, n_columns, k)

    group_keys = ["_task", "_group", "_cell"]
    radius_expr = "_reach" if "_reach" in cells_df.columns else "NULL"
    receiver_exprs = named_exprs(
        _wanted="if(_is_donor, NULL, _wanted)",
        _reach=f"nvl({radius_expr}, double('Infinity'))",
    )
    cells_df = cells_df.select(
        *group_keys, ROW_ID, "_is_donor", "_values", *receiver_exprs
    )
    return (
        cells_df.repartitionById(n_partitions, "_task")
        .groupBy(*group_keys)
        .applyInArrow(search, _NEIGHBOR_SCHEMA)
    )


def select_nearest_donors(neighbours_df: DataFrame, k: int) -> DataFrame:
    """Keep the `k` nearest donors of each missing value, breaking ties by `donor_id`."""
    return top_n_per_group(
        neighbours_df, [ROW_ID, "_field"], "distance, donor_id", k, "_rank"
    ).drop("_rank")


def aggregate_nearest_donors(neighbours_df: DataFrame, k: int) -> DataFrame:
    """Aggregate each missing value's `k` nearest donors into `_n_donors`, `_donor_mean` and the `_farthest` distance."""
    agg_exprs = named_exprs(
        _n_donors="int(count(*))",
        _donor_mean="avg(value)",
        _farthest="sqrt(max(distance))",
    )
    return (
        select_nearest_donors(neighbours_df, k)
        .groupBy(ROW_ID, "_field")
        .agg(*agg_exprs)
    )


def _search_cell(cell: pa.Table, n_columns: int, k: int) -> pa.Table:
    def to_matrix(list_column: pa.ChunkedArray) -> np.ndarray:
        return (
            list_column.combine_chunks()
            .flatten()
            .to_numpy(zero_copy_only=False)
            .reshape(-1, n_columns)
        )

    ids = cell[ROW_ID].to_numpy()
    is_donor = cell["_is_donor"].to_numpy()
    receiver_rows = np.flatnonzero(~is_donor)
    donor_rows = np.flatnonzero(is_donor)[np.argsort(ids[is_donor], kind="stable")]
    receivers, donors = (
        to_matrix(cell["_values"].take(rows)) for rows in (receiver_rows, donor_rows)
    )
    batches = find_nearest_in_block(
        receivers,
        to_matrix(cell["_wanted"]),
        donors,
        k,
        cell["_reach"].to_numpy()[receiver_rows],
    )
    receiver, field, distance, donor = map(
        np.concatenate, zip(_EMPTY_NEIGHBORS, *batches)
    )
    arrays = [
        ids[receiver_rows][receiver],
        field,
        distance,
        ids[donor_rows][donor],
        donors[donor, field],
    ]
    return pa.table(arrays, [ROW_ID, "_field", "distance", "donor_id", "value"])


def find_nearest_in_block(
    receivers: np.ndarray,
    impute_mask: np.ndarray,
    donors: np.ndarray,
    k: int,
    radius: np.ndarray | float = np.inf,
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield (receiver, field, distance, donor) arrays for the `k` nearest donors of each value in `impute_mask`.

    Ties go to the earlier donor. A receiver is searched to the largest distance any of its missing values needs, up to
    `radius`. Columns observed in most donors are therefore searched together, and each sparser column is searched
    separately among the donors that have it.
    """
    observed = ~np.isnan(donors)
    radius = np.broadcast_to(radius, len(receivers))
    is_dense = 2 * observed.sum(axis=0) > len(donors)
    sparse_fields = np.flatnonzero(~is_dense & observed.any(axis=0))
    for field_mask in (
        is_dense,
        *(np.arange(len(is_dense)) == field for field in sparse_fields),
    ):
        receiver_rows = np.flatnonzero(impute_mask[:, field_mask].any(axis=1))
        donor_rows = np.flatnonzero(observed[:, field_mask].any(axis=1))
        if not len(receiver_rows):
            continue
        pool = _DonorPool(donors, observed, donor_rows)
        for batch in np.array_split(
            receiver_rows,
            -(-len(receiver_rows) * max(len(field_mask), k) // _CELLS_PER_BATCH),
        ):
            receiver, *neighbours = pool.nearest(
                receivers[batch], impute_mask[batch] & field_mask, k, radius[batch]
            )
            yield batch[receiver], *neighbours


class _DonorPool:
    """Indexes `donor_rows` in tiers of increasing size, so that the search radius shrinks before the larger tiers.

    Each tier combines the next donors with the most missing values with a similar number of random donors, in case
    the former are all far away.
    """

    def __init__(
        self, values: np.ndarray, observed: np.ndarray, donor_rows: np.ndarray
    ):
        self.values, self.has = values, observed
        shuffled_rows = np.random.default_rng(0).permutation(donor_rows)
        sample = np.sort(values[shuffled_rows[:_CENTRE_SAMPLE_SIZE]], axis=0)
        medians = np.take_along_axis(
            sample, (~np.isnan(sample)).sum(axis=0, keepdims=True) // 2, axis=0
        )
        self.centre = np.where(np.isfinite(medians), medians, 0.0)

        priority = np.arange(len(shuffled_rows))
        sparsest_first = np.argsort(observed.sum(axis=1)[shuffled_rows], kind="stable")
        priority[sparsest_first] = np.minimum(
            sparsest_first, np.arange(len(shuffled_rows))
        )
        tier_ends, end = [], len(shuffled_rows) // _MAX_TIER_GROWTH
        while end >= _FIRST_TIER_DONORS:
            tier_ends, end = [end, *tier_ends], end // _TIER_GROWTH
        self.tiers = [
            build_tree(values, rows, {})
            for rows in np.split(shuffled_rows[np.argsort(priority)], tier_ends)
        ]

    def nearest(
        self, receivers: np.ndarray, impute_mask: np.ndarray, k: int, radius: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return (receiver, field, distance, donor) for each masked value's `k` nearest donors within `radius`."""
        gap_rows, gap_fields = np.nonzero(impute_mask)
        gap_index = impute_mask.cumsum().reshape(impute_mask.shape) - 1
        row_offsets = np.searchsorted(gap_rows, np.arange(len(receivers)))
        top_distances = np.repeat(radius[gap_rows, None], k, axis=1)
        top_donors = np.full((len(gap_rows), k), len(self.values))

        prefilter = _DistancePrefilter(receivers, self.centre, np.float32)
        for tier in self.tiers:
            radius, max_kth_donor = (
                np.maximum.reduceat(top_k[:, -1], row_offsets)
                for top_k in (top_distances, top_donors)
            )
            for receiver, donor in _rebatch_pairs(
                self._candidates(tier, prefilter, radius)
            ):
                can_improve = (radius[receiver] > 0) | (donor < max_kth_donor[receiver])
                receiver = receiver[can_improve]
                donor = donor[can_improve]

                sq_diffs = (
                    receivers.take(receiver, axis=0) - self.values.take(donor, axis=0)
                ) ** 2
                n_shared = (~np.isnan(sq_diffs)).sum(axis=1)
                distance = (
                    sq_diffs.shape[1]
                    / np.maximum(n_shared, 1)
                    * np.fmax(sq_diffs, 0, out=sq_diffs).sum(axis=1)
                )
                can_impute = (
                    impute_mask.take(receiver, axis=0)
                    & self.has.take(donor, axis=0)
                    & (n_shared > 0)[:, None]
                )
                pair, field = np.divmod(np.flatnonzero(can_impute), can_impute.shape[1])
                _merge_top_k(
                    top_distances,
                    top_donors,
                    gap_index[receiver[pair], field],
                    distance[pair],
                    donor[pair],
                )

        gap, rank = np.nonzero(top_donors < len(self.values))
        return (
            gap_rows[gap],
            gap_fields[gap],
            top_distances[gap, rank],
            top_donors[gap, rank],
        )

    def _candidates(
        self, tier: Tree, prefilter: _DistancePrefilter, radius: np.ndarray
    ) -> Iterator[IndexPairs]:
        """Yield the (receiver, donor) pairs that may be within the receiver's `radius`.

        float32 is twice as fast, so float64 is used only for receivers whose radius the rounding error would inflate.
        """
        column_threshold = radius / self.values.shape[1] * (1 + 1e-9) + 1e-300
        sq_radii = column_threshold * np.maximum(prefilter.n_known, 1)
        is_float32_safe = (sq_radii > 10 * prefilter.rounding) & (
            prefilter.rounding < prefilter.limits.max**0.5
        )
        precision_groups = [
            (prefilter, np.arange(len(radius)), np.flatnonzero(is_float32_safe))
        ]
        if len(float64_rows := np.flatnonzero(~is_float32_safe)):
            float64_prefilter = _DistancePrefilter(
                prefilter.columns.T[float64_rows], self.centre, np.float64
            )
            precision_groups.append(
                (float64_prefilter, float64_rows, np.arange(len(float64_rows)))
            )

        for group_prefilter, receiver_rows, active_rows in precision_groups:
            receiver_terms = group_prefilter.allowing(column_threshold[receiver_rows])
            for nearby_rows, leaf in find_leaves_in_radius(
                tier,
                group_prefilter.columns,
                active_rows,
                sq_radii[receiver_rows[active_rows]],
            ):
                leaf_terms = group_prefilter.donor_terms(self.values[leaf])
                batch_size = _PRODUCTS_PER_BATCH // len(leaf)
                for start in range(0, len(nearby_rows), batch_size):
                    receiver, donor = self._within(
                        receiver_terms,
                        nearby_rows[start : start + batch_size],
                        leaf_terms,
                        leaf,
                    )
                    yield receiver_rows[receiver], donor

    def _within(
        self,
        receiver_terms: np.ndarray,
        receivers: np.ndarray,
        leaf_terms: np.ndarray,
        leaf: np.ndarray,
    ) -> IndexPairs:
        """Return the (receiver, donor) pairs from `receivers` and `leaf` whose terms have a negative dot product."""
        is_candidate = receiver_terms.take(receivers, axis=0) @ leaf_terms < 0
        matched_rows = np.flatnonzero(is_candidate.any(axis=1))
        receiver, leaf_index = np.divmod(
            np.flatnonzero(is_candidate[matched_rows]), len(leaf)
        )
        return receivers[matched_rows[receiver]], leaf[leaf_index]


class _DistancePrefilter:
    """Builds receiver and donor terms whose dot product is negative for any pair within the radius, despite rounding.

    The dot product is the sum, over columns observed in both rows, of r*r + d*d - 2*r*d - radius / n_columns.
    """

    def __init__(self, receivers: np.ndarray, centre: np.ndarray, dtype: type):
        self.columns = receivers.T.copy()
        self.centre = centre
        self.limits = np.finfo(dtype)
        self.slack = 16 * receivers.shape[1] * self.limits.eps
        self.has, centred = self._centred(receivers)
        self.squares, self.n_known = centred**2 * (1 - self.slack), self.has.sum(axis=1)
        self.rounding = self.slack * self.squares.sum(axis=1) + self.limits.tiny**0.5
        self.terms = np.hstack(
            [self.squares, self.has * (1 - self.slack), -2 * centred]
        )

    def allowing(self, column_threshold: np.ndarray) -> np.ndarray:
        """Update the receiver terms in place with each receiver's `column_threshold` and return them."""
        padded_threshold = np.clip(
            column_threshold * (1 + self.slack),
            self.limits.tiny**0.9,
            self.limits.max**0.9,
        )
        self.terms[:, : len(self.columns)] = (
            self.squares
            - self.has * padded_threshold.astype(self.limits.dtype)[:, None]
        )
        return self.terms

    def donor_terms(self, donors: np.ndarray) -> np.ndarray:
        observed, centred = self._centred(donors)
        return np.hstack([observed, centred**2, centred]).T.copy()

    def _centred(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        # Clipping prevents overflow in the products and never increases the distance between two rows.
        observed = ~np.isnan(values)
        max_abs = float(self.limits.max) ** 0.4
        return observed, np.where(observed, values - self.centre, 0.0).clip(
            -max_abs, max_abs
        ).astype(self.limits.dtype)


def _rebatch_pairs(pairs: Iterator[IndexPairs]) -> Iterator[np.ndarray]:
    """Regroup `pairs` into batches large enough to amortise call overhead and small enough to limit memory use."""
    buffer, n_buffered = [], 0
    for batch in pairs:
        if len(batch[0]):
            buffer.append(batch)
            n_buffered += len(batch[0])
        if n_buffered >= _PAIRS_PER_BATCH:
            yield from np.array_split(
                np.hstack(buffer), n_buffered // _PAIRS_PER_BATCH, axis=1
            )
            buffer, n_buffered = [], 0
    if buffer:
        yield np.hstack(buffer)


def _merge_top_k(
    top_distances: np.ndarray,
    top_donors: np.ndarray,
    gap: np.ndarray,
    distance: np.ndarray,
    donor: np.ndarray,
):
    """Merge candidates in place into the top-k arrays (one row per missing value, sorted by distance, then donor)."""
    kth_distance = top_distances[gap, -1]
    k = top_distances.shape[1]
    closer = np.flatnonzero(
        (distance < kth_distance)
        | (distance == kth_distance) & (donor < top_donors[gap, -1])
    )
    updated_gaps = np.sort(gap[closer])
    updated_gaps = updated_gaps[np.diff(updated_gaps, prepend=-1) > 0]
    gap = np.concatenate([np.repeat(updated_gaps, k), gap[closer]])
    distance = np.concatenate(
        [top_distances.take(updated_gaps, axis=0).ravel(), distance[closer]]
    )
    donor = np.concatenate(
        [top_donors.take(updated_gaps, axis=0).ravel(), donor[closer]]
    )

    # Three single-key sorts are several times faster than `np.lexsort((donor, distance, gap))`.
    distance_order = np.argsort(
        np.unique(distance, return_inverse=True)[1] << 32 | donor
    )
    sort_keys = np.sort(gap[distance_order] << 32 | np.arange(len(gap)))
    top_indices = distance_order[
        sort_keys[
            np.searchsorted(sort_keys, updated_gaps << 32)[:, None] + np.arange(k)
        ]
        & 0xFFFFFFFF
    ]
    top_distances[updated_gaps], top_donors[updated_gaps] = (
        distance[top_indices],
        donor[top_indices],
    )

"""Whether a line's gain over guessing the mean could be chance.

Shuffling the target changes neither the baseline nor any leverage, so the leave-one-out error of a
shuffle follows from a few sums over the rows. Every shuffle is its own seeded order of all of a group's
rows, but no row moves for it: a task gets its rows once, and goes through the shuffles on them.

A group that fits a task is copied to a few, which take turns at the shuffles. A larger one is cut into blocks
of targets and blocks of distinct predictor values, and a task works out which rows of two such blocks
each shuffle brings together. A predictor like age is one small block, however many rows there are, and
all that a block of targets needs to know is how often it meets each age.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from gapsmith.functions.columns import (
    ROW_ID,
    with_exprs,
    named_exprs,
    number_literal,
    quote_identifiers,
)
from gapsmith.operators.regression.lines import join_points_to_fits
from gapsmith.operators.regression.points import (
    MIN_TRAINING_ROWS,
    Pair,
    fit_keys,
    with_pair_names,
    training_points,
)
from gapsmith.operators.validation.shuffles import (
    apply_step,
    gains_from_sums,
    gains_of_group,
    sums_of_blocks,
)
from gapsmith.scaling.settings import get_compute_partitions, get_max_group_rows
from gapsmith.scaling.skew import null_safe_join, lookup
from gapsmith.scaling.workspace import materialize

_MOST_TURNS = 8
_ROWS_PER_TURN = 4096
_N_TURNS = f"least({_MOST_TURNS}, ceil(n / {_ROWS_PER_TURN}))"
"""The tasks that share a group of `n` rows even where memory asks for fewer."""


def shuffled_gains(
    df: DataFrame,
    pairs: Sequence[Pair],
    by: Sequence[str] = (),
    shuffles: int = 2000,
    seed: int = 0,
    block_rows: int | None = None,
) -> DataFrame:
    """Per pair and group: `n`, the `real_gain` of the data, and the array `null_gains` of the shuffles.

    Gain is the leave-one-out RMSE of the mean minus that of the line. Equal input gives equal shuffles.
    A row is at most four numbers here, so a block holds by default five times the rows of a heavy group.
    """
    keys = fit_keys(by)
    block_rows = block_rows or 5 * get_max_group_rows(df.sparkSession)
    points = _points(df, pairs, by)
    stream = f"xxhash64({seed}L, {', '.join(quote_identifiers(keys))})"
    gains = _compute_small_group_gains(
        points.filter(f"n <= {block_rows}"), keys, shuffles, stream
    )
    large = points.filter(f"n > {block_rows}")
    if not large.isEmpty():
        gains = gains.unionByName(
            _compute_large_group_gains(large, keys, shuffles, stream, block_rows)
        )
    real_and_null = named_exprs(
        real_gain="_gains[0]", null_gains=f"slice(_gains, 2, {shuffles})"
    )
    return with_pair_names(
        gains.select(*quote_identifiers(keys), "n", *real_and_null), pairs
    )


def compute_p_values(gains: DataFrame, alpha: float = 0.05) -> DataFrame:
    """From `shuffled_gains`: the uncorrected share of shuffles that gain at least as much as the data."""
    # Gains that are mathematically equal differ by rounding. The tolerance follows their own scale.
    threshold = "real_gain - 1e-9 * (abs(real_gain) + array_max(null_gains) - array_min(null_gains))"
    # As a generator the threshold is computed once per row; a plain column would be inlined per shuffle.
    tests = with_exprs(
        with_exprs(gains, _threshold=f"explode(array({threshold}))"),
        n_shuffles="size(null_gains)",
        null_mean_gain="aggregate(null_gains, 0D, (total, gain) -> total + gain) / size(null_gains)",
        p_value="size(filter(null_gains, gain -> gain >= _threshold)) / size(null_gains)",
    )
    return with_exprs(tests, significant=f"p_value < {number_literal(alpha)}").drop(
        "null_gains", "_threshold"
    )


def permutation_test(
    df: DataFrame,
    pairs: Sequence[Pair],
    by: Sequence[str] = (),
    shuffles: int = 2000,
    seed: int = 0,
) -> DataFrame:
    """Per pair and group: the real gain, the shuffles' mean gain, the `p_value`, and whether it is `significant`."""
    return compute_p_values(shuffled_gains(df, pairs, by, shuffles, seed))


def _points(df: DataFrame, pairs: Sequence[Pair], by: Sequence[str]) -> DataFrame:
    """The training points, centred as `_x` and `_y`, with their `_weight` and `_pull`.

    These turn a residual into a leave-one-out error under any shuffle. A point's squared error is its squared
    residual times its weight. A pivotal point has no weight; its error is the sum, over all points, of pull
    times target.
    """
    pull_on_pivot = "coalesce(try_divide((rest_x_mean - pivot_x) * (x - rest_x_mean), rest_sxx), 0D)"
    return with_exprs(
        join_points_to_fits(
            training_points(df, pairs, [*by, ROW_ID]), fit_keys(by), MIN_TRAINING_ROWS
        ),
        _x="x - x_mean",
        _y="y - y_mean",
        _weight="if(x <=> pivot_x, 0D, pow(1 - leverage, -2))",
        _pull=f"if(x <=> pivot_x, n / (n - 1), {pull_on_pivot})",
    )


def _compute_small_group_gains(
    points: DataFrame, keys: Sequence[str], shuffles: int, stream: str
) -> DataFrame:
    """Per group, the array `_gains`: that of the data, then those of the shuffles."""
    partitions = get_compute_partitions(points.sparkSession)
    groups = points.groupBy(
        *quote_identifiers(keys), "n", *named_exprs(_sxx="sxx", _syy="syy")
    ).agg(
        *named_exprs(
            _points="flatten(sort_array(collect_list(array(_x, _y, _weight, _pull))))"
        )
    )
    turns = with_exprs(
        with_exprs(groups, _turn=f"explode(sequence(0, {_N_TURNS} - 1))"),
        _shuffles=f"({shuffles} + _turn) DIV {_N_TURNS}",
        _stream=f"shiftrightunsigned(xxhash64({stream}, _turn), 1)",
        _task=f"int(pmod(shiftright({stream}, 1) + _turn, {partitions}))",
    )
    gains = apply_step(
        turns.repartitionById(partitions, "_task"), gains_of_group, "_gains"
    )
    in_order = "sort_array(collect_list(struct(_turn, _gains)))._gains"
    joined = f"flatten(transform({in_order}, (gains, turn) -> slice(gains, if(turn = 0, 1, 2), size(gains))))"
    return gains.groupBy(*quote_identifiers(keys), "n").agg(*named_exprs(_gains=joined))


def _compute_large_group_gains(
    points: DataFrame, keys: Sequence[str], shuffles: int, stream: str, block_rows: int
) -> DataFrame:
    """Like `_gains_of_whole_groups`. The targets move once for each block of predictor values."""
    group = quote_identifiers(keys)
    partitions = get_compute_partitions(points.sparkSession)
    per_value = named_exprs(_rows="count(*)", _y="sum(_y)", _yy="sum(_y * _y)")
    values = materialize(
        points.groupBy(*group, "n", "sxx", "syy", "x", "_x", "_weight", "_pull").agg(
            *per_value
        )
    )
    totals = named_exprs(
        _real_sums="array(sum(_x * _y), sum(_weight * _x * _y), sum(_pull * _y), sum(_weight * _yy))",
        _weighted_xx="sum(_rows * _weight * _x * _x)",
        _x_blocks=f"ceil(count(*) / {block_rows})",
        _y_blocks=f"greatest(ceil(n / {block_rows}), {_N_TURNS})",
    )
    fits = materialize(
        values.groupBy(
            *group, "n", *named_exprs(_size="n", _sxx="sxx", _syy="syy")
        ).agg(*totals)
    )
    layout = fits.select(*group, "_x_blocks", "_y_blocks")

    packed = "flatten(sort_array(collect_list(array(_x, _weight, _pull, _rows))))"
    predictors = (
        lookup(values, layout, keys, "inner")
        .groupBy(
            *group,
            "_x_blocks",
            "_y_blocks",
            *named_exprs(_size="n", _block="pmod(xxhash64(x), _x_blocks)"),
        )
        .agg(*named_exprs(_rows="sum(_rows)", _predictors=packed))
    )
    targets = (
        lookup(points, layout, keys, "inner")
        .groupBy(
            *group,
            "_x_blocks",
            "_y_blocks",
            *named_exprs(_block=f"pmod(xxhash64({ROW_ID}), _y_blocks)"),
        )
        .agg(*named_exprs(_rows="count(*)", _targets="sort_array(collect_list(_y))"))
    )

    # A task gets one copy of a block of predictors, past which the blocks of targets in its lane stream.
    lanes = f"least(_y_blocks, {partitions})"
    task = (
        f"int(pmod(shiftright({stream}, 1) + _x_block * {lanes} + _lane, {partitions}))"
    )
    predictors = with_exprs(
        _with_block_positions(predictors, keys, "_x_blocks", "_x_place"),
        _x_block="_block",
        _lane=f"explode(sequence(0, {lanes} - 1))",
    )
    targets = with_exprs(
        _with_block_positions(targets, keys, "_y_blocks", "_y_place"),
        _x_block="explode(sequence(0, _x_blocks - 1))",
        _lane=f"_block % {lanes}",
    )
    predictors, targets = (
        with_exprs(blocks, _task=task)
        .drop("_block", "_x_blocks", "_y_blocks")
        .repartitionById(partitions, "_task")
        for blocks in (predictors, targets)
    )
    meetings = with_exprs(
        null_safe_join(
            targets, predictors.hint("merge"), ["_task", *keys, "_x_block", "_lane"]
        ),
        _shuffles=str(shuffles),
        _stream=f"shiftrightunsigned({stream}, 1)",
    )
    sums = _sum_arrays(apply_step(meetings, sums_of_blocks, "_sums"), keys, "_sums")
    pairings = with_exprs(
        null_safe_join(fits, sums, keys), _sums="concat(_real_sums, _sums)"
    )
    return apply_step(pairings, gains_from_sums, "_gains").select(*group, "n", "_gains")


def _with_block_positions(
    blocks: DataFrame, keys: Sequence[str], n_blocks: str, name: str
) -> DataFrame:
    """Replace the `_rows` of each `_block` with the struct `name`, which has the fields of `orders.Block`."""
    blocks = materialize(blocks)
    halving = [*keys, "_bit", "_part"]
    bits = named_exprs(_bit=f"explode(sequence(0, length(bin({n_blocks} - 1)) - 1))")
    steps = blocks.select(*quote_identifiers(keys), "_block", "_rows", *bits)
    steps = materialize(with_exprs(steps, _part="shiftright(_block, _bit + 1)"))
    halves = steps.groupBy(*quote_identifiers(halving)).agg(
        *named_exprs(_lower="sum(if(bit_get(_block, _bit) = 0, _rows, 0))")
    )
    place = "struct(_block AS number, sort_array(collect_list(struct(_bit, _lower)), false)._lower AS lower_halves)"
    places = (
        null_safe_join(steps, halves, halving)
        .groupBy(*quote_identifiers(keys), "_block")
        .agg(*named_exprs(**{name: place}))
    )
    return null_safe_join(blocks.drop("_rows"), places, [*keys, "_block"])


def _sum_arrays(df: DataFrame, keys: Sequence[str], array: str) -> DataFrame:
    """The element-wise sum of an array of fixed length within each group."""
    elements = df.selectExpr(
        *quote_identifiers(keys), f"posexplode({array}) AS (_index, _term)"
    )
    totals = elements.groupBy(*quote_identifiers(keys), "_index").agg(
        *named_exprs(_total="sum(_term)")
    )
    in_order = "sort_array(collect_list(struct(_index, _total)))._total"
    return totals.groupBy(*quote_identifiers(keys)).agg(
        *named_exprs(**{array: in_order})
    )

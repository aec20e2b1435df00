"""Reading permutation tests: where a real gain lies among its shuffles, and which of very many tests to believe."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import get

from gapsmith.functions.columns import array_literal, with_exprs, number_literal
from gapsmith.functions.formulas import equal_width_bin
from gapsmith.scaling.workspace import store


def null_histogram(gains: DataFrame, bins: int = 40) -> DataFrame:
    """From `shuffled_gains`: each test's `n_shuffles` per `bin_no, bin_low, bin_high`, beside its `real_gain`.

    Bins are as in `histogram`: of equal width, empty ones included, and a range of one around gains that are all equal.
    """
    padding = "if(array_min(null_gains) = array_max(null_gains), 0.5D, 0D)"
    ends = f"struct(array_min(null_gains) - {padding} AS _low, array_max(null_gains) + {padding} AS _high)"
    bin_of_each = f"transform(null_gains, gain -> {equal_width_bin('gain', '_low', '_high', bins)})"
    # As generators these are computed once per test; plain columns would be inlined per shuffle and bin.
    binned = with_exprs(
        gains.selectExpr("*", f"inline(array({ends}))"),
        _bins=f"explode(array({bin_of_each}))",
    )
    return with_exprs(
        with_exprs(
            binned.drop("null_gains"), bin_no=f"explode(sequence(0, {bins - 1}))"
        ),
        bin_low=f"_low + bin_no * (_high - _low) / {bins}",
        bin_high=f"_low + (bin_no + 1) * (_high - _low) / {bins}",
        n_shuffles="size(filter(_bins, own -> own = bin_no))",
    ).drop("_low", "_high", "_bins")


def control_false_discoveries(tests: DataFrame, rate: float = 0.05) -> DataFrame:
    """From `permutation_test`: add each test's `q_value` among them all (Benjamini and Hochberg 1995).

    Of thousands of groups without any relation, one in twenty is still significant. Of the tests marked
    `is_discovery`, no more than the share `rate` is expected to be such chance, if the groups are independent.

    The data counts as one more shuffle, so no p-value is 0. A few real relations among very many groups therefore
    need many shuffles to stand out. Tests are only counted per p-value, of which there is one per shuffle, not sorted.
    """
    tests = store(with_exprs(tests, _n_as_good="int(round(p_value * n_shuffles))"))
    counts = tests.groupBy("n_shuffles", "_n_as_good").count().collect()
    shuffles, *others = {row.n_shuffles for row in counts} or {0}
    if others:
        raise ValueError("all tests must have the same number of shuffles")

    n_tests = np.zeros(shuffles + 1)
    for _, n_as_good, count in counts:
        n_tests[n_as_good] = count
    expected_by_chance = n_tests.sum() * np.arange(1, shuffles + 2) / (shuffles + 1)
    q_values = np.minimum.accumulate(
        (expected_by_chance / np.maximum(n_tests.cumsum(), 1))[::-1]
    )[::-1]
    tests = tests.withColumn(
        "q_value", get(array_literal(q_values.tolist(), "double"), "_n_as_good")
    )
    return with_exprs(tests, is_discovery=f"q_value <= {number_literal(rate)}").drop(
        "_n_as_good"
    )

"""Test exact quantiles against NumPy, and sketches against their documented error bounds."""

from __future__ import annotations

import numpy as np
import pytest

from gapsmith.operators import distributions, sketches
from gapsmith.operators.profiling import count_distinct
from gapsmith.operators.quantiles import summarize_values
from tests.support import assert_same_rows, collect_by_key, table_with_row_ids, table

_rng = np.random.default_rng(0)
SAMPLES = {
    "normal": _rng.normal(0, 1, 2001),
    "long tail": _rng.standard_cauchy(2000) ** 5,
    "mostly one value": np.where(
        _rng.random(2000) < 0.7, 7.0, _rng.normal(7, 0.01, 2000)
    ),
    "narrow": 1e9 + _rng.random(2000),
    "nested clusters": 1 + 0.001 * 0.97 ** np.arange(900),
    "around zero": np.array([-1e-300, -0.0, 0.0, 0.0, 5e-324, 1e-300]),
    "constant": np.full(50, 0.1),
    "two": np.array([1.0, 4.0]),
    None: np.array([3.0]),
}


def test_quantiles_are_exact(spark, any_limits):
    rows = [
        (name, value)
        for name, values in SAMPLES.items()
        for value in [*values.tolist(), None]
    ]
    df = table(
        spark, "`the sample` string, value double", [*rows, ("all missing", None)]
    ).repartition(4)
    probabilities = {f"p{100 * p:.0f}": p for p in (0, 0.1, 0.25, 0.5, 0.99, 1)}
    summary = collect_by_key(
        summarize_values(df, ["the sample"], probabilities), "the sample"
    )

    assert set(summary.pop("all missing")[1:]) == {0, None}
    for name, values in SAMPLES.items():
        row = summary[name]
        assert [row[quantile] for quantile in probabilities] == pytest.approx(
            np.quantile(values, list(probabilities.values())), rel=1e-14, abs=0
        )
        assert (row.n, row.mean, row.std_pop) == pytest.approx(
            (len(values), values.mean(), values.std())
        )
    assert (summary["constant"].mean, summary["constant"].std, summary[None].std) == (
        0.1,
        0,
        None,
    )


def test_histogram_keeps_empty_bins_and_pads_range_of_constant_column(spark):
    df = table_with_row_ids(
        spark,
        "a int, b double, c double",
        [(0, 2.0, None), (1, 2.0, None), (8, None, None)],
    )
    expected = [
        ("a", 0, 0.0, 2.0, 2),
        ("a", 1, 2.0, 4.0, 0),
        ("a", 2, 4.0, 6.0, 0),
        ("a", 3, 6.0, 8.0, 1),
    ]
    expected += [("b", i, 1.5 + i / 4, 1.75 + i / 4, 2 * (i == 2)) for i in range(4)]
    assert_same_rows(distributions.histogram(df, ["a", "b", "c"], bins=4), expected)


def test_box_stats_are_computed_per_group(spark, any_limits):
    rows = [
        *(("a", value) for value in (-90, 1, 2, 3, 4, 5, 60)),
        ("b", 60),
        (None, 0),
        ("c", None),
    ]
    box_plot = distributions.box_stats(
        table_with_row_ids(spark, "kind string, size int", rows), ["size"], by=["kind"]
    )
    assert_same_rows(
        box_plot.figures,
        [
            ("a", "size", 7, 1.5, 3.0, 4.5, 1.0, 5.0, 1, 1),
            ("b", "size", 1, *[60.0] * 5, 0, 0),
        ],
    )
    assert sorted(row.row_id for row in box_plot.outliers.collect()) == [0, 6]


def test_class_density_matches_exact_gaussian_kde(spark, any_limits):
    values = np.append(np.random.default_rng(1).normal(0, 1, 3000).round(2), 400)
    rows = [*(("wide", value) for value in values.tolist()), *[("constant", 1.0)] * 999]
    density_df = distributions.class_density(
        table_with_row_ids(spark, "kind string, size double", rows),
        ["size"],
        "kind",
        points=50,
    )

    bandwidth = values.std(ddof=1) * len(values) ** -0.2
    x = np.linspace(values.min() - 3 * bandwidth, 400 + 3 * bandwidth, 50)
    expected_density = np.exp(-0.5 * ((x[:, None] - values) / bandwidth) ** 2).sum(
        axis=1
    ) / (bandwidth * np.sqrt(2 * np.pi) * 4000)
    assert_same_rows(
        density_df.select("point_no", "x", "density"),
        zip(range(50), x.tolist(), expected_density.tolist()),
        absolute=1e-12,
    )


@pytest.fixture
def large(spark):
    return spark.range(0, 200_000, numPartitions=5).selectExpr(
        "id AS unique",
        "if(id % 3 = 0, '', string(id % 1000)) AS lumpy",
        "if(id % 99 = 0, -1, id) AS placeholder",
        "int(NULL) AS empty",
    )


def test_approx_distinct_is_within_tolerance(large):
    estimates = dict(sketches.approx_distinct(large).drop("n_present").collect())
    assert estimates == pytest.approx(
        {"unique": 200_000, "lumpy": 1001, "placeholder": 197_980, "empty": 0}, rel=0.02
    )
    assert estimates["unique"] <= 200_000


def test_frequent_values_are_exact(large):
    assert_same_rows(
        sketches.frequent_values(large, share=0.01),
        [("lumpy", "", 66_667), ("placeholder", "-1", 2021)],
    )


def test_approx_quartiles_are_within_rank_tolerance(large):
    (row,) = sketches.approx_quartiles(large, ["unique", "empty"]).collect()
    assert (row.n, row.min_value, row.max_value) == (200_000, 0, 199_999)
    assert (row.q25, row.q50, row.q75) == pytest.approx(
        (50_000, 100_000, 150_000), abs=100
    )


def test_count_distinct_compares_by_typed_value(spark):
    df = table(
        spark,
        "x double, y double, `a.b` string",
        [(0.0, None, "0.0"), (-0.0, None, "-0.0")],
    )
    assert count_distinct(df).collect() == [("x", 1), ("y", 0), ("a.b", 2)]

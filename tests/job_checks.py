"""Independent checks for jobs whose expected output cannot be expressed in SQL.

Each check takes the job's result rows and the data folder.
"""

from __future__ import annotations

import numpy as np
import pytest

from gapsmith.plans import people_sql as sql
from gapsmith.plans.triage_sql import MERGED_WITH_SOURCES
from tests import brute_force
from tests.support import assert_same_rows, get_expected_sql, run_sql

MEASURES = list(sql.MEASURE_NAMES)


def _load_respondents(data_dir: str) -> tuple[list[dict], np.ndarray]:
    """Return the respondents in source order and a matrix of their measures, with NaN for missing values."""
    withheld_expr = (
        "coalesce(person_id IN (SELECT person_id FROM withheld_ids), false) AS withheld"
    )
    rows = run_sql(
        data_dir,
        f"SELECT *, {withheld_expr} FROM {sql.FINITE_RESPONDENTS} ORDER BY row_id",
    ).to_pylist()
    return rows, np.array([[row[name] for name in MEASURES] for row in rows], float)


def _points(values: np.ndarray, target: str, predictor: str) -> np.ndarray:
    pairs = values[:, [MEASURES.index(predictor), MEASURES.index(target)]]
    return pairs[np.isfinite(pairs).all(axis=1)].T


def _permutation_gains(x: np.ndarray, y: np.ndarray) -> tuple[float, np.ndarray]:
    gains = brute_force.leave_one_out_gains(
        x,
        np.vstack(
            [y, np.random.default_rng(0).permuted(np.tile(y, (8000, 1)), axis=1)]
        ),
    )
    return gains[0], gains[1:]


def _check_significance(
    row: dict, observed_gain: float, null_gains: np.ndarray
) -> None:
    assert row["real_gain"] == pytest.approx(observed_gain, abs=1e-6)
    assert row["p_value"] == pytest.approx(
        np.mean(null_gains >= observed_gain - 1e-6), abs=0.05
    )
    assert row["significant"] == (row["p_value"] < 0.05)


def approx_distinct_profile(rows, data_dir):
    exact_profiles = {
        row["column_name"]: row
        for row in run_sql(data_dir, get_expected_sql("profile_raw_people")).to_pylist()
    }
    assert len(rows) == len(exact_profiles)
    for row in rows:
        expected = exact_profiles[row["column_name"]]
        assert row["approx_distinct"] == pytest.approx(expected["n_distinct"], rel=0.02)
        assert row["approx_distinct"] <= row["n_present"] == expected["n_present"]


def approx_quartiles(rows, data_dir):
    non_null_sql = (
        f"{sql.UNPIVOTED_MEASURES} WHERE v IS NOT NULL AND country IS NOT NULL"
    )
    groups = run_sql(
        data_dir,
        f"SELECT country, column_name, list(v) AS v FROM {non_null_sql} GROUP BY ALL",
    ).to_pylist()
    groups = {
        (group["country"], group["column_name"]): np.array(group["v"])
        for group in groups
    }
    assert len(rows) == len(groups)
    for row in rows:
        values = groups[row["country"], row["measure"]]
        assert (row["n"], row["min_value"], row["max_value"]) == (
            len(values),
            values.min(),
            values.max(),
        )
        for name, p in {"q25": 0.25, "q50": 0.5, "q75": 0.75}.items():
            assert row[name] in values
            assert (values < row[name]).sum() <= (p + 0.001) * len(values) + 1
            assert (values <= row[name]).sum() >= (p - 0.001) * len(values) - 1


def evaluate_fit(rows, data_dir):
    _, values = _load_respondents(data_dir)
    assert len(rows) == 8
    for row in rows:
        x, y = _points(values, row["target"], row["predictor"])
        mse = np.mean((brute_force.polynomial_fit(x, y, row["degree"])(x) - y) ** 2)
        assert (row["rmse"] ** 2, row["r2"]) == pytest.approx((mse, 1 - mse / y.var()))
        assert row["loocv_rmse"] == pytest.approx(
            brute_force.leave_one_out_rmse(x, y, row["degree"])
        )


def impute_iterative(rows, data_dir):
    respondents, values = _load_respondents(data_dir)
    imputed, n_iterations = brute_force.impute_chained_equations(values)
    missing_counts = np.isnan(values).sum(axis=1).tolist()
    expected = [
        (respondent["row_id"], *imputed[i].tolist(), missing_counts[i], n_iterations)
        for i, respondent in enumerate(respondents)
    ]
    assert_same_rows([row.values() for row in rows], expected)


def holdout_imputer_contest(rows, data_dir):
    respondents, values = _load_respondents(data_dir)
    holdout_mask = np.array(
        [respondent["withheld"] for respondent in respondents]
    ) & np.isfinite(values[:, 2])
    assert_same_rows(
        [row.values() for row in rows], brute_force.score_imputers(values, holdout_mask)
    )


def approx_impute_knn(rows, data_dir):
    respondents, values = _load_respondents(data_dir)
    index_by_row_id = {
        respondent["row_id"]: i for i, respondent in enumerate(respondents)
    }
    complete_mask = np.isfinite(values).all(axis=1)
    scaled = values / values[complete_mask].std(axis=0)
    assert len(rows) == np.isnan(values[np.isfinite(values).any(axis=1)]).sum()
    for row in rows:
        distance = np.sqrt(
            np.nansum((scaled - scaled[index_by_row_id[row["row_id"]]]) ** 2, axis=1)
        )
        donors = [index_by_row_id[row[f"donor_{rank}"]] for rank in (1, 2, 3)]
        assert len(set(donors)) == 3 and complete_mask[donors].all()
        assert row["farthest"] == pytest.approx(distance[donors].max())
        assert row["farthest"] <= np.sort(distance[complete_mask])[2] + 0.01
        assert row["imputed_value"] == pytest.approx(
            values[donors, MEASURES.index(row["field_name"])].mean()
        )


def multiple_imputation(rows, data_dir):
    _, values = _load_respondents(data_dir)
    mean, covariance = brute_force.fit_normal_em(values)
    assert len(rows) == 3
    for row in rows:
        i = MEASURES.index(row["measure"])
        assert (row["n"], row["n_missing"]) == (
            len(values),
            np.isnan(values[:, i]).sum(),
        )
        assert row["pooled_mean"] == pytest.approx(
            mean[i], abs=np.sqrt(row["total_var"])
        )
        assert row["within_var"] == pytest.approx(
            covariance[i, i] / len(values), rel=0.05
        )
        assert row["total_var"] == pytest.approx(
            row["within_var"] + 1.05 * row["between_var"]
        )


def permutation_test(rows, data_dir):
    _, values = _load_respondents(data_dir)
    assert len(rows) == 3
    for row in rows:
        observed_gain, null_gains = _permutation_gains(
            *_points(values, row["target"], row["predictor"])
        )
        _check_significance(row, observed_gain, null_gains)
        assert row["null_mean_gain"] == pytest.approx(
            null_gains.mean(), abs=5 * null_gains.std() / np.sqrt(row["n_shuffles"])
        )


def permutation_test_by_segment(rows, data_dir):
    respondents, values = _load_respondents(data_dir)
    segment_ids = np.array([respondent["segment_id"] for respondent in respondents])
    points = {
        key: _points(values[segment_ids == key], "salary", "age")
        for key in set(segment_ids) - {None}
    }
    assert {row["segment_id"]: row["n"] for row in rows} == {
        k: len(x) for k, (x, _) in points.items() if len(x) >= 4
    }
    for row in rows:
        _check_significance(row, *_permutation_gains(*points[row["segment_id"]]))


def segment_discoveries(rows, data_dir):
    permutation_test_by_segment(rows, data_dir)
    expected = brute_force.q_values([row["p_value"] for row in rows], shuffles=2000)
    assert [row["q_value"] for row in rows] == pytest.approx(expected)
    assert all(row["is_discovery"] == (row["q_value"] <= 0.05) for row in rows)


def permutation_histogram(rows, data_dir):
    _, values = _load_respondents(data_dir)
    assert len(rows) == 3 * 40
    for pair in {(row["target"], row["predictor"]) for row in rows}:
        bins = sorted(
            (row for row in rows if (row["target"], row["predictor"]) == pair),
            key=lambda row: row["bin_no"],
        )
        observed_gain, null_gains = _permutation_gains(*_points(values, *pair))
        cdf = np.cumsum([row["n_shuffles"] for row in bins]) / 2000
        assert cdf[-1] == 1 and bins[0]["real_gain"] == pytest.approx(
            observed_gain, abs=1e-6
        )
        assert cdf == pytest.approx(
            [np.mean(null_gains <= row["bin_high"]) for row in bins], abs=0.05
        )


def full_people_analysis(rows, data_dir):
    flags = [
        "age_is_low_confidence_imputation",
        "networth_is_imputed",
        "salary_is_imputed",
    ]
    n_missing_expr = " + ".join(
        [sql.count_nulls(MEASURES), *(f"{flag}::INT" for flag in flags)]
    )
    row_count_exprs = f"sum({n_missing_expr})::BIGINT AS imputers, 3 * count(DISTINCT country) AS by_country, 9 AS comparison"
    (expected,) = run_sql(
        data_dir,
        f"SELECT {row_count_exprs} FROM ({get_expected_sql('csv_to_published_people')})",
    ).to_pylist()
    actual = {row["report"]: row["n_rows"] for row in rows}
    assert expected.items() <= actual.items()
    assert all(actual.values())


def diagnose_missingness(rows, data_dir):
    _, values = _load_respondents(data_dir)
    values = values[np.isfinite(values).any(axis=1)]
    mean, covariance = brute_force.fit_normal_em(values)
    patterns = []
    for observed in np.unique(np.isfinite(values), axis=0):
        pattern_rows = values[(np.isfinite(values) == observed).all(axis=1)][
            :, observed
        ]
        mean_diff = pattern_rows.mean(axis=0) - mean[observed]
        missing_fields = ", ".join(np.array(MEASURES)[~observed]) or "-"
        patterns.append(
            (
                missing_fields,
                len(pattern_rows),
                float(
                    len(pattern_rows)
                    * mean_diff
                    @ np.linalg.inv(covariance[np.ix_(observed, observed)])
                    @ mean_diff
                ),
            )
        )
    statistic = sum(pattern[2] for pattern in patterns)
    dof = int(np.unique(np.isfinite(values), axis=0).sum()) - 3
    assert_same_rows(
        [list(row.values())[:5] for row in rows],
        [(*pattern, statistic, dof) for pattern in patterns],
    )
    simulated_p_value = np.mean(
        np.random.default_rng(0).chisquare(dof, 400_000) >= statistic
    )
    assert all(
        row["p_value"] == pytest.approx(simulated_p_value, abs=0.003) for row in rows
    )
    assert all(row["significant"] == (row["p_value"] < 0.05) for row in rows)


def triage_and_impute_people(rows, data_dir):
    merged = run_sql(data_dir, MERGED_WITH_SOURCES).to_pylist()
    values = np.array([[row[name] for name in MEASURES] for row in merged], float)
    has_response = np.isfinite(values).any(axis=1)
    imputed = values.copy()
    means = np.nanmean(values, axis=0)
    imputed[has_response] = brute_force.impute_chained_equations(values[has_response])[
        0
    ]
    near_mean_counts = (
        (np.isnan(values) & (np.abs(imputed - means) < 0.02 * np.abs(means)))
        .sum(axis=1)
        .tolist()
    )
    expected = []
    for i, row in enumerate(merged):
        response_type = {0: "COMPLETE", 3: "UNIT non-response"}.get(
            np.isnan(values[i]).sum(), "ITEM non-response"
        )
        sources = [
            row[f"{name}_source"] or ("imputed" if has_response[i] else "missing")
            for name in MEASURES
        ]
        measures = imputed[i].tolist() if has_response[i] else [None] * 3
        expected.append(
            (
                row["row_id"],
                row["person_id"],
                response_type,
                *measures,
                *sources,
                near_mean_counts[i],
            )
        )
    assert_same_rows([row.values() for row in rows], expected, rel=1e-6)


def encode_fit_and_impute(rows, data_dir):
    respondents, values = _load_respondents(data_dir)
    categories = [
        [respondent[name] for respondent in respondents]
        for name in ("country", "segment_id")
    ]
    expected = []
    for target in ("salary", "net_worth"):
        outcomes, *fit_stats = brute_force.fit_one_hot_regression(
            values[:, MEASURES.index(target)], values[:, :1], categories
        )
        missing_rows = (
            (respondent, outcome)
            for respondent, outcome in zip(respondents, outcomes)
            if respondent[target] is None
        )
        expected += [
            (respondent["row_id"], target, *outcome, *fit_stats)
            for respondent, outcome in missing_rows
        ]
    assert_same_rows([row.values() for row in rows], expected)


def impute_missing_labels(rows, data_dir):
    query = f"SELECT * FROM ({get_expected_sql('align_features_labels')}) WHERE has_features ORDER BY row_id"
    specimens, rows = run_sql(data_dir, query).to_pandas(), sorted(
        rows, key=lambda row: row["row_id"]
    )
    values = specimens.iloc[:, 1:5].to_numpy()
    labels = specimens.species.to_numpy()
    predicted = np.array([row["predicted"] for row in rows])
    has_feature = np.isfinite(values).any(axis=1)
    assert [(row["row_id"], row["species"]) for row in rows] == list(
        zip(specimens.row_id, labels)
    )
    assert (np.not_equal(predicted, None) == has_feature).all()
    assert [row["species_is_imputed"] for row in rows] == list(
        has_feature & specimens.species.isna()
    )

    baseline = brute_force.naive_bayes_labels(
        specimens.row_id.to_numpy(), values, labels
    )
    eval_mask = has_feature & specimens.species.notna()
    assert (predicted != labels)[eval_mask].sum() <= (baseline != labels)[
        eval_mask
    ].sum() + np.sqrt(eval_mask.sum())

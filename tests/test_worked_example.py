"""Test the pipeline end to end on ten synthetic person records, from CSV ingestion to imputation validation."""

from __future__ import annotations

import datetime as dt

import pytest

from gapsmith.operators import missingness
from gapsmith.operators.imputation.comparison import compare_imputers
from gapsmith.operators.regression.categorical import fit_categorical
from gapsmith.operators.regression.polynomials import compare_models
from gapsmith.operators.relational import filter_rows
from gapsmith.operators.validation import holdout, masking, permutation
from gapsmith.plans import people
from gapsmith.plans.deliveries import publish_files
from gapsmith.sources.outputs import OutputFolder
from tests.support import assert_same_rows, collect_by_key

# Includes a record split across two rows, a missing ID, spelled-out numbers, a country alias and an invalid date.
SAMPLE_CSV = """\
ID,Name,Age,Net worth,Country,Salary,Join Date
1,Alice,25,"30,000",NZ,55000,15/01/2020
2,Bob,,,NZ,60000,20/02/2020
2,Bob,30,35000,NZ,,20/02/2020
4,Charlie,35,40000,AUS,72000,
5,David,thirty-eight,,NZ,68000,1/11/2019
,Eve,29,22000,AU,59000,2019-13-01
7,,40,55000,NZ,sixty five thousand,30/05/2018
8,Grace,22,28000,,64000,25/07/2021
9,Heidi,,,AUS,,25/07/2021
10,Ivan,27,60000,NZ,58000,15/03/2019
"""


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("delivered")
    (input_dir / "people.csv").write_text(SAMPLE_CSV)
    return publish_files(
        str(input_dir),
        OutputFolder(spark, "example", str(tmp_path_factory.mktemp("published"))),
    )


@pytest.fixture(scope="module")
def register(stages):
    return stages.published.observed.select("row_id", *people.FIELDS)


def test_observed_table_is_cleaned_and_deduplicated(register):
    assert [row[1:] for row in sorted(register.collect())] == [
        (1, "Alice", 25, 30000, "NZ", 55000, dt.date(2020, 1, 15)),
        (2, "Bob", 30, 35000, "NZ", 60000, dt.date(2020, 2, 20)),
        (4, "Charlie", 35, 40000, "AUS", 72000, None),
        (5, "David", 38, None, "NZ", 68000, dt.date(2019, 11, 1)),
        (None, "Eve", 29, 22000, "AUS", 59000, None),
        (7, None, 40, 55000, "NZ", 65000, dt.date(2018, 5, 30)),
        (8, "Grace", 22, 28000, None, 64000, dt.date(2021, 7, 25)),
        (9, "Heidi", None, None, "AUS", None, dt.date(2021, 7, 25)),
        (10, "Ivan", 27, 60000, "NZ", 58000, dt.date(2019, 3, 15)),
    ]


def test_imputes_two_values_without_using_imputed_age_as_predictor(stages):
    assert sorted(
        stages.published.predictions.select(
            "person_id", "imputed_value", "model", "confidence"
        ).collect()
    ) == [
        (5, 47884.91, "net_worth <- age (linear)", "LOW"),
        (9, 32.0, "age <- country (one-hot)", "NONE"),
    ]
    imputed_by_id = collect_by_key(
        stages.published.filled.select(
            "person_id", *people.MEASURES, *(rule.flag for rule in people.RULES)
        ),
        "person_id",
    )
    assert imputed_by_id[5] == (5, 38, 68000, 47884.91, False, True, False)
    assert imputed_by_id[9] == (9, 32, None, None, True, False, False)


def test_missing_value_counts_by_stage(stages, register):
    tables = {
        "raw": stages.raw,
        "cleaned": stages.cleaned,
        "merged": stages.merged,
        "imputed": stages.published.filled,
    }
    assert collect_by_key(
        missingness.missing_by_stage(tables, people.FIELDS), "column_name"
    )["total"][1:] == (11, 12, 9, 7)
    assert missingness.completeness(register).first() == pytest.approx(
        (63, 9, 85.714), abs=1e-3
    )


def test_linear_model_outperforms_quadratic_out_of_sample(register):
    models = collect_by_key(
        compare_models(register, people.MODELS), "target", "predictor", "model"
    )
    assert {
        key: (round(row.r2, 3), round(row.loocv_rmse), row.preferred)
        for key, row in models.items()
    } == {
        ("salary", "age", "mean"): (0, 6046, False),
        ("salary", "age", "linear"): (0.395, 5788, True),
        ("salary", "age", "quadratic"): (0.432, 9078, False),
        ("net_worth", "age", "mean"): (0, 15299, False),
        ("net_worth", "age", "linear"): (0.235, 14497, True),
        ("net_worth", "age", "quadratic"): (0.251, 18474, False),
        ("net_worth", "salary", "mean"): (0, 15299, False),
        ("net_worth", "salary", "linear"): (0.024, 16633, True),
        ("net_worth", "salary", "quadratic"): (0.031, 20170, False),
    }


def test_country_explains_no_variance_in_age(register):
    assert_same_rows(
        fit_categorical(register, "age", "country").select(
            "country", "predicted", "r2"
        ),
        [("AUS", 32.0, 0.0), ("NZ", 32.0, 0.0)],
    )


def test_holdout_validation_on_single_record(register):
    train_df = filter_rows(register, unequal={"person_id": 2})
    holdout_df = filter_rows(register, equal={"person_id": 2})
    results = (
        holdout.holdout_validation(train_df, holdout_df, people.AGE_MODELS)
        .filter("model != 'mean'")
        .collect()
    )
    assert {
        (row.target, row.model): (round(row.predicted), round(row.error_pct, 1))
        for row in results
    } == {
        ("salary", "linear"): (62527, 4.2),
        ("salary", "quadratic"): (61455, 2.4),
        ("net_worth", "linear"): (39543, 13.0),
        ("net_worth", "quadratic"): (38050, 8.7),
    }


def test_leave_one_out_masking_reports_error_and_bias(register):
    results_df = masking.masking_validation(register, people.AGE_MODELS)
    expected = [
        ("salary", "age", 8, 6, 7.969, 6.386, 16.167),
        ("net_worth", "age", 7, 4, 30.099, 15.410, 83.844),
    ]
    assert_same_rows(masking.masking_summary(results_df), expected, absolute=1e-3)
    assert_same_rows(
        masking.error_bias(results_df).select("target", "correlation"),
        [("salary", -0.70), ("net_worth", -0.93)],
        absolute=5e-3,
    )


def test_no_model_is_statistically_significant(register):
    results_df = permutation.permutation_test(register, people.MODELS).select(
        "target", "predictor", "real_gain", "p_value", "significant"
    )
    exact_permutation_results = [
        ("salary", "age", 257.634, 0.1609, False),
        ("net_worth", "age", 802.321, 0.1782, False),
        ("net_worth", "salary", -1333.902, 0.3877, False),
    ]
    assert_same_rows(results_df, exact_permutation_results, absolute=0.03)


def test_imputers_produce_different_estimates(register):
    comparisons = collect_by_key(
        compare_imputers(register, people.MEASURES, people.RULES).join(
            register, "row_id"
        ),
        "person_id",
        "field_name",
    )
    imputable = comparisons[5, "net_worth"]
    no_predictors = comparisons[9, "salary"]
    actual = (
        imputable.rule_value,
        imputable.iterative_value,
        imputable.knn_value,
        imputable.mean_value,
        imputable.spread,
    )
    assert actual == pytest.approx(
        (47884.91, 38575.78, 41000, 38571.43, 9313.48), abs=0.01
    )
    assert (
        no_predictors.refused,
        no_predictors.near_mean,
        no_predictors.knn_value,
    ) == (True, True, 62625)

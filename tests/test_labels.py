"""Test class label imputation for accuracy on held-out labels and for data leakage."""

from __future__ import annotations

import numpy as np
import pytest

from gapsmith.operators.imputation.labels import impute_labels, evaluate_label_recovery
from tests import brute_force
from tests.support import assert_same_rows, table_with_row_ids, table

FEATURES = ["a.b", "c d"]
SCHEMA = "`a.b` double, `c d` double, `the class` string"


def predictions(spark, values: np.ndarray, labels) -> np.ndarray:
    df = table_with_row_ids(
        spark, SCHEMA, zip(*np.where(np.isnan(values), None, values).T, labels)
    )
    return np.array(
        [
            row.predicted
            for row in sorted(impute_labels(df, FEATURES, "the class").collect())
        ]
    )


def make_three_class_data(n_rows: int = 3000) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(0)
    classes = rng.choice(3, n_rows, p=[0.6, 0.3, 0.1])
    values = rng.normal(
        np.array([[5, 1], [6, 2], [7, 0.5]])[classes],
        np.array([[0.4, 0.3], [0.5, 0.4], [0.3, 0]])[classes],
    )
    return values, np.where(
        rng.random(n_rows) < 0.1, None, np.array(["a", "A", "a "])[classes]
    )


def test_matches_standard_naive_bayes_on_clean_data(spark, any_limits):
    values, labels = make_three_class_data()
    assert (
        predictions(spark, values, labels)
        == brute_force.naive_bayes_labels(np.arange(3000), values, labels)
    ).all()


def test_predictions_are_robust_to_outliers(spark):
    values, labels = make_three_class_data()
    values[::97, 0] *= 100
    values[5::89, 1] *= 10
    values[7::31, 1] = np.nan
    has_label = np.not_equal(labels, None)
    n_errors = (predictions(spark, values, labels) != labels)[has_label].sum()
    assert n_errors < 0.04 * has_label.sum()
    assert (
        2 * n_errors
        < (brute_force.naive_bayes_labels(np.arange(3000), values, labels) != labels)[
            has_label
        ].sum()
    )


def test_handles_1000_classes(spark):
    classes = np.arange(6000) // 6
    labels = [
        None if i % 6 == 0 else f"class {class_id}"
        for i, class_id in enumerate(classes)
    ]
    predicted = predictions(
        spark, np.column_stack(np.divmod(classes, 30)) * 1.0, labels
    )
    assert predicted.tolist() == [f"class {class_id}" for class_id in classes]


def test_labelled_rows_get_out_of_fold_predictions(spark):
    rows = [
        *[(row_id, 9.0, 9.0, "only in one fifth") for row_id in (-4, 1, 6)],
        *[(row_id, 1.0, None, "never has the second") for row_id in (2, 3)],
        (11, 9.0, 9.0, None),
        (12, 1.0, 9.0, None),
        (13, None, None, None),
        (14, None, None, "has no feature"),
    ]
    result_df = impute_labels(
        table(spark, f"row_id bigint, {SCHEMA}", rows), FEATURES, "the class"
    )
    expected = [
        (row_id, "never has the second", row_id == 12)
        for row_id in (-4, 1, 6, 2, 3, 12)
    ]
    expected += [(11, "only in one fifth", True), (13, None, False), (14, None, False)]
    assert_same_rows(
        result_df.select("row_id", "predicted", "the class_is_imputed"), expected
    )
    expected_recovery = [
        ("only in one fifth", 3, 0, 0, 0.0),
        ("never has the second", 2, 2, 0, 100.0),
    ]
    assert_same_rows(evaluate_label_recovery(result_df, "the class"), expected_recovery)


@pytest.mark.parametrize(
    ("labels", "expected"), [([None], [None]), (["b", "a", None], ["a", "b", "a"])]
)
def test_handles_empty_training_set_and_ties(spark, labels, expected):
    assert predictions(spark, np.ones((len(labels), 2)), labels).tolist() == expected

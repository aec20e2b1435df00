"""Brute-force NumPy reference implementations of the model and imputation operators. Missing values are NaN."""

from __future__ import annotations

import numpy as np


def polynomial_fit(x: np.ndarray, y: np.ndarray, degree: int):
    """Return a callable least-squares polynomial, capping the degree at k-1 for k distinct x values."""
    degree = min(degree, len(np.unique(x)) - 1)
    return (
        np.polynomial.Polynomial.fit(x, y, degree)
        if degree
        else np.polynomial.Polynomial([y.mean()])
    )


def leave_one_out_predictions(x: np.ndarray, y: np.ndarray, degree: int) -> np.ndarray:
    return np.array(
        [
            polynomial_fit(np.delete(x, i), np.delete(y, i), degree)(x[i])
            for i in range(len(x))
        ]
    )


def leave_one_out_rmse(x: np.ndarray, y: np.ndarray, degree: int) -> float:
    return float(
        np.linalg.norm(leave_one_out_predictions(x, y, degree) - y) / np.sqrt(len(y))
    )


def leave_one_out_gains(x: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the leave-one-out RMSE improvement of a linear fit over the mean for each row of `targets`."""

    def rmse(degree: int) -> np.ndarray:
        weights = np.zeros((len(x), len(x)))
        for i in range(len(x)):
            train_mask = np.arange(len(x)) != i
            design = np.vander(
                x - x[train_mask].mean(), min(degree + 1, len(np.unique(x[train_mask])))
            )
            weights[i, train_mask] = design[i] @ np.linalg.pinv(design[train_mask])
        return np.linalg.norm(targets @ weights.T - targets, axis=1) / np.sqrt(len(x))

    return rmse(0) - rmse(1)


def knn_impute(
    values: np.ndarray, k: int
) -> dict[tuple[int, int], tuple[int, float | None]]:
    """Map the (row, column) of each missing cell to its (donor count, KNN-imputed value)."""
    imputations = {}
    for row, column in np.argwhere(np.isnan(values)).tolist():
        squared_diffs = (values - values[row]) ** 2
        n_shared = np.isfinite(squared_diffs).sum(axis=1)
        observed = np.isfinite(values[:, column])
        donors = np.flatnonzero(observed & (n_shared > 0))
        distance = (
            values.shape[1]
            / n_shared[donors]
            * np.nansum(squared_diffs[donors], axis=1)
        )
        nearest = donors[np.argsort(distance, kind="stable")[:k]]
        donor_values = (
            values[nearest, column] if len(nearest) else values[observed, column]
        )
        imputations[row, column] = len(nearest), (
            float(donor_values.mean()) if len(donor_values) else None
        )
    return imputations


def _fit_ridge(x: np.ndarray, y: np.ndarray):
    centred_x = x - x.mean(axis=0)
    centred_y = y - y.mean()
    gram = centred_x.T @ centred_x
    noise_precision, prior_precision, previous_weights = (
        1 / (y.var() + np.finfo(float).eps),
        1.0,
        None,
    )

    def regularised_gram() -> np.ndarray:
        return gram + prior_precision / noise_precision * np.eye(len(gram))

    for _ in range(300):
        weights = np.linalg.solve(regularised_gram(), centred_x.T @ centred_y)
        effective_dof = np.trace(np.linalg.solve(regularised_gram(), gram))
        prior_precision = (effective_dof + 2e-6) / (weights @ weights + 2e-6)
        noise_precision = (len(y) - effective_dof + 2e-6) / (
            ((centred_y - centred_x @ weights) ** 2).sum() + 2e-6
        )
        if (
            previous_weights is not None
            and np.abs(weights - previous_weights).sum() < 1e-3
        ):
            break
        previous_weights = weights
    weights = np.linalg.solve(regularised_gram(), centred_x.T @ centred_y)
    return lambda rows: y.mean() + (rows - x.mean(axis=0)) @ weights


def impute_chained_equations(
    values: np.ndarray, tolerance: float = 1e-3
) -> tuple[np.ndarray, int]:
    """Return the imputed array and the iteration count, refitting on the row-level data at every step."""
    missing_mask = np.isnan(values)
    current = np.where(missing_mask, np.nanmean(values, axis=0), values)
    for iteration in range(1, 51):
        previous = current.copy()
        for column in np.argsort(missing_mask.sum(axis=0), kind="stable"):
            features = np.delete(current, column, axis=1)
            missing = missing_mask[:, column]
            current[missing, column] = _fit_ridge(
                features[~missing], current[~missing, column]
            )(features[missing])
        if np.abs(current - previous).sum(axis=1).max() < tolerance * np.nanmax(
            np.abs(values)
        ):
            return current, iteration
    return current, 50


def fit_normal_em(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Estimate the maximum-likelihood mean and covariance of incomplete data by expectation maximisation."""
    missing_mask = np.isnan(values)
    mean = np.nanmean(values, axis=0)
    covariance = np.diag(np.nanvar(values, axis=0))
    for _ in range(300):
        expected = values.copy()
        cov_correction = np.zeros_like(covariance)
        for missing in np.unique(missing_mask, axis=0):
            rows = (missing_mask == missing).all(axis=1)
            observed = ~missing
            slopes = np.linalg.solve(
                covariance[np.ix_(observed, observed)],
                covariance[np.ix_(observed, missing)],
            )
            expected[np.ix_(rows, missing)] = (
                mean[missing]
                + (values[np.ix_(rows, observed)] - mean[observed]) @ slopes
            )
            residual_cov = (
                covariance[np.ix_(missing, missing)]
                - covariance[np.ix_(missing, observed)] @ slopes
            )
            cov_correction[np.ix_(missing, missing)] += rows.mean() * residual_cov
        previous_cov = covariance
        mean = expected.mean(axis=0)
        covariance = np.cov(expected.T, ddof=0) + cov_correction
        if (
            (covariance - previous_cov) ** 2
            < 1e-26 * np.outer(previous_cov.diagonal(), previous_cov.diagonal())
        ).all():
            break
    return mean, covariance


def impute_last_column(values: np.ndarray) -> dict[str, np.ndarray]:
    """Return each method's imputations for the third column. "rule" is a linear regression on the first column."""
    predictor, target = values[:, 0], values[:, 2]
    observed = np.isfinite(predictor + target)
    knn_imputations = knn_impute(values, 3)
    return {
        "rule": polynomial_fit(predictor[observed], target[observed], 1)(
            predictor
        ).round(2),
        "iterative": impute_chained_equations(values)[0][:, 2],
        "knn": np.array(
            [
                knn_imputations.get((row, 2), (0, np.nan))[1]
                for row in range(len(values))
            ]
        ),
        "mean": np.full(len(values), np.nanmean(target)),
    }


def score_imputers(values: np.ndarray, holdout_mask: np.ndarray) -> list[tuple]:
    """Score each imputer on held-out cells of the last column.

    Returns (method, held-out count, imputed count, bias, MAE, RMSE) tuples.
    """
    masked = values.copy()
    masked[holdout_mask, 2] = np.nan
    scores = []
    for method, imputed in impute_last_column(masked).items():
        errors = (imputed - values[:, 2])[holdout_mask & np.isfinite(imputed)]
        metrics = (errors.mean(), np.abs(errors).mean(), np.sqrt(np.mean(errors**2)))
        scores.append(
            (method, int(holdout_mask.sum()), len(errors), *map(float, metrics))
        )
    return scores


def fit_one_hot_regression(
    y: np.ndarray, numeric: np.ndarray, categories: list[list]
) -> tuple[list[tuple], int, float | None]:
    """Fit a linear regression on the full one-hot design matrix.

    Returns each row's (outcome, prediction), the training row count and R squared.
    """
    indicators = [
        [cell == level for cell in column]
        for column in categories
        for level in set(column) - {None}
    ]
    design = np.column_stack([np.ones(len(y)), numeric, *indicators])
    complete_mask = np.isfinite(design).all(axis=1) & [
        None not in cells for cells in zip(*categories)
    ]
    train_mask = complete_mask & np.isfinite(y)
    pseudoinverse = np.linalg.pinv(design[train_mask], rcond=1e-11)
    predicted = design @ pseudoinverse @ y[train_mask]
    estimable_mask = (
        np.abs(design - design @ pseudoinverse @ design[train_mask]).max(axis=1) < 1e-6
    ) & (train_mask.sum() >= 4)
    outcomes = [
        (
            ("no_predictor", None)
            if not has_predictors
            else ("filled", value) if is_estimable else ("undetermined", None)
        )
        for has_predictors, is_estimable, value in zip(
            complete_mask, estimable_mask, predicted.tolist()
        )
    ]
    is_r2_defined = train_mask.sum() >= 4 and np.ptp(y[train_mask]) > 0
    r2 = (
        float(1 - np.mean((predicted - y)[train_mask] ** 2) / y[train_mask].var())
        if is_r2_defined
        else None
    )
    return outcomes, int(train_mask.sum()), r2


def naive_bayes_labels(
    row_ids: np.ndarray, values: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    """Predict labels with Gaussian naive Bayes trained on the complete labelled rows.

    Labelled rows get out-of-fold predictions from 5-fold cross-validation.
    """
    is_labelled = np.not_equal(labels, None)
    predicted = np.full(len(labels), None)
    fold_ids = np.where(is_labelled, row_ids % 5, 5)
    for fold in range(6):
        train_mask = is_labelled & (fold_ids != fold) & np.isfinite(values).all(axis=1)
        classes, scores = sorted(set(labels[train_mask])), []
        for class_rows in (values[train_mask & (labels == label)] for label in classes):
            variance = class_rows.var(axis=0) + 0.001
            terms = (
                np.log(variance)
                + (values[fold_ids == fold] - class_rows.mean(axis=0)) ** 2 / variance
            )
            scores.append(np.log(len(class_rows)) - np.nansum(terms, axis=1) / 2)
        predicted[fold_ids == fold] = np.array(classes)[np.argmax(scores, axis=0)]
    return predicted


def missing_pattern_contributions(values: np.ndarray, names: list[str]) -> list[tuple]:
    """Return (missing fields, row count, contribution to Little's MCAR statistic) for each missingness pattern."""
    (mean, covariance), observed_mask, contributions = (
        fit_normal_em(values),
        ~np.isnan(values),
        [],
    )
    for observed in np.unique(observed_mask[observed_mask.any(axis=1)], axis=0):
        pattern_rows = values[(observed_mask == observed).all(axis=1)][:, observed]
        mean_diff = pattern_rows.mean(axis=0) - mean[observed]
        missing_fields = ", ".join(np.array(names)[~observed]) or "-"
        contributions.append(
            (
                missing_fields,
                len(pattern_rows),
                float(
                    len(pattern_rows)
                    * mean_diff
                    @ np.linalg.solve(covariance[np.ix_(observed, observed)], mean_diff)
                ),
            )
        )
    return contributions


def q_values(p_values: list[float], shuffles: int) -> list[float]:
    """Return Benjamini-Hochberg q-values, counting the observed data as one extra permutation."""
    corrected = (np.round(np.array(p_values) * shuffles) + 1) / (shuffles + 1)
    fdr = np.array(
        [
            threshold * len(corrected) / (corrected <= threshold).sum()
            for threshold in corrected
        ]
    )
    return [float(fdr[corrected >= p_value].min()) for p_value in corrected]

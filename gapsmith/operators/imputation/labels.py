"""Imputation of a categorical label from numeric features using Gaussian naive Bayes.

A few outliers can inflate a class's variance until the feature is uninformative. Each feature of a class is therefore
modelled with two Gaussian components that share a mean: a narrow one for inliers and a wide one for outliers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from gapsmith.functions.columns import (
    ROW_ID,
    with_exprs,
    named_exprs,
    number_literal,
    quote_identifier,
)
from gapsmith.functions.formulas import percent
from gapsmith.operators.relational import count_missing
from gapsmith.scaling.skew import lookup, totals_by_broadcast
from gapsmith.scaling.workspace import materialize

_OUTLIER_THRESHOLD = 5
"""Values more than this many standard deviations from their class mean are treated as outliers."""
_TRIM_ITERATIONS = 2
_CLASSES_PER_PAGE = 256


def impute_labels(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    folds: int = 5,
    var_smoothing: float = 1e-3,
) -> DataFrame:
    """Return `row_id`, the original `label`, `predicted`, `<label>_is_imputed` and `most_common` for each row.

    Unlabelled rows are scored by a model trained on all labelled rows with at least one feature. Labelled rows are
    cross-validated: each is scored by a model trained on the other folds, assigned by `row_id` modulo `folds`.
    Null features are skipped, and the prediction is null if a row has no features or no training data.
    Ties resolve to the smallest label.
    `var_smoothing` is added to every variance and should be small relative to the scale of the features.
    """
    feature_exprs = {
        f"_x{i}": f"double({quote_identifier(name)})" for i, name in enumerate(features)
    }
    fold_expr = (
        f"int(if({quote_identifier(label)} IS NULL, {folds}, pmod({ROW_ID}, {folds})))"
    )
    model_id_expr = (
        f"if({count_missing(features)} < {len(features)}, {fold_expr}, NULL)"
    )
    features_df = df.select(
        ROW_ID,
        *named_exprs(
            _label=quote_identifier(label), _model=model_id_expr, **feature_exprs
        ),
    )

    other_models_expr = f"explode(array_remove(sequence(0, {folds}), _model))"
    class_params_df = _fit_classes(
        with_exprs(features_df.dropna(subset="_label"), _model=other_models_expr),
        list(feature_exprs),
        var_smoothing,
    )
    n_pages = (
        class_params_df.filter(f"_model = {folds}").count() // _CLASSES_PER_PAGE + 1
    )
    pages_df = class_params_df.groupBy(
        "_model", *named_exprs(_page=f"pmod(xxhash64(_label), {n_pages})")
    ).agg(
        *named_exprs(
            _classes="collect_list(struct(*))",
            _commonest="min(struct(-_n AS rarity, _label))",
        )
    )

    def neg_log_likelihood_expr(x: str) -> str:
        squared_deviation = f"({x} - c._mean{x}) * ({x} - c._mean{x})"
        return f"nvl(least(c._narrow{x} + c._steep{x} * {squared_deviation}, c._wide{x} + c._flat{x} * {squared_deviation}), 0D)"

    # Compare costs to six decimal places so that floating-point error does not break ties.
    cost_expr = f"rint(1e6 * ({' + '.join(map(neg_log_likelihood_expr, feature_exprs))} - c._log_n))"
    scored_df = with_exprs(
        lookup(features_df, materialize(pages_df), ["_model"]),
        _best=f"array_min(transform(_classes, c -> struct({cost_expr} AS cost, c._label AS _label)))",
    )
    if n_pages > 1:
        scored_df = scored_df.groupBy(ROW_ID, "_label").agg(
            *named_exprs(_best="min(_best)", _commonest="min(_commonest)")
        )
    output_exprs = {
        label: "_label",
        "predicted": "_best._label",
        f"{label}_is_imputed": "_label IS NULL AND _commonest IS NOT NULL",
        "most_common": "_commonest._label",
    }
    return scored_df.select(ROW_ID, *named_exprs(**output_exprs))


def evaluate_label_recovery(predictions_df: DataFrame, label: str) -> DataFrame:
    """Count, per class, the held-out labels from `impute_labels` and how many the model and majority baseline recover."""
    quoted_label = quote_identifier(label)
    held_out_by_class = predictions_df.filter(
        f"{quoted_label} IS NOT NULL AND predicted IS NOT NULL"
    ).groupBy(quoted_label)
    count_exprs = named_exprs(
        n_hidden="count(*)",
        n_recovered=f"count_if(predicted = {quoted_label})",
        n_by_most_common=f"count_if(most_common = {quoted_label})",
    )
    return with_exprs(
        held_out_by_class.agg(*count_exprs),
        recovered_pct=percent("n_recovered", "n_hidden"),
    )


def _fit_classes(
    train_df: DataFrame, features: Sequence[str], var_smoothing: float
) -> DataFrame:
    """Return the row count `_n` and each feature's two sets of negative log-density terms per `_model` and `_label`."""
    keys = ["_model", "_label"]
    smoothing_literal = number_literal(var_smoothing)

    def expand_per_feature(**templates: str) -> dict[str, str]:
        return {
            prefix + x: template.format(x=x)
            for x in features
            for prefix, template in templates.items()
        }

    def compute_moments(df: DataFrame, is_outlier: str) -> DataFrame:
        inlier = f"if({is_outlier}, NULL, {{x}})"
        outlier = f"if({is_outlier}, {{x}}, NULL)"
        agg_exprs = expand_per_feature(
            _count="count({x})",
            _mean=f"avg({inlier})",
            _variance=f"var_pop({inlier}) + {smoothing_literal}",
            _far_count=f"count({outlier})",
            _far_variance=f"var_pop({outlier}) + pow(avg({outlier}) - avg({inlier}), 2)",
        )
        return materialize(
            df.groupBy(*keys).agg(*named_exprs(_n="count(*)", **agg_exprs))
        )

    class_stats_df = compute_moments(train_df, "false")
    for _ in range(_TRIM_ITERATIONS):
        previous_stats_df = class_stats_df.select(
            *keys,
            *named_exprs(
                **expand_per_feature(
                    _centre="_mean{x}", _deviation="sqrt(_variance{x})"
                )
            ),
        )
        class_stats_df = compute_moments(
            lookup(train_df, previous_stats_df, keys),
            f"abs({{x}} - _centre{{x}}) > {_OUTLIER_THRESHOLD} * _deviation{{x}}",
        )

    # If a feature is always null within a class, fall back to its statistics pooled over all classes.
    pooled_exprs = expand_per_feature(
        _all="sum(_count{x})",
        _sum="sum(_count{x} * _mean{x})",
        _squares="sum(_count{x} * (_variance{x} + _mean{x} * _mean{x}))",
    )
    gaussian_param_exprs = expand_per_feature(
        _mean="nvl(_mean{x}, _sum{x} / _all{x})",
        _variance=f"nvl(_variance{{x}}, abs(_squares{{x}} - pow(_sum{{x}}, 2) / _all{{x}}) / _all{{x}} + {smoothing_literal})",
        _far_share="_far_count{x} / greatest(_count{x}, 1)",
    )
    class_stats_df = with_exprs(
        totals_by_broadcast(class_stats_df, ["_model"], **pooled_exprs),
        **expand_per_feature(_all="nullifzero(_all{x})"),
    )
    density_terms = expand_per_feature(
        _mean="_mean{x}",
        _narrow="ln(_variance{x}) / 2 - ln(1 - _far_share{x})",
        _steep="0.5D / _variance{x}",
        _wide="ln(_far_variance{x}) / 2 - ln(_far_share{x})",
        _flat="try_divide(0.5D, _far_variance{x})",
    )
    return with_exprs(class_stats_df, **gaussian_param_exprs).select(
        *keys, "_n", *named_exprs(_log_n="ln(_n)", **density_terms)
    )

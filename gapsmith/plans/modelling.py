"""Jobs for feature engineering, regression fitting and model selection."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from gapsmith.functions.columns import ROW_ID, with_exprs, named_exprs, text_literal
from gapsmith.operators import features, missingness, profiling
from gapsmith.operators.cleaning import clean_numbers
from gapsmith.operators.regression import (
    additive,
    categorical,
    lines,
    models,
    polynomials,
)
from gapsmith.operators.regression.points import MIN_TRAINING_ROWS
from gapsmith.operators.relational import complete_cases, constant_rows
from gapsmith.plans import people
from gapsmith.scaling.workspace import materialize, run_concurrently
from gapsmith.sources.outputs import OutputFolder

_PAIR = ["target", "predictor"]


def prepare_model_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """One-hot encode the country and convert the join date to days since the earliest date.

    Writes "features", the earliest date as "origin_date", and missing-value counts as "missing_features".
    If there are too many countries for indicator columns, writes a sparse "country_vector" column instead,
    with its index mapping in "positions".
    """
    output = OutputFolder(spark, "prepare_model_features", output_dir)
    respondents = people.respondents(spark, data_dir).select(
        ROW_ID, people.KEY, *people.MEASURES, "country", "join_date"
    )
    encoding = features.OneHotEncoding.fit(respondents, "country")
    with_join_days = features.days_since_min(respondents, "join_date")
    if encoding.width <= features.MAX_INDICATOR_COLUMNS:
        features_df = output.write("features", encoding.with_indicators(with_join_days))
    else:
        vector_encoding = features.VectorEncoding([], [encoding])
        output.write("positions", vector_encoding.positions(spark))
        features_df = output.write(
            "features", vector_encoding.with_vector(with_join_days, "country_vector")
        )
    output.write_all(
        origin_date=features_df.agg(*named_exprs(origin_date="min(join_date)")),
        missing_features=profiling.numeric_features(features_df.drop(people.KEY)),
    )
    return encoding.with_flags(features_df).select(
        ROW_ID, people.KEY, *people.MEASURES, "join_date_days", "country_flags"
    )


def one_hot_drop_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode all rows using the countries with an observed age, dropping the first as the baseline."""
    respondents = people.respondents(spark, data_dir)
    encoding = features.OneHotEncoding.fit(
        complete_cases(respondents, ["age"]), "country", drop_first=True
    )
    return encoding.with_flags(respondents).select(
        ROW_ID, "country_flags", "indicator", "seen"
    )


def polynomial_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand age and salary into their first and second powers."""
    predictors = ["age", "salary"]
    respondents = people.respondents(spark, data_dir).select(ROW_ID, *predictors)
    return features.polynomial_features(respondents, predictors).drop(*predictors)


def fit_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a simple linear regression for each (target, predictor) pair."""
    fitted = lines.score_lines(people.respondents(spark, data_dir), people.MODELS)
    return fitted.select(*_PAIR, "n", "intercept", "slope", "r2", "rmse")


def fit_polynomial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a quadratic regression for each (target, predictor) pair."""
    quadratic_fits = polynomials.fit_polynomial(
        people.respondents(spark, data_dir), people.MODELS
    ).filter("degree = 2")
    return polynomials.with_unscaled_coefficients(quadratic_fits).select(
        *_PAIR, "n", "b0", "b1", "b2", "r2", "rmse"
    )


def fit_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress age on country indicators and report the variance explained."""
    return categorical.fit_categorical(
        people.respondents(spark, data_dir), "age", "country"
    )


def encode_fit_and_impute(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Regress salary and net worth on age, country and segment, and impute the missing values that are estimable.

    Writes each row's sparse feature vector to "encoded", the vector's index mapping to "positions", and the model
    coefficients to "coefficients". Writes the errors of the models and the mean baseline to "fits".
    """
    output = OutputFolder(spark, "encode_fit_and_impute", output_dir)
    respondents = people.respondents(spark, data_dir)
    targets = ("salary", "net_worth")
    predictors = {"numeric": ["age"], "categorical": ["country", "segment_id"]}

    def write_encoded_features() -> None:
        encoding = features.VectorEncoding.fit(respondents, **predictors)
        encoded = encoding.with_vector(respondents).select(ROW_ID, "features")
        output.write_all(encoded=encoded, positions=encoding.positions(spark))

    fit_tasks = {
        target: partial(additive.fit_additive, respondents, target, **predictors)
        for target in targets
    }
    fitted = run_concurrently(spark, {**fit_tasks, "encoded": write_encoded_features})

    def union_across_targets(
        build_df: Callable[[additive.AdditiveModel], DataFrame],
    ) -> DataFrame:
        dfs = (
            build_df(fitted[target]).select(
                *named_exprs(field_name=text_literal(target)), "*"
            )
            for target in targets
        )
        return reduce(DataFrame.union, dfs)

    output.write_all(
        coefficients=union_across_targets(additive.AdditiveModel.coefficients),
        fits=union_across_targets(lambda model: constant_rows(spark, [model.scores])),
    )
    imputed = union_across_targets(
        lambda model: with_exprs(
            model.predict(respondents.filter(f"{model.target} IS NULL")), **model.scores
        )
    )
    return imputed.selectExpr(
        ROW_ID, "field_name", "outcome", "predicted AS imputed_value", "n_train", "r2"
    )


def fit_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the linear, quadratic and mean models over each predictor's range, for plotting."""
    return models.fit_curves(
        people.respondents(spark, data_dir), people.MODELS, points=200
    )


def score_saved_models(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train linear and quadratic models on the respondents, save them as "models", and use them to score raw records."""
    degrees = (1, 2)
    trained_models = models.train_models(
        people.respondents(spark, data_dir), people.AGE_MODELS, degrees
    )
    saved_models = models.ModelSet(
        OutputFolder(spark, "score_saved_models", output_dir).write(
            "models", trained_models
        )
    )
    ages = clean_numbers(
        people.read_raw_records(spark, data_dir).select(ROW_ID, "age"), ["age"]
    )
    return models.predict(
        ages,
        [
            saved_models.get(*pair, degree)
            for pair in people.AGE_MODELS
            for degree in degrees
        ],
    )


def evaluate_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report training and leave-one-out error for polynomials in age up to degree 3."""
    scores = polynomials.evaluate_fit(
        people.respondents(spark, data_dir), people.AGE_MODELS, degree=3
    )
    return scores.select(*_PAIR, "degree", "n", "r2", "adj_r2", "rmse", "loocv_rmse")


def loocv_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean baseline's leave-one-out error, which a model must beat, for each (target, predictor) pair."""
    return lines.loocv_baseline(people.respondents(spark, data_dir), people.MODELS)


def compare_models(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare linear, quadratic and mean models on training fit and leave-one-out error. Writes "coefficients"."""
    comparison = materialize(
        polynomials.compare_models(people.respondents(spark, data_dir), people.MODELS)
    )
    coefficients = polynomials.with_unscaled_coefficients(comparison).select(
        *_PAIR, "model", "b0", "b1", "b2"
    )
    OutputFolder(spark, "compare_models", output_dir).write(
        "coefficients", coefficients
    )
    return comparison.select(
        *_PAIR,
        "model",
        "n",
        "r2",
        "adj_r2",
        "rmse",
        "loocv_rmse",
        "gain_pct",
        "beats_baseline",
        "preferred",
    )


def compare_models_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select a linear or quadratic model for each segment by leave-one-out error."""
    respondents = complete_cases(people.respondents(spark, data_dir), ["segment_id"])
    comparison = polynomials.compare_models(
        respondents, people.AGE_MODELS, by=["segment_id"]
    )
    segment_summary = comparison.groupBy("segment_id", *_PAIR, "n").agg(
        *named_exprs(
            baseline_rmse="max(baseline_rmse)",
            linear_rmse="max(if(degree = 1, loocv_rmse, NULL))",
            quadratic_rmse="max(if(degree = 2, loocv_rmse, NULL))",
            preferred="max(if(preferred, model, NULL))",
            beats_baseline="any(preferred AND beats_baseline)",
        )
    )
    return segment_summary.drop("predictor")


def rank_predictors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the other measures as predictors of each measure."""
    pairs = [
        (target, predictor)
        for target in people.MEASURES
        for predictor in people.MEASURES
        if target != predictor
    ]
    return lines.rank_predictors(people.respondents(spark, data_dir), pairs)


def influential_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 100 rows that most influence the slope of each regression on age, which univariate checks can miss."""
    top_rows = lines.influential_rows(
        people.respondents(spark, data_dir), people.AGE_MODELS, top=100
    )
    return top_rows.selectExpr(
        "target",
        "influence_rank",
        ROW_ID,
        "x AS age",
        "y AS actual",
        "leverage",
        "slope_change",
    )


def raw_to_model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each model's imputation coverage and leave-one-out error, starting from the raw records.

    Records are merged per person first, so that duplicates of a held-out record cannot leak into training.
    """
    register = materialize(people.register(spark, data_dir).select(*people.MEASURES))
    scores = lines.evaluate_lines(register, people.MODELS, min_rows=MIN_TRAINING_ROWS)
    report = scores.join(
        missingness.imputation_feasibility(register, people.MODELS), _PAIR
    )
    return report.select(
        *_PAIR,
        "n",
        "n_missing",
        "n_reachable",
        "r2",
        "loocv_rmse",
        "baseline_rmse",
        "wins",
        "beats_baseline",
    )

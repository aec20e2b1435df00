"""Jobs that validate the models and imputers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gapsmith.functions.columns import ROW_ID, with_exprs
from gapsmith.operators.joins import flag_matching_keys, split_by_keys
from gapsmith.operators.relational import complete_cases
from gapsmith.operators.validation import holdout, masking, permutation, significance
from gapsmith.plans import people
from gapsmith.scaling.workspace import materialize
from gapsmith.sources.outputs import OutputFolder
from gapsmith.sources.tables import read_table


def _run_holdout_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    respondents = people.respondents(spark, data_dir)
    withheld_ids = read_table(spark, data_dir, "withheld_ids")
    withheld, train = split_by_keys(respondents, withheld_ids, people.KEY)
    return holdout.holdout_validation(train, withheld, people.AGE_MODELS, [people.KEY])


def holdout_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out the people in "withheld_ids", train on the rest, and predict the holdout set's observed values."""
    return _run_holdout_validation(spark, data_dir).select(
        ROW_ID,
        "target",
        "model",
        people.KEY,
        "n_train",
        "actual",
        "predicted",
        "signed_error",
        "error_pct",
    )


def holdout_scoreboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the three models' holdout errors and identify the best model."""
    return holdout.holdout_scoreboard(_run_holdout_validation(spark, data_dir)).drop(
        "predictor"
    )


def holdout_imputer_contest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mask net worth in the holdout set and measure which imputation method recovers it best."""
    respondents = people.respondents(spark, data_dir).select(
        ROW_ID, people.KEY, *people.MEASURES
    )
    flagged = flag_matching_keys(
        respondents, read_table(spark, data_dir, "withheld_ids"), people.KEY, "withheld"
    )
    return holdout.benchmark_imputers(
        flagged, "withheld", "net_worth", people.MEASURES, people.RULES
    )


def masking_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare leave-one-out predictions of salary and net worth from age against the mean baseline."""
    respondents = people.with_display_name(people.respondents(spark, data_dir))
    return masking.masking_validation(
        respondents, people.AGE_MODELS, keep=["person"]
    ).drop("predictor")


def masking_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise prediction errors on masked cells, and how often the model beats the mean baseline."""
    predictions = masking.masking_validation(
        people.respondents(spark, data_dir), people.AGE_MODELS
    )
    return masking.masking_summary(predictions).drop("predictor")


def masking_by_stratum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise prediction errors on masked cells by country and ten-year age band."""
    respondents = with_exprs(
        people.respondents(spark, data_dir),
        age_band="try_multiply(10, floor(age / 10))",
    )
    strata = ["country", "age_band"]
    predictions = masking.masking_validation(
        respondents, people.AGE_MODELS, keep=strata
    )
    return masking.masking_by_stratum(predictions, strata).drop("predictor")


def error_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure whether predictions of extreme masked values are biased toward the mean."""
    predictions = masking.masking_validation(
        people.respondents(spark, data_dir), people.AGE_MODELS
    )
    return masking.error_bias(predictions).drop("predictor")


def permutation_test(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Test each linear model's gain over the mean against 2,000 target permutations. Writes "shuffled_gains"."""
    gains = materialize(
        permutation.shuffled_gains(
            people.respondents(spark, data_dir), people.MODELS, shuffles=2000
        )
    )
    null_gains = gains.selectExpr(
        "target", "predictor", "posexplode(null_gains) AS (shuffle_no, gain)"
    )
    OutputFolder(spark, "permutation_test", output_dir).write(
        "shuffled_gains", null_gains
    )
    return permutation.compute_p_values(gains).select(
        "target",
        "predictor",
        "n",
        "n_shuffles",
        "real_gain",
        "null_mean_gain",
        "p_value",
        "significant",
    )


def permutation_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 40-bin histogram of each linear model's gains over 2,000 target permutations, with its observed gain."""
    gains = permutation.shuffled_gains(
        people.respondents(spark, data_dir), people.MODELS, shuffles=2000
    )
    return significance.null_histogram(gains, bins=40).select(
        "target",
        "predictor",
        "real_gain",
        "bin_no",
        "bin_low",
        "bin_high",
        "n_shuffles",
    )


def _run_segment_permutation_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    respondents = complete_cases(people.respondents(spark, data_dir), ["segment_id"])
    return permutation.permutation_test(
        respondents, [("salary", "age")], ["segment_id"], shuffles=2000
    )


def permutation_test_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether age predicts salary better than chance in each segment."""
    return _run_segment_permutation_tests(spark, data_dir).select(
        "segment_id", "n", "real_gain", "p_value", "significant"
    )


def segment_discoveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the segments where age predicts salary, controlling the false discovery rate across segments."""
    test_results = significance.control_false_discoveries(
        _run_segment_permutation_tests(spark, data_dir), rate=0.05
    )
    return test_results.select(
        "segment_id",
        "n",
        "real_gain",
        "p_value",
        "significant",
        "q_value",
        "is_discovery",
    )

"""Jobs that diagnose missing data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gapsmith.functions.columns import ROW_ID, with_exprs
from gapsmith.operators import missingness, randomness
from gapsmith.operators.cleaning import clean_cells
from gapsmith.operators.duplicates import coalesce_records, drop_duplicates
from gapsmith.operators.imputation.rules import impute_plan
from gapsmith.plans import people
from gapsmith.scaling.workspace import materialize

_ANSWER_COLUMNS = (*people.LABELS, *people.MEASURES, "country", "join_date")


def missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values in each column of the respondents table."""
    return missingness.missing_profile(people.respondents(spark, data_dir)).drop(
        "completeness_pct"
    )


def completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of non-null cells in the respondents table."""
    return missingness.completeness(people.respondents(spark, data_dir))


def missing_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing values in each measure by country."""
    profile = missingness.missing_profile(
        people.respondents(spark, data_dir), people.MEASURES, ["country"]
    )
    return people.rename_to_measure(profile.drop("n_present"))


def missing_by_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values in the raw records and after cleaning, merging and imputation.

    Cleaning can increase a count because it converts invalid values to null.
    """
    raw = people.read_raw_records(spark, data_dir)
    cleaned = materialize(clean_cells(drop_duplicates(raw), people.CLEANING_SPEC))
    merged = materialize(coalesce_records(cleaned, people.KEY))
    stages = {
        "raw": raw,
        "cleaned": cleaned,
        "merged": merged,
        "imputed": impute_plan(merged, people.RULES).filled,
    }
    missing_counts = missingness.missing_by_stage(stages, people.FIELDS)
    return with_exprs(
        missing_counts,
        recovered_by_merge="missing_cleaned - missing_merged",
        filled="missing_merged - missing_imputed",
    )


def missing_mask(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a boolean mask of missing values by row and column."""
    mask = missingness.missing_mask(
        people.respondents(spark, data_dir), _ANSWER_COLUMNS, counted=people.MEASURES
    )
    return mask.withColumnRenamed("n_present", "measures_present")


def missing_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each row by its missing measures and available predictors."""
    respondents = people.with_display_name(people.respondents(spark, data_dir))
    patterns = missingness.missing_patterns(respondents, people.MEASURES)
    return patterns.select(
        ROW_ID, "person", "kind", "missing_fields", "predictors_left", "n_present"
    )


def missing_pattern_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows per missingness pattern and the missing values with at least one available predictor."""
    return missingness.missing_pattern_summary(
        people.respondents(spark, data_dir), people.MEASURES
    )


def missing_pattern_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the first ten respondents with each missingness pattern for review."""
    respondents = people.with_display_name(people.respondents(spark, data_dir))
    examples = missingness.missing_pattern_examples(
        respondents, people.MEASURES, per_pattern=10
    )
    return examples.select("missing_fields", "kind", "example_no", ROW_ID, "person")


def missingness_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between the columns' missingness indicators."""
    return missingness.missingness_correlation(
        people.respondents(spark, data_dir), _ANSWER_COLUMNS
    )


def imputation_feasibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing values each candidate model could impute, without fitting it."""
    return missingness.imputation_feasibility(
        people.respondents(spark, data_dir), people.CANDIDATE_MODELS
    )


def diagnose_missingness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether the measures are missing completely at random (MCAR) and report which patterns deviate."""
    return randomness.diagnose_missingness(
        people.respondents(spark, data_dir), people.MEASURES
    )

"""Jobs that compute descriptive statistics and distributions of the observed measures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gapsmith.operators import distributions, sketches, statistics
from gapsmith.operators.relational import nullify_non_finite
from gapsmith.plans import people
from gapsmith.sources.outputs import OutputFolder
from gapsmith.sources.tables import read_table


def describe_people(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Describe the measures, with exact quartiles. Writes "summary", "correlations" and "by_country"."""
    outputs = OutputFolder(spark, "describe_people", output_dir).write_all(
        summary=people.rename_to_measure(
            statistics.describe_numeric(
                people.respondents(spark, data_dir), people.MEASURES
            )
        ),
        correlations=corr_cov_matrix(spark, data_dir),
        by_country=group_stats(spark, data_dir),
    )
    return outputs["summary"]


def describe_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Describe the measures per segment, with exact quartiles regardless of segment size."""
    respondents = people.respondents(spark, data_dir)
    return people.rename_to_measure(
        statistics.describe_by(respondents, people.MEASURES, ["segment_id"])
    )


def describe_mixed_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Describe every column of "lineitem", with statistics chosen by column type."""
    return statistics.describe_all(
        nullify_non_finite(read_table(spark, data_dir, "lineitem"))
    )


def moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, variance, standard deviation and range of each measure per segment, in one pass."""
    return people.rename_to_measure(
        statistics.moments(
            people.respondents(spark, data_dir), people.MEASURES, ["segment_id"]
        )
    )


def group_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise age, salary and net worth per country."""
    return people.rename_to_measure(
        statistics.group_stats(
            people.respondents(spark, data_dir), people.MEASURES, ["country"]
        )
    )


def corr_cov_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation and covariance of every pair of measures."""
    return statistics.corr_cov_matrix(
        people.respondents(spark, data_dir), people.MEASURES
    )


def approx_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each measure's quartiles per country, in one pass."""
    quartiles = sketches.approx_quartiles(
        people.respondents(spark, data_dir), people.MEASURES, ["country"]
    )
    return people.rename_to_measure(quartiles)


def box_stats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute box plot statistics for each measure. Writes "outliers"."""
    box_plot = distributions.box_stats(
        people.respondents(spark, data_dir), people.MEASURES
    )
    OutputFolder(spark, "box_stats", output_dir).write(
        "outliers", people.rename_to_measure(box_plot.outliers)
    )
    return people.rename_to_measure(box_plot.figures)


def histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of each measure with 40 equal-width bins."""
    return people.rename_to_measure(
        distributions.histogram(
            people.respondents(spark, data_dir), people.MEASURES, bins=40
        )
    )

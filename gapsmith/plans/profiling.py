"""Jobs that profile input tables before processing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapsmith.operators import profiling, sketches
from gapsmith.plans import people


def profile_raw_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw column: null count, distinct count and most frequent value."""
    return profiling.profile_columns(people.read_raw_records(spark, data_dir))


def audit_raw_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw table's duplicate rows, duplicate and missing IDs, incomplete rows and country spellings."""
    records = people.read_raw_records(spark, data_dir)
    spelling_count = records.agg(F.count_distinct("country")).scalar()
    return profiling.audit_table(records, people.KEY).withColumn(
        "country_spellings", spelling_count
    )


def table_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the columns of the respondents table with their data types and non-null counts."""
    return profiling.table_info(people.respondents(spark, data_dir))


def numeric_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the numeric columns of the respondents table with their null counts."""
    return profiling.numeric_features(people.respondents(spark, data_dir))


def count_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact distinct count for each column of the respondents table."""
    return profiling.count_distinct(people.respondents(spark, data_dir))


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each raw country value, including null, from most to least frequent."""
    return profiling.value_counts(people.read_raw_records(spark, data_dir), "country")


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct names and countries in the order in which they first appear."""
    values = profiling.distinct_values(
        people.read_raw_records(spark, data_dir), ["full_name", "country"]
    )
    return values.withColumnRenamed("value", "raw_text")


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct values in every raw column, in one pass."""
    return sketches.approx_distinct(people.read_raw_records(spark, data_dir))


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values with a frequency of at least 1% in a raw column, such as placeholder IDs."""
    frequent_values = sketches.frequent_values(
        people.read_raw_records(spark, data_dir), share=0.01
    )
    return frequent_values.withColumnsRenamed(
        {"value": "raw_text", "n_rows": "approx_count"}
    )

"""Jobs that find duplicate rows, duplicate keys and conflicting values in raw person records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gapsmith.functions.columns import ROW_ID
from gapsmith.operators import cleaning, duplicates
from gapsmith.plans import people


def mark_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag exact duplicates of earlier raw records, with the row ID of the first occurrence."""
    flagged_df = duplicates.mark_duplicates(people.read_raw_records(spark, data_dir))
    return flagged_df.select(ROW_ID, "first_row_id", "is_duplicate")


def drop_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the raw records, keeping the first occurrence of each along with its occurrence count."""
    return duplicates.drop_duplicates(
        people.read_raw_records(spark, data_dir), count_as="n_copies"
    )


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all records whose person ID is not unique."""
    records_df = people.read_raw_records(spark, data_dir).select(
        ROW_ID, people.KEY, "full_name", "age"
    )
    duplicate_keys_df = duplicates.find_duplicate_keys(records_df, people.KEY)
    return duplicate_keys_df.select(
        ROW_ID, people.KEY, "n_records", "record_no", "full_name", "age"
    )


def key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all conflicting values among records with the same person ID.

    Exact duplicates introduce no new conflicting values, so there is no need to deduplicate first.
    """
    cleaned_df = cleaning.clean_cells(
        people.read_raw_records(spark, data_dir), people.CLEANING_SPEC
    )
    return duplicates.find_key_conflicts(cleaned_df, people.KEY)

"""Schemas and reader for the Parquet input tables of the built-in jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

PERSON_RECORD_SCHEMA = "person_id bigint, full_name string, age string, net_worth string, country string, salary string, join_date string"

SCHEMAS = {
    "people_raw": f"row_id bigint, {PERSON_RECORD_SCHEMA}",
    "people_feed": f"row_id bigint, {PERSON_RECORD_SCHEMA}, entered_at timestamp",
    "people_lines": "file_name string, line_no bigint, line_text string",
    "respondents": (
        "row_id bigint, person_id bigint, full_name string, age double, net_worth double, country string, "
        "salary double, join_date date, segment_id bigint"
    ),
    "followups": "followup_id bigint, row_id bigint, field_name string, amount double",
    "withheld_ids": "person_id bigint",
    "flower_features": (
        "row_id bigint, sepal_length double, sepal_width double, petal_length double, petal_width double"
    ),
    "flower_labels": "row_id bigint, species string",
    "country_aliases": "spelling string, country_code string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet`, which may be a file or a folder. Known tables skip schema inference."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(f"{data_dir}/{name}.parquet")

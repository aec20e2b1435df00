"""Shared schema, readers, and cleaning, validation and imputation rules for person records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from gapsmith.functions.columns import ROW_ID
from gapsmith.operators.cleaning import CleaningSpec, clean_cells, clean_table
from gapsmith.operators.duplicates import coalesce_records, upsert_records
from gapsmith.operators.imputation.rules import CategoryRule, RegressionRule
from gapsmith.operators.quality import RangeRule
from gapsmith.operators.relational import fill_constant, nullify_non_finite
from gapsmith.sources.keyed_table import KeyedTable
from gapsmith.sources.outputs import OutputFolder
from gapsmith.sources.tables import read_table

KEY = "person_id"
LABELS = (KEY, "full_name")
MEASURES = ("age", "salary", "net_worth")
CLEANED_TYPES = {
    KEY: "bigint",
    "full_name": "string",
    "age": "double",
    "net_worth": "double",
    "country": "string",
    "salary": "double",
    "join_date": "date",
}
FIELDS = tuple(CLEANED_TYPES)

IDENTITY_COLUMNS = ("origin", ROW_ID)
"""Composite key of a stored register row: the source ("raw" or "feed") and row ID of its first record."""

CLEANING_SPEC = CleaningSpec(
    numbers=MEASURES, dates=["join_date"], codes={"country": {"AU": "AUS"}}
)

RANGE_RULES = (
    RangeRule("age_negative", "age", at_least=0),
    RangeRule("age_over_120", "age", at_most=120),
    RangeRule("salary_negative", "salary", at_least=0),
    RangeRule("net_worth_negative", "net_worth", at_least=0),
)

# Models, as (target, predictor) pairs.
AGE_MODELS = (("salary", "age"), ("net_worth", "age"))
MODELS = (*AGE_MODELS, ("net_worth", "salary"))
CANDIDATE_MODELS = (*MODELS, ("age", "salary"))

AGE_RULES = (
    RegressionRule("net_worth", "age", flag="networth_is_imputed"),
    RegressionRule("salary", "age", flag="salary_is_imputed"),
)
RULES = (
    CategoryRule("age", "country", flag="age_is_low_confidence_imputation"),
    *AGE_RULES,
)


def read_raw_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw person records as entered."""
    return read_table(spark, data_dir, "people_raw")


def register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw records and merge them into one row per person."""
    return clean_table(read_raw_records(spark, data_dir), CLEANING_SPEC, KEY)


def get_or_create_register(data_dir: str, output: OutputFolder) -> KeyedTable:
    """Return the "register" table in `output`, building it from the raw records if it does not exist."""
    column_types = {"origin": "string", ROW_ID: "bigint", **CLEANED_TYPES}
    schema = StructType.fromDDL(", ".join(map(" ".join, column_types.items())))
    table = KeyedTable(
        output.spark, output.path_of("register"), schema, IDENTITY_COLUMNS
    )
    if not table.versions():
        table.upsert(
            register(output.spark, data_dir).selectExpr("'raw' AS origin", "*"),
            version=0,
        )
    return table


def upsert_feed(register_df: DataFrame, data_dir: str) -> DataFrame:
    """Return `register_df` with the cleaned feed upserted and an `outcome` for each row."""
    feed = clean_cells(
        read_table(register_df.sparkSession, data_dir, "people_feed").drop(
            "entered_at"
        ),
        CLEANING_SPEC,
    )
    return upsert_records(
        register_df,
        coalesce_records(feed, KEY).selectExpr("'feed' AS origin", "*"),
        KEY,
        IDENTITY_COLUMNS,
    )


def respondents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the typed respondents table, replacing NaN and infinite values with null."""
    return nullify_non_finite(read_table(spark, data_dir, "respondents"))


def with_display_name(df: DataFrame) -> DataFrame:
    """Rename `full_name` to `person` and fill its nulls with a placeholder."""
    return fill_constant(
        df.withColumnRenamed("full_name", "person"), {"person": "(no name)"}
    )


def rename_to_measure(report: DataFrame) -> DataFrame:
    """Rename `column_name` to `measure` in a per-column report."""
    return report.withColumnRenamed("column_name", "measure")

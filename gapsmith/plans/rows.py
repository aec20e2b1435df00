"""Jobs that filter, sort, join and reshape rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gapsmith.functions.columns import ROW_ID
from gapsmith.operators import joins, relational
from gapsmith.plans import people
from gapsmith.scaling.workspace import materialize
from gapsmith.sources.outputs import OutputFolder
from gapsmith.sources.tables import read_table


def _read_followups(spark: SparkSession, data_dir: str) -> DataFrame:
    return relational.nullify_non_finite(read_table(spark, data_dir, "followups"))


def filter_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select respondents who have an age but no net worth, and whose country is null or not AUS."""
    respondents = people.respondents(spark, data_dir)
    filtered = relational.filter_rows(
        respondents, unequal={"country": "AUS"}, missing=["net_worth"], present=["age"]
    )
    in_nz = relational.equals("country", "NZ")
    return relational.project(
        filtered, [ROW_ID, people.KEY, "country", "age"], in_nz=in_nz
    )


def complete_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the rows that have all three measures."""
    respondents = people.respondents(spark, data_dir).select(
        ROW_ID, people.KEY, *people.MEASURES
    )
    return relational.complete_cases(respondents, people.MEASURES)


def incomplete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw records with at least one missing field."""
    return relational.incomplete_rows(people.read_raw_records(spark, data_dir))


def sort_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number all raw records, sorted by person id and then by source order."""
    records = people.read_raw_records(spark, data_dir).select(ROW_ID, *people.LABELS)
    return relational.sort_rows(records, [people.KEY]).select(
        "sort_position", *records.columns
    )


def first_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the first ten raw records."""
    return relational.head(people.read_raw_records(spark, data_dir), 10)


def lowest_value_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row with the minimum value of each measure per segment."""
    respondents = relational.filter_rows(
        people.respondents(spark, data_dir), present=["segment_id"]
    )
    return people.rename_to_measure(
        relational.arg_min(respondents, people.MEASURES, ["segment_id"], [people.KEY])
    )


def lookup_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the respondent's id and name onto each follow-up answer."""
    respondents = people.with_display_name(people.respondents(spark, data_dir))
    labelled = joins.lookup_labels(
        _read_followups(spark, data_dir), respondents, [people.KEY, "person"]
    )
    return labelled.select(
        "followup_id", ROW_ID, "field_name", "matched", people.KEY, "person"
    )


def patch_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing values with each respondent's latest follow-up answers, adding a patched flag per column."""
    respondents = people.respondents(spark, data_dir).select(ROW_ID, *people.MEASURES)
    flag_columns = {measure: f"{measure}_patched" for measure in people.MEASURES}
    return joins.patch_cells(
        respondents,
        _read_followups(spark, data_dir),
        flag_columns,
        "amount",
        latest_by="followup_id",
    )


def split_by_keys(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split the respondents into "withheld" and "train" tables with disjoint person ids."""
    respondents = read_table(spark, data_dir, "respondents")
    withheld_ids = read_table(spark, data_dir, "withheld_ids")
    withheld, train = joins.split_by_keys(respondents, withheld_ids, people.KEY)
    outputs = OutputFolder(spark, "split_by_keys", output_dir).write_all(
        withheld=withheld, train=train
    )
    withheld, train = (
        df.selectExpr(ROW_ID, people.KEY, f"'{split_name}' AS side")
        for split_name, df in outputs.items()
    )
    return withheld.unionByName(train)


def pivot_wide(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Pivot follow-up answers to one row per respondent. Duplicate cells stay null and are listed in "repeated_cells"."""
    followups = _read_followups(spark, data_dir)
    pivoted = materialize(
        relational.pivot_wide(
            followups, ROW_ID, "field_name", "amount", people.MEASURES
        )
    )
    duplicate_cells = pivoted.selectExpr(
        ROW_ID, "explode(repeated_fields) AS field_name"
    )
    OutputFolder(spark, "pivot_wide", output_dir).write(
        "repeated_cells", duplicate_cells
    )
    return pivoted.selectExpr(
        ROW_ID, *people.MEASURES, "size(repeated_fields) AS repeated_cells"
    )

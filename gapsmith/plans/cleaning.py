"""Jobs that turn raw person records into a typed, merged and validated register."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from gapsmith.functions.columns import ROW_ID, with_exprs, named_exprs, text_literal
from gapsmith.operators import cleaning, duplicates, missingness, quality, statistics
from gapsmith.operators.relational import aggregate_long, count_missing
from gapsmith.plans import people
from gapsmith.scaling.workspace import materialize
from gapsmith.sources.outputs import OutputFolder
from gapsmith.sources.tables import read_table


def parse_number_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find numbers spelled out in words and parse them into numeric values."""
    return cleaning.parse_number_words(
        people.read_raw_records(spark, data_dir), people.MEASURES
    )


def clean_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the measure columns from mixed text formats into numbers."""
    measures_df = people.read_raw_records(spark, data_dir).select(
        ROW_ID, "age", "net_worth", "salary"
    )
    return cleaning.clean_numbers(measures_df, people.MEASURES)


def standardize_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map country spellings to canonical codes using the manually maintained alias table."""
    countries_df = people.read_raw_records(spark, data_dir).select(ROW_ID, "country")
    aliases_df = read_table(spark, data_dir, "country_aliases")
    return cleaning.standardize_codes_from_table(
        countries_df, "country", aliases_df, "spelling", "country_code"
    )


def parse_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse `join_date`, distinguishing missing values from invalid ones."""
    dates_df = people.read_raw_records(spark, data_dir).selectExpr(
        ROW_ID, "join_date", "join_date AS typed"
    )
    parsed_df = cleaning.parse_dates(dates_df, ["join_date"])
    return parsed_df.select(
        ROW_ID,
        "join_date",
        *named_exprs(outcome=cleaning.outcome("typed", "join_date")),
    )


def cleaning_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count parsed, missing and rejected values per column, with the most frequent raw text for each outcome."""
    return cleaning.cleaning_outcomes(
        people.read_raw_records(spark, data_dir), people.CLEANING_SPEC
    )


def clean_people(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Drop exact duplicates and parse the raw records into typed columns. Writes the "copies_removed" report."""
    deduplicated_df = duplicates.drop_duplicates(
        people.read_raw_records(spark, data_dir), count_as="n_copies"
    )
    cleaned_df = materialize(
        cleaning.clean_cells(deduplicated_df, people.CLEANING_SPEC)
    )
    dedup_stats_df = cleaned_df.agg(
        *named_exprs(
            rows_kept="count(*)", copies_removed="coalesce(sum(n_copies - 1), 0L)"
        )
    )
    OutputFolder(spark, "clean_people", output_dir).write(
        "copies_removed", dedup_stats_df
    )
    return cleaned_df.drop("n_copies")


def clean_and_merge_people(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the "register" table, with one row per person and no imputed values.

    The stored table also holds each person's conflicting columns (`disputed`) and per-field null counts
    before the merge (`record_gaps`). The "conflicts" and "recovered_cells" reports are derived from it.
    """
    output = OutputFolder(spark, "clean_and_merge_people", output_dir)
    cleaned_df = cleaning.clean_cells(
        duplicates.drop_duplicates(people.read_raw_records(spark, data_dir)),
        people.CLEANING_SPEC,
    )
    null_count_exprs = {
        "record_gaps": f"array({', '.join(f'count_if({name} IS NULL)' for name in people.FIELDS)})"
    }
    merged_df = duplicates.coalesce_records(
        cleaned_df, people.KEY, conflicts_as="disputed", totals=null_count_exprs
    )
    register_df = output.write("register", merged_df)

    def build_missing_exprs(label: str, columns: Sequence[str]) -> dict[str, str]:
        pre_merge_nulls = " + ".join(
            f"record_gaps[{people.FIELDS.index(name)}]" for name in columns
        )
        return {
            "column_name": text_literal(label),
            "missing_cleaned": f"coalesce(sum({pre_merge_nulls}), 0L)",
            "missing_merged": f"coalesce(sum({count_missing(columns)}), 0L)",
        }

    field_exprs = [build_missing_exprs(name, [name]) for name in people.FIELDS]
    missing_counts_df = aggregate_long(
        register_df, [*field_exprs, build_missing_exprs("total", people.FIELDS)]
    )
    output.write_all(
        conflicts=register_df.selectExpr(
            people.KEY, "explode(disputed) AS column_name"
        ),
        recovered_cells=with_exprs(
            missing_counts_df, recovered_by_merge="missing_cleaned - missing_merged"
        ),
    )
    return register_df.drop("disputed", *null_count_exprs)


def validate_cleaned_people(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Check the register for out-of-range values, remaining duplicates and missing values.

    Writes the "column_types", "measures" and "missing_cells" reports.
    """
    register_df = materialize(people.register(spark, data_dir))
    OutputFolder(spark, "validate_cleaned_people", output_dir).write_all(
        column_types=quality.check_types(register_df, people.CLEANED_TYPES),
        measures=statistics.moments(register_df, people.MEASURES),
        missing_cells=missingness.missing_profile(register_df),
    )
    return quality.validate_table(register_df, people.RANGE_RULES, people.KEY)


def range_violations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List every out-of-range age, salary and net worth for correction. Writes the "violations_per_rule" report."""
    respondents_df = read_table(spark, data_dir, "respondents")
    violations_df = materialize(
        quality.range_violations(respondents_df, people.RANGE_RULES, [people.KEY])
    )
    report_df = quality.count_violations(
        violations_df, people.RANGE_RULES, respondents_df.count()
    )
    OutputFolder(spark, "range_violations", output_dir).write(
        "violations_per_rule", report_df
    )
    return violations_df.select(ROW_ID, "rule_name", people.KEY, "bad_value")


def validate_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the respondents against each range rule, returning its pass status and violation count."""
    return quality.validate_ranges(
        people.respondents(spark, data_dir), people.RANGE_RULES
    )


def upsert_people(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the feed into the "register" table: insert new people and fill nulls, but never overwrite a value.

    The register is built from the raw records only if it does not yet exist in `output_dir`. An upsert writes
    only the changed rows and is committed only on completion, so an interrupted run is safe to retry.
    """
    table = people.get_or_create_register(
        data_dir, OutputFolder(spark, "upsert_people", output_dir)
    )
    updated_df = materialize(people.upsert_feed(table.read(), data_dir))
    table.upsert(
        updated_df.filter("outcome != 'kept'"), version=table.versions()[-1] + 1
    )
    return updated_df

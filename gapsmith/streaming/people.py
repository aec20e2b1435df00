"""Streaming jobs for the feed of person records.

Records may be redelivered or arrive weeks late, so no job uses a watermark. Rerun a job with the same
`output_dir` to resume from its checkpoint and process new data without losing or duplicating rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gapsmith.functions.columns import ROW_ID, with_exprs, text_literal
from gapsmith.functions.dates import utc_date
from gapsmith.functions.formulas import percent
from gapsmith.operators.cleaning import clean_cells, clean_numbers
from gapsmith.operators.duplicates import coalesce_records
from gapsmith.operators.imputation.rules import impute_plan, train_rule_models
from gapsmith.operators.regression.lines import fit_linear
from gapsmith.operators.regression.models import ModelSet
from gapsmith.operators.regression.points import MIN_TRAINING_ROWS
from gapsmith.operators.relational import aggregate_long
from gapsmith.plans import people
from gapsmith.sources.outputs import OutputFolder
from gapsmith.sources.storage import is_write_complete
from gapsmith.sources.tables import SCHEMAS
from gapsmith.streaming.arrivals import deduplicate_stream, read_table_stream
from gapsmith.streaming.runs import append_to_table, upsert_to_table


def _read_feed_stream(data_dir: str, output: OutputFolder) -> DataFrame:
    return read_table_stream(
        f"{data_dir}/people_feed.parquet", SCHEMAS["people_feed"], output
    )


def stream_clean_people(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean person records as they arrive and append each to a typed table exactly once."""
    output = OutputFolder(spark, "stream_clean_people", output_dir)
    cleaned_df = clean_cells(
        deduplicate_stream(_read_feed_stream(data_dir, output), [ROW_ID]),
        people.CLEANING_SPEC,
    )
    return append_to_table(cleaned_df, output, "cleaned")


def stream_drop_duplicates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate raw records, keeping the first occurrence of each."""
    output = OutputFolder(spark, "stream_drop_duplicates", output_dir)
    records_df = _read_feed_stream(data_dir, output).select(*people.FIELDS)
    return append_to_table(
        deduplicate_stream(records_df, people.FIELDS), output, "records"
    )


def stream_merge_people(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge partial records, which may arrive out of order, and upsert one row per person.

    The state stores each column's value with its record's source position, so an earlier record takes
    precedence even if it arrives last, and redelivery is idempotent.
    """
    output = OutputFolder(spark, "stream_merge_people", output_dir)
    merged_df = coalesce_records(
        clean_cells(
            _read_feed_stream(data_dir, output).drop("entered_at"), people.CLEANING_SPEC
        ),
        people.KEY,
    )
    return upsert_to_table(
        merged_df,
        output,
        "people",
        [people.KEY, f"if({people.KEY} IS NULL, {ROW_ID}, NULL)"],
    )


def stream_quality_by_day(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain counts of missing, unparseable and out-of-range values per UTC entry date and measure."""
    output = OutputFolder(spark, "stream_quality_by_day", output_dir)
    records_df = _read_feed_stream(data_dir, output).select(
        ROW_ID, utc_date("entered_at").alias("entry_day"), *people.MEASURES
    )
    records_df = with_exprs(
        deduplicate_stream(records_df, [ROW_ID]),
        **{f"raw_{measure}": measure for measure in people.MEASURES},
    )
    count_exprs = [_quality_count_exprs(measure) for measure in people.MEASURES]
    report_df = aggregate_long(
        clean_numbers(records_df, people.MEASURES), count_exprs, ["entry_day"]
    )
    return upsert_to_table(report_df, output, "quality", ["entry_day", "measure"])


def _quality_count_exprs(measure: str) -> dict[str, str]:
    out_of_range_expr = " OR ".join(
        rule.broken for rule in people.RANGE_RULES if rule.column == measure
    )
    return {
        "measure": text_literal(measure),
        "n_rows": "count(*)",
        "n_missing": f"count(*) - count(raw_{measure})",
        "n_rejected": f"count(raw_{measure}) - count({measure})",
        "n_out_of_range": f"count_if({out_of_range_expr})",
        "usable_pct": percent(f"count({measure})", "count(*)"),
    }


def stream_impute_people(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Impute missing values in the feed with linear models trained on the respondents, and log each imputed cell.

    The models are saved on the first run and reused on restart.
    """
    output = OutputFolder(spark, "stream_impute_people", output_dir)
    if not is_write_complete(spark, output.path_of("models")):
        output.write(
            "models",
            train_rule_models(people.respondents(spark, data_dir), people.AGE_RULES),
        )
    models = ModelSet(spark.read.parquet(output.path_of("models")))

    records_df = clean_numbers(_read_feed_stream(data_dir, output), people.MEASURES)
    imputed_cells_df = impute_plan(records_df, people.AGE_RULES, models).ledger(
        [people.KEY, "age"]
    )
    # Deduplicate last so that state is kept only for imputed cells.
    predictions_df = append_to_table(
        deduplicate_stream(imputed_cells_df, [ROW_ID, "field_name"]),
        output,
        "predictions",
    )
    return predictions_df.drop("model", "confidence")


def stream_refit_linear(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally fit a linear regression of salary on age per country, using running moments as model state."""
    output = OutputFolder(spark, "stream_refit_linear", output_dir)
    records_df = clean_cells(
        _read_feed_stream(data_dir, output), people.CLEANING_SPEC
    ).select(ROW_ID, "country", "age", "salary")
    fits_df = fit_linear(
        deduplicate_stream(records_df, [ROW_ID]).filter("country IS NOT NULL"),
        [("salary", "age")],
        ["country"],
    )
    models_df = fits_df.filter(f"n >= {MIN_TRAINING_ROWS}").selectExpr(
        "country",
        "n",
        "x_mean AS mean_age",
        "y_mean AS mean_salary",
        "intercept",
        "slope",
    )
    return upsert_to_table(models_df, output, "models", ["country"])

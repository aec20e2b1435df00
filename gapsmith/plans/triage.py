"""Turn raw person records into an analysis-ready table with the provenance of each value."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gapsmith.functions.columns import (
    ROW_ID,
    with_exprs,
    named_exprs,
    number_literal,
    text_literal,
)
from gapsmith.operators.cleaning import clean_table
from gapsmith.operators.imputation.comparison import NEAR_MEAN_TOLERANCE
from gapsmith.operators.imputation.iterative import impute_iterative
from gapsmith.operators.missingness import UNIT_NON_RESPONSE, missing_patterns
from gapsmith.operators.relational import explode_rows
from gapsmith.operators.validation.holdout import evaluate_masked_cells
from gapsmith.plans import people
from gapsmith.scaling.workspace import store
from gapsmith.sources.outputs import OutputFolder


def triage_and_impute_people(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the raw records, separate out people with no measures, and impute the rest by chained equations.

    Each measure's source is "recorded" in the person's first record, "merged" from a later one, "imputed" or
    "missing". `n_near_mean` counts the imputed values close to the column mean. Writes "filled", "set_aside"
    and "imputed_cells", plus the reports "kinds" and "imputer_errors" (measured on masked observed values).
    """
    recorded_exprs = {
        f"_{measure}_recorded": f"min_by({measure} IS NOT NULL, {ROW_ID})"
        for measure in people.MEASURES
    }
    source_exprs = {
        f"{measure}_source": f"CASE WHEN _{measure}_recorded THEN 'recorded' WHEN {measure} IS NOT NULL THEN 'merged' END"
        for measure in people.MEASURES
    }
    merged = clean_table(
        people.read_raw_records(spark, data_dir),
        people.CLEANING_SPEC,
        people.KEY,
        totals=recorded_exprs,
    )
    merged = store(
        missing_patterns(merged, people.MEASURES).select(
            ROW_ID, *people.FIELDS, "kind", *named_exprs(**source_exprs)
        )
    )
    means = dict(
        zip(
            people.MEASURES,
            merged.selectExpr(
                *(f"avg({measure})" for measure in people.MEASURES)
            ).first(),
        )
    )

    def is_near_mean(measure: str) -> str:
        mean = number_literal(means[measure])
        return f"{measure}_source = 'imputed' AND abs({measure} - {mean}) < {NEAR_MEAN_TOLERANCE}D * abs({mean})"

    def add_provenance(df: DataFrame) -> DataFrame:
        final_sources = {
            f"{m}_source": f"coalesce({m}_source, if({m} IS NULL, 'missing', 'imputed'))"
            for m in people.MEASURES
        }
        return with_exprs(
            with_exprs(df, **final_sources),
            n_near_mean=" + ".join(f"int({is_near_mean(m)})" for m in people.MEASURES),
        )

    respondents = merged.filter(f"kind != {text_literal(UNIT_NON_RESPONSE)}")
    imputed = add_provenance(
        impute_iterative(respondents, people.MEASURES).drop("n_filled", "n_rounds")
    )
    cell_exprs = [
        {
            "field_name": text_literal(m),
            "imputed_value": m,
            "near_mean": is_near_mean(m),
            "_source": f"{m}_source",
        }
        for m in people.MEASURES
    ]
    outputs = OutputFolder(spark, "triage_and_impute_people", output_dir).write_all(
        filled=imputed,
        set_aside=add_provenance(
            merged.filter(f"kind = {text_literal(UNIT_NON_RESPONSE)}")
        ),
        imputed_cells=explode_rows(imputed, cell_exprs, [ROW_ID, people.KEY])
        .filter("_source = 'imputed'")
        .drop("_source"),
        kinds=merged.groupBy("kind").agg(*named_exprs(n_rows="count(*)")),
        imputer_errors=evaluate_masked_cells(respondents, people.MEASURES),
    )
    all_people = outputs["filled"].unionByName(outputs["set_aside"])
    return all_people.select(
        ROW_ID, people.KEY, "kind", *people.MEASURES, *source_exprs, "n_near_mean"
    )

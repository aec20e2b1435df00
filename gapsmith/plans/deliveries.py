"""End-to-end pipelines that turn CSV files of person records into published tables and reports.

`ingest_files`, `publish_files` and `analyse_files` work on any folder of such files. The jobs that take
`data_dir` first restore the files from the archive table `people_lines`, whose fields are in a fixed order.
"""

from __future__ import annotations

from collections.abc import Callable, Collection
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from gapsmith.functions.columns import ROW_ID, named_exprs, text_literal
from gapsmith.operators import (
    distributions,
    duplicates,
    missingness,
    profiling,
    quality,
    statistics,
)
from gapsmith.operators.cleaning import clean_cells, clean_table, cleaning_outcomes
from gapsmith.operators.imputation.comparison import compare_imputers
from gapsmith.operators.imputation.confidence import rate_rules
from gapsmith.operators.imputation.rules import get_flag_columns, imputation_impact
from gapsmith.operators.publishing import Publication, publish_artifacts
from gapsmith.operators.regression import categorical, lines, polynomials
from gapsmith.operators.validation import holdout, masking, permutation
from gapsmith.plans import people
from gapsmith.scaling.workspace import run_concurrently, store
from gapsmith.sources.deliveries import (
    NULL_TOKENS,
    CsvScanResult,
    csv_scan,
    restore_files,
)
from gapsmith.sources.outputs import OutputFolder
from gapsmith.sources.tables import PERSON_RECORD_SCHEMA, read_table

_SOURCE_LABELS = ("file_name", "record_no", *people.LABELS)
_HEADINGS = {"ID": people.KEY, "Name": "full_name"}

IS_WITHHELD = f"pmod(xxhash64({', '.join(people.FIELDS)}), 10) = 0"
"""Predicate for the 10% holdout set. The merged table has one row per person, so no person appears in both splits."""

ReportBuilders = dict[str, Callable[[], DataFrame]]


class PipelineStages(NamedTuple):
    """The output of each pipeline stage."""

    raw: DataFrame
    merged: DataFrame
    published: Publication

    @property
    def cleaned(self) -> DataFrame:
        return clean_cells(
            duplicates.drop_duplicates(self.raw, people.FIELDS), people.CLEANING_SPEC
        )


def ingest_files(folder: str, output: OutputFolder, **dialect) -> DataFrame:
    """Load CSV files into the "records" table and write malformed lines to "quarantine".

    Per-file counts and columns are written to "files". `dialect` options are passed to `csv_scan`.
    """
    return output.write_all(
        **_scan_delivery(output.spark, folder, **dialect)._asdict()
    )["records"]


def publish_files(folder: str, output: OutputFolder, **dialect) -> PipelineStages:
    """Ingest, clean, merge, impute and publish CSV records, and write the "conflicts" and "checks" reports.

    Out-of-range values are reported, but are not excluded from the table or from model fitting.
    """
    scan_result = _scan_delivery(output.spark, folder, **dialect)

    def merge_and_publish() -> tuple[DataFrame, Publication]:
        merged_df = store(
            clean_table(
                scan_result.records, people.CLEANING_SPEC, people.KEY, people.FIELDS
            )
        )
        run_checks = partial(
            quality.validate_table, _fields(merged_df), people.RANGE_RULES, people.KEY
        )
        tasks = {
            "checks": lambda: output.write("checks", run_checks()),
            "published": lambda: publish_artifacts(
                merged_df, people.RULES, _SOURCE_LABELS, output.releases
            ),
        }
        return merged_df, run_concurrently(output.spark, tasks)["published"]

    # Exact duplicates add no distinct values to a key conflict, so there is no need to deduplicate first.
    def report_conflicts() -> DataFrame:
        cleaned_df = clean_cells(_fields(scan_result.records), people.CLEANING_SPEC)
        return output.write(
            "conflicts", duplicates.find_key_conflicts(cleaned_df, people.KEY)
        )

    ingest = partial(output.write_all, **scan_result._asdict())
    results = run_concurrently(
        output.spark,
        {"merge": merge_and_publish, "conflicts": report_conflicts, "ingest": ingest},
    )
    return PipelineStages(results["ingest"]["records"], *results["merge"])


def analyse_files(folder: str, output: OutputFolder, **dialect) -> DataFrame:
    """Run `publish_files`, write each report to "reports/<section>/<report>" and return per-report row counts."""
    stages = publish_files(folder, output, **dialect)
    people_df = _fields(stages.merged)
    sections = {
        "assess": _assessment_reports(people_df),
        "model": _model_reports(people_df),
        "impute": _imputation_reports(stages),
        "describe": _descriptive_reports(people_df),
        "profile": _profile_reports(_fields(stages.raw)),
    }

    def write_report(
        section: str, report: str, build_report: Callable[[], DataFrame]
    ) -> DataFrame:
        report_df = output.write(f"reports/{section}/{report}", build_report())
        return report_df.agg(
            *named_exprs(
                section=text_literal(section),
                report=text_literal(report),
                n_rows="count(*)",
            )
        )

    write_tasks = {
        report: partial(write_report, section, report, build_report)
        for section, builders in sections.items()
        for report, build_report in builders.items()
    }
    return reduce(
        DataFrame.unionByName, run_concurrently(output.spark, write_tasks).values()
    )


def _scan_delivery(spark: SparkSession, folder: str, **dialect) -> CsvScanResult:
    return csv_scan(
        spark,
        folder,
        PERSON_RECORD_SCHEMA,
        aliases=_HEADINGS,
        identifiers=[people.KEY],
        **dialect,
    )


def _fields(df: DataFrame) -> DataFrame:
    return df.select(ROW_ID, *people.FIELDS)


def _profile_reports(raw: DataFrame) -> ReportBuilders:
    return {
        "columns": lambda: profiling.profile_columns(raw),
        "audit": lambda: profiling.audit_table(raw, people.KEY),
        "cleaning_outcomes": lambda: cleaning_outcomes(raw, people.CLEANING_SPEC),
    }


def _descriptive_reports(people_df: DataFrame) -> ReportBuilders:
    return {
        "summary": lambda: statistics.describe_numeric(people_df, people.MEASURES),
        "box_plots": lambda: distributions.box_stats(
            people_df, people.MEASURES
        ).figures,
        "correlations": lambda: statistics.corr_cov_matrix(people_df, people.MEASURES),
        "by_country": lambda: statistics.group_stats(
            people_df, people.MEASURES, ["country"]
        ),
        "missing_patterns": lambda: missingness.missing_pattern_summary(
            people_df, people.MEASURES
        ),
    }


def _model_reports(people_df: DataFrame) -> ReportBuilders:
    return {
        "comparison": lambda: polynomials.with_unscaled_coefficients(
            polynomials.compare_models(people_df, people.MODELS)
        ),
        "predictor_ranks": lambda: lines.rank_predictors(
            people_df, people.CANDIDATE_MODELS
        ),
        "age_from_country": lambda: categorical.fit_categorical(
            people_df, "age", "country"
        ),
        "feasibility": lambda: missingness.imputation_feasibility(
            people_df, people.CANDIDATE_MODELS
        ),
    }


def _imputation_reports(stages: PipelineStages) -> ReportBuilders:
    imputed_df = stages.published.filled
    stage_dfs = {
        "raw": stages.raw,
        "cleaned": stages.cleaned,
        "merged": stages.merged,
        "imputed": imputed_df,
    }
    return {
        "missing_by_stage": lambda: missingness.missing_by_stage(
            stage_dfs, people.FIELDS
        ),
        "confidence": lambda: rate_rules(stages.merged, people.RULES),
        "impact": lambda: imputation_impact(imputed_df, get_flag_columns(people.RULES)),
    }


def _assessment_reports(people_df: DataFrame) -> ReportBuilders:
    masking_results = masking.masking_validation(people_df, people.AGE_MODELS)
    train_df = people_df.filter(f"NOT {IS_WITHHELD}")
    test_df = people_df.filter(IS_WITHHELD)
    return {
        "imputers": lambda: compare_imputers(people_df, people.MEASURES, people.RULES),
        "permutation_test": lambda: permutation.permutation_test(
            people_df, people.MODELS
        ),
        "holdout": lambda: holdout.holdout_scoreboard(
            holdout.holdout_validation(train_df, test_df, people.AGE_MODELS)
        ),
        "masking": lambda: masking.masking_summary(masking_results),
        "error_bias": lambda: masking.error_bias(masking_results),
    }


def _restore_csv_files(data_dir: str, output: OutputFolder) -> str:
    folder = output.path_of("delivered")
    restore_files(
        read_table(output.spark, data_dir, "people_lines"), folder, mode="overwrite"
    )
    return folder


def ingest_people_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    null_tokens: Collection[str] = NULL_TOKENS,
) -> DataFrame:
    """Load the source CSV files into a raw table, preserving record order and quarantining malformed lines."""
    output = OutputFolder(spark, "ingest_people_csv", output_dir)
    return ingest_files(
        _restore_csv_files(data_dir, output),
        output,
        null_tokens=null_tokens,
        by_position=True,
    ).drop(ROW_ID)


def csv_to_published_people(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean, merge, validate and impute the source CSV records, then publish them as CSV with imputation flags."""
    output = OutputFolder(spark, "csv_to_published_people", output_dir)
    return publish_files(
        _restore_csv_files(data_dir, output), output, by_position=True
    ).published.filled.drop(ROW_ID)


def full_people_analysis(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Profile, clean, merge, describe, model, impute, publish and assess the source CSV data in a single run."""
    output = OutputFolder(spark, "full_people_analysis", output_dir)
    return analyse_files(_restore_csv_files(data_dir, output), output, by_position=True)

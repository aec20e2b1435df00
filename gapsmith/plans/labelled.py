"""Exploratory analysis jobs for a labelled dataset whose features and labels are stored in separate tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from gapsmith.functions.columns import ROW_ID, named_exprs, text_literal
from gapsmith.operators import distributions, duplicates, profiling, statistics
from gapsmith.operators.imputation.labels import impute_labels, evaluate_label_recovery
from gapsmith.operators.joins import align_columns
from gapsmith.operators.relational import constant_rows, melt, nullify_non_finite
from gapsmith.scaling.workspace import materialize, run_concurrently, store
from gapsmith.sources.outputs import OutputFolder
from gapsmith.sources.tables import read_table

FEATURES = ("sepal_length", "sepal_width", "petal_length", "petal_width")
LABEL = "species"


def _read_labelled_records(
    spark: SparkSession, data_dir: str, how: str, flags: tuple[str, str] | None = None
) -> DataFrame:
    features_df = nullify_non_finite(read_table(spark, data_dir, "flower_features"))
    return align_columns(
        features_df, read_table(spark, data_dir, "flower_labels"), how, flags
    )


def align_features_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine features and labels with a full outer join."""
    aligned_df = _read_labelled_records(
        spark, data_dir, "full", flags=("has_features", "has_label")
    )
    return aligned_df.select(ROW_ID, *FEATURES, LABEL, "has_features", "has_label")


def variable_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each variable with its role, type and missingness."""
    return profiling.variable_catalog(
        _read_labelled_records(spark, data_dir, "full"), [LABEL]
    )


def split_labelled_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split the dataset into "features" and "targets" tables that share the join key `record_no`.

    Also writes the "variables" report. Returns both tables in long format, as read back from storage.
    """
    labelled_df = store(_read_labelled_records(spark, data_dir, "full"))
    features_df, targets_df = profiling.split_features_and_targets(
        labelled_df, [LABEL], number_as="record_no"
    )
    written_tables = OutputFolder(spark, "split_labelled_table", output_dir).write_all(
        features=features_df,
        targets=targets_df,
        variables=profiling.variable_catalog(labelled_df, [LABEL]),
    )

    def melt_table(
        table: str, columns: Sequence[str], value_type: str, value_col: str
    ) -> DataFrame:
        melted_df = melt(
            written_tables[table], columns, ["record_no", ROW_ID], value_type
        )
        return melted_df.selectExpr(
            "record_no",
            "column_name",
            f"'{table}' AS table_name",
            ROW_ID,
            f"value AS {value_col}",
        )

    feature_values_df = melt_table("features", FEATURES, "double", "number_value")
    return feature_values_df.unionByName(
        melt_table("targets", [LABEL], "string", "text_value"), allowMissingColumns=True
    )


def impute_missing_labels(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict missing labels from the features and evaluate the classifier with 5-fold cross-validation.

    Writes "observed_labels" and "filled_labels" separately, plus a per-class "recovery" report on held-out labels.
    """
    predictions_df = store(
        impute_labels(
            store(_read_labelled_records(spark, data_dir, "left")),
            FEATURES,
            LABEL,
            folds=5,
        )
    )
    OutputFolder(spark, "impute_missing_labels", output_dir).write_all(
        observed_labels=predictions_df.filter(f"{LABEL} IS NOT NULL").select(
            ROW_ID, LABEL
        ),
        filled_labels=predictions_df.filter(f"{LABEL}_is_imputed").select(
            ROW_ID, *named_exprs(**{LABEL: "predicted"})
        ),
        recovery=evaluate_label_recovery(predictions_df, LABEL),
    )
    return predictions_df.drop("most_common")


def explore_labelled_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute per-class feature statistics. Writes the "class_sizes", "all_rows" and "overview" reports."""
    output = OutputFolder(spark, "explore_labelled_table", output_dir)
    labelled_df = materialize(_read_labelled_records(spark, data_dir, "left"))

    def describe_features(group_cols: Sequence[str]) -> DataFrame:
        return statistics.describe_by(
            labelled_df, FEATURES, group_cols
        ).withColumnRenamed("column_name", "feature")

    overview_df = duplicates.drop_duplicates(labelled_df, count_as="n_copies").agg(
        *named_exprs(
            n_classes=f"count(DISTINCT {LABEL})",
            duplicate_rows="coalesce(sum(n_copies - 1), 0L)",
            n_features=str(len(FEATURES)),
        )
    )
    tasks = {
        "by_class": lambda: describe_features([LABEL]),
        "all_rows": lambda: output.write("all_rows", describe_features([])),
        "class_sizes": lambda: output.write(
            "class_sizes",
            labelled_df.groupBy(LABEL).agg(*named_exprs(n_rows="count(*)")),
        ),
        "overview": lambda: output.write("overview", overview_df),
    }
    return run_concurrently(spark, tasks)["by_class"]


def labelled_duplicate_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report the class balance and each class's exact duplicates. Writes "duplicate_records" and "features"."""
    flagged_df = materialize(
        duplicates.mark_duplicates(
            materialize(_read_labelled_records(spark, data_dir, "full"))
        )
    )
    feature_rows = [
        {"feature": text_literal(name), "n_features": str(len(FEATURES))}
        for name in FEATURES
    ]
    OutputFolder(spark, "labelled_duplicate_report", output_dir).write_all(
        duplicate_records=flagged_df.filter("is_duplicate").drop("is_duplicate"),
        features=constant_rows(spark, feature_rows),
    )
    return profiling.class_balance(flagged_df, LABEL)


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all labelled records that occur more than once, including the first occurrence."""
    return duplicates.find_duplicate_groups(
        materialize(_read_labelled_records(spark, data_dir, "left"))
    )


def pair_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 2D histogram of every feature pair per class."""
    return distributions.pair_grid(
        _read_labelled_records(spark, data_dir, "inner"), FEATURES, [LABEL], bins=20
    )


def class_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each feature's density curve per class, weighted by class proportion."""
    density_df = distributions.class_density(
        _read_labelled_records(spark, data_dir, "inner"), FEATURES, LABEL, points=200
    )
    return density_df.withColumnRenamed("column_name", "feature")

"""Publish observed values and predictions separately so that they cannot be confused.

There are three CSV outputs, each with a header. "observed" depends only on the data, not on any
model. "predictions" has one row per imputed cell. "filled" joins the two for convenience; if it ever
disagrees with them, they are the source of truth. All three are updated atomically, as one release
in the "releases" subdirectory of a job's output.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from gapsmith.functions.columns import (
    ROW_ID,
    with_exprs,
    quote_identifier,
    quote_identifiers,
    text_literal,
)
from gapsmith.operators.imputation.rules import Rule, get_flag_columns, impute_plan
from gapsmith.operators.joins import patch_cells
from gapsmith.operators.relational import explode_rows
from gapsmith.scaling.workspace import store
from gapsmith.sources.releases import ReleaseStore


class Publication(NamedTuple):
    """The three outputs of a release, as read back from storage."""

    observed: DataFrame
    predictions: DataFrame
    filled: DataFrame


def read_publication(
    releases: ReleaseStore, release_number: int | None = None
) -> Publication:
    """Read the three outputs of a release, defaulting to the latest."""
    return Publication(
        **releases.read(releases.latest() if release_number is None else release_number)
    )


def publish_artifacts(
    observed_df: DataFrame,
    rules: Sequence[Rule],
    labels: Sequence[str],
    releases: ReleaseStore,
) -> Publication:
    """Impute `observed_df` using `rules` and publish all three outputs. `labels` identify a row in the predictions."""
    imputation = impute_plan(observed_df, rules)
    tables = Publication(observed_df, imputation.ledger(labels), imputation.filled)
    return Publication(**releases.publish(tables._asdict(), after=releases.latest()))


def republish(
    releases: ReleaseStore,
    changed_rules: Sequence[Rule],
    flags: Mapping[str, str],
    labels: Sequence[str],
) -> tuple[Publication, DataFrame]:
    """Refit `changed_rules` on the published observed table and publish new "predictions" and "filled" outputs.

    The observed table is not rewritten, and predictions from all other rules are preserved. `flags` maps every
    imputed column to its flag column. Returns the new release and the `stale_cells` of the previous filled table.
    """
    previous = read_publication(releases, release_number := releases.latest())
    unchanged_df = previous.predictions.filter(
        ~col("field_name").isin(*get_flag_columns(changed_rules))
    )
    predictions_df = store(
        unchanged_df.unionByName(
            impute_plan(previous.observed, changed_rules).ledger(labels)
        )
    )
    filled_df = patch_cells(previous.observed, predictions_df, flags, "imputed_value")
    current = Publication(
        **releases.publish(
            {"predictions": predictions_df, "filled": filled_df}, after=release_number
        )
    )
    return current, stale_cells(previous.filled, current.filled, flags)


def apply_corrections(
    releases: ReleaseStore,
    corrections_df: DataFrame,
    flags: Mapping[str, str],
    value_column: str,
    latest_by: str,
) -> tuple[Publication, DataFrame]:
    """Fill nulls in the observed table from `corrections_df`, in `patch_cells` format, without refitting.

    Returns the new release and the superseded predictions with their `answer` and `error`. Idempotent:
    reapplying the same corrections leaves all three outputs unchanged.
    """
    previous = read_publication(releases, release_number := releases.latest())
    patched_df = store(
        patch_cells(previous.observed, corrections_df, flags, value_column, latest_by)
    )
    row_exprs = [
        {
            "field_name": text_literal(name),
            "answer": f"if({quote_identifier(flag)}, {quote_identifier(name)}, NULL)",
        }
        for name, flag in flags.items()
    ]
    corrected_cells_df = explode_rows(patched_df, row_exprs, [ROW_ID]).filter(
        "answer IS NOT NULL"
    )
    evaluated_df = previous.predictions.join(
        corrected_cells_df, [ROW_ID, "field_name"], "left"
    )
    evaluated_df = store(with_exprs(evaluated_df, error="imputed_value - answer"))

    observed_df = patched_df.drop(*flags.values())
    remaining_df = evaluated_df.filter("answer IS NULL").drop("answer", "error")
    tables = Publication(
        observed_df,
        remaining_df,
        patch_cells(observed_df, remaining_df, flags, "imputed_value"),
    )
    return Publication(
        **releases.publish(tables._asdict(), after=release_number)
    ), evaluated_df.filter("answer IS NOT NULL")


def diff_cells(
    old_df: DataFrame,
    new_df: DataFrame,
    flags: Mapping[str, str],
    keys: Sequence[str],
    labels: Sequence[str] = (),
) -> DataFrame:
    """Join two filled tables on the non-null `keys` and return the cells that changed state or are imputed in both.

    A state is "observed", "imputed", "missing", or "absent" if the row is not in that table. The result has the keys,
    `field_name`, the row's `labels`, `old_state`, `new_state`, `old_value` and `new_value`.
    """

    def pack_as_struct(filled_df: DataFrame, alias: str) -> DataFrame:
        return filled_df.select(
            *quote_identifiers(keys),
            struct(*quote_identifiers([*labels, *flags, *flags.values()])).alias(alias),
        )

    def build_state_expr(struct_column: str, name: str) -> str:
        return f"""CASE WHEN {struct_column} IS NULL THEN 'absent' WHEN {struct_column}.{quote_identifier(flags[name])} THEN 'imputed'
            WHEN {struct_column}.{quote_identifier(name)} IS NULL THEN 'missing' ELSE 'observed' END"""

    joined_df = pack_as_struct(old_df, "_old").join(
        pack_as_struct(new_df, "_new"), list(keys), "full"
    )
    row_exprs = [
        {
            "field_name": text_literal(name),
            **{
                label: f"coalesce(_new, _old).{quote_identifier(label)}"
                for label in labels
            },
            **{
                f"{version}_state": build_state_expr(f"_{version}", name)
                for version in ("old", "new")
            },
            **{
                f"{version}_value": f"_{version}.{quote_identifier(name)}"
                for version in ("old", "new")
            },
        }
        for name in flags
    ]
    return explode_rows(joined_df, row_exprs, keys).filter(
        "old_state != new_state OR new_state = 'imputed'"
    )


def stale_cells(
    filled_df: DataFrame, expected_df: DataFrame, flags: Mapping[str, str]
) -> DataFrame:
    """Return the cells whose value or flag differs between `filled_df` and `expected_df`."""
    struct_expr = f"struct({', '.join(quote_identifiers([*flags, *flags.values()]))})"
    stored_df = filled_df.selectExpr(ROW_ID, f"{struct_expr} AS stored")
    joined_df = stored_df.join(
        expected_df.selectExpr(ROW_ID, f"{struct_expr} AS expected"), ROW_ID, "full"
    )
    row_exprs = [
        {
            "field_name": text_literal(name),
            "stored_value": f"stored.{quote_identifier(name)}",
            "expected_value": f"expected.{quote_identifier(name)}",
            "_same_flag": f"stored.{quote_identifier(flag)} <=> expected.{quote_identifier(flag)}",
        }
        for name, flag in flags.items()
    ]
    comparison_df = explode_rows(joined_df, row_exprs, [ROW_ID])
    return comparison_df.filter(
        "NOT (stored_value <=> expected_value AND _same_flag)"
    ).drop("_same_flag")

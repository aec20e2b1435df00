"""Jobs that publish typed and imputed tables as CSV."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gapsmith.functions.columns import ROW_ID, with_exprs, map_literal
from gapsmith.functions.formulas import absolute_percent_error
from gapsmith.operators.imputation.rules import get_flag_columns
from gapsmith.operators.publishing import (
    Publication,
    apply_corrections,
    diff_cells,
    publish_artifacts,
    read_publication,
    republish,
)
from gapsmith.operators.quantiles import summarize_values
from gapsmith.operators.relational import nullify_non_finite
from gapsmith.plans import people
from gapsmith.scaling.workspace import store
from gapsmith.sources.outputs import OutputFolder
from gapsmith.sources.tables import read_table


def export_people_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the respondents to "people" as CSV with a header, and return the data read back from those files."""
    output = OutputFolder(spark, "export_people_csv", output_dir)
    return output.write_csv("people", read_table(spark, data_dir, "respondents"))


def impute_and_publish(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Impute where possible using three unchained rules, and publish "observed", "predictions" and "filled"."""
    output = OutputFolder(spark, "impute_and_publish", output_dir)
    publication = publish_artifacts(
        people.respondents(spark, data_dir),
        people.RULES,
        people.LABELS,
        output.releases,
    )
    return publication.filled.select(
        ROW_ID,
        people.KEY,
        "age",
        "net_worth",
        "salary",
        *get_flag_columns(people.RULES).values(),
    )


def republish_predictions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish, switch the net worth model from linear to quadratic, republish, and return the old and new values."""

    def select_net_worth_predictions(publication: Publication, alias: str) -> DataFrame:
        return publication.predictions.filter("field_name = 'net_worth'").selectExpr(
            ROW_ID, f"imputed_value AS {alias}"
        )

    output = OutputFolder(spark, "republish_predictions", output_dir)
    previous = publish_artifacts(
        people.respondents(spark, data_dir),
        people.RULES,
        people.LABELS,
        output.releases,
    )
    old_values = select_net_worth_predictions(previous, "old_value")

    flag_columns = get_flag_columns(people.RULES)
    quadratic_rules = [
        replace(rule, degree=2) for rule in people.RULES if rule.target == "net_worth"
    ]
    current, stale_cells = republish(
        output.releases, quadratic_rules, flag_columns, people.LABELS
    )
    output.write("stale_cells", stale_cells)
    filled_values = current.filled.filter(flag_columns["net_worth"]).selectExpr(
        ROW_ID, "net_worth AS filled_value"
    )
    return old_values.join(
        select_net_worth_predictions(current, "new_value"), ROW_ID
    ).join(filled_values, ROW_ID)


def refresh_published_people(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the feed into the register, refit, publish the outputs atomically, and return the affected cells.

    Each version of the stored "register", which holds observed values only, gets a release with its own fitted
    models. Rerunning resumes an interrupted run, and a feed with no changes creates no additional release.
    The result is the diff of the last two releases, and is also written as "changed_cells".
    """
    output = OutputFolder(spark, "refresh_published_people", output_dir)
    register = people.get_or_create_register(data_dir, output)
    releases = output.releases
    merged = store(people.upsert_feed(register.read(), data_dir))
    changed = merged.filter("outcome != 'kept'")
    if register.versions() == [0] or not changed.isEmpty():
        register.upsert(changed, version=register.versions()[-1] + 1)
    for version in (versions := register.versions())[releases.latest() :]:
        observed = register.read(before=version + 1)
        if version == versions[-1]:
            # Reuse the raw rows from the merge, since reading them back would add a shuffle. Feed rows must come from
            # the register: only it tracks which were overwritten by a later feed row with the same row id.
            feed_rows = store(observed.filter("origin != 'raw'"))
            observed = (
                merged.filter("origin = 'raw'").drop("outcome").unionByName(feed_rows)
            )
        elif version:
            observed = store(observed)
        publish_artifacts(observed, people.RULES, ["origin", *people.LABELS], releases)

    old, new = (
        read_publication(releases, releases.latest() - offset).filled
        for offset in (1, 0)
    )
    return output.write(
        "changed_cells",
        diff_cells(
            old,
            new,
            get_flag_columns(people.RULES),
            people.IDENTITY_COLUMNS,
            [people.KEY],
        ),
    )


def reconcile_late_answers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish, replace predictions with late-arriving answers, and report prediction error by field and country.

    Writes the replaced predictions, each with its answer and error, as "withdrawn".
    """
    output = OutputFolder(spark, "reconcile_late_answers", output_dir)
    respondents = people.respondents(spark, data_dir)
    followups = nullify_non_finite(read_table(spark, data_dir, "followups"))
    publish_artifacts(respondents, people.RULES, people.LABELS, output.releases)
    current, withdrawn = apply_corrections(
        output.releases,
        followups,
        get_flag_columns(people.RULES),
        "amount",
        "followup_id",
    )

    means = respondents.selectExpr(
        *(f"avg({measure})" for measure in people.MEASURES)
    ).first()
    field_mean = map_literal(dict(zip(people.MEASURES, means)), "double")[
        col("field_name")
    ]
    cells = output.write("withdrawn", withdrawn).unionByName(
        current.predictions, allowMissingColumns=True
    )
    cells = cells.join(respondents.select(ROW_ID, "country"), ROW_ID).withColumn(
        "mean_error", field_mean - col("answer")
    )
    aggregates = {
        "n_answered": "count(answer)",
        "n_left": "count_if(answer IS NULL)",
        "wins": "count_if(abs(error) + 1e-12 * (abs(answer) + abs(imputed_value)) < abs(mean_error))",
        "errors": "sum(error)",
        "squares": "sum(error * error)",
        "mean_squares": "sum(mean_error * mean_error)",
    }
    cells = store(
        with_exprs(cells, value=absolute_percent_error("imputed_value", "answer"))
    )
    return summarize_values(
        cells, ["field_name", "country"], {"median_error_pct": 0.5}, aggregates
    ).selectExpr(
        *("field_name", "country", "n_answered", "n_left"),
        "try_divide(errors, n_answered) AS bias",
        "sqrt(try_divide(squares, n_answered)) AS rmse",
        "sqrt(try_divide(mean_squares, n_answered)) AS mean_only_rmse",
        *("wins", "median_error_pct"),
    )

"""Test that publishing is atomic: readers see a complete release whichever write fails. The failures are injected."""

from __future__ import annotations

from contextlib import contextmanager

import pytest

from gapsmith.operators.imputation.rules import RegressionRule
from gapsmith.operators.publishing import (
    apply_corrections,
    diff_cells,
    publish_artifacts,
    read_publication,
    republish,
)
from gapsmith.plans import people
from gapsmith.plans import publishing as publishing_jobs
from gapsmith.plans.publishing import refresh_published_people
from gapsmith.scaling.workspace import store
from gapsmith.sources import releases as releases_module
from gapsmith.sources.outputs import OutputFolder
from gapsmith.sources.releases import ReleaseStore
from tests.awkward_tables import generate_edge_case_tables, write_tables
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    table_with_row_ids,
    table,
)

LINE = RegressionRule("y", "x", "flag")
CURVE = RegressionRule("y", "x", "flag", degree=2)
FLAGS = {"y": "flag"}
WRITE_STEPS = [
    ("csv_sink", "observed"),
    ("csv_sink", "predictions"),
    ("csv_sink", "filled"),
    ("write_note", "marker"),
    ("rename", "marker"),
]


@contextmanager
def stopping_at(function: str, name: str, release: int):
    """Inject a failure when `function` writes `name` for the given release, and assert that it is raised."""
    original_write = getattr(releases_module, function)

    def failing_write(source, path, *args):
        if path.endswith(name) and path.split("/")[-2].startswith(f"{release}-"):
            raise OSError("stopped")
        return original_write(source, path, *args)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(releases_module, function, failing_write)
        yield


def squares(spark, n_rows: int):
    return table_with_row_ids(
        spark,
        "x double, y double",
        [(float(x), None if x == 2 else float(x * x)) for x in range(n_rows)],
    )


def collect_release(releases: ReleaseStore, version: int | None = None) -> list[list]:
    return [sorted(df.collect()) for df in read_publication(releases, version)]


@pytest.fixture
def releases(spark, tmp_path) -> ReleaseStore:
    releases = ReleaseStore(spark, str(tmp_path))
    publish_artifacts(squares(spark, 5), [LINE], [], releases)
    return releases


@pytest.mark.parametrize("write", WRITE_STEPS, ids="-".join)
def test_failed_publish_is_invisible_to_readers_and_can_be_retried(
    spark, releases, write
):
    first_release = collect_release(releases)
    with stopping_at(*write, release=2):
        publish_artifacts(squares(spark, 7), [LINE], [], releases)
    assert collect_release(releases) == first_release

    publish_artifacts(squares(spark, 7), [LINE], [], releases)
    observed, (prediction,), filled = collect_release(releases)
    assert (
        len(observed) == len(filled) == 7
        and filled[2].y == prediction.imputed_value != first_release[2][2].y
    )
    assert releases.latest() == 2 and collect_release(releases, 1) == first_release


def test_republish_and_apply_corrections_are_atomic(spark, releases):
    first_release = collect_release(releases)
    corrections_df = table(
        spark, "row_id bigint, field_name string, y double", [(2, "y", 5.0)]
    )
    with stopping_at("csv_sink", "filled", release=2):
        republish(releases, [CURVE], FLAGS, [])
    with stopping_at("csv_sink", "predictions", release=2):
        apply_corrections(releases, corrections_df, FLAGS, "y", "y")
    assert collect_release(releases) == first_release

    assert republish(releases, [CURVE], FLAGS, [])[1].collect() == [(2, "y", 6.5, 4.0)]
    assert apply_corrections(releases, corrections_df, FLAGS, "y", "y")[1].select(
        "error"
    ).collect() == [(-1.0,)]
    assert [collect_release(releases, version)[2][2][2:] for version in (1, 2, 3)] == [
        (6.5, True),
        (4.0, True),
        (5.0, False),
    ]


def test_second_update_from_same_base_release_is_rejected(spark, releases):
    releases.publish({"predictions": spark.range(1)}, after=1)
    with pytest.raises(FileExistsError):
        releases.publish({"predictions": spark.range(2)}, after=1)
    assert read_publication(releases).predictions.count() == 1


def test_read_before_first_release_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no release"):
        read_publication(ReleaseStore(spark, str(tmp_path)))


def test_diff_cells_reports_each_change_type(spark):
    schema = "name string, y double, flag boolean"
    old_df = table_with_row_ids(
        spark,
        schema,
        [("a", 1.0, False), ("b", 2.0, True), ("c", None, False), ("d", 4.0, False)],
    )
    new_df = table_with_row_ids(
        spark, schema, [("a", 1.0, False), ("b", 2.0, True), ("c", 3.0, False)]
    )
    expected = [
        (1, "y", "b", "imputed", "imputed", 2.0, 2.0),
        (2, "y", "c", "missing", "observed", None, 3.0),
        (3, "y", "d", "observed", "absent", 4.0, None),
    ]
    assert_same_rows(diff_cells(old_df, new_df, FLAGS, ["row_id"], ["name"]), expected)


@pytest.mark.parametrize("release", [1, 2])
def test_failed_refresh_resumes_without_raw_records(
    spark, awkward_dir, tmp_path, tmp_path_factory, release
):
    with stopping_at("csv_sink", "filled", release):
        refresh_published_people(spark, awkward_dir, str(tmp_path))
    feed_only_dir = write_tables(
        tmp_path_factory.mktemp("feed"),
        {"people_feed": generate_edge_case_tables()["people_feed"]},
    )
    for _ in range(release):
        changes_df = refresh_published_people(spark, feed_only_dir, str(tmp_path))
        assert_matches_sql(changes_df, "refresh_published_people", awkward_dir)
    assert ReleaseStore(spark, f"{tmp_path}/releases").latest() == 2


def test_refresh_publishes_register_without_joining_raw_rows_twice(
    spark, awkward_dir, tmp_path, monkeypatch
):
    raw_row_counts = []

    def store_spy(df):
        if "LeftAnti" in df._jdf.queryExecution().optimizedPlan().toString():
            raw_row_counts.append(df.filter("origin = 'raw'").count())
        return store(df)

    monkeypatch.setattr(publishing_jobs, "store", store_spy)
    output = OutputFolder(spark, "refresh", str(tmp_path))
    refresh_published_people(spark, awkward_dir, output.path)
    register_df = people.get_or_create_register(awkward_dir, output).read()
    assert raw_row_counts == [0]
    columns = [*people.IDENTITY_COLUMNS, people.KEY, *people.MEASURES]
    assert_same_rows(
        read_publication(output.releases).observed.select(columns),
        register_df.select(columns),
    )

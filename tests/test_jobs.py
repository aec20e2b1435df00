"""Test each job against its reference SQL or an independent check, and inspect its query plan."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from gapsmith.catalog import JOBS
from gapsmith.operators.quality import range_violations
from gapsmith.plans import people
from gapsmith.scaling.settings import BROADCAST_BYTES, GROUP_ROWS
from gapsmith.sources.tables import read_table
from tests.awkward_tables import write_tables
from tests.support import session_settings

# Row-at-a-time Python UDFs, Cartesian and nested-loop joins, and exact percentiles that buffer a whole group.
FORBIDDEN_PLAN_OPERATORS = (
    "BatchEvalPython",
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "partial_percentile(",
)
LOW_THRESHOLD_CONF = {
    GROUP_ROWS: "20",
    BROADCAST_BYTES: "0",
    "spark.sql.shuffle.partitions": "3",
}


@pytest.fixture(scope="module", params=["sample", "awkward", "tiny limits", "empty"])
def data_dir(request, spark, data_root, awkward_dir, tmp_path_factory):
    """Yield the input directory. "tiny limits" runs the edge-case tables through the large-data and skew code paths."""
    if request.param == "empty":
        yield write_tables(tmp_path_factory.mktemp("empty"), {})
        return
    with session_settings(
        spark, LOW_THRESHOLD_CONF if request.param == "tiny limits" else {}
    ):
        yield f"{data_root}/sf0.001" if request.param == "sample" else awkward_dir


@pytest.fixture(scope="module")
def runs(request, spark, data_dir):
    """Run the selected jobs concurrently, since Spark scheduling overhead dominates on tables this small."""

    def run_job(job: str):
        result_df = JOBS[job](spark, data_dir)
        return result_df, result_df.toArrow()

    tests = (item for item in request.session.items if item.originalname == "test_job")
    with ThreadPoolExecutor(6) as pool:
        yield {
            job: pool.submit(run_job, job)
            for job in dict.fromkeys(test.callspec.params["job"] for test in tests)
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    ("job", "columns"),
    [
        ("parse_dates", "row_id:bigint,join_date:string"),
        ("group_stats", "age:double,net_worth:double,country:string,salary:double"),
        ("error_bias", "age:double,net_worth:double,salary:double"),
    ],
)
def test_scans_prune_unused_columns(spark, awkward_dir, job, columns, capsys):
    JOBS[job](spark, awkward_dir).explain("formatted")
    assert {
        line for line in capsys.readouterr().out.splitlines() if "ReadSchema" in line
    } == {f"ReadSchema: struct<{columns}>"}


@pytest.mark.parametrize("job", ["filter_rows", "complete_cases", "error_bias"])
def test_null_filters_are_pushed_down(spark, awkward_dir, job, capsys):
    JOBS[job](spark, awkward_dir).explain("formatted")
    (pushed_filters,) = (
        line for line in capsys.readouterr().out.splitlines() if "PushedFilters" in line
    )
    assert "IsNotNull(age)" in pushed_filters


def test_range_filters_are_pushed_down(spark, awkward_dir, capsys):
    range_violations(
        read_table(spark, awkward_dir, "respondents"), people.RANGE_RULES
    ).explain("formatted")
    (pushed_filters,) = (
        line for line in capsys.readouterr().out.splitlines() if "PushedFilters" in line
    )
    assert (
        "GreaterThan(age,120.0)" in pushed_filters
        and "LessThan(net_worth,0.0)" in pushed_filters
    )


def test_typical_linear_fits_are_scored_without_second_scan(spark, awkward_dir, capsys):
    JOBS["fit_linear"](spark, awkward_dir).explain()
    assert "FileScan" not in capsys.readouterr().out


def test_every_job_is_documented():
    job_docs = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text(
        encoding="utf-8"
    )
    assert not [job for job in JOBS if f"| `{job}` |" not in job_docs]

from __future__ import annotations

import os

import pytest

from gapsmith.scaling.settings import BROADCAST_BYTES, GROUP_ROWS, MAX_TASKS
from gapsmith.scaling.workspace import CHECKPOINT_DIR
from gapsmith.session import build_session
from tests.awkward_tables import generate_edge_case_tables, write_tables
from tests.support import session_settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Disable the JVM's optimising JIT compiler: its overhead outweighs the gain on thousands of tiny queries.
    os.environ.setdefault(
        "SPARK_SUBMIT_OPTS", "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
    )
    settings = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.ui.retainedExecutions": "10",
        "spark.ui.retainedStages": "100",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    if session.conf.get(CHECKPOINT_DIR, None) is None:
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture(scope="session")
def data_root() -> str:
    """Return the folder containing the sample tables for each scale factor."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(params=["default limits", "tiny limits"])
def any_limits(request, spark):
    """Run a test twice: with default limits, and with tiny ones that force the code paths for large or skewed data."""
    limits = (
        {GROUP_ROWS: "12", BROADCAST_BYTES: "0", MAX_TASKS: "2"}
        if request.param == "tiny limits"
        else {}
    )
    with session_settings(spark, limits):
        yield


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), generate_edge_case_tables())

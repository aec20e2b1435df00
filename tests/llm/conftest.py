from __future__ import annotations

import pytest

from tests.support import session_settings


@pytest.fixture(autouse=True, scope="package")
def small_batches(spark):
    """Use few partitions for speed, and a small Arrow batch size so test data spans multiple batches."""
    settings = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.leafNodeDefaultParallelism": "2",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "37",
    }
    with session_settings(spark, settings):
        yield

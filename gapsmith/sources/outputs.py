"""Output directory management for a job's tables and reports."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from gapsmith.scaling.workspace import make_temp_path, run_concurrently
from gapsmith.sources.releases import ReleaseStore
from gapsmith.sources.typed_csv import csv_sink, read_typed_csv

logger = logging.getLogger(__name__)


class OutputFolder:
    """A job's output directory, with one subdirectory per named output.

    Rewriting an output overwrites only that output's subdirectory.
    `path` defaults to a new directory under `spark.checkpoint.dir`.
    """

    def __init__(self, spark: SparkSession, job: str, path: str | None = None):
        self.spark = spark
        self.path = str(path).rstrip("/") if path else make_temp_path(spark, job)
        logger.info("%s writes to %s", job, self.path)

    def path_of(self, name: str) -> str:
        return f"{self.path}/{name}"

    @property
    def releases(self) -> ReleaseStore:
        """The store for outputs that must be published atomically. Superseded releases remain readable."""
        return ReleaseStore(self.spark, self.path_of("releases"))

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write `df` as Parquet and return the stored table."""
        df.write.mode("overwrite").parquet(self.path_of(name))
        return self.spark.read.schema(df.schema).parquet(self.path_of(name))

    def write_csv(self, name: str, df: DataFrame) -> DataFrame:
        """Write `df` as CSV with a header and return the stored table."""
        csv_sink(df, self.path_of(name), mode="overwrite")
        return read_typed_csv(self.spark, self.path_of(name), df.schema)

    def write_all(self, **tables: DataFrame) -> dict[str, DataFrame]:
        """Write several independent tables as Parquet concurrently."""
        return run_concurrently(
            self.spark,
            {name: partial(self.write, name, df) for name, df in tables.items()},
        )

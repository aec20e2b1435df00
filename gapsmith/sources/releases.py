"""Atomic publishing of multiple CSV tables as versioned releases."""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from gapsmith.scaling.workspace import run_concurrently
from gapsmith.sources.storage import (
    list_child_names,
    read_text_file,
    rename,
    write_note,
)
from gapsmith.sources.typed_csv import csv_sink, read_typed_csv

_MARKER = re.compile(r"([0-9]+)\.json")


@dataclass(frozen=True)
class ReleaseStore:
    """A store of releases, each written to a new directory and committed by a `<version>.json` marker of table paths.

    A release is visible only once its marker exists, and nothing is ever overwritten. A run can therefore fail
    safely at any write, and readers of earlier releases are unaffected.
    """

    spark: SparkSession
    path: str

    def latest(self) -> int:
        """Return the latest release version (1-based), or 0 if there are no releases."""
        markers = filter(
            None, map(_MARKER.fullmatch, list_child_names(self.spark, self.path))
        )
        return max((int(marker[1]) for marker in markers), default=0)

    def read(self, version: int) -> dict[str, DataFrame]:
        """Return the tables of a release, keyed by name."""
        return {
            name: read_typed_csv(
                self.spark,
                f"{self.path}/{metadata['folder']}",
                StructType.fromJson(metadata["schema"]),
            )
            for name, metadata in self._marker(version).items()
        }

    def publish(
        self, tables: Mapping[str, DataFrame], after: int
    ) -> dict[str, DataFrame]:
        """Publish and return release `after + 1`, carrying over the other tables of release `after` by reference.

        If a concurrent writer has already committed that version, its release is kept and `FileExistsError` is raised.
        """
        attempt_id = f"{after + 1}-{uuid.uuid4().hex[:12]}"
        writes = {
            name: partial(csv_sink, df, f"{self.path}/{attempt_id}/{name}")
            for name, df in tables.items()
        }
        run_concurrently(self.spark, writes)

        marker = self._marker(after) if after else {}
        for name, df in tables.items():
            marker[name] = {
                "folder": f"{attempt_id}/{name}",
                "schema": df.schema.jsonValue(),
            }
        write_note(
            self.spark, f"{self.path}/{attempt_id}/marker", json.dumps(marker, indent=1)
        )
        rename(
            self.spark,
            f"{self.path}/{attempt_id}/marker",
            f"{self.path}/{after + 1}.json",
        )
        return self.read(after + 1)

    def _marker(self, version: int) -> dict[str, dict]:
        if f"{version}.json" not in list_child_names(self.spark, self.path):
            raise FileNotFoundError(f"{self.path} has no release {version}")
        return json.loads(read_text_file(self.spark, f"{self.path}/{version}.json"))

"""A merge-on-read Parquet table whose upserts write only the changed rows."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, max_by, struct
from pyspark.sql.types import StructType

from gapsmith.functions.columns import quote_identifiers
from gapsmith.scaling.skew import null_safe_join
from gapsmith.sources.storage import list_child_names, is_write_complete

_VERSIONS_PER_SNAPSHOT = 20


@dataclass(frozen=True)
class KeyedTable:
    """A versioned table in which upserts write full rows to `version=<n>` and reads return the latest row per key.

    A version is visible only once its write is committed, and rewriting it replaces it. An interrupted
    upsert can therefore be retried with the same version number without losing or duplicating rows.
    `key` holds the Spark SQL expressions that form the primary key.
    """

    spark: SparkSession
    path: str
    schema: StructType
    key: Sequence[str]

    def upsert(self, df: DataFrame, version: int) -> None:
        """Write `df` as `version`, periodically compacting the table. `df` must have at most one row per key."""
        df.select(*quote_identifiers(self.schema.names)).write.mode(
            "overwrite"
        ).parquet(self._folder("version", version))
        if version % _VERSIONS_PER_SNAPSHOT == 0:
            self.compact()

    def versions(self) -> list[int]:
        """Return the committed versions, oldest first."""
        return self._complete("version")

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current state of the table, or its state just prior to version `before`."""
        versions, snapshots = (
            [
                version
                for version in self._complete(kind)
                if before is None or version < before
            ]
            for kind in ("version", "snapshot")
        )
        if not versions:
            return self.spark.createDataFrame([], self.schema)
        kind, base_version = (
            ("snapshot", snapshots[-1]) if snapshots else ("version", versions[0])
        )
        base_df = self.spark.read.schema(self.schema).parquet(
            self._folder(kind, base_version)
        )
        change_paths = [
            self._folder("version", version)
            for version in versions
            if version > base_version
        ]
        if not change_paths:
            return base_df

        key_columns = {
            f"_key_{position}": expr(key_expr)
            for position, key_expr in enumerate(self.key)
        }
        changes_df = (
            self.spark.read.schema(self.schema)
            .option("basePath", self.path)
            .parquet(*change_paths)
        )
        changes_df = changes_df.withColumns(key_columns)
        latest_row = max_by(
            struct(*quote_identifiers(self.schema.names)), "version"
        ).alias("_row")
        upserted_df = changes_df.groupBy(*key_columns).agg(latest_row).select("_row.*")
        unchanged_df = null_safe_join(
            base_df.withColumns(key_columns),
            changes_df.select(*key_columns),
            list(key_columns),
            "left_anti",
        )
        return unchanged_df.drop(*key_columns).unionByName(upserted_df)

    def compact(self) -> None:
        """Write the current state as a base snapshot for subsequent reads. Existing versions are retained."""
        versions = self.versions()
        if len(versions) > 1 and versions[-1] not in self._complete("snapshot"):
            self.read(before=versions[-1] + 1).write.mode("overwrite").parquet(
                self._folder("snapshot", versions[-1])
            )

    def _folder(self, kind: str, version: int) -> str:
        return f"{self.path}/{kind}={version}"

    def _complete(self, kind: str) -> list[int]:
        name_parts = (
            name.partition("=") for name in list_child_names(self.spark, self.path)
        )
        versions = sorted(
            int(version) for prefix, _, version in name_parts if prefix == kind
        )
        return [
            version
            for version in versions
            if is_write_complete(self.spark, self._folder(kind, version))
        ]

"""Run streaming queries over all available data, checkpointed so they can be stopped and resumed at any point."""

from __future__ import annotations

import threading
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from gapsmith.sources.keyed_table import KeyedTable
from gapsmith.sources.outputs import OutputFolder

# These jobs use no watermark, so their state is unbounded and must be stored on disk.
_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_QUERY_START_LOCK = threading.Lock()


def append_to_table(stream_df: DataFrame, output: OutputFolder, name: str) -> DataFrame:
    """Append the stream's rows to a Parquet table exactly once, and return that table."""
    _run_until_caught_up(
        stream_df.writeStream.format("parquet").option("path", output.path_of(name)),
        output,
        name,
    )
    return output.spark.read.schema(stream_df.schema).parquet(output.path_of(name))


def upsert_to_table(
    stream_df: DataFrame, output: OutputFolder, name: str, key_exprs: Sequence[str]
) -> DataFrame:
    """Upsert a streaming aggregation's changed rows into a table after each micro-batch, and return that table.

    The batch ID is used as the version, so replaying a batch is idempotent.
    """
    table = KeyedTable(output.spark, output.path_of(name), stream_df.schema, key_exprs)
    _run_until_caught_up(
        stream_df.writeStream.outputMode("update").foreachBatch(table.upsert),
        output,
        name,
    )
    return table.read()


def _run_until_caught_up(
    writer: DataStreamWriter, output: OutputFolder, name: str
) -> None:
    # A query copies the session config when it starts, so the settings can be reverted right after.
    with _QUERY_START_LOCK, _temporary_conf_defaults(
        output.spark, _ROCKSDB_STATE_STORE_CONF
    ):
        query = writer.trigger(availableNow=True).start(
            checkpointLocation=output.path_of(f"{name}_progress")
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply `settings`, skipping any keys the user has already set."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)

"""Streaming ingestion and deduplication."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame

from gapsmith.scaling.settings import get_batch_bytes
from gapsmith.sources.outputs import OutputFolder
from gapsmith.sources.storage import is_write_complete, get_size_bytes

_MIN_BATCHES = 3


def read_table_stream(path: str, schema: str, output: OutputFolder) -> DataFrame:
    """Stream the Parquet table at `path` in bounded micro-batches, picking up new data on restart.

    A multi-file table is read in place, and new data must arrive as new files. A micro-batch cannot read part
    of a file, so a single-file table is first split into smaller files staged under "arrivals". It is staged
    again whenever the source file changes, which redelivers its existing rows.
    """
    spark = output.spark
    source_df = spark.read.schema(schema).parquet(path)
    size_bytes = get_size_bytes(spark, path)
    n_batches = max(_MIN_BATCHES, size_bytes // get_batch_bytes(spark) + 1)
    # By default, Spark ignores files more than a week older than the newest one.
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if len(source_df.inputFiles()) != 1:
        return reader.option("maxBytesPerTrigger", size_bytes // n_batches + 1).parquet(
            path
        )

    metadata_columns = (
        "_metadata.file_path, _metadata.file_size, _metadata.file_modification_time"
    )
    n_rows, version = source_df.selectExpr(
        "count(*)", f"hex(coalesce(max(xxhash64({metadata_columns})), 0))"
    ).first()
    staging_dir = output.path_of(f"arrivals/{version}")
    if not is_write_complete(spark, staging_dir):
        source_df.write.mode("append").option(
            "maxRecordsPerFile", math.ceil(n_rows / n_batches)
        ).parquet(staging_dir)
    n_files = len(spark.read.schema(schema).parquet(staging_dir).inputFiles())
    return reader.option("maxFilesPerTrigger", math.ceil(n_files / n_batches)).parquet(
        output.path_of("arrivals/*")
    )


def deduplicate_stream(stream_df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Deduplicate the stream on `key_columns`, no matter how late a duplicate arrives.

    Spark shuffles all rows with the same key to one task. To limit skew from heavily duplicated
    records, exact duplicates within each Arrow batch are dropped before the shuffle.
    """

    def drop_local_duplicates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            distinct = (
                pa.table(batch)
                .group_by(batch.schema.names, use_threads=False)
                .aggregate([])
            )
            yield from distinct.cast(batch.schema).to_batches()

    return stream_df.mapInArrow(drop_local_duplicates, stream_df.schema).dropDuplicates(
        list(key_columns)
    )

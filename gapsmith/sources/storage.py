"""File utilities for any Hadoop-compatible filesystem that Spark is configured to use."""

from __future__ import annotations

from contextlib import closing
from typing import NamedTuple

from pyspark.sql import SparkSession


class FileEntry(NamedTuple):
    uri: str
    name: str
    is_file: bool


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def is_write_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether `folder` contains the `_SUCCESS` marker of a completed Spark write."""
    fs, success_marker = _get_filesystem_and_path(spark, f"{folder}/_SUCCESS")
    return fs.exists(success_marker)


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of the direct children of `folder`, or an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def absolute_path(spark: SparkSession, folder: str) -> str:
    """Return the absolute path of `folder`, without the URI scheme or host."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    return fs.makeQualified(hadoop_path).toUri().getPath()


def list_hidden_entries(spark: SparkSession, folder: str) -> list[FileEntry]:
    """Recursively list the files and folders that Spark's readers skip because of a `_` or `.` prefix."""
    fs, _ = _get_filesystem_and_path(spark, folder)
    entries, parent_glob = [], folder.rstrip("/")
    while fs.globStatus(_get_filesystem_and_path(spark, f"{parent_glob}/*")[1]):
        for status in fs.globStatus(
            _get_filesystem_and_path(spark, f"{parent_glob}/[_.]*")[1]
        ):
            path = status.getPath()
            entries.append(
                FileEntry(path.toUri().toString(), path.getName(), status.isFile())
            )
        parent_glob += "/[^_.]*"
    # Spark treats a name like `_key=value` as a partition directory, so it is not hidden.
    return [
        entry
        for entry in entries
        if entry.name.startswith(".") or "=" not in entry.name
    ]


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or the total size of all files in a folder."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename `source` to `target`, raising `FileExistsError` if `target` already exists."""
    fs, target_path = _get_filesystem_and_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    if not fs.rename(_get_filesystem_and_path(spark, source)[1], target_path):
        raise OSError(f"could not rename {source} to {target}")


def write_note(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, failing if it already exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(text.encode())


def read_text_file(spark: SparkSession, path: str) -> str:
    """Read a UTF-8 text file, such as one written by `write_note`."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()

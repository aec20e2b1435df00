"""Split-aware line reading and field parsing for a directory of CSV files."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split_part,
    substr,
    unhex,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from gapsmith.functions.columns import with_exprs, named_exprs, over, text_literal
from gapsmith.scaling.skew import can_broadcast, lookup
from gapsmith.scaling.workspace import materialize, store
from gapsmith.sources.quote_states import (
    BROKEN_QUOTING,
    SPLIT_KEY_COLUMNS,
    SPLIT_SUMMARY_SCHEMA,
    RECORD_TOO_LONG,
    merge_multiline_records,
    summarize_splits,
)
from gapsmith.sources.storage import list_hidden_entries

_QUOTED_CONTENT_PATTERN = '(?:[^"]++|"")*+'
_FIELD_PATTERN = f'(?:"{_QUOTED_CONTENT_PATTERN}"|[^",][^,]*+|)'
_UNCLOSED_QUOTE_PATTERN = (
    rf'(?:(?:"{_QUOTED_CONTENT_PATTERN}"|(?!"))[^,]*+,)*+"{_QUOTED_CONTENT_PATTERN}\z'
)
_VIEWFS_PREFIX = "viewfs://gapsmith-"

# Metadata files that Spark and its output committers write alongside the data.
_METADATA_FILE_PATTERN = re.compile(
    r"_SUCCESS|_temporary|_(?:spark_|common_)?metadata|_(?:started|committed)_.*|\..*\.crc"
)


def read_lines(spark: SparkSession, folder: str) -> tuple[DataFrame, list[str]]:
    """Return the lines under `folder` (`_path`, split `_offset`, `_line`, `line_text`) and the skipped URIs.

    `_line` is consecutive within a split. Spark's readers ignore names that start with an underscore,
    so those files are mounted under other names with ViewFs. Hidden directories and dotfiles are
    skipped.
    """
    hidden_entries = [
        entry
        for entry in list_hidden_entries(spark, folder)
        if not _METADATA_FILE_PATTERN.fullmatch(entry.name)
    ]
    underscore_files = [
        entry
        for entry in hidden_entries
        if entry.is_file and entry.name.startswith("_")
    ]
    viewfs_uri = f"{_VIEWFS_PREFIX}{uuid.uuid4().hex}"
    links = {
        f"/{entry.uri.encode().hex()}/data{_compression_extension(entry.name)}": entry.uri
        for entry in underscore_files
    }
    mount_options = {
        f"fs.viewfs.mounttable.{viewfs_uri.removeprefix('viewfs://')}.link.{link}": uri
        for link, uri in links.items()
    }

    reader = spark.read.options(**mount_options)
    lines = reader.text(
        [folder, *(viewfs_uri + link for link in links)],
        lineSep="\n",
        recursiveFileLookup=True,
    ).select(
        *named_exprs(
            _path="_metadata.file_path",
            _offset="_metadata.file_block_start",
            _line="monotonically_increasing_id()",
            line_text="value",
        )
    )
    return lines, [
        entry.uri for entry in hidden_entries if entry not in underscore_files
    ]


def resolve_file_uri(path: Column) -> Column:
    """Resolve a `_path` that may be a ViewFs mount to the original file URI."""
    original_uri = unhex(split_part(path, lit("/"), lit(-2))).cast("string")
    return when(path.startswith(_VIEWFS_PREFIX), original_uri).otherwise(path)


def split_fields(line: Column) -> Column:
    """Split a line into fields, preserving their quotes. Return null if the quoting is malformed."""
    fields = regexp_extract_all(concat(line, lit(",")), lit(f"({_FIELD_PATTERN}),"), 1)
    return when(line.rlike(rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"), fields)


def unquoted(field: Column) -> Column:
    content = substr(field, lit(2), length(field) - 2)
    return when(field.startswith('"'), replace(content, lit('""'), lit('"'))).otherwise(
        field
    )


def align_splits_to_records(lines: DataFrame, max_bytes: int) -> DataFrame:
    """Align split boundaries with record boundaries to prepare `lines` for `join_quoted_lines`.

    Each split is summarized for both possible initial quote states, and the summaries are composed in file order.
    Only lines that continue a record from an earlier split are moved, by appending them to that split's last line.
    If the record exceeds `max_bytes` or has an unclosed quote, its lines stay in place and are flagged in `_fault`.
    """
    unclosed_quote_pattern = text_literal(rf"\A{_UNCLOSED_QUOTE_PATTERN}")
    quote_flags = {
        "_opens": f"contains(line_text, '\"') AND line_text RLIKE {unclosed_quote_pattern}",
        "_stays_open": f"NOT contains(line_text, '\"') OR concat('\"', line_text) RLIKE {unclosed_quote_pattern}",
    }
    # Checkpoint to keep each split ordered and in one partition; a rescan could produce different split boundaries.
    lines = materialize(with_exprs(lines, **quote_flags))
    line_sizes = lines.selectExpr(
        *SPLIT_KEY_COLUMNS,
        "_line",
        *quote_flags,
        "octet_length(line_text) + 1 AS _bytes",
    )
    fragments = store(
        _find_boundary_fragments(
            line_sizes.mapInArrow(
                summarize_splits, from_arrow_schema(SPLIT_SUMMARY_SCHEMA)
            ),
            max_bytes,
        )
    )
    if fragments.isEmpty():
        return with_exprs(lines, _fault="string(NULL)")

    continuation_fragments = fragments.where("_owner < _offset AND _fault IS NULL")
    continuation_lines = lookup(
        lines, continuation_fragments, SPLIT_KEY_COLUMNS, "inner"
    ).where("_line <= _last")
    concat_expr = "array_join(sort_array(collect_list(struct(_offset, _line, line_text))).line_text, '\\n')"
    continuations = (
        continuation_lines.groupBy("_path", "_owner")
        .agg(*named_exprs(_rest=concat_expr))
        .withColumnRenamed("_owner", "_offset")
    )
    boundary_struct = "struct(_first, _last, _fault, _rest)"
    boundary_aggs = named_exprs(
        _head=f"max(if(_owner < _offset, {boundary_struct}, NULL))",
        _tail=f"max(if(_owner = _offset, {boundary_struct}, NULL))",
    )
    boundaries = store(
        fragments.join(continuations, SPLIT_KEY_COLUMNS, "left")
        .groupBy(*SPLIT_KEY_COLUMNS)
        .agg(*boundary_aggs)
    )

    in_head = "_line <= _head._last"
    in_tail = "_line >= _tail._first"
    is_resolved = f"coalesce({in_head} OR {in_tail} AND (_line = _tail._last OR _tail._fault IS NOT NULL), false)"
    aligned_lines = with_exprs(
        lookup(lines, boundaries, SPLIT_KEY_COLUMNS),
        line_text=f"""CASE WHEN {in_head} AND _head._fault IS NULL THEN ''
            WHEN _line = _tail._last THEN concat_ws('\\n', line_text, _tail._rest) ELSE line_text END""",
        _fault=f"CASE WHEN {in_head} THEN _head._fault WHEN {in_tail} THEN _tail._fault END",
        **{flag: f"{flag} AND NOT {is_resolved}" for flag in quote_flags},
    ).drop("_head", "_tail")
    return (
        aligned_lines
        if can_broadcast(boundaries)
        else aligned_lines.repartition(*SPLIT_KEY_COLUMNS).sortWithinPartitions("_line")
    )


def join_quoted_lines(lines: DataFrame, max_bytes: int) -> DataFrame:
    """Merge the continuation lines of quoted fields into each record's first line, within each partition."""
    lines = lines.select(
        *SPLIT_KEY_COLUMNS, "_line", "line_text", "_fault", "_opens", "_stays_open"
    )
    schema = lines.drop("_opens", "_stays_open").schema
    return lines.mapInArrow(
        lambda batches: merge_multiline_records(batches, max_bytes), schema
    )


def _find_boundary_fragments(summaries: DataFrame, max_bytes: int) -> DataFrame:
    """Find the line ranges (`_first` to `_last`) in each split that belong to records crossing a split boundary.

    `_owner` is the offset of the split where the record starts, and `_fault` is the reason it is unreadable, if any.
    """
    preceding_window = "OVER (PARTITION BY _path ORDER BY _offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    # Like a line, a split either sets, preserves or toggles the quote state.
    splits = with_exprs(
        summaries,
        _flips=f"count_if(_if_closed.left_open > _if_open.left_open) {preceding_window}",
    )
    state_struct = "struct(_offset, int(_if_open.left_open) - _flips AS base)"
    splits = with_exprs(
        splits,
        _decided=f"max(if(_if_closed.left_open = _if_open.left_open, {state_struct}, NULL)) {preceding_window}",
    )
    splits = with_exprs(
        splits, _starts_open="pmod(coalesce(_decided.base, 0) + _flips, 2) = 1"
    )
    splits = with_exprs(splits, _is="if(_starts_open, _if_open, _if_closed)")
    splits = with_exprs(
        splits,
        _has_tail="_is.left_open AND (_is.last_end IS NOT NULL OR NOT _starts_open)",
    )
    splits = with_exprs(
        splits,
        _began=f"max(if(_has_tail, _offset, NULL)) {preceding_window}",
        _head="nvl(_is.first_end, _end)",
    )

    head_values = (
        "_starts_open, _began, 0L, _head.line, _head.bytes, _is.first_end IS NOT NULL"
    )
    tail_bytes = "_end.bytes - nvl(_is.last_end.bytes, 0)"
    tail_values = f"_has_tail, _offset, nvl(_is.last_end.line + 1, 0), _end.line, {tail_bytes}, false"
    stack_expr = f"stack(2, {head_values}, {tail_values}) AS (_exists, _owner, _first, _last, _bytes, _closes)"
    fragments = splits.selectExpr(*SPLIT_KEY_COLUMNS, stack_expr).where("_exists")
    record_window = over(["_path", "_owner"])
    error_expr = f"""CASE WHEN sum(_bytes) {record_window} > {max_bytes} THEN '{RECORD_TOO_LONG}'
        WHEN NOT any(_closes) {record_window} THEN '{BROKEN_QUOTING}' END"""
    return fragments.select(
        *SPLIT_KEY_COLUMNS, "_owner", "_first", "_last", *named_exprs(_fault=error_expr)
    )


def _compression_extension(file_name: str) -> str:
    """Return the file extension, which Spark uses to infer the compression codec."""
    return "".join(re.findall(r"\.[a-z0-9]+\Z", file_name))

"""Ingestion of delivered CSV files with inconsistent schemas, invalid values and malformed lines.

Downstream steps need the original record order, and data providers need to know which lines were
rejected. Spark's CSV reader exposes neither and silently repairs malformed quoting, so the files
are read as splittable text, validated and numbered before being converted to columns.

A delivery is either a single file, identified by its relative path, or a `file_name=<name>`
partition directory whose part files, in name order, form one logical file.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    explode,
    expr,
    get,
    isnull,
    lit,
    lower,
    nullifzero,
    parse_url,
    regexp_extract,
    regexp_replace,
    replace,
    substr,
    transform,
    url_decode,
    when,
)
from pyspark.sql.types import IntegralType, StructField, StructType

from gapsmith.functions.columns import (
    ROW_ID,
    array_literal,
    with_exprs,
    named_exprs,
    over,
)
from gapsmith.functions.numbers import whole_number
from gapsmith.scaling.numbering import add_row_number
from gapsmith.scaling.skew import can_broadcast, lookup
from gapsmith.scaling.workspace import materialize, store
from gapsmith.sources.csv_lines import (
    align_splits_to_records,
    join_quoted_lines,
    read_lines,
    split_fields,
    resolve_file_uri,
    unquoted,
)
from gapsmith.sources.quote_states import BROKEN_QUOTING, SPLIT_KEY_COLUMNS
from gapsmith.sources.storage import absolute_path

# Missing-value markers written by spreadsheets, databases and statistics packages.
NULL_TOKENS = (
    "NA",
    "N/A",
    "n/a",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "null",
    "NULL",
    "None",
    "<NA>",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
_ROW_IDS_PER_SPLIT = 2**32


class CsvScanResult(NamedTuple):
    records: DataFrame
    """`row_id` (ordered by file name, then line), `file_name`, 1-based `record_no`, and the schema's columns."""
    quarantine: DataFrame
    """`file_name`, `line_no`, `line_text` and `reason` for each malformed line."""
    files: DataFrame
    """Per `file_name`: `n_records`, `n_quarantined`, `absent_columns`, `unknown_columns`, `most_lines`, `skipped`."""


def restore_files(lines: DataFrame, folder: str, mode: str = "errorifexists") -> None:
    """Write archived lines (`file_name`, `line_no`, `line_text`) as deliveries. Large ones span multiple part files."""
    (
        lines.repartitionByRange("file_name", "line_no")
        .sortWithinPartitions("file_name", "line_no")
        .select("file_name", "line_text")
        .write.mode(mode)
        .partitionBy("file_name")
        .text(folder)
    )


def csv_scan(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    null_tokens: Collection[str] = NULL_TOKENS,
    *,
    aliases: Mapping[str, str] | None = None,
    by_position: bool = False,
    identifiers: Collection[str] = (),
    quoted_line_breaks: bool = False,
    max_record_bytes: int = 4 * 2**20,
) -> CsvScanResult:
    """Read a directory of CSV files with headers into numbered records, quarantined lines and a per-file report.

    Columns are matched by name against each file's header, ignoring case, whitespace and punctuation;
    `aliases` maps alternative header names to schema columns. Missing columns are null and unknown ones are dropped.
    With `by_position`, the header is ignored. A schema column overrides a metadata column of the same name.

    Empty lines are skipped. Lines with too many fields, an unclosed quote or text after a closing quote are
    quarantined, as are entire files with no recognized columns. Missing trailing fields are null. With
    `quoted_line_breaks`, quoted fields may span lines, at the cost of materializing the lines an extra time.
    If a quote is never closed, or a multiline record exceeds `max_record_bytes` (e.g. between two stray quotes),
    each of its lines is quarantined separately. To spot such records below the size limit, check the report's
    `most_lines`, the maximum number of lines in a single record.

    Values are not trimmed. A field is null if it is empty, is in `null_tokens`, or cannot be cast to its declared
    type. Override `null_tokens` if "NA" is a valid value. Integers may be signed, except in `identifiers` columns.
    """
    target_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    root, (lines, skipped_uris) = absolute_path(spark, folder), read_lines(
        spark, folder
    )
    lines = (
        align_splits_to_records(lines, max_record_bytes)
        if quoted_line_breaks
        else with_exprs(lines, _fault="string(NULL)")
    )

    def assemble_records(lines: DataFrame) -> DataFrame:
        lines = (
            join_quoted_lines(lines, max_record_bytes) if quoted_line_breaks else lines
        )
        strip_cr_expr = r"if(endswith(line_text, '\r'), left(line_text, length(line_text) - 1), line_text)"
        return with_exprs(lines, line_text=strip_cr_expr)

    if by_position:
        lines = _parse_lines(
            with_exprs(assemble_records(lines), _width=str(len(target_schema)))
        )
    else:
        headers = materialize(
            _bind_headers(
                assemble_records(lines.filter("_offset = 0")),
                root,
                target_schema.names,
                aliases or {},
            )
        )
        column_counts = headers.select("_path", "_width")
        lines = lookup(assemble_records(lines), column_counts, ["_path"])
        lines = _parse_lines(
            lines
            if can_broadcast(column_counts)
            else lines.repartition(*SPLIT_KEY_COLUMNS)
        )

    splits = _compute_split_offsets(lines, root)
    if by_position:
        empty_array = "CAST(array() AS array<string>)"
        splits = with_exprs(
            splits,
            _places=f"sequence(0, {len(target_schema) - 1})",
            absent_columns=empty_array,
            unknown_columns=empty_array,
        )
    else:
        splits = materialize(splits.join(headers.drop("_width"), "_path"))
    lines = _assign_line_numbers(lines, splits).filter("line_no > 1")

    metadata_columns = [
        name
        for name in (ROW_ID, "file_name", "record_no")
        if name not in target_schema.names
    ]
    typed_columns = (
        _cast_field(field, index, null_tokens, field.name in identifiers)
        for index, field in enumerate(target_schema)
    )
    reason_expr = f"""CASE WHEN _width = 0 THEN 'no known column' WHEN _fields IS NULL THEN nvl(_fault, '{BROKEN_QUOTING}')
        ELSE 'too many fields' END"""
    return CsvScanResult(
        records=lines.filter("_is_record").select(*metadata_columns, *typed_columns),
        quarantine=lines.filter("line_text != ''").select(
            "file_name", "line_no", "line_text", *named_exprs(reason=reason_expr)
        ),
        files=_build_file_report(splits, skipped_uris, root),
    )


def _bind_headers(
    lines: DataFrame,
    root: str,
    schema_columns: Sequence[str],
    aliases: Mapping[str, str],
) -> DataFrame:
    """For each `_path`, find the schema columns' header indexes (`_places`) and the header's column count (`_width`)."""

    def normalize_name(name: Column) -> Column:
        return regexp_replace(lower(name), r"[^\p{L}\p{N}]", "")

    def find_header_index(column: str) -> Column:
        candidates = [
            column,
            *(alias for alias, target in aliases.items() if target == column),
        ]
        matches = [
            array_position("_names", column),
            *(
                array_position("_keys", normalize_name(lit(name)))
                for name in candidates
            ),
        ]
        return coalesce(*map(nullifzero, matches)).cast("int") - 1

    first_lines = lines.groupBy("_path").agg(
        *named_exprs(_first="min_by(line_text, _line)")
    )
    first_lines = first_lines.withColumn("file_name", _delivery_name("_path", root))
    headers = (
        with_exprs(first_lines, _header=f"first(_first) {over(['file_name'], '_path')}")
        .withColumn("_names", transform(split_fields(col("_header")), unquoted))
        .withColumn("_keys", transform("_names", normalize_name))
        .withColumn("_places", array(*map(find_header_index, schema_columns)))
        .withColumn("_declared", array_literal(list(schema_columns), "string"))
    )
    return headers.select(
        *("_path", "_places"),
        *named_exprs(
            _width="if(size(array_compact(_places)) > 0, size(_names), 0)",
            absent_columns="filter(_declared, (name, place) -> _places[place] IS NULL)",
            unknown_columns="filter(_names, (name, place) -> NOT array_contains(array_compact(_places), place))",
        ),
    )


def _cast_field(
    field: StructField, index: int, null_tokens: Collection[str], is_identifier: bool
) -> Column:
    text = unquoted(get("_fields", get("_places", index)))
    if is_identifier:
        value = whole_number(text)
    else:
        value = (
            when(text.rlike(_INTEGER_PATTERN), text)
            if isinstance(field.dataType, IntegralType)
            else text
        )
    return (
        when(~text.isin("", *null_tokens), value)
        .try_cast(field.dataType)
        .alias(field.name)
    )


def _parse_lines(lines: DataFrame) -> DataFrame:
    """Parse valid records into `_fields`, keep the raw text of other lines, and materialize the result.

    Each split must be in a single partition, where records are sorted together so `_record` is consecutive per split.
    """
    lines = lines.withColumn(
        "_fields", when(isnull("_fault"), split_fields(col("line_text")))
    )
    lines = with_exprs(
        lines,
        _is_record="line_text != '' AND coalesce(array_size(_fields) <= _width, false)",
    )
    newline_count_expr = (
        r"octet_length(line_text) - octet_length(replace(line_text, '\n'))"
    )
    lines = with_exprs(
        lines, line_text="if(_is_record, '', line_text)", _breaks=newline_count_expr
    )
    sorted_lines = lines.sortWithinPartitions(expr("if(_is_record, _line, -1)"))
    return store(with_exprs(sorted_lines, _record="monotonically_increasing_id()"))


def _build_file_report(
    splits: DataFrame, skipped_uris: Sequence[str], root: str
) -> DataFrame:
    scanned_files = splits.groupBy("file_name").agg(
        *named_exprs(
            n_records="max(_records_before + _records)",
            n_quarantined="sum(_refused) - min_by(_opens_refused, _split_no)",
            absent_columns="first(absent_columns)",
            unknown_columns="first(unknown_columns)",
            most_lines="max(_most_breaks) + 1",
            skipped="false",
        )
    )
    paths = splits.sparkSession.range(0, 1, numPartitions=1).select(
        explode(array_literal(skipped_uris, "string"))
    )
    skipped_files = paths.select(
        _delivery_name("col", root).alias("file_name"), *named_exprs(skipped="true")
    )
    return scanned_files.unionByName(skipped_files, allowMissingColumns=True)


def _compute_split_offsets(lines: DataFrame, root: str) -> DataFrame:
    """Compute each split's delivery name, global sequence number, and line and record offsets within its delivery."""
    splits = lines.groupBy(*SPLIT_KEY_COLUMNS).agg(
        *named_exprs(
            _lines="count(*)",
            _records="count_if(_is_record)",
            _refused="count_if(line_text != '')",
            _most_breaks="max(_breaks)",
            _first_line="min(_line)",
            _first_record="min(if(_is_record, _record, NULL))",
            _opens_with_record="int(min_by(_is_record, _line))",
            _opens_refused="int(min_by(line_text != '', _line))",
        )
    )
    # A delivery's header may parse as a valid record, but is excluded from the record count.
    cumulative_window = over(["file_name"], "_path, _offset")
    splits = with_exprs(
        splits.withColumn("file_name", _delivery_name("_path", root)),
        _lines_before=f"sum(_lines) {cumulative_window} - _lines",
        _records_before=f"sum(_records) {cumulative_window} - _records - first(_opens_with_record) {cumulative_window}",
    )
    return add_row_number(splits, ["file_name", *SPLIT_KEY_COLUMNS], "_split_no")


def _assign_line_numbers(lines: DataFrame, splits: DataFrame) -> DataFrame:
    """Convert per-split counters into per-delivery line and record numbers and a global `row_id`."""
    return with_exprs(
        lookup(lines, splits, SPLIT_KEY_COLUMNS, "inner"),
        row_id=f"(_split_no - 1) * {_ROW_IDS_PER_SPLIT} + _line - _first_line",
        line_no="_lines_before + _line - _first_line + 1",
        record_no="_records_before + _record - _first_record + 1",
    )


def _delivery_name(uri_column: str, root: str) -> Column:
    def percent_decode(text: Column) -> Column:
        return url_decode(replace(text, lit("+"), lit("%2B")))

    path = percent_decode(parse_url(resolve_file_uri(col(uri_column)), lit("PATH")))
    prefix = root.rstrip("/") + "/"
    relative_path = when(
        path.startswith(prefix), substr(path, lit(len(prefix) + 1))
    ).otherwise(path)
    partition_value = regexp_extract(relative_path, r"\Afile_name=([^/]+)/[^/]+\z", 1)
    return when(partition_value != "", percent_decode(partition_value)).otherwise(
        relative_path
    )

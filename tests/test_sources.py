"""Test CSV reads and writes, and keyed table upserts. All names and malformed lines are synthetic."""

from __future__ import annotations

import csv
import datetime as dt
import gzip
import math
import random

import pytest
from pyspark.errors import AnalysisException

from gapsmith.sources.deliveries import csv_scan, restore_files
from gapsmith.sources.keyed_table import KeyedTable
from gapsmith.sources.outputs import OutputFolder
from gapsmith.sources.typed_csv import csv_sink, read_typed_csv
from tests.support import (
    assert_same_rows,
    collect_by_key,
    table_with_row_ids,
    session_settings,
    table,
)


def test_scan_numbers_records_and_quarantines_malformed_lines(spark, tmp_path):
    lines = [
        "\N{ZERO WIDTH NO-BREAK SPACE}ID,Name,Code",
        '1,"Lee, ""Jo""",NA',
        "",
        "2,a,b,c",
        'x, a\\"b ',
        '3,"open',
        '4,"a"b',
        '"5","",NZ',
    ]
    (tmp_path / "b 1+1%.csv").write_bytes("\r\n".join(lines).encode())
    (tmp_path / "a.csv.gz").write_bytes(gzip.compress(b"ID,Name,Code\n9\n"))
    (tmp_path / "empty.csv").write_text("")

    delivery = csv_scan(
        spark,
        str(tmp_path),
        "id long, `full name` string, code string",
        aliases={"Name": "full name"},
    )
    assert [row[1:] for row in sorted(delivery.records.collect())] == [
        ("a.csv.gz", 1, 9, None, None),
        ("b 1+1%.csv", 1, 1, 'Lee, "Jo"', None),
        ("b 1+1%.csv", 2, None, ' a\\"b ', None),
        ("b 1+1%.csv", 3, 5, None, "NZ"),
    ]
    assert_same_rows(
        delivery.quarantine.drop("file_name"),
        [
            (4, "2,a,b,c", "too many fields"),
            (6, '3,"open', "broken quoting"),
            (7, '4,"a"b', "broken quoting"),
        ],
    )


def test_scan_distinguishes_same_file_name_in_different_subfolders(spark, tmp_path):
    root = tmp_path / "in box"
    for year in ("2024", "2025"):
        (root / year).mkdir(parents=True)
        (root / year / "a.csv").write_text(f"Year\n{year}\n")
    records = csv_scan(spark, str(root), "year string").records.drop("row_id")
    assert_same_rows(records, [("2024/a.csv", 1, "2024"), ("2025/a.csv", 1, "2025")])


def test_custom_null_tokens_override_defaults(spark, tmp_path):
    (tmp_path / "a.csv").write_text("a,b,c\nNA,?,\n")
    records = csv_scan(
        spark, str(tmp_path), "a string, b string, c string", null_tokens=["?"]
    ).records
    assert records.select("a", "b", "c").collect() == [("NA", None, None)]


def test_scan_matches_strict_csv_reader_across_file_splits(spark, tmp_path, any_limits):
    rng = random.Random(0)
    lines = [
        "".join(rng.choices('ab,,""" \\#\t\'é\0', k=rng.randint(0, 9)))
        for _ in range(8000)
    ]
    (tmp_path / "a.csv").write_text("\n".join(["a,b,c", *lines]), encoding="utf-8")

    expected = []
    for line in filter(None, lines):
        try:
            (fields,) = csv.reader([line], strict=True)
        except csv.Error:
            continue
        if len(fields) <= 3:
            expected.append(
                (len(expected) + 1, *(field or None for field in [*fields, "", ""][:3]))
            )

    with session_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "3000",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        delivery = csv_scan(spark, str(tmp_path), "a string, b string, c string")
    assert [row[2:] for row in sorted(delivery.records.collect())] == expected
    assert delivery.quarantine.count() == sum(map(bool, lines)) - len(expected)


def test_scan_maps_columns_by_header_per_file(spark, tmp_path):
    (tmp_path / "a.csv").write_text('delta,note,"ID ",id\n5,x,1,2\n1,2,3,4,5\n')
    (tmp_path / "b.csv").write_text("Full_Name,id,delta\nJo,3,4\n")
    (tmp_path / "c.csv").write_text("6,7,no header\n8,9,Al\n")
    delivery = csv_scan(
        spark, str(tmp_path), "id bigint, delta int, `full name` string"
    )
    assert_same_rows(
        delivery.records.drop("row_id"),
        [("a.csv", 1, 2, 5, None), ("b.csv", 1, 3, 4, "Jo")],
    )
    assert_same_rows(
        delivery.quarantine,
        [
            ("a.csv", 3, "1,2,3,4,5", "too many fields"),
            ("c.csv", 2, "8,9,Al", "no known column"),
        ],
    )
    assert collect_by_key(delivery.files, "file_name")["a.csv"] == (
        "a.csv",
        1,
        1,
        ["full name"],
        ["note", "ID "],
        1,
        False,
    )


def test_signed_values_become_null_only_in_identifier_columns(spark, tmp_path):
    (tmp_path / "a.csv").write_text("id,delta\n-5,-5\n7,+7\n1,1.5\n2,9999999999\n")
    records = csv_scan(
        spark, str(tmp_path), "id bigint, delta int", identifiers=["id"]
    ).records
    assert_same_rows(
        records.select("id", "delta"), [(None, -5), (7, 7), (1, None), (2, None)]
    )


def test_hidden_files_are_read_or_reported_as_skipped(spark, tmp_path):
    for name in ("_c 1%.csv", "sub/_d.csv", ".e.csv", "_old/f.csv", "_SUCCESS"):
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text(f"name\n{name}\n")
    (tmp_path / "_g.csv.gz").write_bytes(gzip.compress(b"name\n_g.csv.gz\n"))
    delivery = csv_scan(spark, str(tmp_path), "name string")
    expected_files = ["_c 1%.csv", "sub/_d.csv", "_g.csv.gz"]
    assert_same_rows(
        delivery.records.select("file_name", "name"),
        zip(expected_files, expected_files),
    )
    assert_same_rows(
        delivery.files.filter("skipped").select("file_name"), [(".e.csv",), ("_old",)]
    )


def test_multiline_fields_are_preserved_across_file_splits(spark, tmp_path, any_limits):
    rng = random.Random(2)
    rows = [
        ["".join(rng.choices('ab,"\n\n\r ', k=rng.randint(1, 8))) for _ in range(2)]
        for _ in range(1500)
    ]
    rows[700][0] = "a field that spans several splits\n" * 300
    with (tmp_path / "a.csv").open("w", newline="") as file:
        csv.writer(file).writerows([["a", "b"], *rows])
        file.write('5" disk,x\n"never closed\nrest')

    with session_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "3000",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        delivery = csv_scan(
            spark, str(tmp_path), "a string, b string", quoted_line_breaks=True
        )
    expected = [
        (record_no, *row) for record_no, row in enumerate([*rows, ['5" disk', "x"]], 1)
    ]
    assert [row[2:] for row in sorted(delivery.records.collect())] == expected
    quarantined_df = delivery.quarantine.select("line_text", "reason")
    assert_same_rows(
        quarantined_df,
        [('"never closed', "broken quoting"), ("rest", "broken quoting")],
    )


@pytest.mark.parametrize("by_position", [False, True])
def test_lines_after_unclosed_quote_are_quarantined_individually(
    spark, tmp_path, by_position
):
    malformed_lines = ['2,"never closed', *(f"{number},x" for number in range(3, 1000))]
    (tmp_path / "a.csv").write_text(
        "\n".join(["a,b", '1,"two', 'lines"', *malformed_lines])
    )

    with session_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "2000",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        delivery = csv_scan(
            spark,
            str(tmp_path),
            "a int, b string",
            by_position=by_position,
            quoted_line_breaks=True,
        )
    assert delivery.records.select("a", "b").collect() == [(1, "two\nlines")]
    expected = [
        (line_no, text, "broken quoting")
        for line_no, text in enumerate(malformed_lines, 4)
    ]
    assert_same_rows(
        delivery.quarantine.select("line_no", "line_text", "reason"), expected
    )
    assert delivery.files.select("n_records", "n_quarantined").collect() == [
        (1, len(malformed_lines))
    ]


def reference_parse_records(
    lines: list[str], max_bytes: int
) -> tuple[list[tuple], list[tuple]]:
    """Parse lines sequentially into records of up to three fields and (line number, reason) quarantine entries."""
    records, quarantined, start = [], [], 0
    while start < len(lines):
        reader = csv.reader(line + "\n" for line in [*lines[start:], ""])
        next(reader)
        record_lines = lines[start : start + reader.line_num]
        is_too_long = reader.line_num > 1 and len("\n".join(record_lines)) >= max_bytes
        if is_too_long or len(record_lines) < reader.line_num:
            reason = "record too long" if is_too_long else "broken quoting"
            quarantined += [
                (start + 2 + offset, reason)
                for offset, line in enumerate(record_lines)
                if line
            ]
        elif record_lines != [""]:
            try:
                (fields,) = csv.reader(
                    (line + "\n" for line in record_lines), strict=True
                )
            except csv.Error:
                quarantined.append((start + 2, "broken quoting"))
            else:
                if len(fields) > 3:
                    quarantined.append((start + 2, "too many fields"))
                else:
                    records.append(
                        (
                            len(records) + 1,
                            *(field or None for field in [*fields, "", ""][:3]),
                        )
                    )
        start += len(record_lines)
    return records, quarantined


def test_scan_with_stray_quotes_matches_reference_across_file_splits(
    spark, tmp_path, any_limits
):
    expected_records, expected_quarantine = [], []
    for name, quote_weight in {"many.csv": 3, "some.csv": 0.3, "few.csv": 0.03}.items():
        rng = random.Random(name)
        lines = [
            "".join(rng.choices('a,"', [6, 2, quote_weight], k=rng.randint(0, 7)))
            for _ in range(1200)
        ] + ['"open']
        (tmp_path / name).write_text("\n".join(["a,b,c", *lines]))
        for expected, file_rows in zip(
            (expected_records, expected_quarantine),
            reference_parse_records(lines, max_bytes=150),
        ):
            expected += [(name, *row) for row in file_rows]

    split_settings = {
        "spark.sql.files.maxPartitionBytes": "400",
        "spark.sql.files.openCostInBytes": "1",
        "spark.sql.files.maxPartitionNum": "6",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }
    with session_settings(spark, split_settings):
        schema = "a string, b string, c string"
        delivery = csv_scan(
            spark, str(tmp_path), schema, quoted_line_breaks=True, max_record_bytes=150
        )
    assert {reason for *_, reason in expected_quarantine} == {
        "record too long",
        "broken quoting",
        "too many fields",
    }
    assert_same_rows(delivery.records.drop("row_id"), expected_records)
    assert_same_rows(delivery.quarantine.drop("line_text"), expected_quarantine)


@pytest.mark.parametrize(
    ("max_bytes", "report"), [(2**20, (110, 0, 4891)), (1000, (109, 4891, 1))]
)
def test_record_spanning_two_stray_quotes_is_reported_or_quarantined(
    spark, tmp_path, max_bytes, report
):
    lines = [f"{number},x" for number in range(5000)]
    lines[9], lines[4899] = '9,"x', '4899,x"'
    (tmp_path / "a.csv").write_text("\n".join(["a,b", *lines]))
    with session_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "9000",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        delivery = csv_scan(
            spark,
            str(tmp_path),
            "a int, b string",
            quoted_line_breaks=True,
            max_record_bytes=max_bytes,
        )
    assert delivery.files.select(
        "n_records", "n_quarantined", "most_lines"
    ).collect() == [report]


def test_scan_supports_multiline_header(spark, tmp_path):
    (tmp_path / "a.csv").write_text('"Net\nworth",ID\n5,1\n')
    records = csv_scan(
        spark, str(tmp_path), "id int, net_worth int", quoted_line_breaks=True
    ).records
    assert records.select("record_no", "id", "net_worth").collect() == [(1, 1, 5)]


def test_large_file_is_restored_as_part_files_and_read_in_order(spark, tmp_path):
    lines_df = spark.range(3000).selectExpr(
        "if(id < 10, 'a/b.csv', '01') AS file_name",
        "id AS line_no",
        "string(id) AS line_text",
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        restore_files(lines_df.repartition(4), str(tmp_path / "files"))
    assert len(list((tmp_path / "files" / "file_name=01").glob("part-*"))) > 1

    records = csv_scan(
        spark, str(tmp_path / "files"), "id bigint", by_position=True
    ).records.drop("row_id")
    assert_same_rows(
        records,
        [
            *(("a/b.csv", i, i) for i in range(1, 10)),
            *(("01", i - 10, i) for i in range(11, 3000)),
        ],
    )


def test_typed_csv_round_trip_preserves_values(spark, tmp_path):
    rng = random.Random(1)
    texts = [
        "NA",
        "None",
        *(
            "".join(rng.choices('a,"\\\r\n\t #é\0', k=rng.randint(1, 6)))
            for _ in range(3000)
        ),
    ]
    rows = [
        (
            text,
            rng.gauss(0, 1) * 10.0 ** rng.randint(-300, 300),
            dt.date.fromordinal(rng.randint(1, 3_652_059)),
            rng.random() < 0.5,
            text,
        )
        for text in texts
    ]
    df = table_with_row_ids(
        spark,
        "`first text` string, x double, day date, flag boolean, last string",
        [*rows, (None,) * 5],
    )
    csv_sink(df, str(tmp_path / "out"))
    assert_same_rows(
        read_typed_csv(spark, str(tmp_path / "out"), df.schema), df, rel=0, absolute=0
    )


def test_csv_sink_writes_standard_csv(spark, tmp_path):
    rows = [(' Lee, "Jo" ', math.nan, dt.date(2020, 1, 2)), ("", -math.inf, None)]
    csv_sink(
        table_with_row_ids(spark, "name string, x double, day date", rows).coalesce(1),
        str(tmp_path / "out"),
    )
    (output_file,) = (tmp_path / "out").glob("*.csv")
    assert (
        output_file.read_text()
        == 'row_id,name,x,day\n0," Lee, ""Jo"" ",,2020-01-02\n1,,,\n'
    )


def test_csv_sink_does_not_overwrite_by_default(spark, tmp_path):
    with pytest.raises(AnalysisException, match="already exists"):
        csv_sink(spark.range(1), str(tmp_path))


def test_overwriting_output_preserves_sibling_paths(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    output = OutputFolder(spark, "job", str(tmp_path))
    sibling_df = output.write("kept", spark.range(2))
    output.write_csv("replaced", spark.range(5))
    assert output.write_csv("replaced", spark.range(3)).count() == 3
    assert sibling_df.count() == 2
    assert (tmp_path / "notes.txt").read_text() == "mine"


@pytest.fixture
def upserted(spark, tmp_path):
    batches = [
        [("a", 1), ("b", 1), (None, 1)],
        [("b", 2), ("c", 2)],
        [("c", 3), (None, 3)],
    ]
    batch_dfs = [table(spark, "name string, value int", rows) for rows in batches]
    keyed_table = KeyedTable(spark, str(tmp_path), batch_dfs[0].schema, ["name"])
    assert keyed_table.read().isEmpty()
    for version, batch_df in zip((0, 9, 10), batch_dfs):
        keyed_table.upsert(batch_df, version)
    return keyed_table


def test_read_returns_latest_row_per_key(upserted):
    assert dict(upserted.read().collect()) == {"a": 1, "b": 2, "c": 3, None: 3}
    assert dict(upserted.read(before=10).collect()) == {"a": 1, "b": 2, "c": 2, None: 1}


def test_uncommitted_upsert_is_ignored_and_can_be_retried(spark, upserted, tmp_path):
    table(spark, "name string, value int", [("a", -1)]).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    ).parquet(str(tmp_path / "version=11"))
    assert collect_by_key(upserted.read(), "name")["a"].value == 1
    upserted.upsert(table(spark, "name string, value int", [("a", 4)]), 11)
    assert collect_by_key(upserted.read(), "name")["a"].value == 4


def test_compacted_table_preserves_rows_and_reads_from_snapshot(spark, upserted):
    rows_before = upserted.read().collect()
    upserted.compact()
    assert_same_rows(upserted.read(), rows_before)
    assert all("snapshot=10" in path for path in upserted.read().inputFiles())
    upserted.upsert(table(spark, "name string, value int", [("b", 5)]), 11)
    assert dict(upserted.read().collect()) == {**dict(rows_before), "b": 5}


def test_upsert_triggers_auto_compaction(spark, upserted):
    upserted.upsert(table(spark, "name string, value int", [("d", 4)]), 20)
    assert all("snapshot=20" in path for path in upserted.read().inputFiles())
    assert dict(upserted.read().collect()) == {"a": 1, "b": 2, "c": 3, "d": 4, None: 3}

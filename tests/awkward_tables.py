"""Small test datasets covering the edge cases that the table schemas allow. All data is synthetic."""

from __future__ import annotations

import datetime as dt
import random
from collections.abc import Mapping, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from gapsmith.sources.tables import SCHEMAS

NAN, INF = float("nan"), float("inf")
HEADER = "ID,Name,Age,Net worth,Country,Salary,Join Date"

_SCHEMAS = {
    **SCHEMAS,
    "lineitem": "l_orderkey bigint, l_partkey bigint, l_suppkey bigint, l_linenumber int, l_quantity double, "
    "l_extendedprice double, l_discount double, l_tax double, l_returnflag string, l_linestatus string, "
    "l_shipdate timestamp",
}
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}

# Deliberately corrupted cells.
_NAMES = [
    None,
    "",
    " ",
    "NA",
    "Zoë",
    "Zoe\N{COMBINING DIAERESIS}",
    'Al "Bo" Cy',
    "Lee, Jo",
    "back\\slash",
    "two\nlines",
    "a\r\nb",
    "x" * 9000,
]
_DIRTY_NUMBERS = [
    None,
    None,
    None,
    "",
    "n/a",
    "inf",
    "1e999",
    "1d",
    "$5",
    "1_0",
    "1,5",
    "5.",
    "-0",
    "0",
    "Forty-Two",
    "two thousand five",
    "\t61\N{NO-BREAK SPACE}",
]
_COUNTRIES = [
    None,
    "",
    " ",
    "NZ",
    "NZ",
    "nz",
    " au\t",
    "AUS",
    "AUS",
    "NA",
    "a.b`c",
    "éire",
]
_DATES = [
    None,
    "",
    "1/2/2020",
    "01/02/2020",
    "29/2/2021",
    "29/02/2024",
    "2019-13-01",
    "10/10/1582",
    "1/1/0001",
    "1/1/0000",
    "31/12/9999",
    "1/2/2020\n",
]
_MALFORMED_LINES = [
    "",
    " ",
    ",",
    '""',
    '1,"open',
    '1,"a"b,3',
    "1,2,3,4,5,6,7,8",
    "1,2,3,4,5,6,7,",
    'x7,a"b, "c",d""e,\\',
    "7",
    '"8","NA",#N/A',
    "#9,a",
]


def write_tables(folder: Path, tables: Mapping[str, Sequence[Sequence]]) -> str:
    """Write every known table to `folder` as Parquet. Tables missing from `tables` are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, ddl in _SCHEMAS.items():
        schema = pa.schema(
            [
                (column, _ARROW_TYPES[dtype])
                for column, dtype in map(str.split, ddl.split(","))
            ]
        )
        rows = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"{name}.parquet")
    return str(folder)


def generate_edge_case_tables(seed: int = 0, size: int = 150) -> dict[str, list[tuple]]:
    """Generate randomly ordered, skewed tables where one key, file, segment or record makes up a third of the rows."""
    rng = random.Random(seed)
    records = _generate_person_records(rng, size)
    feed = [
        (10**12 + i, *record, _random_entry_time(rng))
        for i, record in enumerate(_generate_person_records(rng, size))
    ]
    tables = {
        "people_raw": [(3 * i - 20, *record) for i, record in enumerate(records)],
        "people_feed": feed + rng.choices(feed, k=size // 3),
        "people_lines": _generate_delivery_lines(
            rng, _generate_person_records(rng, size)
        ),
        "respondents": [(7 * i, *_random_respondent(rng)) for i in range(size)],
        "followups": [
            (
                i,
                rng.choice([None, 7, 7 * rng.randrange(size + 9)]),
                rng.choice(["age", "salary", "net_worth", "Age", None]),
                rng.choice([None, NAN, INF, 0.0, float(i)]),
            )
            for i in range(size)
        ],
        "withheld_ids": [
            (rng.choice([None, 3, rng.randrange(size)]),) for _ in range(size // 3)
        ],
        "flower_features": [(i, *_random_specimen(rng)) for i in range(size)],
        "flower_labels": [
            (i, rng.choice(["a", "a", "a", "b", "B", "b ", "", None]))
            for i in range(size // 20, size + 5)
        ],
        "country_aliases": [
            ("au", "aus"),
            ("AU ", "AT"),
            ("nz", "NZL"),
            ("NZL", "XX"),
            (" ", "NZ"),
            (None, "NZ"),
            ("NA", None),
            ("nz", "NZL"),
        ],
        "lineitem": [
            (
                i // 3,
                10**9 + i,
                None,
                1,
                float(i % 4),
                rng.choice([NAN, -INF, rng.gauss(0, 1e6)]),
                0.1,
                -i / 7,
                rng.choice("AB"),
                None,
                None,
            )
            for i in range(size)
        ],
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def _generate_person_records(rng: random.Random, size: int) -> list[tuple]:
    def random_amount(low: int, high: int) -> str | None:
        return (
            rng.choice(_DIRTY_NUMBERS)
            if rng.random() < 0.4
            else f"{rng.randint(low, high):,}"
        )

    def random_record() -> tuple:
        person_id = rng.choice([None, 999, 999, *rng.choices(range(size // 2), k=4)])
        return (
            person_id,
            rng.choice(_NAMES),
            random_amount(-5, 130),
            random_amount(-900, 90_000),
            rng.choice(_COUNTRIES),
            random_amount(-50, 70_000),
            rng.choice(_DATES),
        )

    duplicate = random_record()
    return [
        (
            rng.choice([duplicate, duplicate, duplicate, (None,) * 7])
            if rng.random() < 0.4
            else random_record()
        )
        for _ in range(size)
    ]


def _random_entry_time(rng: random.Random) -> dt.datetime | None:
    near_midnight = dt.datetime(2025, 1, 2, tzinfo=dt.timezone.utc) + dt.timedelta(
        microseconds=rng.randint(-2, 2)
    )
    return rng.choice(
        [
            None,
            near_midnight,
            near_midnight,
            dt.datetime(1969, 12, 31, 23, 59, 59, 5, dt.timezone.utc),
        ]
    )


def _generate_delivery_lines(
    rng: random.Random, records: Sequence[tuple]
) -> list[tuple]:
    def format_field(value) -> str:
        text = (
            rng.choice(["", "NULL"])
            if value is None
            else str(value).replace("\n", " ").replace("\r", " ")
        )
        return (
            '"' + text.replace('"', '""') + '"'
            if "," in text or rng.random() < 0.3
            else text
        )

    files = {
        "b.csv": ["\N{ZERO WIDTH NO-BREAK SPACE}" + HEADER],
        "B 1+1=%2.csv": ['"unclosed header'],
        "007": [""],
        "only header.csv": [HEADER],
    }
    for line in [
        *(",".join(map(format_field, record)) for record in records),
        *_MALFORMED_LINES,
    ]:
        lines = files[rng.choice(list(files)[:3])]
        lines.insert(rng.randint(1, len(lines)), line)
    return [
        (name, line_no, line)
        for name, lines in files.items()
        for line_no, line in enumerate(lines, 1)
    ]


def _random_respondent(rng: random.Random) -> tuple:
    """Generate a respondent record.

    Segments 2 to 5 are degenerate: constant age, two distinct ages, constant salary and no net worth, respectively.
    """
    segment = rng.choice(
        [1, 1, 1, 1, 2, 3, 4, 5, None, *rng.choices(range(6, 12), k=3)]
    )
    age = {2: 33.3, 3: rng.choice([30.0] * 6 + [60.0])}.get(
        segment, float(rng.choice([-4, 150, *range(20, 50)]))
    )
    salary = (
        50_000.1
        if segment == 4
        else rng.choice(
            [0.0, *[round(30_000 + 500 * age + rng.gauss(0, 9000), -3)] * 9]
        )
    )
    net_worth = None if segment == 5 else round(40 * age**2 + rng.gauss(0, 30_000), 2)
    age, net_worth, salary = (
        rng.choice([None, NAN, INF, -INF]) if rng.random() < 0.22 else value
        for value in (age, net_worth, salary)
    )
    join_date = rng.choice(
        [None, dt.date(2020, 1, 1) + dt.timedelta(rng.randrange(900))]
    )
    return (
        rng.choice([None, 3, rng.randrange(150)]),
        rng.choice(_NAMES),
        age,
        net_worth,
        rng.choice(_COUNTRIES),
        salary,
        join_date,
        segment,
    )


def _random_specimen(rng: random.Random) -> tuple:
    if rng.random() < 0.35:
        return 5.1, 3.5, None, 0.2
    return (
        round(rng.gauss(5, 1), 1),
        rng.choice([0.0, -0.0, 3.5, NAN, 900.0]),
        rng.choice([None, INF, rng.random()]),
        0.2,
    )

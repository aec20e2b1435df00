"""Test cell parsers against examples and plain Python references. The malformed inputs are synthetic."""

from __future__ import annotations

import datetime as dt
import math
import random
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, expr

from gapsmith.functions.columns import text_literal
from gapsmith.functions.dates import parse_day_month_year, utc_date
from gapsmith.functions.formulas import round_half_even, standard_normal
from gapsmith.functions.numbers import number_from_words, parse_number, whole_number
from gapsmith.functions.text import UNICODE_WHITESPACE, replace_alias, normalize_code
from gapsmith.operators.cleaning import clean_numbers
from tests.support import table_with_row_ids, session_settings


def apply_parser(spark, parser, cells, data_type="string") -> list:
    parsed_df = table_with_row_ids(
        spark, f"cell {data_type}", [(cell,) for cell in cells]
    ).select("row_id", parser(col("cell")))
    return [value for _, value in sorted(parsed_df.collect())]


def assert_parses(spark, parser, cases: dict, data_type="string") -> None:
    assert dict(zip(cases, apply_parser(spark, parser, cases, data_type))) == cases


def test_parses_numeric_strings(spark):
    cases = {
        "38": 38,
        "30,000": 30000,
        "1,5": 15,
        "0": 0,
        "-5": -5,
        "+.5": 0.5,
        "5.": 5,
        "1E3": 1000,
        "1_000": 1000,
    }
    assert_parses(
        spark,
        parse_number,
        {**cases, "\t7\N{NO-BREAK SPACE}": 7, "12\n": 12, "9" * 25: 1e25},
    )


def test_parses_number_words(spark):
    cases = {
        "thirty-eight": 38,
        "Forty Two": 42,
        "ninety": 90,
        "sixty-five thousand": 65000,
        "TEN THOUSAND, DOLLARS": 10000,
    }
    assert_parses(spark, parse_number, cases)


def test_number_words_are_summed_ignoring_grammar(spark):
    cases = {
        "one hundred": 1,
        "minus five": 5,
        "two thousand five": 7000,
        "six six": 12,
        "sixty\N{EN DASH}five": None,
    }
    assert_parses(
        spark,
        number_from_words,
        {
            **cases,
            "zero": None,
            "fifteen": None,
            "5 thousand": None,
            "ten,": None,
            None: None,
        },
    )


def test_parse_number_accepts_custom_vocabulary(spark):
    assert_parses(
        spark,
        lambda cell: parse_number(cell, {"dozen": 12}),
        {"a dozen": 12, "five": None},
    )


def test_invalid_numbers_parse_to_null(spark):
    invalid_values = [
        None,
        "",
        "  ",
        "unknown",
        "n/a",
        "nan",
        "inf",
        "-Infinity",
        "1e999",
        "1d",
        "5f",
        "0x1p3",
        "$5",
        "_7",
        "1__0",
        "1.2.3",
        "٣",
    ]
    assert_parses(spark, parse_number, dict.fromkeys(invalid_values))


def test_clean_numbers_accepts_numeric_columns(spark):
    cleaned_df = clean_numbers(
        table_with_row_ids(spark, "`a.b` double", [(38.0,), (1.5e10,), (math.nan,)]),
        ["a.b"],
    )
    assert sorted(cleaned_df.collect()) == [(0, 38.0), (1, 1.5e10), (2, None)]


def test_parse_number_matches_python_float(spark):
    def parse_with_python(text: str) -> float | None:
        try:
            value = float(text.replace(",", ""))
        except ValueError:
            return None
        return value if math.isfinite(value) else None

    rng = random.Random(0)
    cells = [
        "".join(rng.choices("0011299_.,eE+- \t\nd", k=rng.randint(1, 7)))
        for _ in range(20_000)
    ]
    assert apply_parser(spark, parse_number, cells) == list(
        map(parse_with_python, cells)
    )


def test_parses_long_strings_without_truncation(spark):
    cells = ["filler " * 20_000 + "forty", " " * 100_000 + "7", "0_" * 50_000 + "1"]
    assert apply_parser(spark, parse_number, cells) == [40, 7, 1]


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(
            st.floats(allow_nan=False, allow_infinity=False),
            st.text(UNICODE_WHITESPACE, max_size=2),
        ),
        min_size=20,
    )
)
def test_formatted_doubles_round_trip(spark, cases):
    cells = [f"{padding}{value:,}{padding}" for value, padding in cases]
    assert apply_parser(spark, parse_number, cells) == [value for value, _ in cases]


def test_whole_number_accepts_only_digits(spark):
    assert_parses(
        spark,
        whole_number,
        {
            "007": 7,
            "9" * 18: 10**18 - 1,
            "9" * 19: None,
            "-1": None,
            "1.0": None,
            " 1": None,
            "1\n": None,
        },
    )


def test_normalizes_codes_and_replaces_aliases(spark):
    cases = {
        "AU": "AUS",
        "aus": "AUS",
        " au\t": "AUS",
        "nz\N{NO-BREAK SPACE}": "NZ",
        "NA": "NA",
        "a u": "A U",
        "éire": "ÉIRE",
    }
    assert_parses(
        spark,
        lambda cell: replace_alias(normalize_code(cell), {"AU": "AUS"}),
        {**cases, "": None, " \t": None, None: None},
    )


def test_dates_must_be_day_month_year(spark):
    invalid_dates = [
        "2019-13-01",
        "1/11/19",
        " 1/11/2019",
        "1/11/2019\n",
        "1/11/2019 00:00",
        "001/1/2019",
        "",
        None,
    ]
    assert_parses(
        spark,
        parse_day_month_year,
        {
            "1/11/2019": dt.date(2019, 11, 1),
            "05/03/2024": dt.date(2024, 3, 5),
            **dict.fromkeys(invalid_dates),
        },
    )


def test_date_parsing_matches_python_datetime(spark):
    def parse_with_python(text: str) -> dt.date | None:
        try:
            return dt.date(*map(int, reversed(re.split("/", text))))
        except ValueError:
            return None

    cells = [
        f"{day}/{month}/{year:04}"
        for year in (0, 1, 1582, 1900, 2000, 2023, 9999)
        for month in range(14)
        for day in range(33)
    ]
    assert apply_parser(spark, parse_day_month_year, cells) == list(
        map(parse_with_python, cells)
    )


def test_utc_date_ignores_session_time_zone(spark):
    timestamps = [
        dt.datetime(2025, 1, 1, 23, 59, 59, 999_999, dt.timezone.utc),
        dt.datetime(1969, 12, 31, 23, 59, 59, 5, dt.timezone.utc),
    ]
    with session_settings(spark, {"spark.sql.session.timeZone": "Pacific/Auckland"}):
        assert_parses(
            spark,
            utc_date,
            {timestamp: timestamp.date() for timestamp in timestamps},
            "timestamp",
        )


def test_round_half_even_tolerates_floating_point_error(spark):
    cases = {
        0.125: 0.12,
        0.375: 0.38,
        51234.125 + 3e-11: 51234.12,
        51234.375 - 3e-11: 51234.38,
        0.12501: 0.13,
    }
    assert_parses(spark, lambda _: expr(round_half_even("cell", 2)), cases, "double")


def test_hash_based_samples_are_standard_normal(spark):
    samples_df = spark.range(200_000).selectExpr(
        f"{standard_normal('id', '0')} AS a", f"{standard_normal('id', '1')} AS b"
    )
    stats = samples_df.selectExpr(
        "avg(a)", "stddev(a) - 1", "skewness(a)", "kurtosis(a)", "corr(a, b)"
    ).first()
    assert max(map(abs, stats)) < 0.03


def test_text_literal_preserves_special_characters(spark):
    texts = ["it's", "back\\slash", "\\'", "new\nline", "100%_", "${name}"]
    assert list(spark.range(1).selectExpr(*map(text_literal, texts)).first()) == texts

"""Parsing of free-text numbers: digits, thousands separators, exponents and English number words."""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    expr,
    lit,
    lower,
    regexp_extract_all,
    replace,
    try_element_at,
    when,
)

from gapsmith.functions.columns import map_literal
from gapsmith.functions.text import trim_whitespace

# Supported English number words: one to ten, and the tens up to ninety.
NUMBER_WORDS = {
    "one": 1,
    "two": 2,
    "three": 3,
    "four": 4,
    "five": 5,
    "six": 6,
    "seven": 7,
    "eight": 8,
    "nine": 9,
    "ten": 10,
    "twenty": 20,
    "thirty": 30,
    "forty": 40,
    "fifty": 50,
    "sixty": 60,
    "seventy": 70,
    "eighty": 80,
    "ninety": 90,
}
THOUSAND_WORD = "thousand"

_DIGITS = "[0-9]++(?:_[0-9]++)*+"
# Stricter than Spark's cast, which also accepts `1d`, `5f`, `0x1p3`, `nan` and `inf`.
_DECIMAL_LITERAL = (
    rf"\A[+-]?(?:{_DIGITS}(?:\.(?:{_DIGITS})?)?|\.{_DIGITS})(?:[eE][+-]?{_DIGITS})?\z"
)
_COMMON_NUMBER_PATTERN = r"\A-?[0-9][0-9,]{0,24}+(?:\.[0-9]*+)?\z"
_INTEGER_PATTERN = r"\A[0-9]{1,18}\z"


def _token_pattern(*words: str) -> str:
    """Build a regex matching any of `words` as a token delimited by whitespace, hyphens or string boundaries."""
    token_char = r"[^\p{IsWhite_Space}-]"
    return f"(?<!{token_char})({'|'.join(map(re.escape, words))})(?!{token_char})"


def whole_number(text: Column) -> Column:
    """Parse 1 to 18 ASCII digits, as used in identifiers, to a bigint; return null for anything else."""
    return when(text.rlike(_INTEGER_PATTERN), text.cast("bigint"))


def number_from_words(
    text: Column, vocabulary: Mapping[str, int] = NUMBER_WORDS
) -> Column:
    """Sum the number words in `text`, times 1000 if it contains "thousand"; return null if there are none.

    Words are summed rather than parsed, and unknown words are skipped: "Forty-Seven" is 47, but
    "one hundred" is 1 and "two thousand five" is 7000.
    """
    lowered = lower(text)
    word_values = map_literal(vocabulary, "bigint")
    multiplier = when(lowered.rlike(_token_pattern(THOUSAND_WORD)), 1000).otherwise(1)
    return aggregate(
        regexp_extract_all(lowered, lit(_token_pattern(*vocabulary))),
        expr("0L"),
        lambda total, word: total + try_element_at(word_values, word),
        lambda total: when(total > 0, total * multiplier),
    )


def parse_number(text: Column, vocabulary: Mapping[str, int] = NUMBER_WORDS) -> Column:
    """Parse a finite double from a decimal literal, falling back to number words; return null otherwise.

    Commas and surrounding whitespace are ignored. The fast path is tried first, so
    common formats need only one regex match.
    """
    without_commas = replace(text, lit(","))
    trimmed = trim_whitespace(without_commas)
    parsed = replace(trimmed, lit("_")).try_cast("double")
    return (
        when(text.rlike(_COMMON_NUMBER_PATTERN), without_commas.try_cast("double"))
        .when(
            trimmed.rlike(_DECIMAL_LITERAL), when(F.abs(parsed) < float("inf"), parsed)
        )
        .otherwise(number_from_words(trimmed, vocabulary).cast("double"))
    )

"""Column expressions for text processing."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    lit,
    make_valid_utf8,
    regexp_count,
    regexp_extract_all,
    regexp_substr,
    struct,
    transform,
)

from gapsmith.functions.columns import quote_identifiers

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def sanitized_text(col_name: str = "text") -> Column:
    """Return the column with nulls replaced by empty strings and invalid UTF-8 bytes replaced by U+FFFD."""
    return make_valid_utf8(coalesce(col(col_name), lit(""))).alias(col_name)


def extract_words(text: Column) -> Column:
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def word_count(text: Column) -> Column:
    return regexp_count(text, lit(WORD_PATTERN)).cast("bigint")


def first_words(text: Column, count: Column) -> Column:
    """Truncate `text` after its first `count` words. It must contain at least that many."""
    # Possessive quantifiers are matched iteratively, so a large count cannot overflow the stack.
    return regexp_substr(
        text,
        concat(lit(f"^(?:{WHITESPACE_PATTERN}*+{WORD_PATTERN}+){{"), count, lit("}+")),
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once per row even if `body` uses it inside a loop."""
    return transform(array(value), lambda bound: body(bound))[0]


def row_struct(df: DataFrame) -> Column:
    """Pack all columns of `df` into the struct `row`, so that their names cannot collide with temporary columns."""
    return struct(*quote_identifiers(df.columns)).alias("row")

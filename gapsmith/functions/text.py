"""Normalization of manually entered text and codes."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import btrim, coalesce, lit, nullif, try_element_at, upper

from gapsmith.functions.columns import ColumnOrName, map_literal

# Characters with the Unicode White_Space property.
UNICODE_WHITESPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def trim_whitespace(text: ColumnOrName) -> Column:
    """Strip all Unicode whitespace from both ends; `trim` alone leaves tabs and non-breaking spaces."""
    return btrim(text, lit(UNICODE_WHITESPACE))


def normalize_code(text: ColumnOrName) -> Column:
    """Trim and uppercase a code; return null if it is blank."""
    return upper(nullif(trim_whitespace(text), lit("")))


def replace_alias(code: ColumnOrName, aliases: Mapping[str, str]) -> Column:
    """Map a code through `aliases`, leaving unmapped codes unchanged. Replacements are not chained."""
    return coalesce(try_element_at(map_literal(aliases, "string"), code), code)

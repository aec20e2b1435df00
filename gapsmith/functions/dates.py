"""Date parsing and conversion expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    regexp_replace,
    unix_seconds,
    when,
)

from gapsmith.functions.columns import ColumnOrName

_DAY_MONTH_YEAR = r"\A([0-9]{1,2})/([0-9]{1,2})/(?!0000)([0-9]{4})\z"
_SECONDS_PER_DAY = 86_400


def parse_day_month_year(text: Column) -> Column:
    """Parse a day/month/year string with a four-digit year; return null unless the whole string is a valid date.

    Input is not trimmed, reordered or repaired, and the session's time parser policy has no effect.
    """
    return when(
        text.rlike(_DAY_MONTH_YEAR),
        regexp_replace(text, _DAY_MONTH_YEAR, "$3-$2-$1").try_cast("date"),
    )


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )

"""Read and write typed tables as CSV with a header row, preserving values on a round trip."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from gapsmith.operators.relational import nullify_non_finite

# Spark escapes quotes with a backslash by default. Without the second option, quoted fields lose NUL characters.
_QUOTE_ESCAPE_OPTIONS = {"escape": '"', "charToEscapeQuoteEscaping": '"'}
_CSV_OPTIONS = {
    **_QUOTE_ESCAPE_OPTIONS,
    "header": True,
    "encoding": "UTF-8",
    "lineSep": "\n",
}

# Multiline CSV files are not splittable across tasks, so keep them small.
_RECORDS_PER_FILE = 1_000_000


def csv_sink(df: DataFrame, folder: str, mode: str = "errorifexists") -> None:
    """Write CSV files with a header, doubled quotes, ISO dates, untrimmed strings and empty fields for nulls.

    NaN and infinite values are written as nulls. Empty strings also become empty fields, so they read back as null.
    """
    nullify_non_finite(df).write.mode(mode).options(
        **_CSV_OPTIONS,
        emptyValue="",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        maxRecordsPerFile=_RECORDS_PER_FILE,
    ).csv(folder)


def read_typed_csv(
    spark: SparkSession, folder: str, schema: StructType | str
) -> DataFrame:
    """Read CSV files written by `csv_sink`. Only empty fields are null, and malformed records raise an error."""
    return (
        spark.read.schema(schema)
        .options(**_CSV_OPTIONS, multiLine=True, mode="FAILFAST")
        .csv(folder)
    )

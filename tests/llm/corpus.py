"""Synthetic documents for testing the corpus operators."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import table

DOCS_SCHEMA = "doc_id bigint, text string"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    *(
        "row",
        "size",
        "key",
        "kept",
        "score",
        "pos",
        "col",
        "count",
        "root",
        "part",
        "position",
        "path",
        "host",
    ),
    *(
        "document",
        "copy",
        "length",
        "piece",
        "weight",
        "taken",
        "rank",
        "verdict",
        "_salt",
        "a.b c",
    ),
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    " no break spaces\u0085here",
    "İstanbul ΟΔΟΣ ǅ ſ K 😀 é 中文。\x00 end",
    "12345 67890",
]


def generate_prose(
    n_words: int, seed: int, syllables: str = "ba de ki lo mu ran sel tor vin wa"
) -> str:
    """Generate sentences of synthetic words mixed with English stop words."""
    rng = random.Random(seed)

    def generate_word() -> str:
        if rng.random() < 0.25:
            return rng.choice(["the", "of", "and", "to", "with"])
        return "".join(rng.choices(syllables.split(), k=rng.randint(2, 3)))

    return "".join(
        generate_word() + rng.choice([" "] * 12 + [", ", ". ", ".\n"])
        for _ in range(n_words)
    ).rstrip()


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit(name) for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def documents(
    spark: SparkSession, texts: Iterable[str | None], *extra_rows: tuple
) -> DataFrame:
    """Build a DataFrame from `texts` (IDs starting at 0) and `extra_rows`, with the conflicting columns added."""
    return with_conflicting_columns(
        table(spark, DOCS_SCHEMA, [*enumerate(texts), *extra_rows])
    )

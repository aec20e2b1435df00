"""Feature engineering: one-hot encoding, sparse vectors, day offsets and polynomial features."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import datediff, expr, from_json, posexplode, timestamp_diff
from pyspark.sql.types import ArrayType, DateType

from gapsmith.functions.columns import (
    array_literal,
    with_exprs,
    named_exprs,
    quote_identifier,
    quote_identifiers,
    text_literal,
)
from gapsmith.scaling.numbering import add_row_number
from gapsmith.scaling.skew import lookup
from gapsmith.scaling.workspace import run_concurrently

MAX_INDICATOR_COLUMNS = 4096
"""Maximum number of categories that can be encoded as separate columns. Vector encoding has no such limit."""

_MICROSECONDS_PER_DAY = 86_400_000_000


@dataclass(frozen=True)
class OneHotEncoding:
    """One-hot encoding of a column's sorted categories. Null, unseen and dropped categories encode as all zeros."""

    column: str
    places: DataFrame
    """Lookup table from `_category` to its 1-based indicator index `_place`. A dropped category has index 0."""
    width: int

    @classmethod
    def fit(
        cls, df: DataFrame, column: str, drop_first: bool = False
    ) -> OneHotEncoding:
        categories_df = (
            df.selectExpr(f"string({quote_identifier(column)}) AS _category")
            .filter("_category IS NOT NULL")
            .distinct()
        )
        index_df = with_exprs(
            add_row_number(categories_df, ["_category"], "_place"),
            _place=f"int(_place - {int(drop_first)})",
        )
        return cls(column, index_df, index_df.filter("_place > 0").count())

    @property
    def indicator_columns(self) -> list[str]:
        """Indicator column names, in the form `<column>_<category>`.

        Underscores are added to avoid case-insensitive name collisions and Spark's `${...}` variable substitution.
        """
        if self.width > MAX_INDICATOR_COLUMNS:
            raise ValueError(
                f"{self.column} has {self.width} categories, too many for columns; use VectorEncoding"
            )
        names: dict[str, str] = {}
        for _, category in sorted(
            self.places.filter("_place > 0").select("_place", "_category").collect()
        ):
            name = f"{self.column}_{category}".replace("${", "$_{")
            while name.casefold() in names:
                name += "_"
            names[name.casefold()] = name
        return list(names.values())

    def with_indicators(self, df: DataFrame) -> DataFrame:
        """Add a 0/1 column per encoded category. Raises `ValueError` if there are more than `MAX_INDICATOR_COLUMNS`."""
        indicators = [
            f"int(_place = {index}) AS {quote_identifier(name)}"
            for index, name in enumerate(self.indicator_columns, 1)
        ]
        return (
            self.with_place(df)
            .selectExpr("*", *indicators)
            .drop("_category", "_place", "_seen")
        )

    def with_flags(self, df: DataFrame) -> DataFrame:
        """Add the indicators as a bit string `<column>_flags`, the name of the active `indicator`, and a `seen` flag."""
        flag_exprs = {
            f"{self.column}_flags": f"rpad(lpad('1', _place, '0'), {self.width}, '0')",
            "indicator": f"if(_place > 0, concat({text_literal(self.column + '_')}, _category), NULL)",
            "seen": "_seen",
        }
        return with_exprs(self.with_place(df), **flag_exprs).drop(
            "_category", "_place", "_seen"
        )

    def with_place(self, df: DataFrame) -> DataFrame:
        """Add each row's `_category`, whether it was `_seen` during fitting, and its indicator index `_place` (0 if none)."""
        joined_df = lookup(
            with_exprs(df, _category=f"string({quote_identifier(self.column)})"),
            self.places,
            ["_category"],
        )
        return with_exprs(
            joined_df, _seen="_place IS NOT NULL", _place="coalesce(_place, 0)"
        )


@dataclass(frozen=True)
class VectorEncoding:
    """Assembles numeric columns, followed by one-hot encoded categorical columns, into a `pyspark.ml` sparse vector.

    Categories are joined from a lookup table rather than collected, so their cardinality is not limited.
    """

    numeric: Sequence[str]
    encodings: Sequence[OneHotEncoding]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        numeric: Sequence[str],
        categorical: Sequence[str],
        drop_first: bool = False,
    ) -> VectorEncoding:
        fit_tasks = {
            column: partial(OneHotEncoding.fit, df, column, drop_first)
            for column in categorical
        }
        return cls(numeric, list(run_concurrently(df.sparkSession, fit_tasks).values()))

    @property
    def starts(self) -> list[int]:
        """The start offset of each categorical column's indicators, followed by the vector size."""
        return list(
            accumulate(
                (encoding.width for encoding in self.encodings),
                initial=len(self.numeric),
            )
        )

    def positions(self, spark: SparkSession) -> DataFrame:
        """Map each vector `position` to its `column_name` and, for indicators, its `category`."""
        numeric_positions = posexplode(
            array_literal(list(self.numeric), "string")
        ).alias("position", "column_name")
        positions_df = spark.range(0, 1, numPartitions=1).select(
            numeric_positions, *named_exprs(category="string(NULL)")
        )
        for encoding, offset in zip(self.encodings, self.starts):
            indicator_exprs = (
                f"_place + {offset - 1}",
                text_literal(encoding.column),
                "_category",
            )
            positions_df = positions_df.union(
                encoding.places.filter("_place > 0").selectExpr(*indicator_exprs)
            )
        return positions_df

    def with_vector(self, df: DataFrame, output_column: str = "features") -> DataFrame:
        """Add the feature vector. Null numbers become NaN; null, unseen and dropped categories encode as all zeros."""
        entries = [
            (str(i), f"nvl(double({quote_identifier(column)}), double('NaN'))")
            for i, column in enumerate(self.numeric)
        ]
        encoded_df = df
        for i, (encoding, offset) in enumerate(zip(self.encodings, self.starts)):
            encoded_df = encoding.with_place(encoded_df).withColumnRenamed(
                "_place", f"_place_{i}"
            )
            entries.append((f"_place_{i} + {offset - 1}", f"double(_place_{i} > 0)"))
        entries_sql = ", ".join(
            f"struct({position} AS position, {value} AS value)"
            for position, value in entries
        )
        encoded_df = with_exprs(
            encoded_df, _set=f"filter(array({entries_sql}), entry -> entry.value != 0)"
        )
        vector_struct = f"struct(0 AS type, {self.starts[-1]} AS size, _set.position AS indices, _set.value AS `values`)"
        # A JSON round trip is the only built-in way to convert a struct to VectorUDT.
        vectors = from_json(
            expr(f"to_json(array({vector_struct}))"), ArrayType(VectorUDT())
        )
        return encoded_df.select(
            *quote_identifiers(df.columns), vectors[0].alias(output_column)
        )


def one_hot(
    df: DataFrame, column: str, drop_first: bool = False, sparse: bool = False
) -> DataFrame:
    """One-hot encode `column` using the categories in `df`, as indicator columns or, if `sparse`, as `<column>_vector`."""
    if sparse:
        return VectorEncoding.fit(df, [], [column], drop_first).with_vector(
            df, f"{column}_vector"
        )
    return OneHotEncoding.fit(df, column, drop_first).with_indicators(df)


def days_since_min(df: DataFrame, column: str) -> DataFrame:
    """Add `<column>_days`, the number of days since the column's earliest value (fractional for timestamps)."""
    earliest = df.agg(F.min(quote_identifier(column))).scalar()
    if isinstance(df.schema[column].dataType, DateType):
        days = datediff(quote_identifier(column), earliest).cast("double")
    else:
        days = (
            timestamp_diff("MICROSECOND", earliest, quote_identifier(column))
            / _MICROSECONDS_PER_DAY
        )
    return df.withColumn(f"{column}_days", days)


def polynomial_features(
    df: DataFrame, columns: Sequence[str], degree: int = 2
) -> DataFrame:
    """Add the powers `<column>_1` to `<column>_<degree>`, without bias or interaction terms."""
    power_exprs = {
        f"{name}_{power}": " * ".join([f"double({quote_identifier(name)})"] * power)
        for name in columns
        for power in range(1, degree + 1)
    }
    return with_exprs(df, **power_exprs)

"""Quality rules: a table of thresholds, compiled into one projection of built-in functions."""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    coalesce,
    concat_ws,
    flatten,
    get,
    length,
    lit,
    lower,
    regexp_count,
    rtrim,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
)

from gapsmith.llm.texts import WORD_PATTERN, let, sanitized_text, extract_words

COUNT_COLUMNS = (
    *("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"),
    *(
        "n_stop_words",
        "n_lines",
        "line_chars",
        "dup_line_chars",
        "n_bullet_lines",
        "n_ellipsis_lines",
    ),
)

# The commonest function words of English, German, French and Spanish.
STOP_WORDS = frozenset("""
    a an and are as at be by for from have in is it not of on or that the this to was with
    als auf das dem den der des die ein eine für im ist mit nicht sich und von zu
    au avec dans de du en est et la le les par pas pour que qui sur un une
    al con del el es las lo los no para por se su una y
    """.split())

_SYMBOL_PATTERN = "[#*$%&|<>]"
_BULLET_PATTERN = r"^\s*[-*•‣◦]\s"
_REPEAT_NGRAM_SIZE = 3


@dataclass(frozen=True)
class QualityRule:
    """The count `of`, divided by the count `per` if one is named, must lie between `low` and `high` inclusive."""

    name: str
    of: str
    per: str | None = None
    low: float = 0
    high: float = float("inf")

    def __post_init__(self) -> None:
        if not {self.of, self.per or self.of} <= set(COUNT_COLUMNS):
            raise ValueError(
                f"rule {self.name!r} may only use the counts {', '.join(COUNT_COLUMNS)}"
            )

    def is_broken(self, counts: Column) -> Column:
        """A ratio of nothing breaks no rule."""
        value = (
            try_divide(counts[self.of], counts[self.per])
            if self.per
            else counts[self.of]
        )
        return ~coalesce(value.between(self.low, self.high), lit(True))


BASE_RULES = (
    QualityRule("too_short", "n_words", low=50),
    QualityRule("repeated_phrases", "n_repeat_words", per="n_words", high=0.5),
)
"""What any usable text meets. These always apply."""

RULES = (
    QualityRule("word_length", "word_chars", per="n_words", low=3, high=10),
    QualityRule("symbols", "n_symbols", per="n_words", high=0.1),
    QualityRule("few_stop_words", "n_stop_words", per="n_words", low=0.06),
    QualityRule("repeated_lines", "dup_line_chars", per="line_chars", high=0.3),
    QualityRule("bullet_lines", "n_bullet_lines", per="n_lines", high=0.9),
    QualityRule("ellipsis_lines", "n_ellipsis_lines", per="n_lines", high=0.3),
)


def assess_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """For each row `doc_id, text`: its id, the `COUNTS`, `failed_rules`, `base_failed` and `kept`.

    Words are separated by ASCII white space, and lines by line feeds; only lines with a word count.
    `n_dup_lines` counts lines equal to an earlier one. `n_repeat_words` counts the words inside any window
    of three words that occurs twice or more. A text is kept if it breaks none of `BASE_RULES` and `rules`.
    `stop_words` are in lower case, and must cover the languages that are to be kept.

    A null or empty text has counts of 0 and is too short. No text is too long. Every row is judged by its
    text alone, so null ids and repeated rows stay as they are. Other columns are ignored, and no rows give no rows.
    """
    return docs.select(
        "doc_id", _evaluate_rules(rules, stop_words).alias("verdict")
    ).select("doc_id", "verdict.*")


def drop_low_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """The rows that `assess_quality` keeps, with all their columns."""
    return docs.filter(_evaluate_rules(rules, stop_words)["kept"])


def _evaluate_rules(
    rules: Sequence[QualityRule], stop_words: Collection[str]
) -> Column:
    def judge(counts: Column) -> Column:
        def broken(table: Sequence[QualityRule]) -> Column:
            return array_compact(
                array(*(when(rule.is_broken(counts), rule.name) for rule in table))
            )

        failed = broken([*BASE_RULES, *rules])
        return struct(
            *(counts[name].alias(name) for name in COUNT_COLUMNS),
            failed.alias("failed_rules"),
            (size(broken(BASE_RULES)) > 0).alias("base_failed"),
            (size(failed) == 0).alias("kept"),
        )

    text = sanitized_text()
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    parts = struct(text, extract_words(text).alias("words"), lines.alias("lines"))
    return let(
        let(
            parts,
            lambda part: _compute_counts(
                part["text"], part["words"], part["lines"], stop_words
            ),
        ),
        judge,
    )


def _compute_counts(
    text: Column, words: Column, lines: Column, stop_words: Collection[str]
) -> Column:
    def chars(texts: Column) -> Column:
        return length(array_join(texts, ""))

    def count(texts: Column, condition: Callable[[Column], Column]) -> Column:
        return size(F.filter(texts, condition))

    def trails_off(line: Column) -> Column:
        return let(
            rtrim(line, lit(" \t\r")),
            lambda trimmed: trimmed.endswith("...") | trimmed.endswith("…"),
        )

    counts = {
        "n_words": size(words),
        "word_chars": chars(words),
        "n_symbols": regexp_count(text, lit(_SYMBOL_PATTERN)),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": when(
            size(words) > _REPEAT_NGRAM_SIZE, let(words, _count_repeated_words)
        ).otherwise(0),
        "n_stop_words": count(
            words, lambda word: lower(word).isin(*sorted(stop_words))
        ),
        "n_lines": size(lines),
        "line_chars": chars(lines),
        "dup_line_chars": chars(lines) - chars(array_distinct(lines)),
        "n_bullet_lines": count(lines, lambda line: line.rlike(_BULLET_PATTERN)),
        "n_ellipsis_lines": count(lines, trails_off),
    }
    return struct(*(counts[name].cast("bigint").alias(name) for name in COUNT_COLUMNS))


def _count_repeated_words(words: Column) -> Column:
    """Sort the windows by hash to find the few that may repeat, then compare those word for word."""

    def hash_and_start(start: Column) -> Column:
        return (
            shiftleft(
                F.hash(
                    *(words[start + step] for step in range(_REPEAT_NGRAM_SIZE))
                ).cast("bigint"),
                32,
            )
            + start
        )

    def spelled_out(key: Column) -> Column:
        start = key.bitwiseAND(2**32 - 1).cast("int")
        return struct(
            concat_ws(" ", F.slice(words, start + 1, _REPEAT_NGRAM_SIZE)).alias(
                "words"
            ),
            start.alias("start"),
        )

    keys = transform(sequence(lit(0), size(words) - _REPEAT_NGRAM_SIZE), hash_and_start)
    suspects = _filter_duplicate_items(keys, lambda key: shiftright(key, 32))
    repeats = _filter_duplicate_items(
        transform(suspects, spelled_out), lambda window: window["words"]
    )
    covered = transform(
        repeats,
        lambda window: array(
            *(window["start"] + step for step in range(_REPEAT_NGRAM_SIZE))
        ),
    )
    return size(array_distinct(flatten(covered)))


def _filter_duplicate_items(items: Column, key: Callable[[Column], Column]) -> Column:
    """The items that share their `key`, by which they sort, with another item."""

    def beside_an_equal(ordered: Column) -> Column:
        return F.filter(
            ordered,
            lambda item, at: (key(item) == key(get(ordered, at - 1)))
            | (key(item) == key(get(ordered, at + 1))),
        )

    return let(sort_array(items), beside_an_equal)

"""Select documents similar to a target corpus using importance resampling (Xie et al. 2023).

Both corpora are modelled as bags of hashed word n-grams. A document's weight is the mean log probability ratio
of the two models over its n-grams. Gumbel top-k sampling then selects documents in proportion to their
importance, without replacement. Log ratios, weights and scores are integers in thousandths of a nat, so sums
do not depend on evaluation order.

The texts are scanned twice, to count features and to compute weights, and are never shuffled.
"""

from __future__ import annotations

import math
import string
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col, desc

from gapsmith.functions.columns import with_exprs
from gapsmith.llm.batches import slice_batches
from gapsmith.llm.texts import sanitized_text, row_struct
from gapsmith.scaling.numbering import add_row_number
from gapsmith.scaling.skew import lookup
from gapsmith.scaling.workspace import store

_UNITS_PER_NAT = 1000
_PIECE_BYTES = 2**18

# Every UTF-8 byte of a non-ASCII character is >= 128, so these characters are never split and count as letters.
_WORD_BYTES = (string.ascii_letters + string.digits).encode() + bytes(range(128, 256))
_LOWER_OR_BLANK = bytes(
    byte if byte in _WORD_BYTES else ord(" ") for byte in range(256)
).lower()


@dataclass(frozen=True)
class NgramHashing:
    """Feature hasher that maps each space-joined n-gram of 1 to `longest` words to its CRC-32 modulo `n_buckets`.

    Words are split on non-alphanumeric ASCII characters. Only A to Z are lowercased.
    """

    longest: int = 2
    n_buckets: int = 10_000

    def pieces(self, text: bytes) -> Iterator[tuple[int, np.ndarray]]:
        """Split `text` into bounded chunks, yielding each one's word count and the buckets of n-grams ending in it."""
        text = text.translate(_LOWER_OR_BLANK) + b" "
        start = 0
        overlap = []
        while start < len(text):
            stop = text.index(b" ", min(start + _PIECE_BYTES, len(text) - 1)) + 1
            words = overlap + text[start:stop].split()
            hashes = list(map(zlib.crc32, words))
            features = hashes[len(overlap) :]
            for prefix_len in range(1, self.longest):
                # Extend each prefix's CRC incrementally to avoid materializing the n-grams.
                hashes = list(
                    map(
                        zlib.crc32,
                        words[prefix_len:],
                        map(zlib.crc32, repeat(b" "), hashes),
                    )
                )
                features += hashes[max(0, len(overlap) - prefix_len) :]
            yield len(words) - len(overlap), np.fromiter(
                features, np.int64, len(features)
            ) % self.n_buckets
            start = stop
            overlap = words[max(0, len(words) - self.longest + 1) :]


@dataclass(frozen=True)
class ImportanceModel:
    hashing: NgramHashing
    gains: np.ndarray
    """Per-bucket log ratio of target to raw corpus probability, in thousandths of a nat, rounded down."""


def count_features(texts: DataFrame, hashing: NgramHashing) -> Counter[int]:
    """Count the occurrences of each bucket in the `text` column. Each task pre-aggregates to one row per bucket."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        for batch in slice_batches(batches):
            for text in batch["text"].cast(pa.large_binary()).to_pylist():
                for _, buckets in hashing.pieces(text):
                    counts.update(buckets.tolist())
        if counts:
            yield pa.record_batch({"bucket": list(counts), "n": list(counts.values())})

    partial_counts = texts.select(sanitized_text()).mapInArrow(
        count_partition, "bucket bigint, n bigint"
    )
    return Counter(dict(partial_counts.groupBy("bucket").sum("n").collect()))


def fit_importance(
    raw: DataFrame, target: DataFrame, hashing: NgramHashing = NgramHashing()
) -> ImportanceModel:
    """Fit an importance model on the full texts of both corpora. Add-one smoothing allows either to be empty."""
    raw_counts = count_features(raw, hashing)
    target_counts = count_features(target, hashing)
    raw_total, target_total = (
        float(counts.total() + hashing.n_buckets)
        for counts in (raw_counts, target_counts)
    )
    ratios = (
        (target_counts[b] + 1) * raw_total / ((raw_counts[b] + 1) * target_total)
        for b in range(hashing.n_buckets)
    )
    return ImportanceModel(
        hashing,
        np.array([math.floor(_UNITS_PER_NAT * math.log(ratio)) for ratio in ratios]),
    )


def compute_importance_weights(docs: DataFrame, model: ImportanceModel) -> DataFrame:
    """Return `doc_id, n_words, n_features, weight` for each row.

    `weight` is the mean log ratio of the row's features, rounded down, or 0 if it has none.
    """

    def compute_text_stats(text: bytes) -> tuple[int, int, int]:
        n_words = n_features = log_ratio_sum = 0
        for n_chunk_words, buckets in model.hashing.pieces(text):
            n_words = n_words + n_chunk_words
            n_features = n_features + len(buckets)
            log_ratio_sum = log_ratio_sum + model.gains[buckets].sum()
        return n_words, n_features, int(log_ratio_sum) // max(n_features, 1)

    def compute_batch_weights(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            columns = zip(
                *map(
                    compute_text_stats,
                    batch["text"].cast(pa.large_binary()).to_pylist(),
                )
            )
            yield pa.record_batch(
                [batch["doc_id"], *columns],
                ["doc_id", "n_words", "n_features", "weight"],
            )

    texts = docs.select(col("doc_id").cast("bigint"), sanitized_text())
    return texts.mapInArrow(
        compute_batch_weights,
        "doc_id bigint, n_words bigint, n_features bigint, weight bigint",
    )


def sample_by_importance(
    docs: DataFrame,
    model: ImportanceModel,
    percent: int,
    min_words: int = 20,
    seed: int = 0,
) -> DataFrame:
    """Sample `percent` percent of the `doc_id, text` rows with at least `min_words` words, rounding the count down.

    Returns `doc_id, n_words, n_features, weight, score, rank` for every row. The score is the weight plus Gumbel
    noise derived from `seed` and the id. Sampled rows are ranked from 1 by descending score; the rest have null rank.

    A null or blank text has no features and weight 0, and long texts are never truncated. Ties are broken by
    ascending id, nulls last. A null id is hashed as an empty string. Duplicate rows are counted separately and
    get consecutive ranks. Other columns are ignored. Empty input returns an empty result.
    """
    if not 0 <= percent <= 100:
        raise ValueError("the percentage must lie between 0 and 100")
    hash_expr = f"bigint(conv(left(sha2(concat('{seed:d}:', coalesce(string(doc_id), '')), 256), 8), 16, 10))"
    score_expr = (
        f"weight + floor(-{_UNITS_PER_NAT}D * ln(-ln(({hash_expr} + 0.5D) / {2**32}D)))"
    )
    # A unique tiebreaker lets the sort spread duplicate rows across partitions, avoiding skew.
    scored = store(
        with_exprs(
            compute_importance_weights(docs, model),
            score=score_expr,
            copy="monotonically_increasing_id()",
        )
    )

    is_eligible = col("n_words") >= min_words
    sample_size = percent * scored.filter(is_eligible).count() // 100
    ranked = add_row_number(
        scored.filter(is_eligible),
        [desc("score"), asc_nulls_last("doc_id"), "copy"],
        "rank",
    )
    ranked = with_exprs(ranked, rank=f"if(rank <= {sample_size}, rank, NULL)")
    return ranked.unionByName(
        scored.filter(~is_eligible), allowMissingColumns=True
    ).drop("copy")


def resample(
    docs: DataFrame, target: DataFrame, percent: int, min_words: int = 20, seed: int = 0
) -> DataFrame:
    """Filter `docs` to the ids selected by importance resampling against `target`, preserving all columns."""
    ranked = sample_by_importance(
        docs, fit_importance(docs, target), percent, min_words, seed
    )
    sampled_ids = store(ranked.filter("rank IS NOT NULL").select("doc_id").distinct())
    rows = docs.select(row_struct(docs), col("doc_id").cast("bigint"))
    return lookup(rows, sampled_ids, ["doc_id"], "left_semi").select("row.*")

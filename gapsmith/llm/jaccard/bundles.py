"""Compact representation of each document's shingle set for the similarity join.

Shingles that occur in exactly the same documents are interchangeable, so they are merged into one *bundle* whose
weight is the number of shingles. A shared passage becomes one element instead of hundreds, shingles unique to a
document reduce to a count, and the size of an intersection is the total weight of the common bundles. Shingles
and bundles are identified by 64-bit hashes.

Shingles are shuffled once, as packed arrays, into buckets of bounded size. Sampling detects hot shingles that are
too frequent for one bucket; each is salted across all buckets and forms its own bundle. Only shared bundles are
shuffled back to their documents, along with the set sizes, which are routed through negative bucket ids.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, octet_length

from gapsmith.llm.batches import (
    list_array,
    lengths_to_offsets,
    offsets_to_row_indices,
    find_run_starts,
    mix64,
    slice_batches,
    split_words,
    window_hashes,
)
from gapsmith.llm.jaccard.packets import (
    shuffle_to_buckets,
    plan_shuffle_route,
    unpack_columns,
)
from gapsmith.llm.texts import sanitized_text
from gapsmith.scaling.settings import get_compute_partitions, get_max_group_rows
from gapsmith.scaling.skew import heavy_key_sample_fraction
from gapsmith.scaling.workspace import store

_SETS_SCHEMA = (
    "doc_id bigint, size bigint, bundles array<bigint>, weights array<bigint>, "
    "prefix array<struct<bundle:bigint,holders:bigint,weight:bigint,rest:bigint>>"
)
_TEXT_BYTES_PER_BUCKET = 8 * 2**20
_MAX_COMMON_SHINGLES = 2**20
"""Limits the broadcast to 16 MiB. Any shingle beyond the limit accounts for at most about a millionth of the total."""


def build_shingle_sets(docs: DataFrame, width: int, threshold: Fraction) -> DataFrame:
    """Materialize `doc_id, size, bundles, weights, prefix` for each document with a non-null id.

    `bundles` lists the shared bundles in a global order of ascending document frequency. It is empty if their total
    weight is too low to reach `threshold` with any set. `prefix` contains enough leading bundles to include the
    first two shingles shared with any similar set. Each prefix entry has its document frequency (`holders`) and
    the total weight from that entry to the end of the set (`rest`).
    """
    spark = docs.sparkSession
    texts = docs.where("doc_id IS NOT NULL").select(
        col("doc_id").cast("bigint"), sanitized_text()
    )
    text_bytes = docs.agg(F.sum(octet_length("text"))).first()[0] or 0
    n_buckets = max(get_compute_partitions(spark), text_bytes // _TEXT_BYTES_PER_BUCKET)
    common_shingles = spark.sparkContext.broadcast(
        _estimate_common_shingles(texts, width)
    )
    shingle_route = plan_shuffle_route(spark, n_buckets, "value")
    owner_route = plan_shuffle_route(spark, n_buckets, "bundle", "holders", "weight")

    def emit_shingles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            rows, shingles = _hash_shingles(batch["text"], width)
            ids = batch["doc_id"].to_numpy()
            shuffle_keys = np.where(
                common_shingles.value.index.get_indexer(shingles) < 0,
                shingles,
                mix64(ids)[rows],
            )
            yield shingle_route.pack(
                shuffle_keys % n_buckets, owner=ids[rows], value=shingles
            )
            sizes = np.bincount(rows, minlength=len(ids))
            yield shingle_route.pack(
                mix64(ids) % n_buckets - n_buckets, owner=ids, value=sizes
            )

    def build_entries(bucket: pa.Table) -> pa.Table:
        owners, values = unpack_columns(bucket, "owner", "value")
        entries = (
            _size_entries(owners, values)
            if bucket["bucket"][0].as_py() < 0
            else _bundle_shingles(owners, values, common_shingles.value)
        )
        return pa.table(
            owner_route.pack(mix64(entries["owner"]) % n_buckets, **entries)
        )

    def aggregate_bucket(bucket: pa.Table) -> pa.Table:
        return _aggregate_sets(
            *unpack_columns(bucket, "owner", *owner_route.fields), threshold
        )

    entries = shuffle_to_buckets(
        texts.mapInArrow(emit_shingles, shingle_route.schema), shingle_route
    ).applyInArrow(build_entries, owner_route.schema)
    return store(
        shuffle_to_buckets(entries, owner_route).applyInArrow(
            aggregate_bucket, _SETS_SCHEMA
        )
    )


def _hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash of each text's distinct shingles. A text under `width` words is one shingle."""
    words, offsets = split_words(pc.ascii_lower(texts))
    rows = offsets_to_row_indices(offsets)
    positions = np.arange(len(words))
    is_shingle_start = (positions + width <= offsets[rows + 1]) | (
        positions == offsets[rows]
    )
    rows = rows[is_shingle_start]
    hashes = window_hashes(words, offsets, range(width))[is_shingle_start]
    is_first = ~pd.Series(hashes + mix64(rows)).duplicated().to_numpy()
    return rows[is_first], hashes[is_first]


def _estimate_common_shingles(texts: DataFrame, width: int) -> pd.Series:
    """Estimate the document frequency of each shingle that is too frequent for one bucket."""
    fraction = heavy_key_sample_fraction(texts.sparkSession)
    max_group_rows = get_max_group_rows(texts.sparkSession)
    sampled = texts.sample(fraction, seed=0).mapInArrow(
        lambda batches: (
            pa.record_batch({"shingle": _hash_shingles(batch["text"], width)[1]})
            for batch in slice_batches(batches)
        ),
        "shingle bigint",
    )
    counts = (
        sampled.groupBy("shingle").count().where(f"count > {fraction * max_group_rows}")
    )
    most_common = store(
        counts.orderBy(desc("count"), "shingle").limit(_MAX_COMMON_SHINGLES)
    ).toArrow()
    return pd.Series(
        (most_common["count"].to_numpy() / fraction).astype(np.int64),
        most_common["shingle"].to_numpy(),
    )


def _size_entries(owners: np.ndarray, sizes: np.ndarray) -> dict[str, np.ndarray]:
    """Build entries with `holders` set to 0, whose weights are added to the owning document's set size."""
    return dict(
        owner=owners,
        bundle=np.zeros_like(owners),
        holders=np.zeros_like(owners),
        weight=sizes,
    )


def _bundle_shingles(
    owners: np.ndarray, shingles: np.ndarray, common_shingles: pd.Series
) -> dict[str, np.ndarray]:
    """Derive each shared shingle's bundle id from its posting list, and count shingles per document and bundle."""
    (owner_idx, owner_ids), (shingle_idx, hashes) = pd.factorize(
        owners, sort=True
    ), pd.factorize(shingles)
    postings = np.sort(shingle_idx * len(owner_ids) + owner_idx)
    raw_counts = np.bincount(owner_idx)
    shingle_idx, owner_idx = np.divmod(
        postings[find_run_starts(postings)], len(owner_ids)
    )
    # Rows that share an id double-count their common shingles, so correct the set sizes.
    overcounts = raw_counts - np.bincount(owner_idx)
    corrections = _size_entries(owner_ids[overcounts > 0], -overcounts[overcounts > 0])

    list_starts = find_run_starts(shingle_idx)
    estimated_freqs = common_shingles.reindex(hashes, fill_value=0).to_numpy()
    doc_freqs = np.where(
        estimated_freqs, estimated_freqs, np.diff(list_starts, append=len(shingle_idx))
    )
    bundle_ids = np.where(
        estimated_freqs,
        hashes,
        np.add.reduceat(mix64(owner_ids)[owner_idx], list_starts),
    )

    shared = np.flatnonzero(doc_freqs[shingle_idx] > 1)
    shared = shared[np.lexsort((bundle_ids[shingle_idx[shared]], owner_idx[shared]))]
    starts = find_run_starts(bundle_ids[shingle_idx[shared]], owner_idx[shared])
    shingle_idx = shingle_idx[shared[starts]]
    owner_idx = owner_idx[shared[starts]]
    weights = np.diff(starts, append=len(shared))
    entries = dict(
        owner=owner_ids[owner_idx],
        bundle=bundle_ids[shingle_idx],
        holders=doc_freqs[shingle_idx],
        weight=weights,
    )
    return {
        name: np.concatenate([values, corrections[name]])
        for name, values in entries.items()
    }


def _aggregate_sets(
    owners: np.ndarray,
    bundles: np.ndarray,
    doc_freqs: np.ndarray,
    weights: np.ndarray,
    threshold: Fraction,
) -> pa.Table:
    """Merge the partial entries from all shingle buckets into one row per document."""
    owner_idx, doc_ids = pd.factorize(owners, sort=True)
    size = np.bincount(owner_idx, weights * (doc_freqs == 0)).astype(np.int64)
    min_overlap = -(-size * threshold.numerator // threshold.denominator)
    can_match = np.bincount(owner_idx, weights * (doc_freqs > 1)) >= min_overlap

    shared = np.flatnonzero((doc_freqs > 1) & can_match[owner_idx])
    shared = shared[np.lexsort((bundles[shared], doc_freqs[shared], owner_idx[shared]))]
    starts = find_run_starts(owner_idx[shared], bundles[shared])
    cumulative_weights = lengths_to_offsets(weights[shared])[
        np.append(starts, len(shared))
    ]
    owner_idx = owner_idx[shared[starts]]
    bundles = bundles[shared[starts]]
    doc_freqs = doc_freqs[shared[starts]]

    offsets = lengths_to_offsets(np.bincount(owner_idx, minlength=len(doc_ids)))
    suffix_weights = (
        cumulative_weights[offsets[owner_idx + 1]] - cumulative_weights[:-1]
    )
    fields = {
        "bundle": bundles,
        "holders": doc_freqs,
        "weight": np.diff(cumulative_weights),
        "rest": suffix_weights,
    }
    in_prefix = suffix_weights + 1 >= min_overlap[owner_idx]
    prefix = pa.StructArray.from_arrays(
        [values[in_prefix] for values in fields.values()], list(fields)
    )
    return pa.table(
        {
            "doc_id": doc_ids,
            "size": size,
            "bundles": list_array(bundles, offsets),
            "weights": list_array(fields["weight"], offsets),
            "prefix": list_array(prefix, lengths_to_offsets(in_prefix)[offsets]),
        }
    )

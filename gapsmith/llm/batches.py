"""NumPy views of Arrow text batches, for use inside Spark tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 * 2**20
"""Approximate limit on the text bytes a task processes at once. A larger text gets its own slice."""

# SplitMix64 constants.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_STEPS = ((30, np.uint64(0xBF58476D1CE4E5B9)), (27, np.uint64(0x94D049BB133111EB)))


def lengths_to_offsets(lengths) -> np.ndarray:
    """Convert lengths to Arrow-style offsets: the start of each segment, followed by the end of the last."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element in a flattened array with the given `offsets`."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def find_run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of identical values across the equal-length `keys` arrays."""
    is_run_start = np.ones(len(keys[0]), bool)
    is_run_start[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_run_start)


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split `batches` into non-empty slices, bounded by the byte size of `column`."""
    for batch in batches:
        offsets = to_utf8_buffers(batch[column])[1]
        start = 0
        while start < len(batch):
            stop = max(
                start + 1,
                int(np.searchsorted(offsets, offsets[start] + SLICE_BYTES, "right"))
                - 1,
            )
            yield batch[start:stop]
            start = stop
            # Spark reuses Python workers, which would otherwise retain their peak memory allocation.
            pa.default_memory_pool().release_unused()


def to_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the UTF-8 data buffer and offsets of `texts`, which must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array by splitting `values` at `offsets`, without copying the values."""
    byte_offsets = pa.array(offsets * values.itemsize).cast(pa.int32())
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, byte_offsets.buffers()[1], pa.py_buffer(values)],
    )


def list_array(values, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array by splitting `values` at `offsets`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split `texts` on ASCII whitespace and return the flattened words and per-text offsets."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    is_word = pc.binary_length(tokens).to_numpy() > 0
    return (
        tokens.filter(is_word),
        lengths_to_offsets(is_word)[token_lists.offsets.to_numpy()],
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 mixing function, a bijective hash of 64-bit integers."""
    mixed = values.astype(np.uint64) + _GOLDEN_GAMMA
    for shift, factor in _MIX_STEPS:
        mixed ^= mixed >> shift
        mixed *= factor
    return (mixed ^ (mixed >> 31)).view(np.int64)


def window_hashes(words: pa.Array, offsets: np.ndarray, window: range) -> np.ndarray:
    """For each word, compute a 64-bit hash of the words at the relative positions in `window`, within its text."""
    encoded = words.dictionary_encode()
    vocab_hashes = pd.util.hash_array(
        encoded.dictionary.cast(pa.binary()).to_numpy(False), categorize=False
    )

    padding = max(map(abs, window))
    positions = np.arange(len(words)) + padding * (offsets_to_row_indices(offsets) + 1)
    padded = np.zeros(len(words) + padding * len(offsets), np.uint64)
    padded[positions] = vocab_hashes[encoded.indices.to_numpy()]

    hashes = np.zeros(len(words), np.uint64)
    for distance in window:
        hashes = (hashes ^ (hashes >> 32)) * _GOLDEN_GAMMA + padded[
            positions + distance
        ]
    return mix64(hashes)

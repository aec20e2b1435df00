"""CSV quote state tracking across the ordered lines of a split, within a single partition.

Two flags indicate whether a line ends inside a quoted field: `_opens` applies if it starts outside
quotes, and `_stays_open` if it starts inside them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gapsmith.scaling.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

SPLIT_KEY_COLUMNS = ["_path", "_offset"]

BROKEN_QUOTING = "broken quoting"
RECORD_TOO_LONG = "record too long"

_END_POSITION_TYPE = pa.struct({"line": pa.int64(), "bytes": pa.int64()})
_SCAN_OUTCOME_TYPE = pa.struct(
    {
        "left_open": pa.bool_(),
        "first_end": _END_POSITION_TYPE,
        "last_end": _END_POSITION_TYPE,
    }
)
SPLIT_SUMMARY_SCHEMA = pa.schema(
    {
        "_path": pa.string(),
        "_offset": pa.int64(),
        "_end": _END_POSITION_TYPE,
        "_if_closed": _SCAN_OUTCOME_TYPE,
        "_if_open": _SCAN_OUTCOME_TYPE,
    }
)
"""A split's end position and, per initial quote state, its final state and where its first and last records end."""

Batches = Iterator[pa.RecordBatch]


def summarize_splits(batches: Batches) -> Batches:
    """Yield one `SPLIT_SUMMARY_SCHEMA` row per split, computed from each line's quote flags and `_bytes`."""
    for (split_key,), split_batches in groupby(
        _slice_batches_by_split(batches),
        lambda batch: batch.select(SPLIT_KEY_COLUMNS)[:1].to_pylist(),
    ):
        outcomes = {"_if_closed": {"left_open": False}, "_if_open": {"left_open": True}}
        n_bytes = 0
        for batch in split_batches:
            line_numbers = batch["_line"].to_numpy()
            cumulative_bytes = n_bytes + np.cumsum(
                batch["_bytes"].to_numpy(), dtype=np.int64
            )
            for outcome in outcomes.values():
                in_quotes = _in_quotes_after_lines(batch, outcome["left_open"])
                outcome["left_open"] = bool(in_quotes[-1])
                if len(record_ends := np.flatnonzero(~in_quotes)):
                    outcome.setdefault(
                        "first_end",
                        (
                            line_numbers[record_ends[0]],
                            cumulative_bytes[record_ends[0]],
                        ),
                    )
                    outcome["last_end"] = (
                        line_numbers[record_ends[-1]],
                        cumulative_bytes[record_ends[-1]],
                    )
            n_bytes = cumulative_bytes[-1]
        yield pa.RecordBatch.from_pylist(
            [{**split_key, "_end": (line_numbers[-1], n_bytes), **outcomes}],
            SPLIT_SUMMARY_SCHEMA,
        )


def merge_multiline_records(batches: Batches, max_bytes: int) -> Batches:
    """Merge each record's lines into its first line, leaving the rest empty. Splits must not end inside quotes.

    Multiline records over `max_bytes` are left unmerged and flagged in `_fault`, which caps buffering at that size.
    """
    buffered_lines, in_oversized_record = None, False
    for batch in batches:
        lines = (
            batch
            if buffered_lines is None
            else pa.concat_batches([buffered_lines, batch])
        )
        in_quotes = _in_quotes_after_lines(lines, in_oversized_record)
        record_starts = np.flatnonzero(np.append(True, ~in_quotes[:-1]))
        line_counts = np.diff(record_starts, append=len(lines))
        record_bytes = np.add.reduceat(
            pc.binary_length(lines["line_text"]).to_numpy() + 1,
            record_starts,
            dtype=np.int64,
        )
        is_oversized = (record_bytes > max_bytes) & in_quotes[record_starts]
        is_oversized[0] |= in_oversized_record

        skip_merge = np.repeat(is_oversized, line_counts)
        end_offsets = np.where(
            skip_merge,
            np.arange(1, len(lines) + 1),
            np.repeat(record_starts + line_counts, line_counts),
        )
        line_groups = pa.ListArray.from_arrays(
            np.append(0, end_offsets).astype(np.int32),
            lines["line_text"].cast(pa.string()),
        )
        merged = lines.drop_columns(["line_text", "_fault", "_opens", "_stays_open"])
        merged = merged.append_column("line_text", pc.binary_join(line_groups, "\n"))
        merged = merged.append_column(
            "_fault", pc.if_else(skip_merge, RECORD_TOO_LONG, lines["_fault"])
        )

        in_oversized_record = bool(in_quotes[-1] and is_oversized[-1])
        n_ready = (
            record_starts[-1]
            if in_quotes[-1] and not in_oversized_record
            else len(lines)
        )
        buffered_lines = lines[n_ready:]
        yield merged[:n_ready]


def _in_quotes_after_lines(lines: pa.RecordBatch, starts_in_quotes: bool) -> np.ndarray:
    """Return a boolean mask of the lines that end inside a quoted field.

    Each line either sets, preserves or toggles the quote state, so the result depends only on the last
    line that set it and the parity of the toggles since then.
    """
    opens, stays_open = (
        np.append(starts_in_quotes, lines[name].to_numpy(False))
        for name in ("_opens", "_stays_open")
    )
    toggle_parity = np.logical_xor.accumulate(opens > stays_open)
    last_set_index = np.maximum.accumulate(
        np.where(opens == stays_open, np.arange(len(opens)), 0)
    )
    return (opens[last_set_index] ^ toggle_parity[last_set_index] ^ toggle_parity)[1:]


def _slice_batches_by_split(batches: Batches) -> Batches:
    for batch in batches:
        key_changes = [
            pc.not_equal(batch[name][1:], batch[name][:-1])
            for name in SPLIT_KEY_COLUMNS
        ]
        boundaries = np.flatnonzero(pc.or_(*key_changes).to_numpy(False)) + 1
        yield from (
            batch[start:stop] for start, stop in pairwise([0, *boundaries, len(batch)])
        )

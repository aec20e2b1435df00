"""Format conversations as training text with a loss mask, using vectorized byte-buffer assembly."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import batched, groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, row_number
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gapsmith.llm.batches import (
    list_array,
    lengths_to_offsets,
    slice_batches,
    to_utf8_buffers,
)
from gapsmith.llm.texts import sanitized_text
from gapsmith.scaling.numbering import add_row_number_by_group
from gapsmith.scaling.skew import (
    AddAggregates,
    route_by_group_size,
    totals_by_broadcast,
    totals_by_window,
)
from gapsmith.scaling.workspace import store

_PARTS_SCHEMA = "conv_id bigint, part bigint, n_parts bigint, formatted string, loss_spans array<struct<start:bigint,end:bigint>>"
_DIGEST_SCHEMA = "n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"
_SCATTER_CHUNK_BYTES = 2**20
_DIGESTS_PER_BATCH = 4096


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as `start`, role, newline, text, `end`, newline.

    Special tokens begin with `<|`. Roles and texts are escaped by inserting a backslash between those two
    characters, even if backslashes are already there. This prevents turn injection and is reversible.
    """

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        if not all(
            re.fullmatch(r"<\|\w+\|>", marker) for marker in (self.start, self.end)
        ):
            raise ValueError("turn markers must have the form <|name|>")

    def headers(self, roles: pa.Array) -> pa.Array:
        escaped_roles = pc.replace_substring(
            pc.replace_substring(self.escape(roles), "\\", "\\\\"), "\n", "\\n"
        )
        return pc.binary_join_element_wise(self.start, escaped_roles, "\n", "")

    def parse(self, formatted: str) -> list[tuple[str, str]]:
        """Parse `formatted` into one `(role, text)` pair per turn."""
        turns = []
        for turn in formatted.split(self.end + "\n")[:-1]:
            header, _, text = turn.removeprefix(self.start).partition("\n")
            role = re.sub(
                r"\\(.)", lambda match: "\n" if match[1] == "n" else match[1], header
            )
            turns.append((self.unescape(role), self.unescape(text)))
        return turns

    @staticmethod
    def escape(texts: pa.Array) -> pa.Array:
        return pc.replace_substring_regex(texts, r"<(\\*\|)", r"<\\\1")

    @staticmethod
    def unescape(text: str) -> str:
        return re.sub(r"<\\(\\*\|)", r"<\1", text)


CHATML = ChatTemplate()


def format_chats(
    turns_df: DataFrame,
    template: ChatTemplate = CHATML,
    turns_per_part: int = 1024,
    bytes_per_part: int = 2**28,
) -> DataFrame:
    """Format `conv_id, turn, role, text` rows as `conv_id, part, n_parts, formatted, loss_spans`.

    Each conversation produces one row, unless its turn count exceeds `turns_per_part` or `bytes_per_part`
    divided by the size of its longest turn. It is then split into parts, numbered from 0, that concatenate to
    the full text. Each part has at least one turn, and parts may be built by different tasks. `loss_spans`
    locates the text of the trained roles as end-exclusive code point ranges in `formatted`.

    Turns are ordered by `turn`, nulls last, with ties broken by role, then text. Duplicate rows count as separate
    turns. A null role or text is treated as empty, and null `conv_id` rows form one conversation. Texts are never
    truncated. Other columns are ignored, and empty input produces empty output.
    """
    order_by = [col("turn").asc_nulls_last(), "role", "text"]

    def assign_parts(
        numbered_df: DataFrame, add_aggregates: AddAggregates
    ) -> DataFrame:
        max_turn_bytes = "max(bigint(octet_length(role)) + octet_length(text))"
        part_size = f"greatest(1, least({turns_per_part}, {bytes_per_part} DIV greatest(1, longest)))"
        return add_aggregates(
            numbered_df, ["conv_id"], n_turns="count(*)", longest=max_turn_bytes
        ).selectExpr(
            *("conv_id", "position", "role", "text"),
            f"(position - 1) DIV {part_size} AS part",
            f"(n_turns - 1) DIV {part_size} + 1 AS n_parts",
            f"position = n_turns OR position % {part_size} = 0 AS ends_part",
        )

    def render_parts(df: DataFrame) -> DataFrame:
        return df.sortWithinPartitions("conv_id", "position").mapInArrow(
            lambda batches: (
                _assemble_parts(batch, template)
                for batch in _align_batches_to_parts(batches)
            ),
            _PARTS_SCHEMA,
        )

    def format_regular_groups(df: DataFrame) -> DataFrame:
        position = row_number().over(Window.partitionBy("conv_id").orderBy(*order_by))
        return render_parts(
            assign_parts(df.withColumn("position", position), totals_by_window)
        )

    def format_skewed_groups(df: DataFrame) -> DataFrame:
        numbered_df = add_row_number_by_group(df, ["conv_id"], order_by, "position")
        return render_parts(
            assign_parts(numbered_df, totals_by_broadcast).repartition(
                "conv_id", "part"
            )
        )

    sanitized_df = turns_df.select(
        col("conv_id").cast("bigint"),
        "turn",
        sanitized_text("role"),
        sanitized_text("text"),
    )
    return route_by_group_size(
        sanitized_df, ["conv_id"], format_regular_groups, format_skewed_groups
    )


def compute_chat_digests(
    parts_df: DataFrame, template: ChatTemplate = CHATML
) -> DataFrame:
    """Parse the output of `format_chats` into one digest row per conversation, for validation against the source.

    `turns_sha256` covers the role, newline, text and newline of each turn. `loss_chars` and `loss_sha256`
    cover the unescaped text under the loss mask. Hashing is sequential, so the parts of a long
    conversation are streamed through a single task, one at a time. `parts_df` is evaluated only once.
    """
    schema = StructType.fromDDL(f"{_PARTS_SCHEMA}, digest struct<{_DIGEST_SCHEMA}>")
    arrow_schema = to_arrow_schema(schema)

    def digest_if_single_part(row: dict) -> dict:
        return (
            {"conv_id": row["conv_id"], "digest": _digest_conversation([row], template)}
            if row["n_parts"] == 1
            else row
        )

    def digest_single_part_chats(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "formatted"):
            yield pa.RecordBatch.from_pylist(
                list(map(digest_if_single_part, batch.to_pylist())), arrow_schema
            )

    def digest_multipart_chats(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in slice_batches(batches, "formatted")
            for row in batch.to_pylist()
        )
        digests = (
            (conv_id, _digest_conversation(parts, template))
            for conv_id, parts in groupby(rows, lambda row: row["conv_id"])
        )
        for batch in batched(digests, _DIGESTS_PER_BATCH):
            ids, values = zip(*batch)
            yield pa.RecordBatch.from_pylist(list(values)).add_column(
                0, "conv_id", pa.array(ids, pa.int64())
            )

    first_pass_df = store(parts_df.mapInArrow(digest_single_part_chats, schema))
    single_part_df = first_pass_df.where("digest IS NOT NULL").select(
        "conv_id", "digest.*"
    )
    multipart_df = (
        first_pass_df.where("digest IS NULL")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    return single_part_df.unionByName(
        multipart_df.mapInArrow(
            digest_multipart_chats, f"conv_id bigint, {_DIGEST_SCHEMA}"
        )
    )


def _align_batches_to_parts(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted turns so that every batch ends on a part boundary."""
    pending = []
    for batch in slice_batches(batches):
        part_ends = np.flatnonzero(batch["ends_part"].to_numpy(False))
        split_index = int(part_ends[-1]) + 1 if len(part_ends) else 0
        if split_index:
            yield pa.concat_batches([*pending, batch[:split_index]])
            pending = []
        pending.append(batch[split_index:])


def _assemble_parts(turns: pa.RecordBatch, template: ChatTemplate) -> pa.RecordBatch:
    """Copy each turn's header, text and end marker into one buffer, in which each part is a contiguous slice."""
    roles = turns["role"].dictionary_encode()
    segments = [
        (template.headers(roles.dictionary), roles.indices.to_numpy()),
        (template.escape(turns["text"]), np.arange(len(turns))),
        (pa.array([template.end + "\n"]), np.zeros(len(turns), int)),
    ]

    def compute_offsets(length_fn) -> np.ndarray:
        return lengths_to_offsets(
            np.column_stack(
                [length_fn(texts).to_numpy()[indices] for texts, indices in segments]
            ).ravel()
        )

    byte_offsets = compute_offsets(pc.binary_length)
    char_offsets = compute_offsets(pc.utf8_length)
    buffer = pa.allocate_buffer(int(byte_offsets[-1]))
    for i, (texts, indices) in enumerate(segments):
        source, starts = to_utf8_buffers(texts)
        _scatter(
            source,
            starts[indices],
            np.diff(byte_offsets)[i::3],
            np.frombuffer(buffer, np.uint8),
            byte_offsets[i:-1:3],
        )

    part_bounds = np.concatenate(
        ([0], np.flatnonzero(turns["ends_part"].to_numpy(False)) + 1)
    )
    part_offsets = pa.array(byte_offsets[3 * part_bounds]).cast(pa.int32()).buffers()[1]
    formatted = pa.StringArray.from_buffers(len(part_bounds) - 1, part_offsets, buffer)

    is_trained = pc.is_in(
        turns["role"], pa.array(template.trained_roles, pa.string())
    ).to_numpy(False)
    part_starts = np.repeat(char_offsets[3 * part_bounds[:-1]], np.diff(part_bounds))
    span_bounds = [(char_offsets[i::3] - part_starts)[is_trained] for i in (1, 2)]
    loss_spans = list_array(
        pa.StructArray.from_arrays(span_bounds, ["start", "end"]),
        lengths_to_offsets(is_trained)[part_bounds],
    )

    keys = turns.select(["conv_id", "part", "n_parts"]).take(part_bounds[:-1])
    return keys.append_column("formatted", formatted).append_column(
        "loss_spans", loss_spans
    )


def _scatter(
    source: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    out: np.ndarray,
    targets: np.ndarray,
) -> None:
    """Copy byte ranges to their target offsets in `out`, in chunks because each index takes eight bytes."""
    offsets = lengths_to_offsets(lengths)
    for chunk_start in range(0, offsets[-1], _SCATTER_CHUNK_BYTES):
        indices = np.arange(
            chunk_start, min(chunk_start + _SCATTER_CHUNK_BYTES, offsets[-1])
        )
        counts = np.diff(offsets.clip(chunk_start, chunk_start + len(indices)))
        out[indices + np.repeat(targets - offsets[:-1], counts)] = source[
            indices + np.repeat(starts - offsets[:-1], counts)
        ]


def _digest_conversation(parts: Iterable[dict], template: ChatTemplate) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        formatted = part["formatted"]
        formatted_chars += len(formatted)
        for role, text in template.parse(formatted):
            turns_hash.update(f"{role}\n{text}\n".encode())
            n_turns += 1
        for span in part["loss_spans"]:
            text = template.unescape(formatted[span["start"] : span["end"]])
            loss_hash.update(text.encode())
            loss_chars += len(text)
    return {
        "n_turns": n_turns,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_chars": loss_chars,
        "loss_sha256": loss_hash.hexdigest(),
        "formatted_chars": formatted_chars,
    }

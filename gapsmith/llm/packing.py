"""Pack documents into fixed-capacity training sequences, splitting only those that exceed the capacity."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from gapsmith.functions.columns import named_exprs
from gapsmith.llm import bin_completion
from gapsmith.llm.batches import (
    binary_array,
    lengths_to_offsets,
    offsets_to_row_indices,
    slice_batches,
    to_utf8_buffers,
)
from gapsmith.llm.texts import sanitized_text, row_struct
from gapsmith.llm.tokens import ID_TYPE, TokenEncoder
from gapsmith.scaling.skew import heavy_key_filter
from gapsmith.scaling.tasks import group_by_bucket
from gapsmith.scaling.workspace import store

_SEQUENCE_BITS = 32


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str, capacity: int = 2048, eos_id: int = 0
) -> DataFrame:
    """Tokenize `doc_id, text` rows and split them into pieces with columns `doc_id, piece, start, length, ids`.

    Each document is encoded as its token ids followed by `eos_id`. A document longer than `capacity` is split
    into pieces of that length plus a remainder. `piece` is a zero-based index, `start` is the token offset in
    the document, and `ids` holds little-endian 32-bit integers. Only the driver needs the `tokenizers` file.

    A null or empty text is encoded as just `eos_id`, and long texts are never truncated. Null ids and duplicate
    rows are treated as regular documents. Other columns are ignored. Empty input returns an empty result.
    """
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )

    def tokenize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in slice_batches(batches):
            encoder = encoder or TokenEncoder(tokenizer_broadcast.value)
            encoded, byte_offsets = to_utf8_buffers(encoder.encode(batch["text"]))
            doc_ends = byte_offsets[1:] // ID_TYPE.itemsize
            token_ids = np.insert(encoded.view(ID_TYPE), doc_ends, eos_id)
            doc_lengths = np.diff(doc_ends, prepend=0) + 1

            piece_offsets = lengths_to_offsets(-(-doc_lengths // capacity))
            row_indices = offsets_to_row_indices(piece_offsets)
            piece_indices = np.arange(len(row_indices)) - piece_offsets[row_indices]
            piece_lengths = np.minimum(
                capacity, doc_lengths[row_indices] - piece_indices * capacity
            )
            columns = {
                "doc_id": batch["doc_id"].take(row_indices),
                "piece": piece_indices.astype(np.int32),
                "start": piece_indices * capacity,
                "length": piece_lengths,
                "ids": binary_array(token_ids, lengths_to_offsets(piece_lengths)),
            }
            yield pa.record_batch(columns)

    schema = f"{docs.select('doc_id').schema.toDDL()}, piece int, start bigint, length bigint, ids binary"
    return docs.select("doc_id", sanitized_text()).mapInArrow(tokenize_batches, schema)


def pack_pieces(
    pieces: DataFrame,
    capacity: int = 2048,
    pool_size: int = 16_384,
    max_completions: int = 20_000,
) -> DataFrame:
    """Bin-pack `pieces` into as few sequences as possible, adding a `sequence_id` and a contiguous zero-based `offset`.

    Pieces are hash-partitioned into pools of about `pool_size`, so each pool is a random sample of the lengths.
    Each pool is packed by bin completion, trying up to `max_completions` ways to fill a sequence. Partially
    filled sequences are then pooled and repacked until they have been packed in a single pool, their total free
    space is below `capacity`, or the pool count stops decreasing. Repacking never increases the sequence count.

    Rows must have `doc_id, piece` and a `length` from 1 to `capacity`. All columns are preserved, except that
    existing `sequence_id` and `offset` columns are replaced. Length ties are broken by `doc_id, piece`.
    Duplicate rows are packed separately. Empty input returns an empty result.
    """
    pieces = store(
        pieces.select(
            "doc_id",
            "piece",
            "length",
            row_struct(pieces.drop("sequence_id", "offset")),
        )
    )
    n_pools = max(1, -(-pieces.count() // pool_size))
    is_heavy = heavy_key_filter(pieces, ["doc_id", "piece"])
    salt = lit(0) if is_heavy is None else when(is_heavy, monotonically_increasing_id())
    pooled = pieces.withColumn(
        "pool", pmod(xxhash64("doc_id", "piece", salt), lit(n_pools)).cast("int")
    )
    packed = _pack_pools(pooled, range(n_pools), capacity, max_completions)

    full_dfs, pool_ids = [], range(n_pools)
    while len(pool_ids) > 1:
        packed = store(packed)
        underfilled = packed.filter("room > 0")
        n_pieces, free_space = underfilled.agg(
            count("*"), expr("sum(if(offset = 0, room, 0))")
        ).first()
        n_pools = -(-n_pieces // pool_size)
        if (free_space or 0) < capacity or full_dfs and n_pools >= len(pool_ids):
            break
        full_dfs.append(packed.filter("room = 0"))
        pool_ids = range(pool_ids.stop, pool_ids.stop + n_pools)
        pooled = underfilled.withColumn(
            "pool", pmod(xxhash64("sequence_id"), lit(n_pools)).cast("int")
        )
        packed = _pack_pools(
            pooled.select("*", "row.doc_id", "row.piece", "row.length"),
            pool_ids,
            capacity,
            max_completions,
        )
    return reduce(DataFrame.unionByName, full_dfs, packed).select(
        "row.*", "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame, **array_columns: str) -> DataFrame:
    """Aggregate packed pieces into one training row per sequence, with `ids`, `offsets` and `doc_ids`.

    Each keyword argument maps the name of an extra array column to the piece column to collect into it.
    """
    array_columns = {"offsets": "offset", "doc_ids": "doc_id", **array_columns}
    piece_struct = struct(
        *(col(column).alias(name) for name, column in array_columns.items()), "ids"
    )
    sequences = packed.groupBy("sequence_id").agg(
        sort_array(collect_list(piece_struct)).alias("parts")
    )
    ids_expr = (
        "aggregate(parts.ids, binary(''), (so_far, more) -> concat(so_far, more))"
    )
    return sequences.select(
        "sequence_id",
        *named_exprs(ids=ids_expr),
        *(f"parts.{name}" for name in array_columns),
    )


def _pack_pools(
    pooled: DataFrame, pool_ids: range, capacity: int, max_completions: int
) -> DataFrame:
    """Pack each pool, returning every `row` with its `sequence_id`, `offset` and its sequence's free space (`room`).

    `pool_ids` maps each `pool` index to the high bits of its sequence ids. An already packed pool keeps its
    existing assignment if repacking would need more sequences.
    """
    schema = (
        pooled.select("row")
        .schema.add("sequence_id", "long")
        .add("offset", "long")
        .add("room", "long")
    )

    def pack_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by(
            [(name, "ascending") for name in ("length", "doc_id", "piece")]
        )
        lengths = pool["length"].to_pylist()
        if None in lengths or not 1 <= lengths[0] <= lengths[-1] <= capacity:
            raise ValueError(f"every piece must have a length from 1 to {capacity}")
        sequences = bin_completion.pack(lengths, capacity, max_completions)
        if "sequence_id" in pool.column_names and len(sequences) > len(
            pool["sequence_id"].unique()
        ):
            return pool.select(schema.names)

        packed_lengths = np.fromiter(chain.from_iterable(sequences), np.int64)
        sequence_starts = lengths_to_offsets(list(map(len, sequences)))
        sequence_indices = offsets_to_row_indices(sequence_starts)
        token_offsets = lengths_to_offsets(packed_lengths)
        assignments = {
            "sequence_id": (pool_ids[pool["pool"][0].as_py()] << _SEQUENCE_BITS)
            + sequence_indices,
            "offset": token_offsets[:-1]
            - token_offsets[sequence_starts[sequence_indices]],
            "room": capacity
            - np.diff(token_offsets[sequence_starts])[sequence_indices],
        }
        length_order = np.argsort(packed_lengths, kind="stable")
        return pa.table(
            {
                "row": pool["row"],
                **{name: values[length_order] for name, values in assignments.items()},
            }
        )

    return group_by_bucket(pooled, "pool", len(pool_ids)).applyInArrow(
        pack_pool, schema
    )

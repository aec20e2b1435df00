"""Convert documents into training sequences of packed token ids, with lineage for every piece."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapsmith.functions.columns import with_exprs, named_exprs
from gapsmith.llm.packing import assemble_sequences, tokenize_into_pieces, pack_pieces
from gapsmith.scaling.numbering import add_row_number_by_group
from gapsmith.scaling.settings import get_compute_partitions, get_max_tasks
from gapsmith.scaling.skew import lookup
from gapsmith.scaling.workspace import store

_TOKENS_PER_TASK = 2**22


def build_training_sequences(
    docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 0
) -> DataFrame:
    """Tokenize `doc_id, text` rows and pack them into `sequence_id, ids, offsets, doc_ids, repeats, pieces` rows.

    `ids` holds up to `capacity` little-endian 32-bit integers. The four arrays have one element per piece, giving
    its start offset in `ids` and its key. Rows that share an id, such as those repeated by a data mix, are numbered
    from 0 by descending text length, with ties broken by hash. This makes (id, repeat, piece number) a unique key.

    Texts are tokenized once, and packing uses only keys and lengths. The token ids are then shuffled once to their
    sequences, or twice if the placement table is too large to broadcast.

    A null or empty text is encoded as just `end_id`, and long texts are not truncated. A null id is treated like any
    other id. Other columns are ignored, and empty input returns an empty DataFrame.
    """
    lineage_expr = "struct(doc_id, -length(text) AS brevity, xxhash64(text) AS variant, monotonically_increasing_id() AS row)"
    pieces = tokenize_into_pieces(
        docs.select(*named_exprs(doc_id=lineage_expr), "text"),
        tokenizer_path,
        capacity,
        end_id,
    )
    pieces = store(pieces.select("doc_id.*", "piece", "length", "ids"))

    order_cols = ["brevity", "variant", "row"]
    doc_keys = add_row_number_by_group(
        pieces.filter("piece = 0").select("doc_id", *order_cols),
        ["doc_id"],
        order_cols,
        "repeat",
    )
    doc_keys = with_exprs(
        doc_keys, doc_id="xxhash64(doc_id, repeat)", repeat="repeat - 1"
    ).select("row", "doc_id", "repeat")
    placements = pack_pieces(
        pieces.select("row", "piece", "length").join(doc_keys, "row"), capacity
    )
    placements = store(
        placements.select("row", "piece", "repeat", "sequence_id", "offset")
    )

    spark = docs.sparkSession
    n_tokens = pieces.agg(F.sum("length")).first()[0] or 0
    n_partitions = min(
        max(get_compute_partitions(spark), n_tokens // _TOKENS_PER_TASK),
        get_max_tasks(spark),
    )
    placed_pieces = lookup(pieces, placements, ["row", "piece"], "inner").repartition(
        n_partitions, "sequence_id"
    )
    return assemble_sequences(placed_pieces, repeats="repeat", pieces="piece")

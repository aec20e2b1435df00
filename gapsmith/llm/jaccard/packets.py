"""Shuffle int64 columns to buckets as packed binary rows (packets), which is much cheaper than one row per entry.

When there are so many buckets that a task would have only one or two entries for each, the shuffle uses two hops:
packets first go to regions (ranges of buckets), where relay tasks repack them for the few buckets in their region.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, SparkSession

from gapsmith.functions.columns import with_exprs
from gapsmith.llm.batches import (
    binary_array,
    lengths_to_offsets,
    find_run_starts,
    to_utf8_buffers,
)
from gapsmith.scaling.settings import get_max_tasks
from gapsmith.scaling.tasks import group_by_bucket

_MAX_DIRECT_BUCKETS = 2**15
_RELAY_BUFFER_BYTES = 32 * 2**20


@dataclass(frozen=True)
class ShuffleRoute:
    """Routing plan for shuffling entries (an `owner` plus `fields`) to buckets from `-n_buckets` to `n_buckets`."""

    fields: tuple[str, ...]
    n_buckets: int
    buckets_per_region: int = 1

    @property
    def schema(self) -> str:
        payload_columns = (
            "owner",
            *self.fields,
            *["destination"] * (self.buckets_per_region > 1),
        )
        return ", ".join(
            ["bucket int", *(f"{name} binary" for name in payload_columns)]
        )

    def pack(self, buckets: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
        """Pack entries into one row of binary columns per next hop. Owners are delta-encoded to compress better."""
        if self.buckets_per_region > 1:
            buckets, columns = buckets // self.buckets_per_region, {
                **columns,
                "destination": buckets,
            }
        sort_keys = buckets - buckets.min(initial=0)
        order = np.argsort(
            sort_keys.astype(np.min_scalar_type(sort_keys.max(initial=0))),
            kind="stable",
        )
        buckets, columns = buckets[order], {
            name: values[order] for name, values in columns.items()
        }
        starts = find_run_starts(buckets)
        deltas = np.diff(columns["owner"], prepend=0)
        deltas[starts] = columns["owner"][starts]
        offsets = np.append(starts, len(buckets))
        packed = {
            name: binary_array(values, offsets)
            for name, values in {**columns, "owner": deltas}.items()
        }
        return pa.record_batch({"bucket": buckets[starts].astype(np.int32), **packed})


def plan_shuffle_route(
    spark: SparkSession, n_buckets: int, *fields: str
) -> ShuffleRoute:
    is_direct = n_buckets <= min(_MAX_DIRECT_BUCKETS, get_max_tasks(spark))
    return ShuffleRoute(
        fields, n_buckets, 1 if is_direct else math.isqrt(n_buckets) + 1
    )


def shuffle_to_buckets(packets: DataFrame, route: ShuffleRoute) -> GroupedData:
    """Shuffle packets built by `route.pack` and group them by their destination `bucket`."""
    routed = _relay_packets(packets, route) if route.buckets_per_region > 1 else packets
    return group_by_bucket(routed, "bucket", route.n_buckets)


def unpack_columns(packets: pa.Table, *names: str) -> list[np.ndarray]:
    """Decode the named columns of `packets` into flat int64 arrays with one value per entry."""

    def decode_column(name: str) -> np.ndarray:
        data, byte_offsets = to_utf8_buffers(packets[name].combine_chunks())
        if name != "owner":
            return data.view(np.int64)
        prefix_sums = lengths_to_offsets(data.view(np.int64))
        offsets = byte_offsets // 8
        return prefix_sums[1:] - np.repeat(prefix_sums[offsets[:-1]], np.diff(offsets))

    return list(map(decode_column, names))


def _relay_packets(packets: DataFrame, route: ShuffleRoute) -> DataFrame:
    last_hop = ShuffleRoute(route.fields, route.n_buckets)
    columns = ("owner", *route.fields)

    def repack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _coalesce_batches(batches):
            destinations, *values = unpack_columns(table, "destination", *columns)
            yield last_hop.pack(destinations, **dict(zip(columns, values)))

    n_tasks = min(route.n_buckets, get_max_tasks(packets.sparkSession))
    tasks_per_region = max(1, n_tasks * route.buckets_per_region // route.n_buckets)
    assigned = with_exprs(
        packets,
        task=f"bucket * {tasks_per_region} + spark_partition_id() % {tasks_per_region}",
    )
    return assigned.repartitionById(n_tasks, "task").mapInArrow(repack, last_hop.schema)


def _coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, n_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        if (n_bytes := n_bytes + batch.nbytes) >= _RELAY_BUFFER_BYTES:
            yield pa.Table.from_batches(buffer)
            buffer, n_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)

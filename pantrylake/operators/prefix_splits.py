"""Partition-local splitting of oversized buckets in a set similarity join.

Each split multiplies a bucket's members. The sub-buckets exist only in memory, so the number of times
a set is shuffled does not depend on the split depth.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from pantrylake.operators.buckets import BUCKET, IS_PROBE
from pantrylake.operators.vectors import concat_ranges

SKETCH_COLUMNS = ("id", "size", "bits")
PAIR_COLUMNS = tuple(
    name + suffix for suffix in ("_a", "_b") for name in SKETCH_COLUMNS
)
MEMBER_COLUMNS = (*SKETCH_COLUMNS, IS_PROBE, "spare", BUCKET, "position", "depth")

_PAIRS_PER_BATCH = 2**17


def split_buckets_in_partitions(
    members: DataFrame, max_depth: int, bucket_size: int, max_diff_ratio: float
) -> DataFrame:
    """Split buckets within each partition, returning candidate pairs and members of still-oversized buckets.

    All output columns are bigint. Each row populates either `PAIR_COLUMNS` (a pair from a bucket that is
    now small enough) or `MEMBER_COLUMNS` (a member of a bucket that is still oversized).

    Each input partition must contain complete depth-1 buckets, including each member's `later_items`. A pair
    is pruned if the Hamming distance of its sketches exceeds `max_diff_ratio` times the sum of its set sizes.
    """

    def split_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if input_batches := list(batches):
            for result in _split_buckets(
                pa.Table.from_batches(input_batches),
                max_depth,
                bucket_size,
                max_diff_ratio,
            ):
                nulls = pa.nulls(len(next(iter(result.values()))), pa.int64())
                columns = {
                    name: pa.array(values.astype(np.int64))
                    for name, values in result.items()
                }
                yield pa.record_batch(
                    {
                        name: columns.get(name, nulls)
                        for name in PAIR_COLUMNS + MEMBER_COLUMNS
                    }
                )

    return members.mapInArrow(
        split_partition,
        ", ".join(f"{name} bigint" for name in PAIR_COLUMNS + MEMBER_COLUMNS),
    )


def _split_buckets(
    members: pa.Table, max_depth: int, bucket_size: int, max_diff_ratio: float
) -> Iterator[dict[str, np.ndarray]]:
    columns = {name: members[name].to_numpy() for name in MEMBER_COLUMNS}
    later_items = members["later_items"].combine_chunks()
    items = later_items.flatten().to_numpy()
    lengths = later_items.value_lengths().to_numpy()
    row_idx, bucket, position = (
        np.arange(members.num_rows),
        columns[BUCKET],
        columns["position"],
    )
    last_position = position + lengths
    item_offset = np.cumsum(lengths) - lengths - position - 1
    depth = 1
    while len(row_idx):
        # The lowest bit of the sort key orders a bucket's indexed members before its probes.
        sort_key = bucket & ~1 | columns[IS_PROBE][row_idx]
        sort_idx = np.argsort(sort_key)
        row_idx, bucket, position = (
            row_idx[sort_idx],
            bucket[sort_idx],
            position[sort_idx],
        )
        starts = np.flatnonzero(np.r_[True, bucket[1:] >> 1 != bucket[:-1] >> 1])
        sizes = np.diff(starts, append=len(row_idx))
        is_probe = columns[IS_PROBE][row_idx]
        probe_counts = np.add.reduceat(is_probe, starts, dtype=np.int64)
        is_oversized = np.repeat(
            (sizes - probe_counts > bucket_size) & (probe_counts > bucket_size // 16),
            sizes,
        )

        probe_idx = np.flatnonzero(is_probe & ~is_oversized)
        match_starts = np.repeat(starts, sizes)[probe_idx]
        fan_out = np.repeat(sizes - probe_counts, sizes)[probe_idx]
        bits = columns["bits"][row_idx].view(np.uint64)
        tolerance = columns["size"][row_idx] * max_diff_ratio + 1e-6
        batch_bounds = np.searchsorted(
            np.cumsum(fan_out),
            np.arange(_PAIRS_PER_BATCH, fan_out.sum(), _PAIRS_PER_BATCH),
        )
        for batch in np.split(np.arange(len(probe_idx)), batch_bounds):
            left, right = concat_ranges(match_starts[batch], fan_out[batch]), np.repeat(
                probe_idx[batch], fan_out[batch]
            )
            matches = np.flatnonzero(
                np.bitwise_count(bits[left] ^ bits[right])
                <= tolerance[left] + tolerance[right]
            )
            yield dict(
                zip(
                    PAIR_COLUMNS,
                    [
                        columns[name][row_idx[side[matches]]]
                        for side in (left, right)
                        for name in SKETCH_COLUMNS
                    ],
                )
            )

        row_idx, bucket, position = (
            row_idx[is_oversized],
            bucket[is_oversized],
            position[is_oversized],
        )
        if depth >= max_depth:
            updated_columns = {
                BUCKET: bucket,
                "position": position,
                "depth": np.full(len(row_idx), depth),
            }
            yield {
                name: values[row_idx] for name, values in columns.items()
            } | updated_columns
            return
        fan_out = np.maximum(
            np.minimum(columns["spare"][row_idx] + depth, last_position[row_idx])
            - position,
            0,
        )
        row_idx, bucket, position = (
            np.repeat(row_idx, fan_out),
            np.repeat(bucket, fan_out),
            concat_ranges(position + 1, fan_out),
        )
        bucket = pd.util.hash_array(
            bucket + items[item_offset[row_idx] + position]
        ).view(np.int64)
        depth = depth + 1

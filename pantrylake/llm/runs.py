"""Assign ranked rows to the runs of a plan built from their histogram, using a bucketed range join."""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from pantrylake.llm.arrays import (
    lengths_to_parent_indices,
    lengths_to_offsets,
    concat_ranges,
)
from pantrylake.operators.joins import BROADCAST_BYTES


def assign_runs(
    ranked: DataFrame,
    counts: np.ndarray,
    runs: Mapping[str, np.ndarray],
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Join each row to its run, adding the run's columns and `turn`, the row's zero-based position in the run.

    `rank` must be contiguous from 0 and `counts` must be positive. Each run covers as many consecutive ranks
    as its count. Rows are joined only to the runs in their bucket (see `bucket_runs`), which gives about two
    candidates per row regardless of the number of runs. A plan of up to `broadcast_bytes` is broadcast.
    A larger plan has many equal-sized buckets, so its join has no hot key.
    """
    bucket_width, run_ids, bucket_ids = bucket_runs(counts)
    bounds = {
        "stretch": bucket_ids,
        "first_rank": lengths_to_offsets(counts)[run_ids],
        "turns": counts[run_ids],
    }
    plan = pa.table({name: runs[name][run_ids] for name in runs} | bounds)
    plan_df = ranked.sparkSession.createDataFrame(plan).hint(
        "broadcast" if plan.nbytes <= broadcast_bytes else "merge"
    )
    candidates = ranked.withColumn("stretch", expr(f"rank div {bucket_width}")).join(
        plan_df, "stretch"
    )
    position = col("rank") - col("first_rank")
    return (
        candidates.filter((position >= 0) & (position < col("turns")))
        .withColumn("turn", position)
        .drop(*bounds)
    )


def bucket_runs(counts: np.ndarray) -> tuple[int, np.ndarray, np.ndarray]:
    """Return the bucket width (mean run length, rounded up) and the ids of each overlapping (run, bucket) pair."""
    offsets = lengths_to_offsets(counts)
    bucket_width = -(-int(offsets[-1]) // len(counts)) if len(counts) else 1
    first_buckets = offsets[:-1] // bucket_width
    buckets_per_run = (offsets[1:] - 1) // bucket_width - first_buckets + 1
    return (
        bucket_width,
        lengths_to_parent_indices(buckets_per_run),
        concat_ranges(first_buckets, buckets_per_run),
    )

"""Size-balanced sharding using longest-processing-time (LPT) scheduling.

Groups are assigned, largest first, to the least-loaded shard. Groups of equal size are interchangeable,
so the heap only needs a histogram of group sizes. A corpus of B bytes has fewer than √(2B) distinct
sizes; the groups themselves are ranked and assigned in Spark.
"""

import heapq
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    lit,
    octet_length,
    struct,
)

from pantrylake.llm.columns import digest, temp_column_name, sanitize_text
from pantrylake.llm.runs import assign_runs
from pantrylake.operators.joins import lookup_join
from pantrylake.operators.numbering import assign_dense_ids


def text_size() -> Column:
    """Return the UTF-8 byte length of a document's text, plus one for the end of the document."""
    return octet_length(sanitize_text()).cast("long") + 1


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    group: Column | None = None,
    size: Column | None = None,
) -> DataFrame:
    """Assign each document a zero-based `shard` and a zero-based `slot` within that shard.

    Rows with the same `group` (default: the text) share a shard and get consecutive slots in `doc_id` order.
    A shard's load is the sum of `size` (default: `text_size`), and loads differ by at most the size of the
    smallest group in the largest shard. Ties are broken by group digest and by lowest shard number, so the
    result does not depend on input partitioning.

    Null texts are treated as empty, null groups as a single group, and null sizes as 0. Duplicate rows and rows
    without an id each get a slot. A group is never split, even if it or a single text is larger than all the rest.
    Empty input returns no rows. The input is read twice.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    temp_col = temp_column_name()
    group_and_size = struct(
        digest(sanitize_text() if group is None else group.cast("string")).alias(
            "group"
        ),
        coalesce((text_size() if size is None else size).cast("long"), lit(0)).alias(
            "size"
        ),
    )
    keyed = docs.withColumn(temp_col, group_and_size).drop("shard", "slot")
    keyed = keyed.select(f"{temp_col}.*", struct("*").dropFields(temp_col).alias("row"))

    sharded = lookup_join(
        keyed.drop("size"), _assign_groups_to_shards(keyed, num_shards), "group"
    ).drop("group")
    numbered = assign_dense_ids(sharded, "place", ["shard", "rank", "row.doc_id"])
    shard_offsets = numbered.groupBy("shard").agg(F.min("place").alias("first"))
    slot = col("place") - col("first")
    return numbered.join(broadcast(shard_offsets), "shard").select(
        "row.*", "shard", slot.alias("slot")
    )


def write_shards(docs: DataFrame, path: str, num_shards: int) -> None:
    """Write the result of `assign_shards` to a new Parquet directory, partitioned by `shard`."""
    assign_shards(docs, num_shards).sortWithinPartitions(
        "shard", "slot"
    ).write.partitionBy("shard").parquet(path)


def plan_shard_allocation(
    histogram: Iterable[tuple[int, int]], num_shards: int
) -> Iterator[tuple[int, int, int]]:
    """Yield (size, shard, group count) allocations for a (size, group count) histogram sorted by descending size."""
    heap = [(0, shard) for shard in range(num_shards)]
    for size, count in histogram:
        allocation = (
            _bulk_allocate(heap, size, count) if count > num_shards else Counter()
        )
        if allocation:
            heap = sorted(
                (load + size * allocation[shard], shard) for load, shard in heap
            )
        for _ in range(count - allocation.total()):
            load, shard = heap[0]
            heapq.heapreplace(heap, (load + size, shard))
            allocation[shard] += 1
        yield from (
            (size, shard, num_groups)
            for shard, num_groups in sorted(allocation.items())
            if num_groups
        )


def _bulk_allocate(heap: list[tuple[int, int]], size: int, count: int) -> Counter:
    """Return how many groups the heap would assign to each shard until fewer groups than shards remain."""
    min_load, least_loaded_shard = heap[0]
    if size <= 0:
        return Counter({least_loaded_shard: count})

    def allocate_up_to(target_load: int) -> Counter:
        return Counter(
            {
                shard: -((load - target_load) // size)
                for load, shard in heap
                if load < target_load
            }
        )

    target_loads = range(min_load, min_load + size * count + 1)
    return allocate_up_to(
        target_loads[
            bisect_right(
                target_loads, count, key=lambda load: allocate_up_to(load).total()
            )
            - 1
        ]
    )


def _assign_groups_to_shards(keyed: DataFrame, num_shards: int) -> DataFrame:
    """Return (group, rank, shard), with groups ranked by descending size."""
    groups = keyed.groupBy("group").agg(F.sum("size").alias("size"))
    ranked = assign_dense_ids(groups, "rank", [desc("size"), "group"], first=0)
    histogram = (
        ranked.groupBy("size").count().toArrow().sort_by([("size", "descending")])
    )
    size_counts = zip(*[map(int, column.to_numpy()) for column in histogram.columns])
    _, shard_ids, counts = np.fromiter(
        plan_shard_allocation(size_counts, num_shards), np.dtype((np.int64, 3))
    ).T
    return assign_runs(ranked, counts, {"shard": shard_ids.astype(np.int32)}).select(
        "group", "rank", "shard"
    )

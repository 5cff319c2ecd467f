"""Test that shard loads match a greedy min-heap scheduler, groups are co-located and slots are contiguous."""

import heapq
import zlib
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from pantrylake.llm import queries
from pantrylake.llm.sharding import assign_shards, plan_shard_allocation, write_shards
from tests.llm.support import documents, read_stored_documents
from tests.support import assert_same_rows, collect_rows, create_dataframe


def compute_reference_loads(sizes, num_shards):
    heap = [(0, shard) for shard in range(num_shards)]
    for size in sorted(sizes, reverse=True):
        heapq.heapreplace(heap, (heap[0][0] + size, heap[0][1]))
    return Counter({shard: load for load, shard in heap})


@settings(deadline=None, database=None)
@given(
    st.dictionaries(st.integers(0, 50) | st.integers(0, 5000), st.integers(1, 200)),
    st.integers(1, 9),
)
def test_histogram_allocation_matches_per_group_allocation(histogram, num_shards):
    loads, allocated_counts = Counter(), Counter()
    for size, shard, num_groups in plan_shard_allocation(
        sorted(histogram.items(), reverse=True), num_shards
    ):
        loads[shard] += size * num_groups
        allocated_counts[size] += num_groups
    assert allocated_counts == histogram
    assert loads == compute_reference_loads(Counter(histogram).elements(), num_shards)


def test_allocation_scales_to_billions_of_equal_size_groups():
    assert list(plan_shard_allocation([(10**11, 1), (10, 4 * 10**10)], 2))[1:] == [
        (10, 0, 15 * 10**9),
        (10, 1, 25 * 10**9),
    ]


def test_query_assigns_every_row_to_a_shard(spark, corpus_dir):
    docs = [
        (doc_id, text.encode()) for doc_id, text in read_stored_documents(corpus_dir)
    ]
    result_df = queries.balanced_shards(spark, corpus_dir)
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "bigint",
        "bigint",
        "string",
        "int",
        "bigint",
        "int",
    ]
    rows = collect_rows(result_df)
    assert Counter(row[:3] for row in rows) == Counter(
        (doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in docs
    )
    loads = Counter()
    slots_by_shard = defaultdict(list)
    shard_by_group = {}
    for _, size, checksum, _, shard, slot, _ in rows:
        loads[shard] += size
        slots_by_shard[shard].append(slot)
        assert shard_by_group.setdefault((size, checksum), shard) == shard
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    text_counts = Counter(text for _, text in docs)
    assert loads == compute_reference_loads(
        [(len(text) + 1) * count for text, count in text_counts.items()], queries.SHARDS
    )


def test_loads_match_reference_for_1000_shards(spark):
    docs_df = spark.range(30_000).selectExpr(
        "id AS doc_id", "1 + id * id % 7 AS tokens"
    )
    sharded_df = assign_shards(docs_df, 1000, col("doc_id"), col("tokens"))
    expected = compute_reference_loads(
        [1 + doc_id * doc_id % 7 for doc_id in range(30_000)], 1000
    )
    assert dict(collect_rows(sharded_df.groupBy("shard").sum("tokens"))) == expected


def test_tie_breaking_is_independent_of_partitioning(spark):
    docs_df = documents(spark, [f"{number % 70:03d}" for number in range(300)])
    assert_same_rows(
        assign_shards(docs_df.repartition(7), 4), assign_shards(docs_df.coalesce(1), 4)
    )


def test_supports_custom_group_and_size_columns(spark):
    rows = [
        (1, "big", 9),
        (2, "big", 9),
        (3, None, 4),
        (4, None, None),
        (5, "small", 3),
    ]
    docs_df = create_dataframe(spark, rows, "doc_id bigint, source string, tokens int")
    sharded_df = assign_shards(docs_df, 2, col("source"), col("tokens")).select(
        "doc_id", "shard", "slot"
    )
    assert_same_rows(
        sharded_df, [(1, 0, 0), (2, 0, 1), (3, 1, 0), (4, 1, 1), (5, 1, 2)]
    )


def test_writes_shards_as_partition_directories(spark, tmp_path):
    docs_df = documents(spark, ["aaa", "bb", "c", "c"])
    write_shards(docs_df, str(tmp_path / "out"), 3)
    assert sorted(path.name for path in (tmp_path / "out").glob("shard=*")) == [
        "shard=0",
        "shard=1",
        "shard=2",
    ]
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "out")).select("doc_id", "text"), docs_df
    )
    with pytest.raises(ValueError):
        assign_shards(docs_df, 0)

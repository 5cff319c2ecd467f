"""Heuristic bin packing of document chunks to minimize the number of training sequences.

A sequence holds at most two chunks longer than a third of its capacity, so packing those is a matching problem.
Pairing the longest chunk with the longest one that fits gives a maximum matching. Shorter chunks are then
packed using best-fit decreasing.

Chunks of equal length are interchangeable, so the plan is built from the length histogram, one range of
sequences at a time. Its size depends only on the capacity, and it matches the plan that a single machine
would build for the whole corpus. Spark ranks the chunks and looks up their assignments.
"""

from collections import Counter, defaultdict
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    expr,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
)

from pantrylake.llm.columns import temp_column_name
from pantrylake.llm.pieces import END_OF_TEXT, TOKENIZER, tokenize_and_chunk
from pantrylake.llm.runs import assign_runs
from pantrylake.operators.lineage import materialize_table
from pantrylake.operators.numbering import assign_dense_ids

CAPACITY = 2048


class PackingRun(NamedTuple):
    """A range of consecutive sequences with `each` chunks of the same length per sequence, starting at `offset`."""

    length: int
    first_sequence: int
    sequences: int
    each: int
    offset: int


def pack_documents(
    docs: DataFrame,
    capacity: int = CAPACITY,
    tokenizer: str = TOKENIZER,
    end_id: int = END_OF_TEXT,
) -> DataFrame:
    """Split documents into chunks of token ids with `tokenize_and_chunk`, then pack them with `pack_pieces`."""
    return pack_pieces(tokenize_and_chunk(docs, capacity, tokenizer, end_id), capacity)


def pack_pieces(chunks: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Assign each (`doc_id`, `piece`, `length`) row a zero-based `sequence_id` and an `offset` in that sequence.

    Chunks of equal length are assigned in `doc_id`, `piece` order, nulls first. Duplicate rows are packed
    separately. Raises `ValueError` if a length is null or outside 1 to `capacity`. Empty input returns no rows.
    """
    row_id = temp_column_name()
    indexed = materialize_table(
        chunks.drop("sequence_id", "offset").withColumn(
            row_id, monotonically_increasing_id()
        )
    )
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(indexed.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces are not between 1 and {capacity} long"
        )

    plan = sorted(plan_runs(histogram, capacity))
    runs = dict(
        zip(
            PackingRun._fields,
            np.array(plan, np.int64).reshape(-1, len(PackingRun._fields)).T,
        )
    )

    # Rank only the keys, so payload columns such as token ids are shuffled just once, in the final join.
    sort_cols = ["length", "doc_id", "piece", row_id]
    ranked = assign_dense_ids(
        indexed.select(sort_cols), "rank", sort_cols, first=0
    ).select(row_id, "rank")
    assignments = assign_runs(ranked, runs["sequences"] * runs["each"], runs).select(
        row_id,
        expr("first_sequence + turn div each").alias("sequence_id"),
        (col("offset") + col("turn") % col("each") * col("length")).alias("offset"),
    )
    return indexed.join(assignments, row_id).drop(row_id)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate the output of `pack_documents` into training sequences: (sequence_id, ids, doc_ids, offsets)."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("parts")
    ids = aggregate("parts.ids", lit(b""), lambda acc, chunk: concat(acc, chunk)).alias(
        "ids"
    )
    sequences = packed.groupBy("sequence_id").agg(parts)
    return sequences.select("sequence_id", ids, "parts.doc_id", "parts.offset").toDF(
        "sequence_id", "ids", "doc_ids", "offsets"
    )


def plan_runs(histogram: Mapping[int, int], capacity: int) -> list[PackingRun]:
    """Build a packing plan from a histogram of chunk lengths."""
    plan = _PackingPlan(capacity)
    remaining = Counter(histogram)
    lengths = sorted(remaining, reverse=True)
    large_lengths = [length for length in lengths if 3 * length > capacity]
    for length in large_lengths:
        for paired_length in (
            other for other in large_lengths if other <= min(length, capacity - length)
        ):
            if num_pairs := (
                remaining[length] // 2
                if paired_length == length
                else min(remaining[length], remaining[paired_length])
            ):
                plan.begin(num_pairs, length, paired_length)
                remaining[length] -= num_pairs
                remaining[paired_length] -= num_pairs
        plan.begin(remaining.pop(length), length)
    for length in lengths[len(large_lengths) :]:
        plan.best_fit(length, remaining[length])
    return plan.runs


class _PackingPlan:
    """Packing state: the planned runs, and sequence ranges indexed by remaining capacity."""

    def __init__(self, capacity: int):
        self.capacity, self.size = capacity, 0
        self.runs: list[PackingRun] = []
        self.by_room: dict[int, list[range]] = defaultdict(list)

    def begin(self, count: int, *lengths: int) -> None:
        """Open `count` sequences, each with one chunk of every given length."""
        if count:
            self._fill(self._open(count), self.capacity, lengths, 1)

    def best_fit(self, length: int, count: int) -> None:
        """Pack `count` chunks using best fit. A selected sequence remains the best fit until no more chunks fit."""
        while count:
            free_space = next(
                (
                    space
                    for space in range(length, self.capacity)
                    if self.by_room.get(space)
                ),
                self.capacity,
            )
            chunks_per_sequence = min(free_space // length, count)
            num_sequences = count // chunks_per_sequence
            available = (
                self.by_room[free_space].pop()
                if free_space < self.capacity
                else self._open(num_sequences)
            )
            if available[num_sequences:]:
                self.by_room[free_space].append(available[num_sequences:])
            self._fill(
                available[:num_sequences], free_space, (length,), chunks_per_sequence
            )
            count -= chunks_per_sequence * len(available[:num_sequences])

    def _open(self, count: int) -> range:
        self.size += count
        return range(self.size - count, self.size)

    def _fill(
        self,
        sequences: range,
        free_space: int,
        lengths: tuple[int, ...],
        chunks_per_sequence: int,
    ) -> None:
        for length in lengths:
            self.runs.append(
                PackingRun(
                    length,
                    sequences.start,
                    len(sequences),
                    chunks_per_sequence,
                    self.capacity - free_space,
                )
            )
            free_space -= chunks_per_sequence * length
        self.by_room[free_space].append(sequences)

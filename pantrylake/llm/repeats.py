"""Exact substring deduplication: remove every long substring that occurs more than once in a corpus.

No corpus-wide index is built. Texts are split into segments with content-defined keys (`anchors`), so all
occurrences of a substring land in the same shard. Each shard then finds its repeats with its own suffix
array and Burrows-Wheeler transform (`common_prefixes`). Only keys are shuffled at first: a segment's
bytes are shuffled only if its key occurs more than once.

Identical texts and identical segments are collapsed into one row with a count. A hot key whose distinct
segments exceed the shard size, such as a common passage in many contexts, is split using longer anchors.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count,
    first,
    get,
    length,
    lit,
    sort_array,
    struct,
)

from pantrylake.llm.anchors import find_segments
from pantrylake.llm.arrays import (
    binary_array,
    to_bytes_and_offsets,
    changes,
    lengths_to_offsets,
    concat_ranges,
    iter_batch_slices,
)
from pantrylake.llm.columns import (
    digest,
    temp_column_name,
    sanitize_text,
    with_struct_fields,
)
from pantrylake.llm.common_prefixes import repeated_spans
from pantrylake.llm.spans import BYTE_SPANS_TYPE, remove_byte_spans
from pantrylake.operators.joins import lookup_join, broadcast_if_small, union_by_name
from pantrylake.operators.lineage import materialize_counted, materialize_table

MIN_BYTES = 200
SHARD_BYTES = 2**20

_SEGMENT_LOCATIONS_SCHEMA = (
    "digest binary, start int, length int, key bigint, salt int, is_shared boolean"
)
_SEGMENTS_SCHEMA = (
    "digest binary, copies bigint, start bigint, key bigint, bytes binary"
)
_SPANS_SCHEMA = "digest binary, start bigint, end bigint"
_BATCH_SIZE_BYTES = 2**20


def remove_repeats(
    docs: DataFrame, min_bytes: int = MIN_BYTES, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Add `removed_spans` (maximal spans of repeated UTF-8 bytes) and `kept_bytes` (the rest) to each document.

    A byte is removed if it lies in a substring of length `min_bytes` that also occurs at another position, in
    the same text or another, even if the two overlap. All occurrences are removed, and matches never cross text
    boundaries. A span may split a multi-byte character. `shard_bytes` bounds task memory and does not affect
    the result.

    Null and empty texts have zero bytes, and long texts are not truncated. Duplicate rows count as repeats of
    each other, and all of them are returned. Only the text column is read. Empty input returns no rows.
    """
    rows = docs.select(
        digest(sanitize_text()).alias("digest"),
        sanitize_text().cast("binary").alias("bytes"),
    )
    duplicate_texts = (
        rows.groupBy("digest", length("bytes").cast("long").alias("end"))
        .count()
        .filter("count > 1")
    )
    span_dfs = [
        duplicate_texts.filter(col("end") >= min_bytes).select(
            "digest", lit(0).cast("long").alias("start"), "end"
        )
    ]

    anchor = max(1, min_bytes * 8 // 25)
    segments = _find_shared_segments(rows, min_bytes, anchor)
    while segments is not None:
        spans, hot_segments = _find_repeats(
            materialize_table(segments),
            min_bytes,
            shard_bytes,
            can_split=anchor < min_bytes,
        )
        span_dfs.append(spans)
        anchor = min_bytes - (min_bytes - anchor) // 6
        segments = (
            None
            if hot_segments is None
            else hot_segments.mapInArrow(
                partial(_split_segments, min_bytes, anchor), _SEGMENTS_SCHEMA
            )
        )

    join_key = temp_column_name()
    spans = temp_column_name()
    removals = broadcast_if_small(
        _merge_spans(union_by_name(span_dfs)).toDF(join_key, spans)
    )
    joined = lookup_join(
        docs.withColumn(join_key, digest(sanitize_text())), removals, join_key, "left"
    )
    return with_struct_fields(
        joined,
        remove_byte_spans(sanitize_text(), col(spans)),
        ["removed_spans", "kept_bytes"],
    ).drop(join_key, spans)


def _find_shared_segments(rows: DataFrame, window: int, anchor: int) -> DataFrame:
    """Deduplicate the texts and return the segments whose anchor occurs more than once."""
    texts = rows.groupBy("digest").agg(
        first("bytes").alias("bytes"), count("*").alias("copies")
    )
    # Sort so that salts are deterministic across task retries.
    locations = texts.sortWithinPartitions("digest").mapInArrow(
        partial(_locate_segments, window, anchor), _SEGMENT_LOCATIONS_SCHEMA
    )
    with_counts = locations.withColumn(
        "places", count("*").over(Window.partitionBy("key", "salt"))
    )
    segment_list = collect_list(struct("start", "length", "key")).alias("wanted")
    requested_segments = (
        with_counts.filter("is_shared OR places > 1")
        .groupBy("digest")
        .agg(segment_list)
    )
    return texts.join(requested_segments, "digest").mapInArrow(
        _extract_requested_segments, _SEGMENTS_SCHEMA
    )


def _find_repeats(
    segments: DataFrame, window: int, shard_bytes: int, can_split: bool
) -> tuple[DataFrame, DataFrame | None]:
    """Return (digest, start, end) for repeats resolved in this pass, and the distinct segments of any hot keys."""
    # A unique segment has one source location. A duplicated one is a repeat in full, and is kept only for others to match.
    source_cols = [first(name).alias(name) for name in ("digest", "start")]
    variants = materialize_table(
        segments.groupBy("key", "bytes").agg(
            F.sum("copies").alias("copies"), *source_cols
        )
    )
    variant_digest = digest(col("bytes")).alias("variant")
    end = (col("start") + length("bytes")).alias("end")
    locations = segments.filter("copies = 1").select(
        "digest", "start", end, variant_digest
    )
    duplicate_spans = lookup_join(
        locations,
        variants.filter("copies > 1").select(variant_digest),
        "variant",
        "left_semi",
    ).drop("variant")

    hot_segments = None
    if can_split:
        key_sizes = variants.groupBy("key").agg(F.sum(length("bytes")).alias("load"))
        hot_keys, hot_key_count = materialize_counted(
            key_sizes.filter(col("load") > shard_bytes).select("key")
        )
        if hot_key_count:
            hot_segments = lookup_join(variants, hot_keys, "key", "left_semi")
            variants = lookup_join(variants, hot_keys, "key", "left_anti")
    shards = variants.repartition("key").sortWithinPartitions("key")
    return (
        duplicate_spans.unionByName(
            shards.mapInArrow(
                partial(_search_shards, window, shard_bytes), _SPANS_SCHEMA
            )
        ),
        hot_segments,
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge each text's overlapping or adjacent spans and return (digest, spans).

    Starts and ends are sorted independently. A merged span closes at `end[i]` when `start[i + 1]` is greater.
    """
    boundaries = spans.groupBy("digest").agg(
        *[sort_array(collect_list(name)).alias(name) for name in ("start", "end")]
    )
    starts = F.filter(
        "start", lambda start, i: coalesce(start > get("end", i - 1), lit(True))
    )
    ends = F.filter(
        "end", lambda end, i: coalesce(end < get("start", i + 1), lit(True))
    )
    return boundaries.select("digest", arrays_zip(starts, ends).cast(BYTE_SPANS_TYPE))


def _locate_segments(
    window: int, anchor: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the location of every segment, without its bytes.

    Only one segment per key in each batch needs to be matched against other batches, so the rest are salted.
    """
    for batch in batches:
        segments = find_segments(batch["bytes"], window, anchor)
        order = np.argsort(segments["key"], kind="stable")
        is_duplicate_key = ~changes(segments["key"][order])
        salts = np.zeros(len(order), np.int32)
        is_shared = segments["anchors"] > 1
        salts[order[is_duplicate_key]] = order[is_duplicate_key]
        is_shared[order[is_duplicate_key | np.roll(is_duplicate_key, -1)]] = True
        yield pa.record_batch(
            {
                "digest": batch["digest"].take(segments["row"]),
                "start": segments["start"].astype(np.int32),
                "length": segments["length"].astype(np.int32),
                "key": segments["key"],
                "salt": salts,
                "is_shared": is_shared,
            }
        )


def _extract_requested_segments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        starts, lengths, keys = (
            field.to_numpy() for field in batch["wanted"].flatten().flatten()
        )
        rows = batch["wanted"].value_parent_indices().to_numpy()
        yield from _extract_segments(
            batch, np.zeros(len(batch), np.int64), rows, starts, lengths, keys
        )


def _split_segments(
    window: int, anchor: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        segments = find_segments(batch["bytes"], window, anchor)
        yield from _extract_segments(
            batch,
            batch["start"].to_numpy(),
            segments["row"],
            segments["start"],
            segments["length"],
            segments["key"],
        )


def _extract_segments(
    batch: pa.RecordBatch, base_offsets: np.ndarray, *locations: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield the segments at (rows, starts, lengths, keys). `base_offsets` holds each row's offset in its source text."""
    data, offsets = to_bytes_and_offsets(batch["bytes"])
    for batch_slice in iter_batch_slices(
        lengths_to_offsets(locations[2]), _BATCH_SIZE_BYTES
    ):
        rows, starts, lengths, keys = (values[batch_slice] for values in locations)
        content = binary_array(
            data[concat_ranges(offsets[rows] + starts, lengths)],
            lengths_to_offsets(lengths),
        ).cast(pa.binary())
        source_cols = {name: batch[name].take(rows) for name in ("digest", "copies")}
        yield pa.record_batch(
            source_cols
            | {"start": base_offsets[rows] + starts, "key": keys, "bytes": content}
        )


def _search_shards(
    window: int, shard_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the repeated spans within segments that occur only once. Keys with no such segment are not indexed."""
    for batch in _rebatch_by_key(batches):
        key_indices = np.cumsum(changes(batch["key"].to_numpy())) - 1
        batch = batch.filter(
            (np.bincount(key_indices, batch["copies"].to_numpy() == 1) > 0)[key_indices]
        )
        key_offsets = np.append(
            np.flatnonzero(changes(batch["key"].to_numpy())), len(batch)
        )
        for key_slice in iter_batch_slices(
            to_bytes_and_offsets(batch["bytes"])[1][key_offsets], shard_bytes
        ):
            shard = batch[key_offsets[key_slice.start] : key_offsets[key_slice.stop]]
            rows, starts, ends = repeated_spans(shard["bytes"], window)
            digests = shard["digest"].take(rows)
            base_offsets = shard["start"].to_numpy()[rows]
            spans = pa.record_batch(
                {
                    "digest": digests,
                    "start": base_offsets + starts,
                    "end": base_offsets + ends,
                }
            )
            yield spans.filter(shard["copies"].to_numpy()[rows] == 1)


def _rebatch_by_key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch key-sorted input so that no key is split across batches."""
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        last_key_start = int(
            np.searchsorted(rows["key"].to_numpy(), rows["key"][-1].as_py())
        )
        pending = [rows[last_key_start:]]
        if last_key_start:
            yield rows[:last_key_start]
    yield from pending

"""Types for the text spans detected by a scan, and helpers to mask or remove them."""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from pantrylake.llm.arrays import (
    binary_array,
    to_bytes_and_offsets,
    list_array,
    merge_spans,
    lengths_to_offsets,
    positions_to_parent_indices,
    struct_array,
)
from pantrylake.llm.columns import apply_batched_udf

BATCH_SIZE_BYTES = 4 * 2**20

FINDINGS_TYPE = "array<struct<kind:string,start:bigint,end:bigint,by_pattern:boolean>>"
ARROW_FINDINGS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "by_pattern": pa.bool_(),
        }
    )
)
BYTE_SPANS_TYPE = "array<struct<start:bigint,end:bigint>>"


class Finding(NamedTuple):
    """A half-open span in code points. `by_pattern` is true if a fixed pattern matches the text as written."""

    kind: str
    start: int
    end: int
    by_pattern: bool


def mask(text: str, findings: Iterable[Finding]) -> str:
    """Replace each finding in the text with `[KIND]`. Overlapping findings share the label of the first."""
    parts, cursor = [], 0
    for finding in sorted(findings, key=lambda span: (span.start, -span.end)):
        if finding.start >= cursor:
            parts += [text[cursor : finding.start], f"[{finding.kind.upper()}]"]
        cursor = max(cursor, finding.end)
    return "".join([*parts, text[cursor:]])


def remove_byte_spans(text: Column, spans: Column) -> Column:
    """Remove byte spans from the text, returning a struct of the merged `spans` and the remaining bytes as `kept`.

    Input spans have a `start` and an `end`, and may be unsorted or overlapping. Null is treated as no spans.
    """
    return apply_batched_udf(
        lambda: _remove_spans_batch,
        f"struct<spans:{BYTE_SPANS_TYPE},kept:binary>",
        BATCH_SIZE_BYTES,
        text,
        spans,
    )


def _remove_spans_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
    data, offsets = to_bytes_and_offsets(texts)
    # Pad by one position between texts so that spans from adjacent rows are never merged.
    padded_offsets = offsets + np.arange(len(offsets))
    shifts = np.repeat(padded_offsets[:-1], spans.value_lengths().fill_null(0))
    starts, ends = merge_spans(
        *[spans.flatten().field(name).to_numpy() + shifts for name in ("start", "end")]
    )
    rows = positions_to_parent_indices(starts, padded_offsets)

    boundaries = np.concatenate(
        [[0], np.column_stack([starts - rows, ends - rows]).ravel(), [len(data)]]
    )
    keep_mask = np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))
    removed_lengths = np.bincount(rows, ends - starts, len(texts)).astype(np.int64)
    return struct_array(
        spans=list_array(
            rows,
            struct_array(
                start=starts - padded_offsets[rows], end=ends - padded_offsets[rows]
            ),
            len(texts),
        ),
        kept=binary_array(
            data[keep_mask], offsets - lengths_to_offsets(removed_lengths)
        ),
    )

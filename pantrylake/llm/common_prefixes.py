"""Find repeated substrings within a shard using a longest common prefix (LCP) array.

The array is computed from the shard's Burrows-Wheeler transform with the algorithm of Beller, Gog,
Ohlebusch and Schnattinger (2013), stopping early at the required match length.
"""

import numpy as np
import pyarrow as pa

from pantrylake.llm.arrays import (
    to_bytes_and_offsets,
    merge_spans,
    positions_to_parent_indices,
)
from pantrylake.llm.fm_index import SENTINEL, FMIndex, build_suffix_array

_SEPARATOR = SENTINEL + 1


def build_lcp_array(index: FMIndex, max_length: int) -> np.ndarray:
    """Return the LCP length of each suffix and its predecessor, capped at `max_length`, plus a trailing 0.

    Intervals are extended backwards breadth-first, so step n yields the intervals of strings of n + 1 symbols.
    An interval end not seen in an earlier step separates two suffixes with a common prefix of n symbols.
    Only those intervals are extended further, so their total count is less than the number of index rows.
    """
    lcp = np.full(index.size + 1, max_length, np.min_scalar_type(max_length))
    lcp[[0, -1]] = 0
    intervals = np.array([[0], [index.size]])
    for length in range(max_length):
        intervals = index.extensions(intervals)
        intervals = intervals.compress(lcp[intervals[1]] == max_length, axis=1)
        if not intervals.size:
            break
        lcp[intervals[1]] = length
    return lcp


def repeated_spans(
    texts: pa.Array, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, start and end of each merged byte span covered by repeated substrings.

    A repeated substring has `length` bytes and occurs at two or more positions in `texts`.
    """
    data, offsets = to_bytes_and_offsets(texts)
    byte_to_symbol = (
        np.cumsum(np.bincount(data, minlength=1) > 0) + _SEPARATOR
    ).astype(np.uint16)
    shard = np.append(
        np.insert(byte_to_symbol[data], offsets[1:], _SEPARATOR), np.uint16(SENTINEL)
    )
    offsets = offsets + np.arange(len(offsets))

    suffix_array = build_suffix_array(shard)
    is_repeat = (
        build_lcp_array(
            FMIndex(shard, suffix_array, int(byte_to_symbol[-1]) + 1), length
        )
        == length
    )
    starts = np.sort(suffix_array[is_repeat[:-1] | is_repeat[1:]])
    starts = starts[
        starts + length < offsets[positions_to_parent_indices(starts, offsets) + 1]
    ]
    starts, ends = merge_spans(starts, starts + length)
    rows = positions_to_parent_indices(starts, offsets)
    return rows, starts - offsets[rows], ends - offsets[rows]

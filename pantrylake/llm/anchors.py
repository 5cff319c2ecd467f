"""Split texts into segments so that identical windows always fall in segments with the same key.

A window's *anchor* is its minimizer: the substring of a given length with the lowest hash (Roberts et al.,
2004). Adjacent windows usually share an anchor; a *segment* is the byte range covered by such a run.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from pantrylake.llm.arrays import (
    to_bytes_and_offsets,
    changes,
    positions_to_parent_indices,
)

_WINDOWS_PER_BATCH = 2**15
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_COLUMNS = ("row", "start", "length", "key", "anchors")


def find_segments(
    texts: pa.Array, window_size: int, anchor_size: int
) -> dict[str, np.ndarray]:
    """Return the `row`, `start`, `length` and `key` of segments that together cover every window exactly once.

    `anchors` counts the anchor positions in a segment. A segment with only one contains no duplicate windows.
    """
    batches = [
        np.empty((len(_COLUMNS), 0), np.int64),
        *_iter_segments(*to_bytes_and_offsets(texts), window_size, anchor_size),
    ]
    return dict(zip(_COLUMNS, np.concatenate(batches, axis=1)))


def _iter_segments(
    data: np.ndarray, offsets: np.ndarray, window_size: int, anchor_size: int
) -> Iterator[np.ndarray]:
    # Also split runs at the start of each text and at the first window that extends past its end.
    boundaries = np.sort(np.concatenate([offsets, offsets - window_size + 1]))
    for batch_start in range(0, len(data) - window_size + 1, _WINDOWS_PER_BATCH):
        hashes = _hash_substrings(
            data[batch_start : batch_start + _WINDOWS_PER_BATCH + window_size - 1],
            anchor_size,
        )
        anchor_positions = _sliding_argmin(hashes, window_size - anchor_size + 1)
        is_split = changes(anchor_positions)
        is_split[
            boundaries[
                slice(
                    *np.searchsorted(
                        boundaries, [batch_start, batch_start + len(anchor_positions)]
                    )
                )
            ]
            - batch_start
        ] = True
        splits = np.flatnonzero(is_split)
        starts = batch_start + splits
        ends = (
            batch_start + np.append(splits[1:], len(anchor_positions)) + window_size - 1
        )
        rows = positions_to_parent_indices(starts, offsets)
        runs = np.stack(
            [rows, starts, ends, hashes[anchor_positions[splits]].view(np.int64)]
        )
        rows, starts, ends, keys = runs[:, ends <= offsets[rows + 1]]

        group_starts = np.flatnonzero(changes(keys) | changes(rows))
        anchor_counts = np.diff(group_starts, append=len(rows))
        rows = rows[group_starts]
        starts = starts[group_starts]
        ends = ends[group_starts + anchor_counts - 1]
        yield np.stack(
            [
                rows,
                starts - offsets[rows],
                ends - starts,
                keys[group_starts],
                anchor_counts,
            ]
        )


def _hash_substrings(data: np.ndarray, length: int) -> np.ndarray:
    """Hash every substring of `length` bytes by repeatedly combining pairs of shorter substring hashes."""
    hashed_length = 8 if length >= 8 else 1
    hashes = (
        np.ndarray(
            len(data) - hashed_length + 1, f"<u{hashed_length}", data, strides=(1,)
        )
        * _HASH_MULTIPLIER
    )
    while hashed_length < length:
        step = min(hashed_length, length - hashed_length)
        hashes = (
            (hashes[:-step] >> 29 ^ hashes[:-step]) + hashes[step:]
        ) * _HASH_MULTIPLIER
        hashed_length += step
    return hashes


def _sliding_argmin(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the index of the minimum hash in each window. The index is packed into the low bits and breaks ties."""
    index_mask = np.uint64(2 ** (_WINDOWS_PER_BATCH + window_size).bit_length() - 1)
    minima = hashes & ~index_mask | np.arange(len(hashes), dtype=np.uint64)
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        minima = np.minimum(minima[:-step], minima[step:])
        current_size += step
    return (minima & index_mask).view(np.int64)

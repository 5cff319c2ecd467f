"""A batch of texts as flat NumPy arrays, and the few moves on them that the operators' tasks share."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def to_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts end to end, and the offsets at which the texts begin and the last one ends."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def binary_array(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.Array:
    """The byte strings between consecutive offsets: the reverse of `bytes_of`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Equally long arrays as one array of structs."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def list_array(owners: np.ndarray, values: pa.Array, rows: int) -> pa.Array:
    """One list for each of so many rows, of the values it owns. `owners` are row numbers in ascending order."""
    return pa.ListArray.from_arrays(
        np.searchsorted(owners, np.arange(rows + 1)).astype(np.int32), values
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where pieces of these lengths begin when laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def positions_to_parent_indices(
    positions: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """The number of the piece in which each position lies."""
    return np.searchsorted(offsets, positions, side="right") - 1


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The integers of all ranges with these starts and lengths, end to end."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def lengths_to_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """For every element of pieces with these lengths, the number of its piece."""
    return np.repeat(np.arange(len(lengths)), lengths)


def changes(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it. The first does."""
    differs = np.ones(len(values), bool)
    differs[1:] = values[1:] != values[:-1]
    return differs


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The maximal runs that half-open spans cover, in order. Spans that touch are joined."""
    starts, ends = np.sort(starts), np.sort(ends)
    gaps = np.flatnonzero(starts[1:] > ends[:-1])
    return np.concatenate([starts[:1], starts[gaps + 1]]), np.concatenate(
        [ends[gaps], ends[-1:]]
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit integers one to one, with the constants of SplitMix64."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    values ^= values >> 30
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def iter_batch_slices(offsets: np.ndarray, limit: int) -> Iterator[slice]:
    """Runs of consecutive pieces that are no longer than `limit` together. A longer piece is a run of its own."""
    start = 0
    while start < len(offsets) - 1:
        stop = max(
            start + 1, int(positions_to_parent_indices(offsets[start] + limit, offsets))
        )
        yield slice(start, stop)
        start = stop

"""Weighted word shingles and their DartMinHash signatures (Christiani, 2020).

Each element defines a unit-rate Poisson process of points (darts) on a weight-by-time plane. Darts are
derived only from hashes, so they are identical across texts. A dart hits a text if it lies below the
element's weight in that text. Each dart maps to one signature coordinate, which stores its earliest hit,
so two texts agree on a coordinate with probability equal to their weighted Jaccard similarity. The cost
is the text's total weight plus k log k darts, rather than k hashes per element.
"""

import math
from itertools import accumulate, count
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from pantrylake.llm.arrays import (
    to_bytes_and_offsets,
    changes,
    mix64,
    lengths_to_parent_indices,
    lengths_to_offsets,
    concat_ranges,
    iter_batch_slices,
)
from pantrylake.llm.words import split_normalized_words

# A sort key holds the shingle hash in these low bits and the text's index within the batch in the high bits.
_HASH_BITS = 48
# Fractional bits of a dart's fixed-point time. They are random, so they also identify the dart.
_TIME_BITS = 40
_NO_HIT = np.iinfo(np.uint64).max
_VALUES_PER_BATCH = 2**15
# CDF of the Poisson distribution with mean 1, scaled to thresholds for 64-bit hashes.
_POISSON_CDF = np.array(
    [
        int(2**64 * p)
        for p in accumulate(1 / math.e / math.factorial(n) for n in range(14))
    ],
    np.uint64,
)


class WeightedSets(NamedTuple):
    """A flattened batch of weighted sets: each set's distinct elements, their positive weights, and set offsets."""

    elements: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    def units(self) -> "WeightedSets":
        """Split each element into unit-weight elements, the last of which may have a fractional weight."""
        unit_counts = np.ceil(self.weights).astype(np.int64)
        unit_indices = concat_ranges(0, unit_counts)
        elements = np.repeat(mix64(self.elements), unit_counts) + unit_indices.view(
            np.uint64
        )
        weights = np.minimum(np.repeat(self.weights, unit_counts) - unit_indices, 1)
        return WeightedSets(
            elements, weights, lengths_to_offsets(unit_counts)[self.offsets]
        )


def build_weighted_shingles(texts: pa.Array, shingle_size: int) -> WeightedSets:
    """Return each text's shingles of `shingle_size` normalized words, weighted by frequency.

    A shorter text produces a single shingle, unless it has no words.
    """
    words = split_normalized_words(texts)
    padded_hashes = np.insert(
        _hash_words(words.spellings), np.repeat(words.offsets[1:], shingle_size), 0
    )

    word_counts = np.diff(words.offsets)
    shingle_counts = np.maximum(word_counts - shingle_size + 1, word_counts > 0)
    starts = concat_ranges(
        words.offsets[:-1] + shingle_size * np.arange(len(texts)), shingle_counts
    )
    shingles = np.zeros(len(starts), np.uint64)
    for shift in range(shingle_size):
        shingles = mix64(shingles ^ padded_hashes[starts + shift])

    keys = np.sort(
        lengths_to_parent_indices(shingle_counts).view(np.uint64) << _HASH_BITS
        | shingles >> 64 - _HASH_BITS
    )
    group_starts = np.flatnonzero(changes(keys))
    elements = keys[group_starts] & np.uint64(2**_HASH_BITS - 1)
    return WeightedSets(
        elements,
        np.diff(group_starts, append=len(keys)),
        np.searchsorted(group_starts, lengths_to_offsets(shingle_counts)),
    )


def compute_signatures(sets: WeightedSets, num_hashes: int) -> np.ndarray:
    """Return a signature of `num_hashes` 32-bit values per set. Signatures of empty sets are not meaningful."""
    units = sets.units()
    unit_counts = np.diff(units.offsets)
    total_weights = np.bincount(
        lengths_to_parent_indices(unit_counts), units.weights, len(unit_counts)
    )
    earliest_hits = np.full((len(unit_counts), num_hashes), _NO_HIT)
    # About 7 in 8 signatures are complete after this many hits. The rest continue in rounds of the same length.
    hits_per_round = num_hashes * (math.log(num_hashes) + 2)
    for round_idx in count():
        pending_rows = np.flatnonzero(
            (earliest_hits == _NO_HIT).any(axis=1) & (unit_counts > 0)
        )
        if not len(pending_rows):
            return earliest_hits.astype(np.int32)
        durations = np.ceil(hits_per_round / total_weights[pending_rows]).astype(
            np.int64
        )
        for batch in iter_batch_slices(
            lengths_to_offsets(durations * unit_counts[pending_rows]), _VALUES_PER_BATCH
        ):
            _throw_darts(
                units,
                pending_rows[batch],
                round_idx * durations[batch],
                durations[batch],
                earliest_hits,
            )


def _hash_words(words: pa.Array) -> np.ndarray:
    """Hash each word by summing the hashes of its (position, byte) pairs."""
    hashes = np.empty(len(words), np.uint64)
    for batch in iter_batch_slices(to_bytes_and_offsets(words)[1], _VALUES_PER_BATCH):
        data, offsets = to_bytes_and_offsets(words[batch])
        hashes[batch] = np.add.reduceat(
            mix64((concat_ranges(0, np.diff(offsets)) << 8 | data).view(np.uint64)),
            offsets[:-1],
        )
    return hashes


def _throw_darts(
    units: WeightedSets,
    rows: np.ndarray,
    start_times: np.ndarray,
    durations: np.ndarray,
    earliest_hits: np.ndarray,
):
    """Generate all darts for the given sets' units and time intervals, updating `earliest_hits` in place."""
    times = concat_ranges(start_times, durations).view(np.uint64)
    rows = np.repeat(rows, durations)
    unit_counts = np.diff(units.offsets)[rows]
    unit_indices = concat_ranges(units.offsets[rows], unit_counts)
    time_indices = lengths_to_parent_indices(unit_counts)
    cell_hashes = mix64(units.elements[unit_indices] ^ mix64(times)[time_indices])
    num_hashes = earliest_hits.shape[1]
    for dart_idx, threshold in enumerate(_POISSON_CDF):
        active_cells = np.flatnonzero(cell_hashes >= threshold)
        if not len(active_cells):
            return
        cell_hashes = cell_hashes[active_cells]
        unit_indices = unit_indices[active_cells]
        time_indices = time_indices[active_cells]
        dart_hashes = mix64(cell_hashes + np.uint64(dart_idx))
        position_hashes = mix64(dart_hashes)
        is_hit = position_hashes >> 32 < units.weights[unit_indices] * 2.0**32
        hit_times = np.where(
            is_hit,
            times[time_indices] << _TIME_BITS | dart_hashes >> 64 - _TIME_BITS,
            _NO_HIT,
        )
        coordinates = ((position_hashes & 0xFFFFFFFF) * num_hashes >> 32).view(np.int64)
        np.minimum.at(
            earliest_hits.reshape(-1),
            rows[time_indices] * num_hashes + coordinates,
            hit_times,
        )

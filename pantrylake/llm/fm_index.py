"""FM-index over a single shard of symbols. All query methods are vectorized over arrays of queries."""

import numpy as np

from pantrylake.llm.arrays import changes

SENTINEL = 0
SUFFIX_SAMPLE_INTERVAL = 16


class BitVector:
    """Bit vector packed into 64-bit blocks, with cumulative popcounts for rank queries."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self.blocks = np.concatenate(
            [packed, np.zeros(8 + -len(packed) % 8, np.uint8)]
        ).view("<u8")
        popcounts = np.bitwise_count(self.blocks)
        self.ones_before = np.cumsum(popcounts, dtype=np.int64) - popcounts
        self.zeros = len(bits) - int(self.ones_before[-1])

    def get(self, positions: np.ndarray) -> np.ndarray:
        """Return the bit at each position."""
        return (
            self.blocks[positions >> 6] >> (positions & 63).view(np.uint64) & 1
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        block_idx = positions >> 6
        mask = (1 << (positions & 63).view(np.uint64)) - 1
        return self.ones_before[block_idx] + np.bitwise_count(
            self.blocks[block_idx] & mask
        )


class FMIndex:
    """Burrows-Wheeler transform stored as a wavelet tree, with a suffix array sampled every 16 text positions.

    The text must contain `SENTINEL` exactly once, at the end. A *row* is an index into the suffix array, and
    suffixes with a common prefix form an *interval* of rows. Intervals are passed as a (2, n) array of start
    rows and exclusive end rows. The tree uses one bit vector per level, least significant bit first (a wavelet
    matrix). This keeps its leaves sorted, so one rank traversal for a symbol is one backward search step.
    """

    def __init__(self, text: np.ndarray, suffix_array: np.ndarray, alphabet_size: int):
        self.size = len(text)
        self.levels = []
        bwt = text.astype(np.min_scalar_type(alphabet_size))[suffix_array - 1]
        for bit in range((alphabet_size - 1).bit_length()):
            is_one = (bwt >> bit & 1).astype(bool)
            self.levels.append(BitVector(is_one))
            bwt = np.concatenate([bwt.compress(~is_one), bwt.compress(is_one)])
        is_sampled = suffix_array % SUFFIX_SAMPLE_INTERVAL == 0
        self.sampled = BitVector(is_sampled)
        self.samples = suffix_array.compress(is_sampled)

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Find the interval of each pattern (a slice of `symbols`) by backward search; empty if there is no match."""
        intervals = np.repeat([[0], [self.size]], len(starts), axis=1)
        remaining = lengths.copy()
        active = np.flatnonzero(lengths)
        while len(active):
            remaining[active] -= 1
            bounds = intervals[:, active]
            query_symbols = symbols[starts[active] + remaining[active]]
            for bit, level in enumerate(self.levels):
                ones = level.rank(bounds)
                bounds = np.where(
                    query_symbols >> bit & 1, level.zeros + ones, bounds - ones
                )
            intervals[:, active] = bounds
            active = active[(bounds[0] < bounds[1]) & (remaining[active] > 0)]
        return intervals

    def extensions(self, intervals: np.ndarray) -> np.ndarray:
        """Return the non-empty intervals of all one-symbol left extensions of the given intervals."""
        for level in self.levels:
            ones = level.rank(intervals)
            intervals = np.concatenate([intervals - ones, level.zeros + ones], axis=1)
            intervals = intervals.compress(intervals[0] < intervals[1], axis=1)
        return intervals

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the text position of each row's suffix by following the LF mapping to a sampled row."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        for steps in range(SUFFIX_SAMPLE_INTERVAL):
            is_sampled = self.sampled.get(rows)
            positions[pending[is_sampled]] = (
                self.samples[self.sampled.rank(rows[is_sampled])] + steps
            )
            rows = rows[~is_sampled]
            pending = pending[~is_sampled]
            for level in self.levels:
                ones = level.rank(rows)
                rows = np.where(level.get(rows), level.zeros + ones, rows - ones)
        return positions


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array of a text that contains `SENTINEL` exactly once, at the end.

    Uses prefix doubling: each pass sorts the tied suffixes by the rank of the suffix after their sorted prefix.
    """
    size = len(text)
    position_bits = len(text).bit_length()
    symbol_bits = max(1, int(text.max()).bit_length())
    prefix_len = max(1, (63 - position_bits) // symbol_bits)
    padded = np.concatenate([text, np.zeros(prefix_len, text.dtype)])
    keys = np.zeros(size, np.int64)
    for shift in range(prefix_len):
        keys <<= symbol_bits
        keys |= padded[shift : shift + size]

    suffix_array = np.empty(size, np.int64)
    ranks = np.empty(size, np.int32)
    rows = starts = np.arange(size)
    while len(rows):
        keys, starts = _sort_by_key(keys, starts, position_bits)
        is_first = changes(keys)
        first_rows = np.maximum.accumulate(rows * is_first)
        suffix_array[rows], ranks[starts] = starts, first_rows
        tied = np.flatnonzero(~(is_first & np.append(is_first[1:], True)))
        rows, starts = rows[tied], starts[tied]
        keys = first_rows[tied] << position_bits | ranks[starts + prefix_len]
        prefix_len *= 2
    return suffix_array


def _sort_by_key(
    keys: np.ndarray, positions: np.ndarray, position_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort both arrays by key. Packing each pair into one int64, when it fits, is several times faster."""
    if int(keys.max()).bit_length() + position_bits > 63:
        order = np.argsort(keys)
        return keys[order], positions[order]
    packed = np.sort(keys << position_bits | positions)
    return packed >> position_bits, packed & (1 << position_bits) - 1

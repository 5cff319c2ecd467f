"""Vectorized execution of a deterministic transducer over all chunks of a batch of texts.

A chunk's entry state is unknown until the preceding chunks have been processed. A *state map* from possible
entry states to exit states is therefore computed for each chunk, and the maps are composed with a parallel
prefix scan (Ladner and Fischer, 1980). A text of n chunks takes log n steps.
"""

from collections.abc import Callable

import numpy as np

from pantrylake.llm.arrays import changes, lengths_to_parent_indices, concat_ranges

START_STATE = 0
CHUNK_SYMBOLS = 64

# Vectorized transition function: (states, input symbols) -> (next states, outputs).
TransitionFn = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]

# A state map entry is packed into one integer: the chunk index in the high bits and the state in these low bits.
_STATE_BITS = 32
_STATE_MASK = 2**_STATE_BITS - 1


def transduce(
    transition_fn: TransitionFn,
    symbols: np.ndarray,
    offsets: np.ndarray,
    chunk_symbols: int = CHUNK_SYMBOLS,
) -> np.ndarray:
    """Return the transducer's output for each symbol, running every text delimited by `offsets` from `START_STATE`."""
    chunk_counts = -(-np.diff(offsets) // chunk_symbols)
    text_indices = lengths_to_parent_indices(chunk_counts)
    starts = offsets[text_indices] + chunk_symbols * concat_ranges(0, chunk_counts)
    sizes = np.minimum(chunk_symbols, offsets[text_indices + 1] - starts)
    outputs = np.empty(len(symbols), np.int16)

    def run_chunks(entries: np.ndarray) -> np.ndarray:
        """Return the exit state for each (chunk, state) entry. Writes to `outputs` as a side effect."""
        order = np.argsort(-sizes[entries >> _STATE_BITS], kind="stable")
        chunks = entries[order] >> _STATE_BITS
        states = entries[order] & _STATE_MASK
        positions = starts[chunks]
        for num_active in np.searchsorted(
            -sizes[chunks], -np.arange(sizes[chunks].max(initial=0))
        ):
            positions = positions[:num_active]
            states[:num_active], outputs[positions] = transition_fn(
                states[:num_active], symbols[positions]
            )
            positions += 1
        return states[np.argsort(order, kind="stable")]

    initial_entries = np.arange(len(starts)) << _STATE_BITS | START_STATE
    sources, targets = _build_state_maps(
        run_chunks,
        initial_entries,
        is_continued=starts + sizes < offsets[text_indices + 1],
    )
    run_chunks(
        _compose_state_maps(sources, targets, initial_entries[changes(text_indices)])
    )
    return outputs


def _build_state_maps(
    run_chunks: Callable[[np.ndarray], np.ndarray],
    frontier: np.ndarray,
    is_continued: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Map each entry to the next chunk's entry, covering `START_STATE` and every exit state of the previous map."""
    sources = targets = np.empty(0, np.int64)
    while len(frontier := frontier[is_continued[frontier >> _STATE_BITS]]):
        next_entries = (frontier >> _STATE_BITS) + 1 << _STATE_BITS | run_chunks(
            frontier
        )
        sources = np.concatenate([sources, frontier])
        targets = np.concatenate([targets, next_entries])
        next_entries.sort()
        frontier = np.setdiff1d(
            next_entries[changes(next_entries)], sources, assume_unique=True
        )
    return sources, targets


def _compose_state_maps(
    sources: np.ndarray, targets: np.ndarray, first_entries: np.ndarray
) -> np.ndarray:
    """Resolve each chunk's actual entry by pointer jumping. Each step doubles the map span and the resolved chunks."""
    entries, inverse = np.unique(
        np.concatenate([sources, targets, first_entries]), return_inverse=True
    )
    sources, targets, resolved = np.split(inverse, [len(sources), 2 * len(sources)])
    sentinel = len(entries)
    jump_table = np.full(sentinel + 1, sentinel)
    jump_table[sources] = targets
    while len(newly_resolved := jump_table[resolved][jump_table[resolved] != sentinel]):
        resolved = np.concatenate([resolved, newly_resolved])
        jump_table = jump_table[jump_table]
    return entries[resolved]

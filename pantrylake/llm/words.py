"""Vectorized word splitting for batches of texts, without creating a Python object per word."""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from pantrylake.llm.arrays import binary_array, to_bytes_and_offsets, lengths_to_offsets

WHITE_SPACE = string.whitespace.encode()
NOT_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())


class Words(NamedTuple):
    """All words in a batch, their start and end byte offsets, and the index of each text's first word."""

    spellings: pa.Array
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


def split_words(texts: pa.Array, separators: bytes, lower_case: bool = False) -> Words:
    """Split texts into non-empty words on the given ASCII separators. `lower_case` only affects A-Z."""
    data, offsets = to_bytes_and_offsets(texts)
    content = data.tobytes()
    is_word_byte = np.frombuffer(
        content.translate(bytes(byte not in separators for byte in range(256))), bool
    )
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
    word_bytes = content.translate(
        bytes(range(256)).lower() if lower_case else None, separators
    )
    return Words(
        binary_array(word_bytes, lengths_to_offsets(ends - starts)),
        starts,
        ends,
        np.searchsorted(starts, offsets),
    )


def split_normalized_words(texts: pa.Array) -> Words:
    """Split texts into words for comparison: runs of alphanumeric or non-ASCII characters, with A-Z lowercased."""
    return split_words(texts, NOT_ALPHANUMERIC, lower_case=True)

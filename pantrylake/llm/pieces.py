"""Tokenize documents and split them into chunks that fit a training sequence. No shuffle is required."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from pantrylake.llm.arrays import (
    binary_array,
    to_bytes_and_offsets,
    list_array,
    lengths_to_parent_indices,
    lengths_to_offsets,
    concat_ranges,
    iter_batch_slices,
)
from pantrylake.llm.columns import map_batches, sanitize_text
from pantrylake.llm.vocabularies import read_vocabulary
from pantrylake.llm.words import WHITE_SPACE, split_words

TOKENIZER = "word_bpe_49k.json"
END_OF_TEXT = 0
ID_TYPE = np.dtype("<u4")

_BATCH_SIZE_BYTES = 4 * 2**20
_MAX_CACHED_WORDS = 1_000_000
_WORDS_PER_CALL = 256
_WORD_SEPARATOR = " ~ "
_PROBE_TEXT = "A line,  etc., e.g. Two... Then\tmore:\r\n\n it 's\x0b12 3\x0c. ! end "


def tokenize_and_chunk(
    docs: DataFrame,
    capacity: int,
    tokenizer: str = TOKENIZER,
    end_id: int = END_OF_TEXT,
) -> DataFrame:
    """Tokenize each text, append `end_id` and split the result every `capacity` tokens.

    Returns (doc_id, piece, start, length, ids). `piece` is the zero-based chunk index, `start` is the chunk's
    token offset in the document, and `ids` holds little-endian unsigned 32-bit integers. `tokenizer` names a
    file in the `tokenizers` library's format.

    Null or empty text yields one chunk containing only `end_id`, and long texts are not truncated.
    Duplicate rows and rows with a null id produce their own chunks. Other columns are ignored.
    """
    broadcast_config = docs.sparkSession.sparkContext.broadcast(
        read_vocabulary(tokenizer)
    )

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in batches:
            encoder = encoder or _CachingEncoder(broadcast_config.value)
            for row_slice in iter_batch_slices(
                to_bytes_and_offsets(batch["text"])[1], _BATCH_SIZE_BYTES
            ):
                ids, offsets = encoder.encode(batch["text"][row_slice])
                doc_lengths = np.diff(offsets) + 1
                chunk_counts = -(-doc_lengths // capacity)
                doc_indices = lengths_to_parent_indices(chunk_counts)
                chunk_indices = concat_ranges(0, chunk_counts)
                lengths = np.minimum(
                    capacity, doc_lengths[doc_indices] - chunk_indices * capacity
                )
                data = np.insert(ids, offsets[1:], end_id).astype(ID_TYPE, copy=False)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][row_slice].take(doc_indices),
                        "piece": chunk_indices.astype(np.int32),
                        "start": chunk_indices * capacity,
                        "length": lengths,
                        "ids": binary_array(
                            data, lengths_to_offsets(lengths) * ID_TYPE.itemsize
                        ).cast(pa.binary()),
                    }
                )

    doc_id_type = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", sanitize_text().alias("text"))
    return map_batches(
        texts,
        chunk_batches,
        f"doc_id {doc_id_type}, piece int, start bigint, length bigint, ids binary",
    )


class _CachingEncoder:
    """Tokenizer wrapper that caches token ids per word if a probe shows the tokenizer ignores whitespace and case."""

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.divider = self._encode_text(_WORD_SEPARATOR)
        self._forget()
        probe = " ".join(
            [_PROBE_TEXT, *map(str, self.tokenizer.get_added_tokens_decoder().values())]
        )
        self.by_word = len(self.divider) == 1
        self.by_word &= self.encode(pa.array([probe]))[0].tolist() == self._encode_text(
            probe
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        if not self.by_word:
            encoded = self._encode_each(texts)
            return encoded.flatten().to_numpy(), encoded.offsets.to_numpy()
        if len(self.words) > _MAX_CACHED_WORDS:
            self._forget()
        words = split_words(_normalize_texts(texts), WHITE_SPACE)
        num_cached = len(self.words)
        dict_encoded = pa.concat_arrays(
            [self.words, words.spellings]
        ).dictionary_encode()
        new_words = dict_encoded.dictionary[num_cached:].cast(pa.string())
        batches = (
            new_words[start : start + _WORDS_PER_CALL]
            for start in range(0, len(new_words), _WORDS_PER_CALL)
        )
        self.words, self.ids = dict_encoded.dictionary, pa.concat_arrays(
            [self.ids, *map(self._encode_words, batches)]
        )
        encoded = self.ids.take(dict_encoded.indices[num_cached:])
        return encoded.flatten().to_numpy(), encoded.offsets.to_numpy()[words.offsets]

    def _forget(self) -> None:
        self.words, self.ids = pa.array([], pa.large_binary()), pa.array(
            [], pa.list_(pa.uint32())
        )

    def _encode_text(self, text: str) -> list[int]:
        return self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids

    def _encode_each(self, texts: pa.Array) -> pa.Array:
        return pa.array(map(self._encode_text, texts.to_pylist()), self.ids.type)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words as one delimited string for speed, or individually if any contains the separator token."""
        joined = pc.binary_join(
            pa.ListArray.from_arrays([0, len(words)], words), _WORD_SEPARATOR
        )[0].as_py()
        ids = np.array(self._encode_text(joined), np.uint32)
        is_separator = ids == self.divider[0]
        if is_separator.sum() != len(words) - 1:
            return self._encode_each(words)
        return list_array(
            np.cumsum(is_separator)[~is_separator],
            pa.array(ids[~is_separator]),
            len(words),
        )


def _normalize_texts(texts: pa.Array) -> pa.Array:
    """Normalize case and punctuation (' Word,' becomes ' word ,'), reducing the distinct word count by a third."""
    data, offsets = to_bytes_and_offsets(texts)
    is_lower = data - np.uint8(ord("a")) < 26
    is_upper = data - np.uint8(ord("A")) < 26
    capital_positions = (
        np.flatnonzero((data[:-2] <= ord(" ")) & is_upper[1:-1] & is_lower[2:]) + 1
    )
    punct_positions = (
        np.flatnonzero(
            is_lower[:-1] & ((data[1:] == ord(".")) | (data[1:] == ord(",")))
        )
        + 1
    )
    data = data.copy()
    data[capital_positions] += ord("a") - ord("A")
    return binary_array(
        np.insert(data, punct_positions, ord(" ")),
        offsets + np.searchsorted(punct_positions, offsets),
    )

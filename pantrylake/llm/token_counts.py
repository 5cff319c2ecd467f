"""Count tokens with finite-state transducers, without materializing the tokens or triggering a shuffle."""

import json
import re
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from pantrylake.errors import InputError
from pantrylake.llm.arrays import binary_array, to_bytes_and_offsets, lengths_to_offsets
from pantrylake.llm.columns import apply_batched_udf, sanitize_text
from pantrylake.llm.prefix_scan import transduce
from pantrylake.llm.token_automata import TokenCounter, PreTokenizer, compile_merges
from pantrylake.llm.vocabularies import read_vocabulary

TOKENIZER = "byte_bpe_50k.json"
MAX_STATES = 250_000

_BATCH_SIZE_BYTES = 4 * 2**20


def count_tokens(
    docs: DataFrame, tokenizer: str = TOKENIZER, max_states: int = MAX_STATES
) -> DataFrame:
    """Add `n_tokens`, each document's token count under a byte-level BPE file in `tokenizers` format.

    No BOS or EOS token is added, and a special token that appears in the text counts as one token.
    A task clears its state cache once it exceeds `max_states`, which does not affect the result.

    Null and empty texts have 0 tokens. Rows are counted independently, without truncation or
    deduplication, and only the text column is read. Empty input returns an empty DataFrame.
    """
    config = json.loads(read_vocabulary(tokenizer))
    if not _is_plain_byte_bpe(config):
        raise InputError(
            f"{tokenizer} is not a byte-level BPE with the standard split pattern and no normalizer"
        )
    pairs = [
        pair.split(" ") if isinstance(pair, str) else pair
        for pair in config["model"]["merges"]
    ]
    merges = docs.sparkSession.sparkContext.broadcast(compile_merges(pairs))
    special_tokens = sorted(
        (token["content"] for token in config["added_tokens"]), key=len, reverse=True
    )
    special = "|".join(map(re.escape, special_tokens))

    def make_batch_counter() -> partial:
        return partial(
            _count_batch,
            PreTokenizer(),
            TokenCounter(merges.value),
            special,
            max_states,
        )

    return docs.withColumn(
        "n_tokens",
        apply_batched_udf(
            make_batch_counter, "bigint", _BATCH_SIZE_BYTES, sanitize_text()
        ),
    )


def _is_plain_byte_bpe(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    unsupported_options = [
        config.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token[option]
            for token in config["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        ),
    ]
    return (
        model.get("type", "BPE") == "BPE"
        and pre_tokenizer.get("type") == "ByteLevel"
        and not any(unsupported_options)
    )


def _count_batch(
    cutter: PreTokenizer,
    counter: TokenCounter,
    special: str,
    max_states: int,
    texts: pa.Array,
) -> pa.Array:
    if len(counter.states) > max_states:
        counter.forget()
    if not special:
        return pa.array(_count_ordinary_tokens(cutter, counter, texts))
    segments = pc.split_pattern_regex(texts, special)
    return pa.array(
        _segment_sums(
            _count_ordinary_tokens(cutter, counter, segments.flatten()) + 1,
            segments.offsets.to_numpy(),
        )
        - 1
    )


def _count_ordinary_tokens(
    cutter: PreTokenizer, counter: TokenCounter, texts: pa.Array
) -> np.ndarray:
    data, offsets = to_bytes_and_offsets(texts)
    starts = cutter.word_starts(data, offsets)
    # The counter resets at every word boundary, so each distinct word only needs to be counted once.
    words = binary_array(data, np.append(starts, len(data))).dictionary_encode()
    word_bytes, word_offsets = to_bytes_and_offsets(words.dictionary)
    counts = _segment_sums(
        transduce(counter.step, word_bytes, word_offsets), word_offsets
    )
    return _segment_sums(
        counts[words.indices.to_numpy()], np.searchsorted(starts, offsets)
    )


def _segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(lengths_to_offsets(values)[offsets])

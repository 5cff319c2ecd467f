"""Test that transducer-based token counts exactly match the reference tokenizer."""

import random

import numpy as np
import pytest

from pantrylake.errors import InputError
from pantrylake.llm import queries
from pantrylake.llm.arrays import lengths_to_offsets
from pantrylake.llm.prefix_scan import transduce
from pantrylake.llm.token_counts import TOKENIZER, count_tokens
from tests.llm.support import (
    collect_by_doc_id,
    documents,
    load_reference_tokenizer,
    read_stored_documents,
)
from tests.support import assert_same_rows, session_settings


def count_reference_tokens(texts):
    return [
        len(encoding)
        for encoding in load_reference_tokenizer(TOKENIZER).encode_batch(
            texts, add_special_tokens=False
        )
    ]


def test_query_matches_reference_tokenizer(spark, corpus_dir):
    docs = read_stored_documents(corpus_dir)
    counts = count_reference_tokens([text for _, text in docs])
    expected = [
        (doc_id, len(text.encode()), count, count > 1024)
        for (doc_id, text), count in zip(docs, counts)
    ]
    assert_same_rows(queries.document_token_counts(spark, corpus_dir), expected)


def test_counts_contractions_whitespace_and_special_tokens_in_any_order(spark):
    rng = random.Random(5)
    fragments = [
        *"''''    stmdrvleeS\n\t\u00a0\u2003\u0085\x1c\x001½!é中😀\u0301",
        "<|endoftext|>",
        "<|",
        "the",
        "ll",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(120))) for _ in range(5000)]
    assert collect_by_doc_id(
        count_tokens(documents(spark, texts)), "n_tokens"
    ) == count_reference_tokens(texts)


def test_counts_concatenated_tokens_and_random_code_points_with_state_eviction(spark):
    rng = random.Random(6)
    tokenizer = load_reference_tokenizer(TOKENIZER)
    concatenated_tokens = [
        tokenizer.decode(rng.choices(range(50_256), k=30)).replace(" ", "")
        for _ in range(1500)
    ]
    code_points = [*range(0xD800), *range(0xE000, 0x32000)]
    texts = concatenated_tokens + [
        "a".join(map(chr, rng.choices(code_points, k=20))) for _ in range(500)
    ]
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "200"}
    ):
        assert collect_by_doc_id(
            count_tokens(documents(spark, texts), max_states=1000), "n_tokens"
        ) == count_reference_tokens(texts)


def test_counts_multi_chunk_words_with_non_converging_state(spark):
    texts = [
        prefix + unit * 5003
        for prefix in ("", "b", " ", "!?")
        for unit in ("a", "-", " ", "0", "ab", "abc", "é")
    ]
    assert collect_by_doc_id(
        count_tokens(documents(spark, texts)), "n_tokens"
    ) == count_reference_tokens(texts)


@pytest.mark.parametrize("chunk_symbols", [1, 3, 64])
def test_chunked_scan_matches_sequential_scan(chunk_symbols):
    def running_sum(states, symbols):
        return (states + symbols) % 7, (states + symbols) % 7

    offsets = lengths_to_offsets(np.array([0, 1, 200, 0, 64, 65, 9]))
    symbols = np.random.default_rng(0).integers(0, 7, offsets[-1])
    expected = np.concatenate(
        [np.cumsum(text) % 7 for text in np.split(symbols, offsets[1:-1])]
    )
    assert (
        transduce(running_sum, symbols, offsets, chunk_symbols).tolist()
        == expected.tolist()
    )


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(InputError, match="byte-level"):
        count_tokens(documents(spark, []), "word_bpe_49k.json")

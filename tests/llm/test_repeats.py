"""Repeated strings are removed exactly as counting every window would remove them."""

import hashlib
import random
import re
from collections import Counter
from unittest.mock import patch

import pyarrow as pa
import pytest

from pantrylake.llm import queries, repeats
from pantrylake.llm.anchors import find_segments
from tests.llm.support import (
    collect_by_doc_id,
    documents,
    generate_prose,
    read_stored_documents,
)
from tests.support import assert_same_rows


def remove_repeats_brute_force(texts, length):
    """For each text its removed spans and its remaining bytes."""
    texts = [text.encode() for text in texts]
    counts = Counter(
        hash(text[at : at + length])
        for text in texts
        for at in range(len(text) - length + 1)
    )
    results = []
    for text in texts:
        removed = bytearray(len(text))
        for at in range(len(text) - length + 1):
            if counts[hash(text[at : at + length])] > 1:
                removed[at : at + length] = b"x" * length
        spans = [
            {"start": run.start(), "end": run.end()}
            for run in re.finditer(b"x+", removed)
        ]
        results.append(
            (spans, bytes(byte for byte, gone in zip(text, removed) if not gone))
        )
    return results


def run_remove_repeats(spark, texts, *arguments, **options):
    return collect_by_doc_id(
        repeats.remove_repeats(documents(spark, texts), *arguments, **options),
        "removed_spans",
        "kept_bytes",
    )


def test_query_agrees_with_counting_windows(spark, corpus_dir):
    docs = read_stored_documents(corpus_dir)
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(kept),
            len(spans),
            hashlib.sha256(kept).hexdigest(),
        )
        for (doc_id, text), (spans, kept) in zip(
            docs, remove_repeats_brute_force([text for _, text in docs], 200)
        )
    ]
    assert_same_rows(queries.repeated_passages(spark, corpus_dir), expected)


def test_the_least_length_overlaps_and_the_borders_of_texts(spark):
    noise = random.Random(10).randbytes(600).hex()
    exact = noise[:200]
    short = noise[200:399]
    split = noise[400:700]
    texts = [
        f"<{exact}>",
        f"({exact})",
        f"<{short}>",
        f"({short})",
        split,
        split[:150],
        split[150:],
        short,
        short,
    ]
    texts += [
        "z" * 200,
        "y" * 201,
        "abc" * 68,
        "xyz" * 67,
        f"é{noise[800:999]}",
        f"©{noise[800:999]}",
    ]
    assert run_remove_repeats(spark, texts) == remove_repeats_brute_force(texts, 200)


@pytest.mark.parametrize(
    ("min_bytes", "shard_bytes"), [(1, 2**20), (14, 2**20), (14, 2000)]
)
def test_texts_of_two_letters(spark, min_bytes, shard_bytes):
    rng = random.Random(11)
    texts = ["".join(rng.choices("a\x00", k=rng.randrange(70))) for _ in range(60)] + [
        "q"
    ]
    assert run_remove_repeats(
        spark, texts, min_bytes, shard_bytes
    ) == remove_repeats_brute_force(texts, min_bytes)


def test_a_passage_in_many_contexts_is_split_until_no_shard_is_too_large(spark):
    texts = [
        f"{generate_prose(number, 30)} {generate_prose('passage', 60)} {generate_prose(-number, 30)}"
        for number in range(1, 300)
    ]
    search = repeats.repeated_spans

    def search_small_shard(shard, length):
        if sum(map(len, shard.to_pylist())) > 20_000:
            raise MemoryError("the shard is too large")
        return search(shard, length)

    # The stand-in travels to the workers under the library's name, as they cannot import the tests.
    search_small_shard.__module__ = repeats.__name__
    with patch.object(repeats, "repeated_spans", search_small_shard):
        assert run_remove_repeats(
            spark, texts, shard_bytes=20_000
        ) == remove_repeats_brute_force(texts, 200)


def test_segments_hold_each_window_once_under_a_key_of_its_content():
    texts = [
        generate_prose(1, 9000).encode(),
        b"",
        b"short",
        b"ab" * 400,
        generate_prose(1, 7000).encode()[3:],
    ]
    found = find_segments(pa.array(texts), 50, 16)
    keys = {}
    windows = []
    for row, start, length, key, _ in zip(*found.values()):
        for at in range(start, start + length - 49):
            windows.append((row, at))
            assert keys.setdefault(texts[row][at : at + 50], key) == key
    assert windows == [
        (row, at) for row, text in enumerate(texts) for at in range(len(text) - 49)
    ]

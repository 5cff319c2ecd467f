"""Test token ids against the reference tokenizer, and packing against naive matching plus best-fit decreasing."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pantrylake.llm import queries
from pantrylake.llm.packing import (
    CAPACITY,
    assemble_sequences,
    pack_documents,
    pack_pieces,
    plan_runs,
)
from pantrylake.llm.pieces import TOKENIZER, tokenize_and_chunk
from tests.llm.support import (
    collect_by_doc_id,
    documents,
    load_reference_tokenizer,
    generate_prose,
    read_stored_documents,
)
from tests.support import assert_same_rows, collect_rows, create_dataframe


def compute_reference_loads(lengths, capacity):
    large_lengths = sorted(length for length in lengths if 3 * length > capacity)
    loads = []
    while large_lengths:
        loads.append(large_lengths.pop())
        if paired_length := max(
            (length for length in large_lengths if loads[-1] + length <= capacity),
            default=0,
        ):
            large_lengths.remove(paired_length)
            loads[-1] += paired_length
    for length in sorted(
        (length for length in lengths if 3 * length <= capacity), reverse=True
    ):
        if best_fit_load := max(
            (load for load in loads if load + length <= capacity), default=0
        ):
            loads.remove(best_fit_load)
        loads.append(best_fit_load + length)
    return sorted(loads)


def validate_and_get_loads(placements):
    loads = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == loads[sequence_id]
        loads[sequence_id] += length
    assert sorted(loads) == list(range(len(loads)))
    return sorted(loads.values())


@settings(deadline=None, database=None)
@given(st.dictionaries(st.integers(1, 30), st.integers(1, 12)), st.integers(30, 40))
def test_histogram_packing_matches_per_chunk_packing(histogram, capacity):
    placements = [
        (
            run.first_sequence + sequence_index,
            run.offset + slot * run.length,
            run.length,
        )
        for run in plan_runs(histogram, capacity)
        for sequence_index in range(run.sequences)
        for slot in range(run.each)
    ]
    assert Counter(length for _, _, length in placements) == histogram
    assert validate_and_get_loads(placements) == compute_reference_loads(
        list(Counter(histogram).elements()), capacity
    )


def test_plan_stays_small_for_trillions_of_chunks():
    assert (
        len(
            plan_runs(
                {
                    length: 10**12 // length + length
                    for length in range(1, CAPACITY + 1)
                },
                CAPACITY,
            )
        )
        < 20_000
    )


def test_query_matches_reference_tokenization_and_packing(spark, corpus_dir):
    tokenizer = load_reference_tokenizer(TOKENIZER)
    expected = Counter()
    for doc_id, text in read_stored_documents(corpus_dir):
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4"
        )
        for chunk_index, start in enumerate(range(0, len(ids), CAPACITY)):
            chunk = ids[start : start + CAPACITY]
            expected[doc_id, chunk_index, start, len(chunk), zlib.crc32(chunk)] += 1
    result_df = queries.packed_sequences(spark, corpus_dir)
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "int",
        *["bigint"] * 5,
    ]
    rows = collect_rows(result_df)
    assert Counter(row[:5] for row in rows) == expected
    loads = validate_and_get_loads([(*row[5:], row[3]) for row in rows])
    assert loads == compute_reference_loads([row[3] for row in rows], CAPACITY)


@pytest.mark.parametrize("name", [TOKENIZER, "byte_bpe_50k.json"])
def test_token_ids_match_reference_regardless_of_whitespace_handling(spark, name):
    texts = ["It 's  it's\n\nΟΔΟΣ e \u0301e\u0301", "a<|endoftext|>b <|ENDOFTEXT|>"]
    texts += ["~ a~ ~~", "x\u00a0\x1cy \u2003 \x00z "]
    rng = random.Random(12)
    fragments = [
        *"    ..,,''sSJjeEIa1!\n\t\u0301\u030c\u00a0é",
        "<|endoftext|>",
        "<|Endoftext|>",
    ]
    texts += ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(3000)]
    chunks = collect_by_doc_id(
        tokenize_and_chunk(documents(spark, texts), 1000, name, end_id=7), "ids"
    )
    tokenizer = load_reference_tokenizer(name)
    expected = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 7] for text in texts
    ]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in chunks] == expected


def test_sequences_contain_each_chunk_at_its_offset_regardless_of_partitioning(spark):
    docs_df = documents(spark, [generate_prose(seed, seed % 9) for seed in range(40)])
    packed_df = pack_documents(docs_df, capacity=16)
    assert_same_rows(pack_documents(docs_df.repartition(5), capacity=16), packed_df)
    sequences = {
        sequence_id: ids
        for sequence_id, ids, _, _ in collect_rows(assemble_sequences(packed_df))
    }
    for ids, sequence_id, offset in collect_rows(
        packed_df.select("ids", "sequence_id", "offset")
    ):
        assert sequences[sequence_id][4 * offset :].startswith(ids)


@pytest.mark.parametrize("length", [None, 0, 17])
def test_rejects_invalid_chunk_length(spark, length):
    with pytest.raises(ValueError, match="between 1 and 16"):
        pack_pieces(
            create_dataframe(
                spark, [(1, 0, length)], "doc_id bigint, piece int, length bigint"
            ),
            16,
        )

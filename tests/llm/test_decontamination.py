"""Tests for detecting, reporting and removing benchmark contamination across shard and block sizes."""

import random

from pantrylake.llm import queries, sql
from pantrylake.llm.decontamination import (
    cut_contaminated,
    drop_contaminated,
    find_contamination,
)
from tests.llm.support import collect_by_doc_id, documents, generate_prose, write_corpus
from tests.support import assert_same_rows, run_sql


def items(spark, texts):
    return documents(spark, texts).toDF("item_id", "text")


def test_benchmark_overlap_matches_reference_sql(spark, corpus_dir):
    assert_same_rows(
        queries.benchmark_overlap(spark, corpus_dir),
        run_sql(sql.BENCHMARK_OVERLAP, corpus_dir),
    )


def test_two_word_vocabulary_matches_reference_sql_across_shard_and_block_sizes(
    spark, tmp_path
):
    rng = random.Random(4)
    texts = [
        " ".join(rng.choices(["Ja,", "nö"], k=rng.randrange(60))) for _ in range(150)
    ]
    phrases = [
        " ".join(rng.choices(["ja", "nö!"], k=rng.randrange(6, 14))) for _ in range(12)
    ]
    data_dir = write_corpus(
        tmp_path, enumerate(texts), enumerate(phrases + phrases[:2])
    )
    assert_same_rows(
        queries.benchmark_overlap(spark, data_dir),
        run_sql(sql.BENCHMARK_OVERLAP, data_dir),
    )
    docs = documents(spark, texts)
    benchmark = items(spark, phrases)
    sharded_result = find_contamination(
        docs, benchmark, shard_words=16, block_bytes=200
    )
    assert_same_rows(sharded_result, find_contamination(docs, benchmark))


def test_spans_are_merged_and_removed_by_byte_offset(spark):
    docs = documents(
        spark,
        ["é: Red, green; BLUE grey! x red green blue", "red green", "blue grey", None],
    )
    benchmark = items(spark, ["red green blue grey"])
    spans = collect_by_doc_id(
        find_contamination(docs, benchmark, window_words=3), "spans"
    )
    assert [[tuple(span.values()) for span in row] for row in spans] == [
        [(1, 5, 4, 25), (6, 9, 29, 43)],
        [],
        [],
        [],
    ]
    cleaned_docs = cut_contaminated(docs, benchmark, window_words=3)
    assert collect_by_doc_id(cleaned_docs, "text") == [
        "é: ! x ",
        "red green",
        "blue grey",
        None,
    ]
    assert collect_by_doc_id(
        drop_contaminated(docs, benchmark, window_words=3), "text"
    ) == ["red green", "blue grey", None]


def test_empty_benchmark_produces_no_matches(spark):
    result = find_contamination(documents(spark, ["two words"]), items(spark, []))
    assert collect_by_doc_id(result, "n_words", "n_hit", "item_ids", "spans") == [
        (2, 0, [], [])
    ]


def test_only_matches_are_materialized_between_benchmark_blocks(spark):
    passages = [generate_prose(f"item{i}", 12) for i in range(3)]
    contaminated_text = " ".join(passages)
    docs = documents(
        spark,
        [
            contaminated_text,
            contaminated_text,
            *[generate_prose(seed, 40) for seed in range(50)],
        ],
    )
    result = find_contamination(docs, items(spark, passages), block_bytes=1)
    assert collect_by_doc_id(result, "item_ids") == [["0", "1", "2"]] * 2 + [[]] * 50
    materialized_matches = spark.read.parquet(*result.inputFiles())
    assert (
        materialized_matches.count() == 1 and "text" not in materialized_matches.columns
    )

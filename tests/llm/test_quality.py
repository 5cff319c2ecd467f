"""Test the quality metrics and filtering rules. The low-quality samples here are synthetic."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from pantrylake.llm import queries, sql
from pantrylake.llm.quality import QualityRule, assess_quality, drop_low_quality
from tests.llm.support import collect_by_doc_id, documents, generate_prose
from tests.support import assert_same_rows, collect_rows, run_sql

HIGH_QUALITY_TEXT = generate_prose("good", 100)
LOW_QUALITY_TEXTS = {
    "words": generate_prose("good", 49),
    "mean_word_length": HIGH_QUALITY_TEXT + " " + "x" * 2000,
    "symbols_per_word": HIGH_QUALITY_TEXT.replace(" ", " | "),
    "stop_word_share": " ".join(f"word{number}" for number in range(60)),
    "shouted_word_share": generate_prose("calm", 30) + " " + HIGH_QUALITY_TEXT.upper(),
    "repeated_word_share": (generate_prose("echo", 16) + " ") * 5,
    "duplicate_line_share": HIGH_QUALITY_TEXT + "\nHome" * 20,
    "bullet_line_share": "- " + HIGH_QUALITY_TEXT.replace("\n", "\n • "),
    "ellipsis_line_share": HIGH_QUALITY_TEXT.replace("\n", "..\n"),
}


def test_query_matches_reference_sql(spark, corpus_dir):
    result_df = queries.quality_verdicts(spark, corpus_dir)
    assert_same_rows(
        result_df.drop("kept", "failed_rules"), run_sql(sql.QUALITY_COUNTS, corpus_dir)
    )
    assert result_df.filter(
        "kept != (failed_rules = '') OR kept AND base_failed"
    ).isEmpty()


def test_counts_match_hand_computed_values(spark):
    texts = [
        "a b c x a b c",
        "a a a a",
        "a a a",
        "é😀\u00a0#\t<b>\n \n \nz\nz\nz\r\n",
        None,
    ]
    counts = collect_by_doc_id(
        assess_quality(documents(spark, texts)),
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    assert counts == [
        (7, 7, 0, 0, 6),
        (4, 4, 0, 0, 4),
        (3, 3, 0, 0, 0),
        (5, 10, 3, 1, 0),
        (0, 0, 0, 0, 0),
    ]


def test_ngram_hash_collisions_are_not_counted_as_repeats(spark, monkeypatch):
    monkeypatch.setattr(F, "xxhash64", lambda *words: length(words[0]).cast("long"))
    docs_df = documents(spark, ["a b c d e f g", "a b c x a b c", "ab c d x a bc d"])
    assert collect_by_doc_id(assess_quality(docs_df), "n_repeat_words") == [0, 6, 0]


def test_detects_repeats_half_a_million_words_apart(spark):
    text = " ".join(f"w{number}" for number in [*range(500_000), *range(4)])
    assert collect_by_doc_id(
        assess_quality(documents(spark, [text])), "n_words", "n_repeat_words"
    ) == [(500_004, 8)]


def test_each_rule_rejects_its_low_quality_sample(spark):
    docs_df = documents(
        spark,
        [
            *LOW_QUALITY_TEXTS.values(),
            None,
            HIGH_QUALITY_TEXT,
            generate_prose("good", 50),
        ],
    )
    assert collect_by_doc_id(assess_quality(docs_df), "failed_rules") == [
        *[[name] for name in LOW_QUALITY_TEXTS],
        ["words"],
        [],
        [],
    ]
    assert collect_by_doc_id(drop_low_quality(docs_df), "text") == [
        HIGH_QUALITY_TEXT,
        generate_prose("good", 50),
    ]


def test_quality_rules_are_configurable(spark):
    docs_df = documents(spark, ["ja ja nein", "nein", "ja\nja"])
    rules = [QualityRule("stop_word_share", least=0.5), QualityRule("lines", most=1)]
    assert collect_by_doc_id(
        assess_quality(docs_df, rules, stop_words=["ja"]), "kept"
    ) == [True, False, False]
    assert collect_by_doc_id(assess_quality(docs_df, []), "kept") == [True] * 3
    with pytest.raises(ValueError, match="not one of the measures"):
        assess_quality(docs_df, [QualityRule("beauty")])


def test_quality_filter_agrees_with_labels(spark, large_dir):
    labels_df = spark.read.parquet(f"{large_dir}/labels.parquet")
    labelled_df = (
        queries.quality_verdicts(spark, large_dir)
        .join(labels_df, "doc_id")
        .filter("n_words >= 50")
    )
    pass_rates = dict(
        collect_rows(
            labelled_df.selectExpr("quality", "int(kept)")
            .groupBy("quality")
            .avg("kept")
        )
    )
    assert pass_rates[1] > 0.99 and pass_rates[0] < 0.01

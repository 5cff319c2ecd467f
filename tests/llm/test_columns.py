"""Tests that operators pass unrelated columns through unchanged, regardless of their names."""

import pytest
from pyspark.sql.functions import col, lit

from pantrylake.llm import (
    decontamination,
    near_duplicates,
    packing,
    personal_data,
    quality,
    repeats,
    secret_scan,
)
from pantrylake.llm.sharding import assign_shards
from pantrylake.llm.token_counts import count_tokens
from tests.llm.support import documents, generate_prose
from tests.support import assert_same_rows, get_physical_plan, collect_rows

OUTPUT_COLUMN_NAMES = "shard slot findings n_words n_hit spans kept n_tokens class_id class_size kept_bytes removed_spans"
INTERMEDIATE_COLUMN_NAMES = "row digest key group size rank place first length piece start end ids bytes copies node count _place"


def _make_benchmark(docs):
    return documents(docs.sparkSession, [generate_prose(1, 20)]).toDF("item_id", "text")


ROW_WISE_OPERATORS = {
    "assess_quality": quality.assess_quality,
    "drop_low_quality": quality.drop_low_quality,
    "find_personal_data": personal_data.find_personal_data,
    "mask_personal_data": personal_data.mask_personal_data,
    "find_secrets": secret_scan.find_secrets,
    "mask_secrets": secret_scan.mask_secrets,
    "count_tokens": count_tokens,
    "find_contamination": lambda docs: decontamination.find_contamination(
        docs, _make_benchmark(docs)
    ),
    "drop_contaminated": lambda docs: decontamination.drop_contaminated(
        docs, _make_benchmark(docs)
    ),
}
OPERATORS = ROW_WISE_OPERATORS | {
    "cut_contaminated": lambda docs: decontamination.cut_contaminated(
        docs, _make_benchmark(docs)
    ),
    "assign_shards": lambda docs: assign_shards(docs, 2),
    "near_duplicate_classes": near_duplicates.near_duplicate_classes,
    "drop_near_duplicates": near_duplicates.drop_near_duplicates,
    "remove_repeats": repeats.remove_repeats,
    "pack_documents": packing.pack_documents,
}


@pytest.mark.parametrize("name", OPERATORS)
def test_overwrites_output_columns_and_preserves_other_columns(spark, name):
    docs = documents(
        spark,
        [generate_prose(1, 60), generate_prose(1, 60), generate_prose(2, 60), None],
    )
    extra_columns = [
        *OUTPUT_COLUMN_NAMES.split(),
        *INTERMEDIATE_COLUMN_NAMES.split(),
        "a.b c",
    ]
    baseline = OPERATORS[name](docs)
    result = OPERATORS[name](
        docs.withColumns({column: lit(column) for column in extra_columns})
    )
    passthrough_columns = (
        []
        if name == "pack_documents"
        else [column for column in extra_columns if column not in baseline.columns]
    )
    assert sorted(result.columns) == sorted([*baseline.columns, *passthrough_columns])
    expected = [(*row, *passthrough_columns) for row in collect_rows(baseline)]
    assert_same_rows(
        result.select(
            *baseline.columns, *[f"`{column}`" for column in passthrough_columns]
        ),
        expected,
    )


@pytest.mark.parametrize("name", ROW_WISE_OPERATORS)
def test_row_wise_operators_run_in_one_pass_without_shuffle(spark, sample_dir, name):
    plan = get_physical_plan(
        ROW_WISE_OPERATORS[name](spark.read.parquet(f"{sample_dir}/documents.parquet"))
    )
    assert "Exchange" not in plan
    assert plan.count("EvalPython") == (0 if "quality" in name else 1)


def test_invalid_utf8_is_decoded_as_replacement_characters(spark):
    invalid_docs = spark.range(1).select(
        col("id").alias("doc_id"), lit(b"a\xff 1").cast("string").alias("text")
    )
    sanitized_docs = documents(spark, ["a\ufffd 1"])
    for operator in (
        count_tokens,
        personal_data.find_personal_data,
        quality.assess_quality,
    ):
        assert_same_rows(
            operator(invalid_docs).drop("text"), operator(sanitized_docs).drop("text")
        )

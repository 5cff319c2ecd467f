"""Test that each pipeline stage processes the previous stage's output. The email address here is synthetic."""

import numpy as np
from pyspark.sql.functions import length, lit

import corpus_pipeline
from pantrylake.llm.pieces import TOKENIZER
from pantrylake.operators.lineage import materialize_table
from tests.llm.support import (
    collect_by_doc_id,
    load_reference_tokenizer,
    generate_prose,
    read_stored_documents,
    write_corpus,
)
from tests.support import collect_rows


def test_every_stage_takes_effect(spark, tmp_path):
    texts = [
        generate_prose("clean", 100),
        "too short",
        generate_prose("copied", 300).upper(),
        generate_prose("copied", 300),
        generate_prose("copied", 300) + " and more",
        generate_prose("quoting", 80) + " " + generate_prose("item", 15),
        generate_prose("private", 80) + " ann [at] example [dot] org",
        None,
    ]
    data_dir = write_corpus(
        tmp_path, enumerate(texts), [(1, generate_prose("item", 15))]
    )
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    docs_df = docs_df.withColumns(
        {"n_chars": length("text").cast("long"), "kept": lit(None).cast("string")}
    )
    input_dtypes = docs_df.dtypes
    doc_ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize_table(stage(spark, docs_df, data_dir))
        assert (
            docs_df.dtypes == input_dtypes
            and docs_df.filter("n_chars != length(text)").isEmpty()
        )
        doc_ids_by_stage.append(
            sorted(doc_id for (doc_id,) in collect_rows(docs_df.select("doc_id")))
        )
    # The uppercase copy is filtered out before deduplication, so it is not kept in place of the high-quality one.
    assert doc_ids_by_stage == [[0, 3, 4, 5, 6], [0, 3, 5, 6], [0, 3, 6], [0, 3, 6]]

    packed_ids = collect_by_doc_id(
        corpus_pipeline.STAGES[-1][1](spark, docs_df, data_dir), "ids"
    )
    expected_texts = [texts[0], texts[3], generate_prose("private", 80) + " [EMAIL]"]
    expected_ids = [
        [
            *load_reference_tokenizer(TOKENIZER)
            .encode(text, add_special_tokens=False)
            .ids,
            0,
        ]
        for text in expected_texts
    ]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in packed_ids] == expected_ids


def test_end_to_end_run_packs_sequences_near_capacity(spark, corpus_dir):
    packed_df = corpus_pipeline.run(spark, corpus_dir)
    loads = [
        load for _, load in collect_rows(packed_df.groupBy("sequence_id").sum("length"))
    ]
    assert bool(loads) == any(text for _, text in read_stored_documents(corpus_dir))
    assert max(loads, default=0) <= 2048 and len(loads) <= 1.02 * sum(loads) / 2048 + 1

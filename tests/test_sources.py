"""Tests for the input readers and the table store. The malformed CSV records are synthetic."""

import csv
import random
from datetime import UTC, date, datetime
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error, spark_partition_id, when, xxhash64

from pantrylake import schemas
from pantrylake.errors import (
    UnmanagedDirectoryError,
    InconsistentStoreError,
    InputError,
    MissingTableError,
    TableNameConflictError,
)
from pantrylake.session import SHARED_FOLDER_SETTING, scratch_path, shared_folder
from pantrylake.sources.datasets import read_parquet, read_table
from pantrylake.sources.incremental import IS_DELETED, AppendTable, KeyedTable
from pantrylake.sources.recipe_csv import read_recipe_csv
from pantrylake.sources.store import Store
from pantrylake.sources.text_files import read_csv_records, read_lines
from tests.support import assert_same_rows, collect_rows, session_settings

HEADER = "id,name,url,ingredients\n"
SMALL_SPLITS_CONFIG = {
    "spark.sql.files.maxPartitionBytes": "1000",
    "spark.sql.files.openCostInBytes": "1",
}
SPARK_JOB_EXCEPTIONS = (PySparkException, Py4JJavaError)
MALFORMED_RECORDS = [
    *[
        "1,a,b",
        "1,a,b,c,d",
        "x,a,b,c",
        "1.0,a,b,c",
        '1,a,b,"[""en:salt',
        '1,"a"b"c",d,e',
        '1,a,u,["en:salt"]',
    ],
    *['1,9" pie,u,x', '1,9" pie,u,x\n3,8" pie,u,x', "1,a,b,c\r3,a,b,c"],
]


def make_failing_dataframe(spark):
    return spark.range(3).select(
        when(col("id") == 2, raise_error("lost")).otherwise(col("id")).alias("id")
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"], ids=["unix", "dos"])
def test_csv_round_trip_preserves_special_characters(spark, tmp_path, line_end):
    rng, tokens = random.Random(1), [
        '"',
        '""',
        ",",
        "\\",
        "\n",
        "\r\n",
        "\r",
        " ",
        "\t",
        "#",
        "é",
        "ab",
    ]

    def random_text():
        return "".join(rng.choices(tokens, k=rng.randint(0, 6)))

    recipes = [
        (
            rng.choice([None, 7, -(2**63)]),
            random_text() or None,
            random_text() or None,
            random_text() or None,
        )
        for _ in range(600)
    ]
    for name, rows in {
        "one.csv": recipes[:500],
        "two.csv": recipes[500:],
        "none.csv": [],
    }.items():
        with open(tmp_path / name, "w", newline="", encoding="utf-8") as file:
            csv.writer(file, lineterminator=line_end).writerows(
                [schemas.RECIPES, *rows]
            )
    with session_settings(spark, SMALL_SPLITS_CONFIG):
        assert_same_rows(read_recipe_csv(spark, str(tmp_path)), recipes)


@pytest.mark.parametrize("record", MALFORMED_RECORDS)
def test_malformed_csv_record_raises_input_error(spark, tmp_path, record):
    (tmp_path / "recipes.csv").write_text(f"{HEADER}2,a,b,c\n{record}\n")
    with pytest.raises(InputError, match="line 3 of recipes.csv"):
        read_recipe_csv(spark, str(tmp_path))


def test_blank_lines_and_byte_order_mark_are_skipped(spark, tmp_path):
    (tmp_path / "one.csv").write_text(f'\n\r\n{HEADER}\n1,"a\n\n",b,c\n\n')
    (tmp_path / "two.csv").write_text(f"{HEADER}2,a,b,c", encoding="utf-8-sig")
    assert_same_rows(
        read_recipe_csv(spark, str(tmp_path)),
        [(1, "a\n\n", "b", "c"), (2, "a", "b", "c")],
    )


def test_single_multiline_csv_file_is_parsed_in_parallel(spark, tmp_path):
    (tmp_path / "recipes.csv").write_text(HEADER + '1,"a\nb",c,d\n2,a,b,c\n' * 2000)
    with session_settings(
        spark,
        SMALL_SPLITS_CONFIG
        | {"spark.sql.adaptive.coalescePartitions.enabled": "false"},
    ):
        partition_sizes = collect_rows(
            read_csv_records(spark, str(tmp_path)).groupBy(spark_partition_id()).count()
        )
    assert max(row_count for _, row_count in partition_sizes) < 1500


def test_mismatched_csv_headers_raise_input_error(spark, tmp_path):
    (tmp_path / "one.csv").write_text(f"{HEADER}1,a,b,c\n")
    (tmp_path / "two.csv").write_text("id,url,name,ingredients\n2,a,b,c\n")
    with pytest.raises(InputError, match="another header in line 1 of two.csv"):
        read_recipe_csv(spark, str(tmp_path))


def test_csv_reader_resolves_columns_by_name_and_keeps_extra_columns(spark, tmp_path):
    (tmp_path / "recipes.csv").write_text(
        "name,serves,id,ingredients,url\nsoup,4,1,x,y\n"
    )
    assert collect_rows(read_recipe_csv(spark, str(tmp_path))) == [
        ("soup", "4", 1, "x", "y")
    ]
    assert collect_rows(read_recipe_csv(spark, str(tmp_path), infer_types=True)) == [
        ("soup", 4, 1, "x", "y")
    ]


def test_csv_reader_infers_narrowest_type_for_extra_columns(spark, tmp_path):
    midnight = datetime(2025, 3, 1, tzinfo=UTC)
    morning = datetime(2025, 3, 1, 8, 30, tzinfo=UTC)
    raw_to_parsed = {
        ("true", "", "FALSE"): (True, None, False),
        ("0", "-12", ""): (0, -12, None),
        ("1", "2.5", "9223372036854775808"): (1.0, 2.5, 2.0**63),
        ("2025-03-01", "", ""): (date(2025, 3, 1), None, None),
        ("2025-03-01", "2025-03-01 08:30", "2025-03-01T09:30:00+01:00"): (
            midnight,
            morning,
            morning,
        ),
        **{
            values: values
            for values in [("1", "07", "2"), ("2025-02-30",) * 3, ("1", "true", "1")]
        },
    }
    lines = [
        f"{HEADER.strip()},{','.join('abcdefgh')}",
        *[f"7,1,2,3,{','.join(row)}" for row in zip(*raw_to_parsed)],
    ]
    (tmp_path / "recipes.csv").write_text("\n".join(lines))
    recipes_df = read_recipe_csv(spark, str(tmp_path), infer_types=True)
    assert [dtype for _, dtype in recipes_df.dtypes[4:9]] == [
        "boolean",
        "bigint",
        "double",
        "date",
        "timestamp",
    ]
    assert_same_rows(
        recipes_df, [(7, "1", "2", "3", *row) for row in zip(*raw_to_parsed.values())]
    )


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path):
    lines_by_file = {
        "long.csv": [f"line {i}" * (i % 3) for i in range(900)],
        "short.csv": ['"open', "b"],
    }
    for (name, lines), line_end in zip(lines_by_file.items(), ["\n", "\r\n"]):
        (tmp_path / name).write_bytes(
            "".join(line + line_end for line in lines).encode()
        )
    expected = [
        (name, line_no, line)
        for name, lines in lines_by_file.items()
        for line_no, line in enumerate(lines, 1)
    ]
    with session_settings(spark, SMALL_SPLITS_CONFIG):
        assert_same_rows(read_lines(spark, str(tmp_path)), expected)


def test_read_parquet_repartitions_only_inputs_with_few_row_groups(spark, tmp_path):
    source_df = spark.range(0, 400_000, numPartitions=1).select(
        xxhash64("id").alias("id")
    )
    source_df.write.parquet(str(tmp_path / "just one"))
    source_df.write.option("parquet.block.size", 200_000).parquet(
        str(tmp_path / "many")
    )
    for name, is_shuffled in {"just one": True, "many": False}.items():
        result_df = read_parquet(spark, str(tmp_path / name), ["id"])
        assert (
            result_df.sameSemantics(spark.read.parquet(str(tmp_path / name)))
            != is_shuffled
        )


def test_publish_overwrites_existing_table(spark, store):
    store.publish("layer.numbers", spark.range(3))
    store.publish("layer.numbers", spark.range(2))
    assert_same_rows(store.read("layer.numbers"), [(0,), (1,)])


def test_publish_does_not_overwrite_unmanaged_directory(spark, store):
    spark.range(3).write.parquet(store.path("layer.numbers"))
    with pytest.raises(UnmanagedDirectoryError):
        store.publish("layer.numbers", spark.range(2))
    assert spark.read.parquet(store.path("layer.numbers")).count() == 3


def test_registered_table_is_queryable_and_reflects_overwrites(spark, store):
    for row_count in (3, 2):
        store.publish("shelf.numbers", spark.range(row_count))
        assert (
            spark.sql(f"SELECT * FROM {store.register('shelf.numbers')}").count()
            == row_count
        )


def test_registered_table_is_not_stale_after_schema_or_store_change(
    spark, store, tmp_path
):
    store.publish("shelf.values", spark.range(2))
    name = store.register("shelf.values")
    assert spark.table(name).count() == 2
    replacement_df = store.publish(
        "shelf.values",
        spark.range(3).selectExpr("string(id) AS label", "id / 2 AS half"),
    )
    assert_same_rows(spark.table(name), replacement_df)

    other_store = Store(spark, str(tmp_path / "other's store"))
    other_store.publish("shelf.values", spark.range(5))
    assert_same_rows(spark.table(other_store.register("shelf.values")), spark.range(5))


def test_register_raises_on_name_conflict_and_preserves_existing_view(spark, store):
    store.publish("shelf.taken", spark.range(2))
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS shelf LOCATION '{store.root}/shelf'")
    spark.sql("CREATE VIEW shelf.taken AS SELECT 7")
    with pytest.raises(TableNameConflictError):
        store.register("shelf.taken")
    assert collect_rows(spark.table("shelf.taken")) == [(7,)]


def test_partially_written_table_is_treated_as_missing(spark, store):
    store.publish("layer.numbers", spark.range(3))
    with pytest.raises(SPARK_JOB_EXCEPTIONS):
        store.publish("layer.numbers", make_failing_dataframe(spark))
    with pytest.raises(MissingTableError, match="layer.numbers"):
        store.read("layer.numbers")


@pytest.mark.parametrize(
    "name", ["numbers", "../layer.numbers", "layer.", "a.b.c", "layer./"]
)
def test_store_rejects_invalid_table_names_and_path_traversal(store, name):
    with pytest.raises(ValueError, match="not a table name"):
        store.path(name)


def test_append_table_ignores_failed_batches_and_overwrites_replayed_batches(
    spark, store
):
    table = AppendTable(store, "layer.log")
    table.append(spark.range(2))
    with pytest.raises(SPARK_JOB_EXCEPTIONS):
        table.append(make_failing_dataframe(spark))
    assert table.next_batch_no() == 1
    table.append(spark.range(5, 6), batch_no=1)
    table.append(spark.range(7, 8), batch_no=1)
    assert_same_rows(AppendTable(store, "layer.log").read(), [(0,), (1,), (7,)])
    assert_same_rows(table.read(before=1), [(0,), (1,)])


def test_keyed_table_matches_reference_model_across_merges_and_snapshots(spark, store):
    rng = random.Random(2)
    schema = f"key int, value int, {IS_DELETED} boolean"
    table = KeyedTable(store, "layer.values", "key", snapshot_every=2)
    expected_states = [{None: [1, 1], 0: [2, 3]}]
    table.load(
        spark.createDataFrame(
            [(None, 1), (None, 1), (0, 2), (0, 3)], "key int, value int"
        )
    )
    for _ in range(6):
        changes = {
            key: rng.choices(range(100), k=rng.randint(0, 2))
            for key in rng.sample(range(5), 3)
        }
        rows = [
            (key, value, not values)
            for key, values in changes.items()
            for value in values or [None]
        ]
        table.merge(spark.createDataFrame(rows, schema))
        expected_states.append(expected_states[-1] | changes)
    for batch_no, state in enumerate(expected_states):
        assert_same_rows(
            table.read(before=batch_no + 1),
            [(key, value) for key in state for value in state[key]],
        )
    assert len(list(Path(table.path).glob("snapshot-*"))) == 3


def test_partitioned_table_reads_selected_partitions_and_rejects_partitioning_change(
    spark, store
):
    def open_table(num_buckets: int) -> AppendTable:
        return AppendTable(store, "layer.numbers", col("id") % num_buckets)

    assert open_table(4).append(spark.range(0)).isEmpty() and open_table(
        4
    ).read().columns == ["id"]
    open_table(4).append(spark.range(7))
    assert_same_rows(
        open_table(4).read(parts=open_table(4).parts_of(spark.range(9, 11))),
        zip([1, 2, 5, 6]),
    )
    assert open_table(4).read(parts=[]).isEmpty()
    with pytest.raises(InconsistentStoreError, match="is divided by"):
        open_table(5)


def test_scratch_paths_are_unique_and_under_shared_folder(spark):
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or shared_folder(spark)
    assert folder.rstrip("/") in scratch_path(spark, "table")
    assert scratch_path(spark, "table") != scratch_path(spark, "table")


def test_shared_folder_is_required_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        shared_folder(spark)

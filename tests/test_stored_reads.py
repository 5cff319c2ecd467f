"""Tests that jobs on a populated store avoid redundant table scans. All product data is synthetic."""

from collections import Counter
from collections.abc import Iterator
from datetime import UTC, datetime, timedelta

import pytest

from pantrylake import tables
from pantrylake.plans import queries, sql, sql_access
from pantrylake.sources.amendments import Amendment
from pantrylake.sources.datasets import read_table
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    collect_rows,
    run_sql,
    session_settings,
    create_dataframe,
    write_dataset,
)

TABLE = "staging_layer.tags"
START = datetime(2025, 3, 1, tzinfo=UTC)


@pytest.fixture
def plans_run(spark, monkeypatch) -> Iterator[list[str]]:
    """Capture the physical plan of every DataFrame that is written, collected or counted."""
    plans, dataframe_cls = [], type(spark.range(0))

    def with_plan_capture(action):
        return lambda df: plans.append(get_physical_plan(df)) or action(df)

    monkeypatch.setattr(
        dataframe_cls, "write", property(with_plan_capture(dataframe_cls.write.fget))
    )
    monkeypatch.setattr(
        dataframe_cls, "collect", with_plan_capture(dataframe_cls.collect)
    )
    monkeypatch.setattr(
        dataframe_cls, "count", lambda df: df.groupBy().count().collect()[0][0]
    )
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        yield plans


def record(code: str | None, brand: str | None, name: str | None) -> dict:
    names = [{"lang": "main", "text": name}]
    return {
        "code": code,
        "brands": brand,
        "product_name": names,
        "ingredients_original_tags": ["en:salt", None],
    }


def make_edit(day: int, kind: str, fields: dict) -> dict:
    timestamp = START + timedelta(days=day)
    return {
        "edit_id": day,
        "edit_kind": kind,
        "edited_at": timestamp,
        "received_at": timestamp,
        **fields,
    }


def test_amended_table_uses_single_join_and_preserves_null_keys_and_duplicates(
    spark, store
):
    def apply_amendment(keys: list, rows: list) -> None:
        store.amend(
            {
                TABLE: Amendment(
                    create_dataframe(spark, zip(keys), "code string"),
                    create_dataframe(spark, rows, schema),
                )
            }
        )

    schema = "code string, id bigint"
    unchanged_rows = [(None, 1), (None, 1), ("a", 1), ("a", None), ("", 2)]
    store.publish(
        TABLE,
        create_dataframe(
            spark, [*unchanged_rows, ("b", 3), ("b", 3), ("c", 4), ("d", 5)], schema
        ),
    )
    assert_same_rows(
        store.read(TABLE, count_by="id"), store.read(TABLE).groupBy("id").count()
    )
    apply_amendment(
        ["b", "b", "c", "d", "e", None],
        [("b", 6), ("b", 6), ("d", 5), ("e", 7), (None, 8)],
    )
    apply_amendment([], [])
    apply_amendment(["c", "d", "e"], [("c", 1), ("d", 5)])

    expected = [*unchanged_rows, ("b", 6), ("b", 6), ("c", 1), ("d", 5)]
    assert_same_rows(store.read(TABLE), expected)
    assert_same_rows(
        store.read(TABLE, count_by="id"),
        Counter(tag_id for _, tag_id in expected).items(),
    )
    assert_same_rows(
        store.read(TABLE, count_by="code"),
        Counter(code for code, _ in expected).items(),
    )
    plan = get_physical_plan(store.read(TABLE))
    assert (plan.count("FileScan"), plan.count("Join ")) == (3, 1)
    assert "IsNull(is_row)" in plan


@pytest.mark.parametrize(
    "dump",
    [
        [],
        [
            *[record("1", "Acme", "Jam")] * 2,
            record("2", "Zest", "Tea"),
            record("3", None, None),
        ],
    ],
)
def test_new_ids_start_after_ids_of_unchanged_and_null_key_rows(
    spark, store, tmp_path, dump
):
    edits = [
        make_edit(1, "upsert", record("1", "Acme", "Oil")),
        make_edit(2, "upsert", record("4", "Acme", "Rice")),
    ]
    recipes = [{"id": 1, "ingredients": "en:salt"}]
    data_dir = write_dataset(
        tmp_path / "data", products=dump, product_edits=edits * 2, recipes=recipes * 2
    )
    result_df = queries.propagate_edits_through_layers(spark, data_dir, store.root)
    assert_same_rows(
        result_df.drop("record_id"),
        run_sql(sql.UNNUMBERED_PROPAGATED_RECORDS, data_dir),
    )
    record_id_by_barcode = dict(
        collect_rows(store.read(tables.BARCODES).select("barcode", "record_id"))
    )
    assert (record_id_by_barcode["1"], record_id_by_barcode["4"]) == (
        len(dump) + 1,
        len(dump) + 2,
    )
    products_df = store.read(tables.LOGICAL_PRODUCTS).select(
        "logical_product_key", "logical_product_id"
    )
    expected = (
        {"zest_tea": 2, "acme_oil": 3, "acme_rice": 4}
        if dump
        else {"acme_oil": 1, "acme_rice": 2}
    )
    assert_same_rows(products_df, expected.items())


def test_recipe_reach_handles_no_matches_and_reflects_amendments(
    spark, store, tmp_path
):
    recipes = [
        {"id": recipe_id, "ingredients": "en:salt"} for recipe_id in (1, 1, None)
    ]
    edits = [make_edit(1, "upsert", record("1", "Acme", "Oil"))]
    data_dir = write_dataset(tmp_path / "data", product_edits=edits, recipes=recipes)
    assert_same_rows(
        queries.query_layers_by_name(spark, data_dir, store.root),
        [(1, 2, 0, 0, 0, 0, None)],
    )
    queries.propagate_edits_through_layers(spark, data_dir, store.root, batches=1)
    assert_same_rows(sql_access.recipe_reach(store), [(1, 2, 2, 1, 1, 0, None)])

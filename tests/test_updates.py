"""Tests that table update jobs produce the same result regardless of batching, replays or interruptions."""

import random

import pytest

from pantrylake import schemas, tables
from pantrylake.catalog import queries as catalog
from pantrylake.ingredients.flatten import recipe_ingredients
from pantrylake.plans import product_updates, sql
from pantrylake.plans.audit import record_row_counts
from pantrylake.plans.transform import run_transform, transform_audit
from pantrylake.sources.datasets import read_table
from tests.support import assert_same_rows, collect_rows, create_dataframe


def make_raw_products(spark, names: str):
    rows = [
        ("Acme", "1", None, None, None, None, None, [("main", name)]) for name in names
    ]
    return create_dataframe(spark, rows, schemas.to_ddl(schemas.RAW_PRODUCTS))


def test_removed_product_ids_stay_reserved_and_are_restored_on_reinsert(spark, store):
    table = product_updates.current_logical_products(
        store, make_raw_products(spark, "bcd")
    )

    def refresh(names: str) -> dict[str, tuple[int, str]]:
        report_df = product_updates.refresh_logical_products(
            table, make_raw_products(spark, names)
        )
        return {
            row.canonical_product_name: (row.logical_product_id, row.change)
            for row in report_df.collect()
        }

    assert refresh("bcc") == {
        "b": (1, "unchanged"),
        "c": (2, "changed"),
        "d": (3, "removed"),
    }
    assert refresh("eabcc") == {
        "a": (4, "added"),
        "b": (1, "unchanged"),
        "c": (2, "unchanged"),
        "e": (5, "added"),
    }
    rows_before_rerun = collect_rows(table.read())
    assert {change for _, change in refresh("eabcc").values()} == {"unchanged"}
    assert_same_rows(table.read(), rows_before_rerun)
    assert refresh("d")["d"] == (3, "added")
    assert_same_rows(table.read(), [(3, "acme_d", "Acme", "d", 1)])

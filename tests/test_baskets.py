"""Tests that shopping baskets are computed with bounded data per task. All stores and products are synthetic."""

import re
from datetime import UTC, datetime

import pytest

from pantrylake.catalog.staging import PRODUCT_KEY
from pantrylake.operators import joins
from pantrylake.retail import baskets
from pantrylake.retail.queries import recipe_shopping_baskets
from pantrylake.retail.sql import RECIPE_SHOPPING_BASKETS
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    collect_rows,
    run_sql,
    write_dataset,
)

NUM_RECIPES = 60


@pytest.fixture(scope="module")
def shop_dir(tmp_path_factory) -> str:
    """Write a dataset with ties, nulls and duplicates. Recipes need salt (sold by two stores) and water (by none)."""
    products = [
        {
            "code": code,
            "brands": brand,
            "product_name": [("main", name)],
            "ingredients_original_tags": tags,
        }
        for code, brand, name, tags in [
            ("1", "Acme", "b", ["en:salt", "en:oil", None, ""]),
            ("2", "Acme", "a", ["en:salt", "en:salt"]),
            ("3", "Acme", "unlisted", ["en:salt", "en:water"]),
            ("4", None, "keyless", ["en:water"]),
            ("5", "Acme", "bare", None),
        ]
    ]
    offers = [
        ("x", "1", 5),
        ("x", "2", 5),
        ("y", "1", 7),
        ("y", "2", 3),
        ("y", "4", 1),
        ("y", "5", 1),
        ("z", "2", 0),
    ]
    seen_at = datetime(2025, 3, 1, tzinfo=UTC)
    listings = [
        {
            "listing_id": listing_id,
            "store": store,
            "barcode": code,
            "price_cents": cents,
            "seen_at": seen_at,
        }
        for listing_id, (store, code, cents) in enumerate(offers)
    ]
    recipes = [
        {"id": i, "ingredients": "salt,water" + ",oil" * (i % 2)}
        for i in range(NUM_RECIPES)
    ]
    recipes += [
        {"id": None, "ingredients": "salt"},
        {"id": -1, "ingredients": "water"},
        {"id": -2},
    ]
    data_dir = tmp_path_factory.mktemp("shop")
    return write_dataset(
        data_dir,
        products=products * 2,
        store_listings=listings * 2,
        community_recipes=recipes * 2,
    )


def capture_call_args(function_name: str, monkeypatch) -> list:
    calls = []
    original = getattr(baskets, function_name)
    monkeypatch.setattr(
        baskets, function_name, lambda df: calls.append(df) or original(df)
    )
    return calls


def test_selects_offers_from_priced_products_without_sort_aggregate(
    spark, shop_dir, monkeypatch
):
    staged_dfs = capture_call_args("product_sets", monkeypatch)
    materialized_dfs = capture_call_args("materialize_table", monkeypatch)
    result_df = recipe_shopping_baskets(spark, shop_dir)
    assert set(collect_rows(staged_dfs[0].select(PRODUCT_KEY))) == {
        ("acme_a",),
        ("acme_b",),
        ("acme_bare",),
    }
    assert not any(
        "SortAggregate(key=[normalized_ingredient" in get_physical_plan(df)
        for df in materialized_dfs
    )
    expected = [
        (-1, "water", None, None, None, None),
        (0, "salt", "y", "acme_a", 3, 3),
        (0, "water", "y", None, None, 3),
        (1, "oil", "x", "acme_b", 5, 10),
        (1, "salt", "x", "acme_a", 5, 10),
        (1, "water", "x", None, None, 10),
    ]
    assert_same_rows(result_df.filter("recipe_id < 2"), expected)


def test_price_join_partition_count_scales_with_quote_count(
    spark, shop_dir, monkeypatch
):
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 20)
    monkeypatch.setattr(baskets, "QUOTES_PER_TILE", 7)
    result_df = recipe_shopping_baskets(spark, shop_dir)
    partition_counts = re.findall(
        r"hashpartitioning\(normalized_ingredient#\w+, _tile#\w+, (\d+)\)",
        get_physical_plan(result_df),
    )
    assert partition_counts and min(map(int, partition_counts)) >= 10
    assert_same_rows(result_df, run_sql(RECIPE_SHOPPING_BASKETS, shop_dir))


def test_empty_tables_return_no_baskets(spark, empty_dir):
    assert_same_rows(
        recipe_shopping_baskets(spark, empty_dir),
        run_sql(RECIPE_SHOPPING_BASKETS, empty_dir),
    )

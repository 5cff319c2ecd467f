"""Tests that stages with one row per match or vote scale by adding partitions, keeping task size bounded."""

import re

import pytest

from pantrylake.catalog import consolidation
from pantrylake.catalog.sql import GOLDEN_PRODUCT_RECORDS
from pantrylake.catalog.staging import PRODUCT_KEY, read_staged
from pantrylake.ingredients.queries import top_products_per_recipe
from pantrylake.ingredients.sql import TOP_PRODUCTS_PER_RECIPE
from pantrylake.operators import joins
from pantrylake.plans.queries import query_layers_by_name
from pantrylake.plans.sql import QUERY_LAYERS_BY_NAME
from pantrylake.retail.queries import recipe_shopping_baskets
from pantrylake.retail.sql import RECIPE_SHOPPING_BASKETS
from tests.support import assert_same_rows, get_physical_plan, run_sql


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 5000)


def count_shuffle_partitions(column: str, df) -> int:
    partition_counts = re.findall(
        rf"Exchange hashpartitioning\({column}#[^)]*, (\d+)\)", get_physical_plan(df)
    )
    return max(map(int, partition_counts), default=0)


def test_basket_aggregation_avoids_shuffle_by_recipe_and_store(spark, sample_dir):
    baskets_df = recipe_shopping_baskets(spark, sample_dir)
    assert count_shuffle_partitions("recipe_id", baskets_df) >= 10
    assert not re.search(
        r"hashpartitioning\(recipe_id#\w+, store#", get_physical_plan(baskets_df)
    )
    assert_same_rows(baskets_df, run_sql(RECIPE_SHOPPING_BASKETS, sample_dir))


def test_match_aggregation_scales_shuffle_partitions(spark, sample_dir):
    reach_df = query_layers_by_name(spark, sample_dir)
    assert (
        count_shuffle_partitions("record_id", reach_df) >= 10
        and count_shuffle_partitions("recipe_id", reach_df) >= 10
    )
    assert_same_rows(reach_df, run_sql(QUERY_LAYERS_BY_NAME, sample_dir))


@pytest.mark.parametrize("rows_per_vote", [1000, 2])
def test_vote_counting_scales_shuffle_partitions(
    spark, sample_dir, monkeypatch, rows_per_vote
):
    monkeypatch.setattr(consolidation, "ROWS_PER_VOTE", rows_per_vote)
    golden_records_df = consolidation.build_golden_records(
        read_staged(spark, sample_dir)
    )
    assert count_shuffle_partitions(PRODUCT_KEY, golden_records_df) >= 10
    assert_same_rows(golden_records_df, run_sql(GOLDEN_PRODUCT_RECORDS, sample_dir))


def test_product_scoring_scales_shuffle_partitions_with_match_count(spark, sample_dir):
    top_products_df = top_products_per_recipe(spark, sample_dir)
    assert count_shuffle_partitions(PRODUCT_KEY, top_products_df) >= 10
    assert_same_rows(top_products_df, run_sql(TOP_PRODUCTS_PER_RECIPE, sample_dir))

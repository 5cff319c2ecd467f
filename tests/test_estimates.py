"""Tests that sketches and stratified sampling stay within their documented bounds, using exact SQL results."""

import math
from collections import Counter

import pytest

from pantrylake.catalog import queries as catalog
from pantrylake.catalog.key_audit import sample_groups
from pantrylake.catalog.markets import estimate_cardinalities
from pantrylake.catalog.sql import LOGICAL_PRODUCTS
from pantrylake.catalog.staging import read_staged
from pantrylake.ingredients.flatten import explode_ingredients
from pantrylake.ingredients.heavy_hitters import find_heavy_hitters
from pantrylake.nutrition.spread import estimate_typical_ranges
from tests.support import assert_same_rows, collect_rows, run_sql


@pytest.fixture(params=["odd_dir", "large_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def staged(spark, data_dir):
    """Return the staged rows in enough partitions to fill several merge groups."""
    return read_staged(spark, data_dir).repartition(24)


def test_samples_up_to_fifty_per_stratum_and_weights_sum_to_population(
    spark, sample_dir
):
    group_sizes = {
        row[1]: row[4]
        for row in collect_rows(run_sql(LOGICAL_PRODUCTS, sample_dir))
        if row[4] > 1
    }
    stratum_names = ["pair", "small", "medium", "large"]
    strata = {
        key: stratum_names[(size > 2) + (size > 5) + (size > 20)]
        for key, size in group_sizes.items()
    }
    stratum_sizes = Counter(strata.values())
    sample = collect_rows(catalog.sample_groups_for_review(spark, sample_dir))
    assert Counter(row[1] for row in set(sample)) == {
        name: min(size, 50) for name, size in stratum_sizes.items()
    }
    assert all(
        row[1:4] == (strata[row[0]], group_sizes[row[0]], stratum_sizes[row[1]])
        for row in sample
    )
    assert sum(row[4] for row in sample) == pytest.approx(len(group_sizes))


def test_sample_depends_on_seed_but_not_row_order(spark):
    groups = spark.range(400).selectExpr(
        "string(id) AS logical_product_key", "2L AS barcode_count"
    )
    assert_same_rows(sample_groups(groups.repartition(5)), sample_groups(groups))
    assert (
        len(
            set(collect_rows(sample_groups(groups, seed=1)))
            & set(collect_rows(sample_groups(groups)))
        )
        < 20
    )

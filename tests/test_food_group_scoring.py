"""Tests that map-side food group scoring gives the same predictions for any broadcast size limit."""

import pytest

from pantrylake.catalog.staging import read_staged
from pantrylake.learning.food_groups import classify_food_groups
from tests.support import assert_same_rows


@pytest.mark.parametrize("broadcast_bytes", [0, 5000])
def test_terms_beyond_broadcast_limit_are_fully_scored(
    spark, sample_dir, broadcast_bytes
):
    staged_df = read_staged(spark, sample_dir)
    assert_same_rows(
        classify_food_groups(staged_df, broadcast_bytes),
        classify_food_groups(staged_df),
    )

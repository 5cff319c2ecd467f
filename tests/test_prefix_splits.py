"""Tests that oversized set buckets are split locally when they fit in one task, with the same pairs either way."""

import random
from itertools import combinations
from unittest.mock import patch

import pytest
from pantrylake.ingredients import flatten
from pantrylake.operators import set_similarity
from tests.support import assert_same_rows, create_dataframe


@pytest.mark.parametrize(
    ("members_per_task", "all_fit"), [(10_000, True), (150, False)]
)
def test_buckets_that_fit_in_one_task_are_not_reshuffled(
    spark, monkeypatch, members_per_task, all_fit
):
    monkeypatch.setattr(set_similarity, "MEMBERS_PER_TASK", members_per_task)
    rng = random.Random(2)
    sets = [set(rng.sample(range(18), rng.randint(5, 11))) for _ in range(400)]
    expected = [
        (left_id, right_id, similarity)
        for (left_id, left), (right_id, right) in combinations(enumerate(sets), 2)
        if (similarity := len(left & right) / len(left | right)) >= 0.6
    ]
    df = create_dataframe(
        spark,
        [(owner, item) for owner, items in enumerate(sets) for item in items],
        "owner int, item int",
    )
    with patch.object(
        set_similarity, "_by_next_item", wraps=set_similarity._by_next_item
    ) as bucketing_spy:
        result = set_similarity.similar_sets(df, 0.6, min_size=5, bucket_size=8)
    assert_same_rows(result.owner_pairs(), expected)
    assert (bucketing_spy.call_count == 1) == all_fit

"""Tests that results stay exact and work stays bounded on a catalogue skewed by many near-duplicates."""

import random
from unittest.mock import patch

import pytest

from pantrylake.catalog.consolidation import build_golden_records
from pantrylake.catalog.staging import read_staged
from pantrylake.ingredients import similarity, sql
from pantrylake.ingredients.flatten import product_sets
from pantrylake.ingredients.similarity import find_healthier_alternatives
from pantrylake.operators.ranking import top_per_group
from pantrylake.operators.set_similarity import SetClasses, similar_sets
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    run_sql,
    session_settings,
    write_dataset,
)

NUM_NEAR_DUPLICATES = 500


def near_copies(count: int) -> list[dict]:
    """Generate near-duplicate products with most of a base ingredient list and one or two extras from a shared pool."""
    rng = random.Random(5)
    return [
        {
            "code": str(code),
            "brands": "Acme",
            "product_name": [("main", f"variant {rng.random()}")],
            "nutriscore_score": rng.randrange(12),
            "ingredients_original_tags": [
                *[f"base-{item}" for item in range(rng.choice([0, 0, 1]), 10)],
                *[
                    f"extra-{item}"
                    for item in rng.sample(
                        range(count * 3 // 10), rng.choice([1, 2, 2])
                    )
                ],
            ],
        }
        for code in range(count)
    ]


@pytest.fixture(scope="module")
def near_copies_dir(tmp_path_factory) -> str:
    return write_dataset(
        tmp_path_factory.mktemp("near_copies"),
        products=near_copies(NUM_NEAR_DUPLICATES),
    )


def test_alternatives_for_near_duplicates_match_reference_sql(spark, near_copies_dir):
    result_df = find_healthier_alternatives(
        read_staged(spark, near_copies_dir), bucket_size=16
    )
    assert_same_rows(result_df, run_sql(sql.HEALTHIER_ALTERNATIVES, near_copies_dir))


def test_shortlist_prunes_most_near_duplicate_pairs(spark, near_copies_dir):
    def select_first_per_tie_group(ties_df):
        return top_per_group(ties_df, ["tie"], ["owner"], 1)

    sets_df = product_sets(read_staged(spark, near_copies_dir))
    result = similar_sets(
        sets_df, 0.6, min_size=5, bucket_size=16, shortlist=select_first_per_tie_group
    )
    assert result.pairs.count() < 15 * NUM_NEAR_DUPLICATES


def test_candidate_count_scales_linearly_with_near_duplicates(spark, tmp_path):
    def count_candidates(
        size: int, close_similarity: float = similarity.CLOSE_SIMILARITY
    ) -> int:
        data_dir = write_dataset(
            tmp_path / f"{size}-{close_similarity}", products=near_copies(size)
        )
        with (
            patch.object(similarity, "CLOSE_SIMILARITY", close_similarity),
            patch.object(
                SetClasses, "candidates", autospec=True, side_effect=record_pair_count
            ),
        ):
            pair_counts.clear()
            find_healthier_alternatives(read_staged(spark, data_dir))
        return sum(pair_counts)

    def record_pair_count(*args, original=SetClasses.candidates, **kwargs):
        pairs_df = original(*args, **kwargs)
        pair_counts.append(pairs_df.count())
        return pairs_df

    pair_counts = []
    small_count = count_candidates(3000)
    large_count = count_candidates(12_000)
    single_pass_count = count_candidates(3000, close_similarity=0.6)
    assert large_count < 4.5 * small_count and small_count < 0.8 * single_pass_count


def test_golden_record_vote_join_allows_splitting_skewed_keys(spark, near_copies_dir):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_physical_plan(
            build_golden_records(read_staged(spark, near_copies_dir))
        )
    vote_joins = [
        line for line in plan.splitlines() if "Join" in line and "votes#" in line
    ]
    assert len(vote_joins) == 1 and "hash(logical_product_key" in vote_joins[0]
    assert "partial_min" in plan

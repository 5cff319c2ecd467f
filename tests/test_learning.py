"""Tests for model quality on held-out data and for handling of edge cases and empty input."""

import math
import random
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import transform

from pantrylake.catalog.staging import read_staged
from pantrylake.cli import get_package_queries
from pantrylake.functions.sql import WITH_CATALOG
from pantrylake.ingredients.sql import MATCH_THROUGH_SYNONYMS
from pantrylake.learning import queries, substitutes
from pantrylake.learning.food_groups import classify_food_groups
from pantrylake.learning.nutriscore import predict_scores
from pantrylake.learning.recipe_completion import suggest_ingredients
from pantrylake.sources.datasets import read_table
from tests.support import collect_rows, run_sql, create_dataframe, write_dataset


@pytest.fixture(params=["odd_dir", "sample_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def to_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def select(statement: str, data_dir: str) -> list[tuple]:
    return collect_rows(run_sql(f"{WITH_CATALOG} {statement}", data_dir))


def query_sets_by_key(statement: str, data_dir: str) -> dict[object, set]:
    sets_by_key = defaultdict(set)
    for key, value in select(statement, data_dir):
        if key is not None and value:
            sets_by_key[key].add(value)
    return sets_by_key


def record(code: object, name: str, **columns: object) -> dict:
    return {"code": str(code), "product_name": [("main", name)], **columns}


def f1_score(predictions, labels) -> float:
    predictions = np.array(predictions, bool)
    labels = np.array(labels, bool)
    return 2 * (predictions & labels).sum() / (predictions.sum() + labels.sum())


def load_held_out_reviews(data_dir: str) -> tuple[list[tuple], float]:
    """Return the test reviews as (review_id, code_a, code_b, label) and the baseline F1 score of key matching."""
    reviews = select("FROM reviewed_pairs WHERE same_product IS NOT NULL", data_dir)
    reviews = [review for review in reviews if min(review[1:3]).endswith(("0", "1"))]
    keys = query_sets_by_key("SELECT barcode, logical_product_key FROM keyed", data_dir)
    return reviews, f1_score(
        [bool(keys[a] & keys[b]) for _, a, b, _ in reviews],
        [review[3] for review in reviews],
    )


@pytest.mark.parametrize("query", get_package_queries("learning").values())
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert collect_rows(query(spark, empty_dir)) == []


def test_nutriscore_predictions_beat_mean_baseline(spark, sample_dir):
    predictions = to_pandas(queries.predict_nutriscore(spark, sample_dir))
    train = predictions[predictions.split == "train"]
    test = predictions[predictions.split == "test"]
    baseline_mae = (test.nutriscore - train.nutriscore.mean()).abs().mean()
    assert (test.nutriscore - test.predicted).abs().mean() < 0.4 * baseline_mae


def test_food_group_accuracy_exceeds_90_percent(spark, sample_dir):
    test = to_pandas(
        queries.classify_food_group(spark, sample_dir).where("split = 'test'")
    )
    assert (test.predicted == test.food_group).mean() > 0.9


def test_classifies_100_separable_food_groups_correctly(spark, tmp_path):
    products = [
        record(code, f"kind{code // 10} food", food_groups_tags=[f"g{code // 10}"])
        for code in range(1000)
    ]
    predictions = to_pandas(
        queries.classify_food_group(spark, write_dataset(tmp_path, products=products))
    )
    assert (predictions.predicted == predictions.food_group).all() and (
        predictions.split == "test"
    ).sum() == 200


def test_suggestions_use_all_ingredient_pairs_of_long_recipes(spark):
    long_recipes = [
        (recipe_id, f"feast{item:03d}") for recipe_id in range(3) for item in range(100)
    ]
    short_recipes = [
        (recipe_id, f"snack{recipe_id // 5}x{item}")
        for recipe_id in range(100, 300)
        for item in range(3)
    ]
    ingredients_df = create_dataframe(
        spark,
        [*long_recipes, *short_recipes, (99, "feast000")],
        "recipe_id bigint, normalized_ingredient string",
    )
    suggestions = collect_rows(
        suggest_ingredients(ingredients_df, k=99)
        .where("recipe_id = 99")
        .select("suggestion")
    )
    assert sorted(suggestions) == [(f"feast{item:03d}",) for item in range(1, 100)]


def test_context_embeddings_find_rare_substitutes_with_dissimilar_spelling(
    spark, tmp_path
):
    rng = random.Random(1)
    stocked = ["butter", "lemon", "tofu", "honey"]
    missing = ["ghee", "yuzu", "paneer", "agave"]

    def sample_context(group: int) -> list[str]:
        return [f"base{group}x{item}" for item in rng.sample(range(8), 5)]

    tag_lists = [
        sample_context(group) + [stocked[group]] * (i <= 5 * group)
        for group in range(4)
        for i in range(30)
    ]
    products = [
        record(code, "food", ingredients_original_tags=tags)
        for code, tags in enumerate(tag_lists)
    ]
    products += [
        record(name, "decoy", ingredients_original_tags=[name + suffix])
        for name in missing
        for suffix in "sxy"
    ]
    recipes = [
        {"id": group, "ingredients": ",".join([*sample_context(group), missing[group]])}
        for group in [0, 1, 2, 3] * 20
    ]
    data_dir = write_dataset(tmp_path, products=products, community_recipes=recipes)
    inputs = read_staged(spark, data_dir), read_table(
        spark, data_dir, "community_recipes"
    )
    embeddings_df = substitutes.embed_ingredients(*inputs).where(
        "normalized_ingredient NOT LIKE 'base%'"
    )

    def get_top_substitutes(ingredients_df) -> set[tuple]:
        return {
            (row[0], row[2])
            for row in collect_rows(substitutes.propose_substitutes(ingredients_df, 1))
        }

    assert get_top_substitutes(embeddings_df) == set(zip(missing, stocked))
    zeroed_context_df = embeddings_df.withColumn(
        "company", transform("company", lambda value: value - value)
    )
    assert get_top_substitutes(zeroed_context_df).isdisjoint(zip(missing, stocked))


def test_substitutes_have_high_recall_on_taxonomy_synonyms(spark, sample_dir):
    proposed = {
        (row[0], row[2])
        for row in collect_rows(queries.ingredient_substitutes(spark, sample_dir))
    }
    matches = collect_rows(run_sql(MATCH_THROUGH_SYNONYMS, sample_dir))
    synonyms = {
        (term, canonical)
        for term, canonical, direct, resolved in matches
        if direct == 0 and resolved >= 5
    }
    assert len(synonyms & proposed) > 0.9 * len(synonyms) > 100

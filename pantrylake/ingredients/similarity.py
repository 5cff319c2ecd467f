"""Similarity search over logical products, using exact Jaccard similarity of their ingredient sets."""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, collect_list, desc, try_subtract

from pantrylake.catalog.logical import group_products, worst_score
from pantrylake.catalog.staging import PRODUCT_KEY
from pantrylake.ingredients.flatten import product_sets
from pantrylake.operators.joins import lookup_join, union_by_name
from pantrylake.operators.lineage import materialize_table
from pantrylake.operators.ranking import top_per_group
from pantrylake.operators.set_similarity import (
    BUCKET_SIZE,
    group_equivalent_sets,
    similar_sets,
)

# Shorter ingredient lists are excluded because they match by chance.
MIN_INGREDIENTS = 5

# First-pass threshold for alternatives: near duplicates generate few candidates at this level but still find enough matches.
CLOSE_SIMILARITY = 0.8


def find_near_duplicates(staged: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Return all pairs of logical products with similarity at or above `threshold`, smaller key first."""
    pairs = similar_sets(product_sets(staged), threshold, MIN_INGREDIENTS).owner_pairs()
    return pairs.toDF("key_a", "key_b", "similarity")


def find_healthier_alternatives(
    staged: DataFrame,
    threshold: float = 0.6,
    k: int = 3,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """For each scored product, return the `k` most similar products with a strictly better nutrition score.

    Products with the same ingredients and score have the same alternatives, and only their `k` smallest
    keys can be selected as an alternative. Ranking therefore runs once per equivalence class and score,
    without expanding all duplicates. A high-similarity pass runs first, and only products with fewer than
    `k` results are searched again at `threshold`. `bucket_size` affects performance only.
    """
    scores = materialize_table(
        group_products(staged, worst_score())
        .select(PRODUCT_KEY, "worst_score")
        .dropna()
    )
    set_classes = group_equivalent_sets(
        product_sets(staged).join(scores, PRODUCT_KEY, "left_semi"),
        threshold,
        MIN_INGREDIENTS,
    )
    products = materialize_table(
        lookup_join(
            set_classes.members.toDF(PRODUCT_KEY, "set_class"), scores, PRODUCT_KEY
        )
    )
    group_cols = ["set_class", "worst_score"]
    representatives = top_per_group(products, group_cols, [PRODUCT_KEY], k).select(
        PRODUCT_KEY, *group_cols
    )
    representatives = materialize_table(
        representatives.toDF("alternative_key", "other_class", "other_score")
    )

    best_score = products.agg(F.min("worst_score")).first()[0]
    pending = (
        products.filter(col("worst_score") > best_score).select(*group_cols).distinct()
    )
    rankings = []
    for pass_threshold in sorted(
        {max(CLOSE_SIMILARITY, threshold), threshold}, reverse=True
    ):
        query_classes = (
            materialize_table(pending.select("set_class").distinct())
            if rankings
            else None
        )
        similar = set_classes.similar(
            pass_threshold,
            bucket_size=bucket_size,
            shortlist=partial(_prune_dominated_candidates, scores, k),
            seekers=query_classes,
        )
        candidates = lookup_join(
            lookup_join(similar.neighbours(), pending, "set_class"),
            representatives,
            "other_class",
        )
        candidates = candidates.filter(col("other_score") < col("worst_score"))
        top_k = materialize_table(
            top_per_group(
                candidates, group_cols, [desc("similarity"), "alternative_key"], k
            )
        )
        completed = top_k.filter(col("place") == k).select(*group_cols)
        rankings.append(
            top_k
            if pass_threshold == threshold
            else top_k.join(completed, group_cols, "left_semi")
        )
        pending = pending.join(completed, group_cols, "left_anti")

    score_gain = try_subtract("worst_score", "other_score").alias("score_gain")
    return lookup_join(products, union_by_name(rankings), group_cols).select(
        PRODUCT_KEY, "alternative_key", "similarity", score_gain
    )


def _prune_dominated_candidates(
    scores: DataFrame, k: int, ties: DataFrame
) -> DataFrame:
    """Drop a product if at least `k` equally similar products have a smaller key and an equal or better score."""
    scored = lookup_join(ties, scores.toDF("owner", "worst_score"), "owner")
    candidates = top_per_group(scored, ["tie", "worst_score"], ["owner"], k)
    preceding_window = (
        Window.partitionBy("tie")
        .orderBy("owner")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    dominating_scores = F.filter(
        collect_list("worst_score").over(preceding_window),
        lambda score: score <= col("worst_score"),
    )
    return candidates.withColumn("ahead", array_size(dominating_scores)).filter(
        col("ahead") < k
    )

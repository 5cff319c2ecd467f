"""Exact matching of recipe ingredients to product ingredients, sensitive to case, whitespace and plurals.

Common ingredients appear in a large share of both recipes and products, so the full join grows
quadratically. Only `ingredient_matches` produces it; everything else pre-aggregates each side.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    explode,
    explode_outer,
    lit,
    nullif,
    sort_array,
    try_divide,
    when,
)

from pantrylake.catalog.logical import group_products, worst_score
from pantrylake.catalog.reports import REPORT_ROW_LIMIT
from pantrylake.catalog.staging import PRODUCT_KEY
from pantrylake.functions.measures import zero_if_null
from pantrylake.functions.tags import recipe_tags, strip_prefix
from pantrylake.ingredients.flatten import (
    INGREDIENT,
    count_ingredient_occurrences,
    explode_ingredients,
    product_sets,
    recipe_ingredients,
    recipe_sets,
    get_recipe_vocabulary,
)
from pantrylake.operators.edit_distance import fuzzy_join
from pantrylake.operators.joins import (
    repartition_for_fan_out,
    fan_out_join,
    lookup_join,
    broadcast_if_small,
)
from pantrylake.operators.lineage import (
    materialize,
    materialize_summed,
    materialize_table,
)
from pantrylake.operators.ranking import top_per_group, top_rows


def ingredient_matches(recipe_rows: DataFrame, product_rows: DataFrame) -> DataFrame:
    """Join recipe and product occurrences on ingredient, producing m * n rows per ingredient."""
    return fan_out_join(product_rows, recipe_rows, INGREDIENT).select(
        "recipe_id",
        "recipe_name",
        "recipe_url",
        INGREDIENT,
        "record_id",
        "barcode",
        col(INGREDIENT).alias("product_ingredient"),
    )


def top_ingredients(product_rows: DataFrame, k: int = REPORT_ROW_LIMIT) -> DataFrame:
    """Return the `k` most frequent ingredients, ordered by rank (`place`). Ties are broken by name, nulls last."""
    return top_rows(
        count_ingredient_occurrences(product_rows),
        [desc("frequency"), asc_nulls_last(INGREDIENT)],
        k,
    )


def unmatched_ingredients(recipe_rows: DataFrame, product_rows: DataFrame) -> DataFrame:
    """Return the distinct recipe ingredients that match no product row, in ascending order."""
    return _find_unmatched_ingredients(
        recipe_rows, product_rows.select(INGREDIENT).distinct()
    ).orderBy(INGREDIENT)


def compute_match_volume(recipes: DataFrame, staged: DataFrame) -> DataFrame:
    """Compute each recipe ingredient's join cardinality and the number of logical products containing it."""
    recipe_counts = count_ingredient_occurrences(recipe_ingredients(recipes)).toDF(
        INGREDIENT, "recipe_occurrences"
    )
    product_counts = (
        explode_ingredients(staged, PRODUCT_KEY)
        .groupBy(INGREDIENT)
        .agg(
            count("*").alias("occurrences"),
            count_distinct(PRODUCT_KEY).alias("products"),
        )
    )
    return recipe_counts.join(product_counts, INGREDIENT, "left").select(
        *recipe_counts.columns,
        zero_if_null("occurrences").alias("product_occurrences"),
        (col("recipe_occurrences") * zero_if_null("occurrences")).alias("match_rows"),
        zero_if_null("products").alias("product_count"),
    )


def compute_recipe_coverage(recipes: DataFrame, staged: DataFrame) -> DataFrame:
    """For each recipe id, compute the share of its distinct ingredients found in any product and list the rest."""
    tags = recipes.filter(col("id").isNotNull()).select(
        col("id").alias("recipe_id"),
        explode_outer(recipe_tags("ingredients")).alias("tag"),
    )
    required = tags.select(
        "recipe_id", nullif(strip_prefix("tag"), lit("")).alias(INGREDIENT)
    ).distinct()
    available = (
        explode_ingredients(staged).distinct().withColumn("is_stocked", lit(True))
    )
    missing = when(col("is_stocked").isNull(), col(INGREDIENT))
    return (
        lookup_join(required, available, INGREDIENT, "left")
        .groupBy("recipe_id")
        .agg(
            count(INGREDIENT).alias("ingredient_count"),
            count("is_stocked").alias("matched_count"),
            try_divide(count("is_stocked"), count(INGREDIENT)).alias("coverage"),
            sort_array(collect_list(missing)).alias("missing"),
        )
    )


def rank_products_per_recipe(
    recipes: DataFrame, staged: DataFrame, k: int = 10
) -> DataFrame:
    """Return the top `k` logical products per recipe by Jaccard similarity of ingredients.

    Every product that shares an ingredient with a recipe is scored within the product's partition.
    This suits a curated collection, whose fixed vocabulary also bounds each product's ingredient list.
    Partitions are sized by the expected number of matches. For an open-ended collection,
    see `pantrylake.learning.discovery`.
    """
    recipe_items = recipe_sets(recipes)
    recipe_sizes = recipe_items.groupBy("recipe_id").agg(
        count("*").alias("recipe_size")
    )
    recipe_items = materialize_table(
        lookup_join(recipe_items, recipe_sizes, "recipe_id")
    )
    vocabulary = (
        recipe_items.groupBy(INGREDIENT)
        .agg(count("*").alias("recipes"))
        .withColumn("wanted", col(INGREDIENT))
    )
    products = (
        lookup_join(
            product_sets(staged), broadcast_if_small(vocabulary), INGREDIENT, "left"
        )
        .groupBy(PRODUCT_KEY)
        .agg(count("*"), collect_list("wanted"), F.sum("recipes"))
        .toDF(PRODUCT_KEY, "product_size", "wanted", "hits")
    )
    products, match_count = materialize_summed(
        products.filter(col("hits") > 0), col("hits")
    )
    products = repartition_for_fan_out(products, [PRODUCT_KEY], match_count)
    overlaps = (
        fan_out_join(
            products.select(
                PRODUCT_KEY, "product_size", explode("wanted").alias(INGREDIENT)
            ),
            recipe_items,
            INGREDIENT,
        )
        .groupBy(PRODUCT_KEY, "product_size", "recipe_id", "recipe_size")
        .agg(count("*").alias("shared"))
    )
    union_size = col("recipe_size") + col("product_size") - col("shared")
    scored = overlaps.withColumn("similarity", col("shared") / union_size)
    top_k = top_per_group(scored, ["recipe_id"], [desc("similarity"), PRODUCT_KEY], k)
    return top_k.select("recipe_id", "place", PRODUCT_KEY, "shared", "similarity")


def find_best_scored_products(
    recipes: DataFrame, staged: DataFrame, k: int = 5
) -> DataFrame:
    """For each recipe ingredient, return the `k` products containing it whose worst nutrition score is lowest."""
    scored = (
        group_products(staged, worst_score())
        .select(PRODUCT_KEY, "worst_score", "barcode_count")
        .dropna()
    )
    candidates = lookup_join(product_sets(staged), scored, PRODUCT_KEY)
    top_k = top_per_group(
        candidates, [INGREDIENT], ["worst_score", desc("barcode_count"), PRODUCT_KEY], k
    )
    return top_k.join(get_recipe_vocabulary(recipes), INGREDIENT).select(
        INGREDIENT, "place", *scored.columns
    )


def suggest_tags(recipes: DataFrame, staged: DataFrame) -> DataFrame:
    """Suggest the nearest product ingredient within edit distance 2 for each unmatched recipe ingredient.

    Ties are broken by highest frequency, then by name. Ingredients with no candidate get nulls.
    """
    frequencies = materialize(count_ingredient_occurrences(explode_ingredients(staged)))
    unmatched = materialize(
        _find_unmatched_ingredients(recipe_ingredients(recipes), frequencies)
    )
    fuzzy_matches = fuzzy_join(
        frequencies.select(INGREDIENT).filter(col(INGREDIENT) != ""), unmatched
    )
    fuzzy_matches = fuzzy_matches.toDF("suggestion", INGREDIENT, "distance")
    candidates = lookup_join(
        fuzzy_matches, frequencies.toDF("suggestion", "frequency"), "suggestion"
    )
    best_matches = top_per_group(
        candidates, [INGREDIENT], ["distance", desc("frequency"), "suggestion"], 1
    )
    return unmatched.join(best_matches, INGREDIENT, "left").select(
        INGREDIENT, "suggestion", "distance", "frequency"
    )


def _find_unmatched_ingredients(
    recipe_rows: DataFrame, product_vocabulary: DataFrame
) -> DataFrame:
    return (
        recipe_rows.select(INGREDIENT)
        .distinct()
        .join(product_vocabulary, INGREDIENT, "left_anti")
    )

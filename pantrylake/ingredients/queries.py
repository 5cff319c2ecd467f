"""Ingredient queries. Each takes a SparkSession and a dataset directory, and returns a DataFrame.

Queries that list products for every recipe read the curated `recipes`; the others read `community_recipes`.
"""

from pyspark.sql import DataFrame, SparkSession

from pantrylake.catalog.logical import group_products
from pantrylake.catalog.staging import read_staged, with_record_ids
from pantrylake.ingredients import (
    combinations,
    defects,
    flatten,
    heavy_hitters,
    matching,
    name_search,
    similarity,
    taxonomy,
)
from pantrylake.sources.datasets import read_table


def recipe_ingredients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each community recipe's ingredient text into one row per tag."""
    return flatten.recipe_ingredients(read_table(spark, data_dir, "community_recipes"))


def product_ingredients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the ingredient tags of all staged records into one row per tag."""
    barcodes = with_record_ids(
        read_staged(spark, data_dir), "barcode", "ingredients_original_tags"
    )
    return flatten.product_ingredients(barcodes)


def ingredient_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each curated recipe ingredient to every product record that contains it."""
    recipe_rows = flatten.recipe_ingredients(read_table(spark, data_dir, "recipes"))
    return matching.ingredient_matches(
        recipe_rows, product_ingredients(spark, data_dir)
    )


def top_ingredients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most frequent product ingredients."""
    return matching.top_ingredients(
        flatten.explode_ingredients(read_staged(spark, data_dir))
    ).drop("place")


def unmatched_ingredients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the recipe ingredients that no product in the catalogue contains."""
    occurrences = flatten.explode_ingredients(read_staged(spark, data_dir))
    return matching.unmatched_ingredients(
        recipe_ingredients(spark, data_dir), occurrences
    )


def ingredient_match_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count recipe-to-product matches per ingredient, for when the full join is too large to materialize."""
    return matching.compute_match_volume(
        read_table(spark, data_dir, "community_recipes"), read_staged(spark, data_dir)
    )


def recipe_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each recipe's ingredients that the catalogue covers, and list the missing ones."""
    return matching.compute_recipe_coverage(
        read_table(spark, data_dir, "community_recipes"), read_staged(spark, data_dir)
    )


def top_products_per_recipe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten logical products per curated recipe by ingredient similarity."""
    return matching.rank_products_per_recipe(
        read_table(spark, data_dir, "recipes"), read_staged(spark, data_dir)
    )


def best_scored_products_per_ingredient(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Return the five best-scored logical products that contain each recipe ingredient."""
    return matching.find_best_scored_products(
        read_table(spark, data_dir, "community_recipes"), read_staged(spark, data_dir)
    )


def suggest_tags_for_unmatched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the closest product tag for each unmatched recipe ingredient."""
    return matching.suggest_tags(
        read_table(spark, data_dir, "community_recipes"), read_staged(spark, data_dir)
    )


def recipe_tag_defects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the defects that prevent recipe tags from matching products."""
    return defects.find_tag_defects(read_table(spark, data_dir, "community_recipes"))


def search_products_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five products whose names best match each curated recipe ingredient."""
    ingredients = flatten.get_recipe_vocabulary(read_table(spark, data_dir, "recipes"))
    return name_search.search_names(
        ingredients, group_products(read_staged(spark, data_dir))
    )


def ingredient_ancestors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all (tag, ancestor) pairs in the ingredient hierarchy. Tags on a cycle are their own ancestors."""
    return taxonomy.find_ancestors(read_table(spark, data_dir, "ingredient_taxonomy"))


def match_through_synonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matches per recipe ingredient after resolving plurals, translations and colloquial names."""
    return taxonomy.match_through_synonyms(
        read_table(spark, data_dir, "community_recipes"),
        read_staged(spark, data_dir),
        read_table(spark, data_dir, "ingredient_taxonomy"),
    )


def match_through_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the products that contain each recipe ingredient or any of its descendants in the taxonomy."""
    return taxonomy.match_through_hierarchy(
        read_table(spark, data_dir, "community_recipes"),
        read_staged(spark, data_dir),
        read_table(spark, data_dir, "ingredient_taxonomy"),
    )


def ingredient_pair_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute co-occurrence counts and lift for pairs of product ingredients."""
    return combinations.compute_pair_affinity(read_staged(spark, data_dir))


def frequent_ingredient_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of up to four ingredients with at least 1% support."""
    return combinations.find_frequent_itemsets(read_staged(spark, data_dir))


def approx_heavy_ingredients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ingredients that account for at least 0.1% of all occurrences, with estimated counts."""
    return heavy_hitters.find_heavy_hitters(
        flatten.explode_ingredients(read_staged(spark, data_dir))
    )


def near_duplicate_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find logical products with different keys but nearly identical ingredients."""
    return similarity.find_near_duplicates(read_staged(spark, data_dir))


def healthier_alternatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each logical product, find up to three products with similar ingredients and a better score."""
    return similarity.find_healthier_alternatives(read_staged(spark, data_dir))

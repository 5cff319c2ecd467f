"""Flatten recipe and product ingredient lists into rows, either as occurrences or as deduplicated sets."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    count,
    exists,
    explode,
    sort_array,
)

from pantrylake.catalog.staging import PRODUCT_KEY, keyed
from pantrylake.functions import ColumnOrName
from pantrylake.functions.tags import ingredient_set, recipe_tags, strip_prefix
from pantrylake.operators.joins import repartition_for_fan_out
from pantrylake.operators.lineage import materialize_summed
from pantrylake.operators.sieves import split_frequent

INGREDIENT = "normalized_ingredient"

# Skew threshold: products with more rows have their ingredients deduplicated before being shuffled to one task.
ROWS_PER_PRODUCT = 1000


def recipe_ingredients(recipes: DataFrame) -> DataFrame:
    """Explode each recipe's ingredient text into one row per tag, raw and normalized, keeping duplicates."""
    return recipes.select(
        col("id").alias("recipe_id"),
        col("name").alias("recipe_name"),
        col("url").alias("recipe_url"),
        explode(recipe_tags("ingredients")).alias("ingredient_tag"),
    ).withColumn(INGREDIENT, strip_prefix("ingredient_tag"))


def get_recipe_vocabulary(recipes: DataFrame) -> DataFrame:
    """Return the distinct non-empty ingredients across all recipes."""
    return (
        recipe_ingredients(recipes)
        .select(INGREDIENT)
        .filter(col(INGREDIENT) != "")
        .distinct()
    )


def recipe_sets(recipes: DataFrame) -> DataFrame:
    """Return distinct (recipe_id, ingredient) pairs, merging rows by id and dropping null ids and empty ingredients."""
    pairs = recipe_ingredients(recipes).select("recipe_id", INGREDIENT)
    return pairs.filter(
        col("recipe_id").isNotNull() & (col(INGREDIENT) != "")
    ).distinct()


def explode_ingredients(
    staged: DataFrame, *passthrough_cols: ColumnOrName
) -> DataFrame:
    """Return the passthrough columns and normalized ingredient for every tag, including null tags."""
    tags = staged.select(
        *passthrough_cols, explode("ingredients_original_tags").alias(INGREDIENT)
    )
    return tags.withColumn(INGREDIENT, strip_prefix(INGREDIENT))


def product_ingredients(barcodes: DataFrame) -> DataFrame:
    """Build the record-to-ingredient table from staged rows with record ids, with or without a product key."""
    return explode_ingredients(barcodes, "record_id", "barcode")


def count_ingredient_occurrences(occurrences: DataFrame) -> DataFrame:
    """Count occurrences per ingredient, treating null and the empty string as ingredients."""
    return occurrences.groupBy(INGREDIENT).agg(count("*").alias("frequency"))


def product_sets(staged: DataFrame) -> DataFrame:
    """Return distinct (key, ingredient) pairs across all rows of each logical product, excluding empty ingredients.

    Keys are shuffled once per list rather than once per ingredient. The result is partitioned by key into
    partitions of bounded size, so a plain join or aggregation on the key needs no further shuffle.
    """
    ingredient_lists = keyed(staged).filter(array_size("ingredients_original_tags") > 0)
    ingredient_lists = ingredient_lists.select(
        PRODUCT_KEY, ingredient_set("ingredients_original_tags").alias("items")
    )
    ingredient_lists, item_count = materialize_summed(
        ingredient_lists, array_size("items")
    )
    unskewed, skewed = split_frequent(ingredient_lists, [PRODUCT_KEY], ROWS_PER_PRODUCT)
    ingredient = explode("items").alias(INGREDIENT)
    deduped = (
        skewed.select(PRODUCT_KEY, ingredient)
        .distinct()
        .select(PRODUCT_KEY, array(INGREDIENT))
    )
    return (
        repartition_for_fan_out(unskewed.union(deduped), [PRODUCT_KEY], item_count)
        .select(PRODUCT_KEY, ingredient)
        .distinct()
    )


def build_baskets(staged: DataFrame) -> DataFrame:
    """Return each staged row's ingredient set as a sorted `items` array, dropping empty sets."""
    tags_col = "ingredients_original_tags"
    non_empty = staged.filter(exists(tags_col, lambda tag: strip_prefix(tag) != ""))
    return non_empty.select(sort_array(ingredient_set(tags_col)).alias("items"))

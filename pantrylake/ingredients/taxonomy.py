"""Ingredient matching using the manually maintained taxonomy, which has synonyms, deep paths and cycles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
)

from pantrylake.catalog.staging import PRODUCT_KEY, keyed
from pantrylake.functions.tags import strip_prefix
from pantrylake.ingredients.flatten import (
    INGREDIENT,
    explode_ingredients,
    get_recipe_vocabulary,
    build_baskets,
)
from pantrylake.operators.joins import lookup_join
from pantrylake.operators.lineage import materialize, materialize_table
from pantrylake.operators.reachability import shortest_paths


def find_ancestors(taxonomy: DataFrame) -> DataFrame:
    """Return all (tag, ancestor) pairs with their shortest distance. A tag that is its own ancestor is on a cycle."""
    return shortest_paths(taxonomy.select("tag", explode("parents"))).toDF(
        "tag", "ancestor", "distance"
    )


def build_synonym_table(taxonomy: DataFrame) -> DataFrame:
    """Map each synonym that is not itself a tag to the smallest tag listing it (`resolved`), with prefixes stripped."""
    synonym_pairs = _get_unprefixed_tag_pairs(taxonomy, "synonyms").toDF(
        "resolved", INGREDIENT
    )
    tags = taxonomy.select(strip_prefix("tag").alias(INGREDIENT))
    return (
        synonym_pairs.groupBy(INGREDIENT)
        .agg(F.min("resolved").alias("resolved"))
        .join(tags, INGREDIENT, "left_anti")
    )


def match_through_synonyms(
    recipes: DataFrame, staged: DataFrame, taxonomy: DataFrame
) -> DataFrame:
    """Count the staged rows that match each recipe ingredient, both directly and after resolving synonyms.

    The resolved count covers rows containing the resolved tag and rows containing only its synonyms.
    Only the latter, a small share of the rows, are shuffled to avoid double counting.
    """
    synonyms = materialize_table(build_synonym_table(taxonomy))
    baskets = materialize(build_baskets(staged))
    basket_items = baskets.select("items", explode("items").alias(INGREDIENT))
    direct_counts = basket_items.groupBy(INGREDIENT).agg(
        count("*").alias("direct_rows")
    )
    synonym_counts = (
        lookup_join(basket_items, synonyms, INGREDIENT)
        .filter(~array_contains("items", col("resolved")))
        .groupBy("resolved", "items")
        .agg((count("*") / count_distinct(INGREDIENT)).cast("long").alias("rows"))
    )
    resolved_counts = (
        synonym_counts.drop("items")
        .union(direct_counts)
        .groupBy("resolved")
        .agg(F.sum("rows").alias("resolved_rows"))
    )
    vocabulary = (
        get_recipe_vocabulary(recipes)
        .join(synonyms, INGREDIENT, "left")
        .withColumn("resolved", coalesce("resolved", INGREDIENT))
        .join(direct_counts, INGREDIENT, "left")
    )
    return (
        vocabulary.join(resolved_counts, "resolved", "left")
        .select(*vocabulary.columns, "resolved_rows")
        .fillna(0)
    )


def match_through_hierarchy(
    recipes: DataFrame, staged: DataFrame, taxonomy: DataFrame
) -> DataFrame:
    """Count the logical products that match each recipe ingredient, both directly and including its descendants."""
    vocabulary = materialize(get_recipe_vocabulary(recipes))
    descendants = shortest_paths(_get_unprefixed_tag_pairs(taxonomy, "parents")).toDF(
        "covered", INGREDIENT, "distance"
    )
    closure = materialize_table(
        descendants.join(vocabulary, INGREDIENT)
        .select(INGREDIENT, "covered")
        .union(vocabulary.select(INGREDIENT, INGREDIENT))
        .distinct()
    )
    product_tags = explode_ingredients(keyed(staged), PRODUCT_KEY).toDF(
        PRODUCT_KEY, "covered"
    )
    product_counts = (
        lookup_join(product_tags, closure, "covered")
        .groupBy(INGREDIENT, PRODUCT_KEY)
        .agg(bool_or(col("covered") == col(INGREDIENT)).alias("is_direct"))
        .groupBy(INGREDIENT)
        .agg(
            count_if("is_direct").alias("direct_products"),
            count("*").alias("covered_products"),
        )
    )
    tag_counts = closure.groupBy(INGREDIENT).agg(count("*").alias("covered_tags"))
    return tag_counts.join(product_counts, INGREDIENT, "left").fillna(
        0, ["direct_products", "covered_products"]
    )


def _get_unprefixed_tag_pairs(taxonomy: DataFrame, related_col: str) -> DataFrame:
    pairs = taxonomy.select("tag", explode(related_col).alias("related")).dropna()
    return pairs.select(
        strip_prefix("tag").alias("tag"), strip_prefix("related").alias("related")
    )

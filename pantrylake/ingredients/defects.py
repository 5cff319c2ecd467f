"""Data quality checks for recipe ingredient tags."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    col,
    count,
    explode,
    get,
    inline,
    locate,
    sort_array,
    struct,
    transform,
    when,
)

from pantrylake.functions.tags import DEFAULT_PREFIX, recipe_tags


def find_tag_defects(recipes: DataFrame) -> DataFrame:
    """Return one row per recipe ID, tag and defect, with the tag's occurrence count for that ID.

    'repeated' marks a tag duplicated within one submitted list. Duplicates are detected by sorting
    the list and comparing each tag with the previous one, so no unique row ID is needed.
    """
    tag_lists = recipes.select(
        col("id").alias("recipe_id"),
        sort_array(recipe_tags("ingredients")).alias("tags"),
    )

    def with_duplicate_flag(tag: Column, index: Column) -> Column:
        return struct(
            tag.alias("ingredient_tag"),
            tag.eqNullSafe(get("tags", index - 1)).alias("again"),
        )

    tag_counts = (
        tag_lists.select("recipe_id", inline(transform("tags", with_duplicate_flag)))
        .groupBy("recipe_id", "ingredient_tag")
        .agg(count("*").alias("occurrences"), bool_or("again").alias("is_repeated"))
    )
    tag = col("ingredient_tag")
    checks = {
        "no_prefix": ~tag.rlike("^[a-z]{2}:"),
        "inner_prefix": locate(DEFAULT_PREFIX, tag, 2) > 0,
        "prefix_only": tag == DEFAULT_PREFIX,
        "white_space": tag.rlike(r"[\p{Zs}\t\n\r]"),
        "upper_case": tag.rlike("[A-Z]"),
        "repeated": col("is_repeated"),
    }
    defects = array_compact(
        array(*[when(condition, name) for name, condition in checks.items()])
    )
    return tag_counts.select(
        "recipe_id", tag, explode(defects).alias("defect"), "occurrences"
    )

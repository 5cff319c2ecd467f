"""Market-level views of the catalogue: per-country aggregates and localized display names."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    array_size,
    avg,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    explode,
    explode_outer,
    isnull,
    lit,
    nullif,
    posexplode,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
)

from pantrylake.catalog.staging import PRODUCT_KEY
from pantrylake.functions import ColumnOrName
from pantrylake.functions.measures import zero_if_null
from pantrylake.functions.names import get_preferred_entry, filter_usable_entries
from pantrylake.functions.tags import distinct_tags, strip_prefix
from pantrylake.functions.text import trim_spaces
from pantrylake.operators.joins import union_by_name
from pantrylake.operators.sketches import MERGE_GROUP, with_merge_group

# A sketch keeps 2^14 hashes, which gives a standard error of 0.8%.
SKETCH_BITS = 14


def resolve_display_names(
    products: DataFrame, languages: Sequence[str] = ("en", "fr")
) -> DataFrame:
    """Return a display name and its source language per requested language for each record with a code."""
    usable_names = products.filter(col("code").isNotNull()).select(
        "code", filter_usable_entries("product_name").alias("entries")
    )
    resolved = usable_names.withColumn(
        "wanted_lang", explode(lit(list(languages)))
    ).withColumn("entry", get_preferred_entry("entries", col("wanted_lang")))
    return resolved.select(
        col("code").alias("barcode"),
        "wanted_lang",
        trim_spaces("entry.text").alias("display_name"),
        col("entry.lang").alias("source_lang"),
    )


def food_group_country_cube(staged: DataFrame) -> DataFrame:
    """Aggregate rows, products, missing brands and mean score by food group and country, with subtotals and a total.

    A row can have multiple food groups and countries, so Spark's `cube` over exploded tags would double-count
    it in subtotals. Instead, each row is exploded into the cells it belongs to, including the subtotal cells.
    """
    cells = (
        staged.select(
            PRODUCT_KEY,
            "is_groupable",
            "nutriscore",
            "food_groups_tags",
            "countries_tags",
        )
        .select(
            "*",
            posexplode(_tag_grouping_keys("food_groups_tags")).alias(
                "group_no", "food_group"
            ),
        )
        .select(
            "*",
            posexplode(_tag_grouping_keys("countries_tags")).alias(
                "country_no", "country"
            ),
        )
    )
    by_group = col("group_no") > 0
    by_country = col("country_no") > 0
    grain = (
        when(by_group & by_country, "both")
        .when(by_group, "food_group")
        .when(by_country, "country")
    )
    return cells.groupBy(
        grain.otherwise("all").alias("grain"), "food_group", "country"
    ).agg(
        count("*").alias("staged_rows"),
        count_distinct(PRODUCT_KEY).alias("product_count"),
        count_if(~col("is_groupable")).alias("missing_brand_rows"),
        avg("nutriscore").alias("mean_score"),
    )


def estimate_cardinalities(staged: DataFrame) -> DataFrame:
    """Count rows and estimate distinct barcodes, products, brands and ingredients per country and overall.

    Theta sketches keep the smallest hashes seen, so they are insensitive to order and duplicates and are exact
    up to their capacity. Only the sketches are shuffled. The overall row has a null country and is computed
    from the union of the per-country sketches.
    """
    rows = with_merge_group(staged).withColumn(
        "country", explode_outer(distinct_tags("countries_tags"))
    )
    # To avoid double-counting, a row contributes to the overall count only under its alphabetically first country.
    is_first_country = col("country").eqNullSafe(array_min("countries_tags"))
    record_sketches = rows.groupBy("country", MERGE_GROUP).agg(
        count("*").alias("staged_rows"),
        count_if(is_first_country).alias("overall_rows"),
        _build_theta_sketch("barcode").alias("barcodes"),
        _build_theta_sketch(PRODUCT_KEY).alias("product_count"),
        _build_theta_sketch(when(col("is_groupable"), col("normalized_brand"))).alias(
            "brand_count"
        ),
    )
    ingredient_sketches = (
        rows.withColumn("tag", explode("ingredients_original_tags"))
        .withColumn("ingredient", strip_prefix("tag"))
        .groupBy("country", MERGE_GROUP)
        .agg(
            _build_theta_sketch(nullif("ingredient", lit(""))).alias("ingredient_count")
        )
    )
    # Each sketch feeds its country and the overall total. The all-null row ensures an overall row for empty input.
    sketches = union_by_name(
        [record_sketches, ingredient_sketches, staged.sparkSession.range(1).select()]
    )
    rollup_rows = sketches.withColumn(
        "country", explode(array_distinct(array("country", lit(None))))
    )
    row_count = when(isnull("country"), col("overall_rows")).otherwise(
        col("staged_rows")
    )
    estimates = [
        theta_sketch_estimate(theta_union_agg(name, SKETCH_BITS)).alias(name)
        for name in ("barcodes", "product_count", "brand_count", "ingredient_count")
    ]
    return rollup_rows.groupBy("country").agg(
        zero_if_null(F.sum(row_count)).alias("staged_rows"), *estimates
    )


def _build_theta_sketch(column: ColumnOrName) -> Column:
    """Aggregate a string column into a theta sketch. Values are prefixed because sketches ignore empty strings."""
    return theta_sketch_agg(concat(lit("="), column), SKETCH_BITS)


def _tag_grouping_keys(column: str) -> Column:
    """Return an array of a null subtotal key followed by the row's distinct tags, or a second null if it has none."""
    null_key = array(lit(None).cast("string"))
    tags = distinct_tags(column)
    return concat(null_key, when(array_size(tags) > 0, tags).otherwise(null_key))

"""Brand analytics: scorecards, spelling variants, and brand families derived from co-branding."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    col,
    count,
    count_if,
    get,
    length,
    posexplode,
    split,
    struct,
    transform,
    try_divide,
    when,
)

from pantrylake.catalog.staging import PRODUCT_KEY, keyed
from pantrylake.functions.text import fold, normalize, trim_spaces
from pantrylake.operators.components import with_component
from pantrylake.operators.edit_distance import fuzzy_self_join
from pantrylake.operators.joins import lookup_join
from pantrylake.operators.lineage import materialize


def build_brand_scorecard(staged: DataFrame) -> DataFrame:
    """Return row, barcode, product, duplicate and error counts and the mean score per brand (null if unbranded).

    Grouping sets pre-aggregate by (brand, key) and (brand, barcode) in one shuffle, avoiding skew on large brands.
    """
    rows = staged.withColumn(
        "normalized_brand", when(col("is_groupable"), col("normalized_brand"))
    )
    grouping_sets = [["normalized_brand", PRODUCT_KEY], ["normalized_brand", "barcode"]]
    partial_aggs = rows.groupingSets(
        grouping_sets, "normalized_brand", PRODUCT_KEY, "barcode"
    ).agg(
        count("*").alias("rows"),
        count_if(col("quality_error_count") > 0).alias("error_rows"),
        F.sum("nutriscore").alias("score_sum"),
        count("nutriscore").alias("scores"),
    )
    totals = {
        name: F.sum(when(col("barcode").isNotNull(), col(name)))
        for name in ("rows", "error_rows", "score_sum", "scores")
    }
    return partial_aggs.groupBy("normalized_brand").agg(
        totals["rows"].alias("staged_rows"),
        count("barcode").alias("barcodes"),
        count(PRODUCT_KEY).alias("product_count"),
        count_if(col(PRODUCT_KEY).isNotNull() & (col("rows") > 1)).alias(
            "duplicate_groups"
        ),
        totals["error_rows"].alias("rows_with_errors"),
        try_divide(totals["score_sum"], totals["scores"]).alias("mean_score"),
    )


def find_spelling_variants(staged: DataFrame) -> DataFrame:
    """Find brands that differ only in accents, punctuation or spaces, and map each to its most frequent spelling."""
    brand_counts = (
        staged.filter("is_groupable")
        .groupBy("normalized_brand")
        .agg(count("*").alias("staged_rows"))
    )
    spellings = materialize(
        brand_counts.withColumn("folded_brand", fold("normalized_brand"))
    )
    most_frequent = F.min(struct(-col("staged_rows"), "normalized_brand"))[
        "normalized_brand"
    ]
    variant_groups = (
        spellings.filter(col("folded_brand") != "")
        .groupBy("folded_brand")
        .agg(count("*").alias("spellings"), most_frequent.alias("preferred_brand"))
        .filter(col("spellings") > 1)
    )
    variants = lookup_join(spellings, variant_groups, "folded_brand")
    return variants.select(
        "normalized_brand", "folded_brand", "staged_rows", "preferred_brand"
    )


def find_similar_names(staged: DataFrame, min_length: int = 8) -> DataFrame:
    """Find same-brand name pairs at edit distance 1 or 2, skipping names under `min_length` to avoid chance matches."""
    names = keyed(staged).filter(length(trim_spaces("main_product_name")) >= min_length)
    names = names.select("normalized_brand", "normalized_product_name").distinct()
    return fuzzy_self_join(names).toDF(
        "normalized_brand", "name_a", "name_b", "distance"
    )


def find_brand_families(staged: DataFrame) -> DataFrame:
    """Group brands into families: connected components of brands that co-occur in comma-separated lists.

    Each brand gets an edge to the first brand in its list, which avoids generating all pairs. All brands
    in a list belong to one family, so its rows are counted once, under the first brand.
    """
    brands = array_remove(transform(split("brands", ","), normalize), "")
    brand_lists = staged.groupBy("brands").agg(count("*").alias("rows"))
    first_brand = get(brands, 0).alias("lead")
    mentions = materialize(
        brand_lists.select("rows", first_brand, posexplode(brands).alias("at", "brand"))
    )
    nodes = mentions.groupBy("brand").agg(
        F.sum(when(col("at") == 0, col("rows")).otherwise(0)).alias("rows")
    )
    members = with_component(nodes, "brand", mentions.select("lead", "brand"), "family")
    families = members.groupBy("family").agg(
        count("*").alias("family_brands"), F.sum("rows").alias("family_rows")
    )
    return lookup_join(members.select("brand", "family"), families, "family")

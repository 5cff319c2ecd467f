"""Consistency metrics and golden record consolidation for logical products."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    lit,
    max_by,
    sort_array,
    struct,
    try_divide,
    when,
)

from pantrylake.catalog.logical import PRODUCT_ID, duplicate_groups
from pantrylake.catalog.staging import PRODUCT_KEY, keyed
from pantrylake.functions.measures import zero_if_null
from pantrylake.functions.tags import ingredient_set
from pantrylake.functions.text import trim_spaces
from pantrylake.operators.joins import repartition_for_fan_out, lookup_join
from pantrylake.operators.lineage import (
    materialize,
    materialize_summed,
    materialize_table,
)
from pantrylake.operators.numbering import assign_dense_ids
from pantrylake.operators.sieves import split_frequent

# Skew threshold: products with more rows than this have their vote counting distributed across all tasks.
ROWS_PER_VOTE = 1000


def compute_group_consistency(staged: DataFrame) -> DataFrame:
    """Return each duplicate group's score range and the share of ingredients common to all its non-empty lists."""
    rows = materialize(
        keyed(staged).select(
            PRODUCT_KEY, "barcode", "nutriscore", _ingredient_set_column()
        )
    )
    groups = rows.groupBy(PRODUCT_KEY).agg(
        count("*").alias("barcode_count"),
        count_distinct("barcode").alias("distinct_barcodes"),
        F.min("nutriscore").alias("min_score"),
        F.max("nutriscore").alias("max_score"),
        _count_rows_with_ingredients(),
    )
    ingredient_counts = (
        rows.select(PRODUCT_KEY, explode("ingredients").alias("ingredient"))
        .groupBy(PRODUCT_KEY, "ingredient")
        .count()
    )
    histogram = ingredient_counts.groupBy(
        PRODUCT_KEY, col("count").alias("mentions")
    ).agg(count("*").alias("ingredients"))
    overlap = histogram.groupBy(PRODUCT_KEY).agg(
        F.sum("ingredients").alias("any_ingredients"),
        F.max("mentions").alias("most_mentions"),
        max_by("ingredients", "mentions").alias("most_mentioned"),
    )
    shared_count = when(
        col("most_mentions") == col("listed_rows"), col("most_mentioned")
    ).otherwise(0)
    return (
        duplicate_groups(groups)
        .join(overlap, PRODUCT_KEY, "left")
        .select(
            PRODUCT_KEY,
            "barcode_count",
            "distinct_barcodes",
            "min_score",
            "max_score",
            "listed_rows",
            zero_if_null("any_ingredients").alias("any_ingredients"),
            shared_count.alias("shared_ingredients"),
            try_divide(shared_count, "any_ingredients").alias("agreement"),
        )
    )


def build_golden_records(staged: DataFrame) -> DataFrame:
    """Build one record per logical product: most frequent spellings, latest score, all barcodes, majority ingredients.

    Each row counts as one vote for its brand, name and ingredients. Non-skewed products are repartitioned by key,
    with the partition count sized to the number of votes. Skewed products are aggregated by value to distribute
    them across all tasks. The results are then joined into one row per key.
    """
    rows = keyed(staged).select(
        PRODUCT_KEY,
        "nutriscore",
        "last_modified",
        array(trim_spaces("brands")).alias("brands"),
        array(trim_spaces("main_product_name")).alias("names"),
        "barcode",
        _ingredient_set_column(),
    )
    rows, total_votes = materialize_summed(rows, array_size("ingredients") + 3)
    score = col("nutriscore")
    recency = when(score.isNotNull(), struct("last_modified", -score.cast("long")))
    products = rows.groupBy(PRODUCT_KEY).agg(
        max_by(score, recency).alias("nutriscore"), _count_rows_with_ingredients()
    )
    products = assign_dense_ids(products, PRODUCT_ID, order=[PRODUCT_KEY])

    non_skewed, skewed = split_frequent(rows, [PRODUCT_KEY], ROWS_PER_VOTE)
    ingredient_list_count = count_if(array_size("ingredients") > 0).over(
        Window.partitionBy(PRODUCT_KEY)
    )
    non_skewed = _count_votes(
        repartition_for_fan_out(non_skewed, [PRODUCT_KEY], total_votes).withColumn(
            "listed_rows", ingredient_list_count
        ),
        "listed_rows",
    )
    skewed = lookup_join(
        materialize_table(_count_votes(skewed)),
        skewed.groupBy(PRODUCT_KEY).agg(_count_rows_with_ingredients()),
        PRODUCT_KEY,
    )
    records = repartition_for_fan_out(
        _select_winning_values(non_skewed).union(_select_winning_values(skewed)),
        [PRODUCT_KEY],
        total_votes,
    ).join(products, PRODUCT_KEY)
    return records.select(
        PRODUCT_ID,
        PRODUCT_KEY,
        "display_brand",
        "display_name",
        "nutriscore",
        "barcodes",
        "ingredients",
    )


def _count_votes(rows: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Count occurrences of each field value per product. Unlike `unpivot`, exploding preserves the partitioning."""
    field_names = ("brands", "names", "barcodes", "ingredients")
    fields = array(
        *[
            struct(lit(name).alias("field"), col(name).alias("values"))
            for name in field_names
        ]
    )
    unpivoted = rows.withColumn("barcodes", array("barcode")).select(
        PRODUCT_KEY, *passthrough_cols, inline(fields)
    )
    values = unpivoted.select(
        PRODUCT_KEY, *passthrough_cols, "field", explode("values").alias("value")
    )
    return values.groupBy(values.columns).agg(count("*").alias("votes"))


def _select_winning_values(votes: DataFrame) -> DataFrame:
    def get_most_frequent(field: str) -> Column:
        return F.min(when(col("field") == field, struct(-col("votes"), "value")))[
            "value"
        ]

    def collect_sorted(field: str) -> Column:
        return sort_array(
            collect_list(when(col("field") == field, col("value")))
        ).alias(field)

    eligible_votes = votes.filter(
        (col("field") != "ingredients") | (2 * col("votes") > col("listed_rows"))
    )
    display_cols = [
        get_most_frequent("brands").alias("display_brand"),
        get_most_frequent("names").alias("display_name"),
    ]
    return eligible_votes.groupBy(PRODUCT_KEY).agg(
        *display_cols, collect_sorted("barcodes"), collect_sorted("ingredients")
    )


def _ingredient_set_column() -> Column:
    return ingredient_set("ingredients_original_tags").alias("ingredients")


def _count_rows_with_ingredients() -> Column:
    return count_if(array_size("ingredients") > 0).alias("listed_rows")

"""Distribution statistics for nutrient amounts by logical product and by food group."""

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, percentile_approx

from pantrylake.catalog.logical import duplicate_groups, group_products
from pantrylake.catalog.staging import PRODUCT_KEY
from pantrylake.functions.tags import distinct_tags, first_tag
from pantrylake.nutrition.facts import nutrient_amounts
from pantrylake.operators.joins import lookup_join
from pantrylake.operators.lineage import materialize, materialize_table
from pantrylake.operators.quantiles import median, quantile, rank_values
from pantrylake.session import unless_set

TYPICAL_RANGE_QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}

# By default, a task with more than 128 groups falls back to sort-based aggregation, which sorts its input first.
_SKETCH_AGG_SETTINGS = {
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "2048"
}


def compute_product_spread(staged: DataFrame) -> DataFrame:
    """Compute the exact min, median and max for each logical product and nutrient with at least two values."""
    duplicates = lookup_join(
        staged,
        duplicate_groups(group_products(staged)).select(PRODUCT_KEY),
        PRODUCT_KEY,
        "left_semi",
    )
    return (
        rank_values(
            nutrient_amounts(duplicates, PRODUCT_KEY),
            [PRODUCT_KEY, "nutrient"],
            "amount",
        )
        .filter(col("group_size") > 1)
        .groupBy(PRODUCT_KEY, "nutrient")
        .agg(
            F.max("group_size").alias("amounts"),
            count("*").alias("distinct_amounts"),
            F.min("amount").alias("min_amount"),
            median("amount").alias("median_amount"),
            F.max("amount").alias("max_amount"),
        )
    )


def find_outliers(staged: DataFrame, iqr_multiplier: float = 3.0) -> DataFrame:
    """Return amounts more than `iqr_multiplier` IQRs outside the exact quartiles of their main food group.

    The quartiles are materialized first, so Spark has size statistics and can avoid shuffling the amounts.
    """
    group_cols = ["food_group", "nutrient"]
    amounts = nutrient_amounts(
        staged, "barcode", first_tag("food_groups_tags").alias("food_group")
    )
    quartiles = (
        rank_values(amounts, group_cols, "amount")
        .groupBy(*group_cols)
        .agg(quantile("amount", 0.25).alias("q1"), quantile("amount", 0.75).alias("q3"))
    )
    amount = col("amount")
    q1 = col("q1")
    q3 = col("q3")
    joined = lookup_join(
        amounts, materialize_table(quartiles), group_cols, match_nulls=True
    )
    return joined.filter(
        (amount < q1 - iqr_multiplier * (q3 - q1))
        | (amount > q3 + iqr_multiplier * (q3 - q1))
    )


def estimate_typical_ranges(staged: DataFrame, rank_error: float = 0.0025) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles of each nutrient per food group using mergeable sketches."""
    amounts = nutrient_amounts(
        staged, distinct_tags("food_groups_tags").alias("food_groups")
    )
    percentiles = percentile_approx(
        "amount", list(TYPICAL_RANGE_QUANTILES.values()), ceil(1 / rank_error)
    )
    ranges = (
        amounts.withColumn("food_group", explode("food_groups"))
        .groupBy("food_group", "nutrient")
        .agg(
            count("*").alias("amounts"),
            *[
                percentiles[i].alias(name)
                for i, name in enumerate(TYPICAL_RANGE_QUANTILES)
            ]
        )
    )
    with unless_set(staged.sparkSession, _SKETCH_AGG_SETTINGS):
        return materialize(ranges)

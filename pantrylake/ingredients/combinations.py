"""Market basket analysis of ingredient co-occurrence. A basket is the ingredient set of one staged row."""

from fractions import Fraction
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_size,
    col,
    explode,
    lit,
    monotonically_increasing_id,
    try_divide,
)

from pantrylake.ingredients.flatten import build_baskets
from pantrylake.operators.itemsets import frequent_itemsets, frequent_pairs
from pantrylake.operators.lineage import materialize


def compute_pair_affinity(staged: DataFrame, min_baskets: int = 10) -> DataFrame:
    """Compute lift for ingredient pairs that co-occur in at least `min_baskets` baskets."""
    baskets = _build_baskets_with_ids(staged)
    marginal_count_product = col("baskets_a").cast("double") * col("baskets_b")
    return (
        frequent_pairs(baskets.select("basket_id", explode("items")), min_baskets)
        .withColumnsRenamed({"item_a": "ingredient_a", "item_b": "ingredient_b"})
        .withColumn(
            "lift", col("together") * float(baskets.count()) / marginal_count_product
        )
    )


def find_frequent_itemsets(
    staged: DataFrame,
    min_support: Fraction = Fraction(1, 100),
    min_baskets: int = 20,
    max_size: int = 4,
) -> DataFrame:
    """Find itemsets of up to `max_size` ingredients that meet both the `min_support` and `min_baskets` thresholds."""
    baskets = _build_baskets_with_ids(staged)
    basket_count = baskets.count()
    return frequent_itemsets(
        baskets, max(min_baskets, ceil(min_support * basket_count)), max_size
    ).select(
        col("items").alias("ingredients"),
        array_size("items").alias("set_size"),
        "baskets",
        try_divide("baskets", lit(basket_count)).alias("support"),
    )


def _build_baskets_with_ids(staged: DataFrame) -> DataFrame:
    return materialize(
        build_baskets(staged).withColumn("basket_id", monotonically_increasing_id())
    )

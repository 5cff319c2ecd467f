"""Frequent pair and itemset mining over baskets.

Inputs are scanned more than once. Combinations are generated row by row and aggregated map-side,
so a very common item contributes to many counts without creating a skewed group.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    ceil,
    col,
    collect_list,
    count,
    explode,
    get,
    lit,
    posexplode,
    sequence,
    sort_array,
    when,
)

from pantrylake.operators.joins import (
    NUM_TILES,
    repartition_for_fan_out,
    lookup_join,
    union_by_name,
    tiled_join,
    with_suffix,
)
from pantrylake.operators.lineage import (
    materialize,
    materialize_counted,
    materialize_table,
)

ITEMS_PER_TILE = 256


def frequent_pairs(
    basket_items: DataFrame,
    min_support_count: int,
    items_per_tile: int = ITEMS_PER_TILE,
) -> DataFrame:
    """Return the item pairs that co-occur in at least `min_support_count` baskets.

    `basket_items` must contain distinct (basket, item) rows. The output columns are
    (item_a, item_b, together, baskets_a, baskets_b), with item_a < item_b.

    Infrequent items are pruned first, and baskets are shuffled as individual item rows. Large baskets
    are tiled to distribute pair generation across tasks.
    """
    basket_items = basket_items.toDF("basket", "item")
    frequent_items, _ = _count_frequent(
        basket_items.withColumn("copies", lit(1)), ["item"], min_support_count
    )
    pruned = materialize_table(
        lookup_join(basket_items, frequent_items.select("item"), "item", "left_semi")
    )
    tile_counts = pruned.groupBy("basket").agg(
        ceil(count("*") / items_per_tile).alias(NUM_TILES)
    )
    pruned = lookup_join(
        pruned,
        materialize_table(tile_counts.filter(col(NUM_TILES) > 1)),
        "basket",
        "left",
    ).fillna({NUM_TILES: 1})
    pairs = (
        tiled_join(
            *[
                with_suffix(pruned, suffix, keep=["basket", NUM_TILES])
                for suffix in ("_a", "_b")
            ],
            "basket",
        )
        .filter(col("item_a") < col("item_b"))
        .groupBy("item_a", "item_b")
        .agg(count("*").alias("together"))
        .filter(col("together") >= min_support_count)
    )
    for suffix in ("_a", "_b"):
        pairs = lookup_join(pairs, with_suffix(frequent_items, suffix), f"item{suffix}")
    return pairs


def frequent_itemsets(
    baskets: DataFrame, min_support_count: int, max_size: int
) -> DataFrame:
    """Return (items, baskets) for itemsets of up to `max_size` items found in at least `min_support_count` baskets.

    Each basket must have a unique `basket_id` and sorted, distinct `items`. Only frequent itemsets are extended.
    MLlib's FP-growth has no size limit, so one frequently repeated 40-item basket would produce 2^40 itemsets.
    """
    item_cols = ["item_1"]
    frequent, num_frequent = _count_frequent(
        _init_combinations(baskets.withColumn("copies", lit(1))),
        item_cols,
        min_support_count,
    )
    levels = [frequent.select(array(*item_cols).alias("items"), "baskets")]
    combinations = _init_combinations(
        materialize(repartition_for_fan_out(_prune_infrequent_items(baskets, frequent)))
    )
    while num_frequent and len(item_cols) < max_size:
        combinations = _extend_combinations(combinations, frequent, item_cols)
        item_cols = [*item_cols, f"item_{len(item_cols) + 1}"]
        frequent, num_frequent = _count_frequent(
            combinations, item_cols, min_support_count
        )
        levels.append(frequent.select(array(*item_cols).alias("items"), "baskets"))
    return union_by_name(levels)


def _count_frequent(
    combinations: DataFrame, item_cols: list[str], min_support_count: int
) -> tuple[DataFrame, int]:
    counts = combinations.groupBy(*item_cols).agg(F.sum("copies").alias("baskets"))
    return materialize_counted(counts.filter(col("baskets") >= min_support_count))


def _init_combinations(baskets: DataFrame) -> DataFrame:
    return baskets.select(
        "items", "copies", posexplode("items").alias("last", "item_1")
    )


def _extend_combinations(
    combinations: DataFrame, frequent: DataFrame, item_cols: list[str]
) -> DataFrame:
    """Keep the frequent combinations and extend each with every subsequent item in its basket."""
    pruned = lookup_join(
        combinations, frequent.select(*item_cols), item_cols, "left_semi"
    )
    extended = pruned.withColumn("last", explode(_remaining_positions()))
    return extended.withColumn(f"item_{len(item_cols) + 1}", get("items", "last"))


def _remaining_positions() -> Column:
    start = col("last") + 1
    end = array_size("items") - 1
    return when(start <= end, sequence(start, end))


def _prune_infrequent_items(baskets: DataFrame, frequent_items: DataFrame) -> DataFrame:
    """Drop infrequent items, then deduplicate the resulting baskets, counting occurrences in `copies`."""
    basket_items = baskets.select("basket_id", explode("items").alias("item_1"))
    return (
        lookup_join(
            basket_items, frequent_items.select("item_1"), "item_1", "left_semi"
        )
        .groupBy("basket_id")
        .agg(sort_array(collect_list("item_1")).alias("items"))
        .groupBy("items")
        .agg(count("*").alias("copies"))
    )

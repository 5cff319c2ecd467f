"""Recipe shopping baskets. Products are reduced to one offer per ingredient and store before joining to recipes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrays_zip,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    inline,
    lit,
    sort_array,
    struct,
)

from pantrylake.catalog.staging import PRODUCT_KEY
from pantrylake.ingredients.flatten import INGREDIENT, product_sets, recipe_sets
from pantrylake.operators.joins import (
    TILE_ID,
    NUM_TILES,
    repartition_for_fan_out,
    replicate_across_tiles,
    assign_tile,
    lookup_join,
    broadcast_if_small,
)
from pantrylake.operators.lineage import materialize_summed, materialize_table
from pantrylake.operators.numbering import assign_dense_ids
from pantrylake.operators.sieves import possibly_among
from pantrylake.retail.listings import get_latest_store_prices

# A quote is one store's price for one ingredient of one recipe. Each task gets about ten tiles to balance the load.
QUOTES_PER_TILE = 100_000


def build_shopping_baskets(
    recipes: DataFrame, staged_df: DataFrame, linked_df: DataFrame
) -> DataFrame:
    """Return each recipe ingredient with the recipe's best store, that store's offer and the basket total.

    A store's offer is its cheapest product containing the ingredient. The best store covers the most
    ingredients of the recipe; ties are broken by lowest basket total, then by store name.
    """
    offers_df = materialize_table(_find_cheapest_offers(staged_df, linked_df))
    ingredients_df = materialize_table(recipe_sets(recipes))
    # Shuffle each ingredient's prices as one array; explode and sum by store only after partitioning by recipe.
    prices_df = offers_df.groupBy(INGREDIENT).agg(
        sort_array(collect_list(struct("store", "price_cents"))).alias("all")
    )
    ingredient_counts_df = (
        ingredients_df.groupBy(INGREDIENT).count().join(prices_df, INGREDIENT, "left")
    )
    # Count an ingredient without offers as having one, since its rows are still shuffled to tasks.
    quote_count = (col("count") * coalesce(array_size("all"), lit(1))).alias("quotes")
    prices_df = ingredient_counts_df.select(
        INGREDIENT, "all.store", "all.price_cents", quote_count
    )
    prices_df, total_quotes = materialize_summed(prices_df, col("quotes"))
    best_stores_df = (
        repartition_for_fan_out(
            _build_price_lists(ingredients_df, prices_df, total_quotes),
            ["recipe_id"],
            total_quotes,
        )
        .select("recipe_id", inline(arrays_zip("store", "price_cents")))
        .groupBy("recipe_id", "store")
        .agg(count("*").alias("covered"), F.sum("price_cents").alias("basket_cents"))
        .groupBy("recipe_id")
        .agg(F.min(struct(-col("covered"), "basket_cents", "store")).alias("best"))
        .select("recipe_id", "best.store", "best.basket_cents")
    )
    baskets_df = lookup_join(
        lookup_join(ingredients_df, best_stores_df, "recipe_id", "left"),
        offers_df,
        [INGREDIENT, "store"],
        "left",
    )
    return baskets_df.select(
        "recipe_id", INGREDIENT, "store", PRODUCT_KEY, "price_cents", "basket_cents"
    )


def _find_cheapest_offers(staged_df: DataFrame, linked_df: DataFrame) -> DataFrame:
    """Return each store's cheapest product per ingredient. Unpriced products are filtered out early.

    Prices are numbered in ascending order because Spark can compute a numeric minimum with a hash aggregate.
    The minimum of a (price, key) struct would require buffering and sorting all rows.
    """
    prices_df = assign_dense_ids(
        get_latest_store_prices(linked_df),
        "price_no",
        order=["price_cents", PRODUCT_KEY],
    )
    cheapest_df = (
        product_sets(possibly_among(staged_df, prices_df.select(PRODUCT_KEY)))
        .join(prices_df, PRODUCT_KEY)
        .groupBy(INGREDIENT, "store")
        .agg(F.min("price_no").alias("price_no"))
    )
    return lookup_join(cheapest_df, prices_df.drop("store"), "price_no").select(
        INGREDIENT, "store", "price_cents", PRODUCT_KEY
    )


def _build_price_lists(
    ingredients_df: DataFrame, prices_df: DataFrame, total_quotes: int
) -> DataFrame:
    """Return the recipe ID and the store and price arrays for each recipe ingredient that has an offer.

    The join turns narrow rows into wide ones, which tasks buffer until the shuffle. It is therefore partitioned
    by output size, and the recipes for a hot ingredient are salted across several tiles to reduce skew.
    """
    prices_df = prices_df.withColumn(NUM_TILES, ceil(col("quotes") / QUOTES_PER_TILE))
    hot_keys_df = broadcast_if_small(
        prices_df.filter(col(NUM_TILES) > 1).select(INGREDIENT, NUM_TILES)
    )
    tiled_df = assign_tile(
        lookup_join(ingredients_df, hot_keys_df, INGREDIENT, "left").fillna(
            {NUM_TILES: 1}
        )
    )
    replicated_df = replicate_across_tiles(prices_df.filter(col("store").isNotNull()))
    join_keys = [INGREDIENT, TILE_ID]
    joined_df = repartition_for_fan_out(tiled_df, join_keys, total_quotes).join(
        repartition_for_fan_out(replicated_df, join_keys, total_quotes), join_keys
    )
    return joined_df.select("recipe_id", "store", "price_cents")

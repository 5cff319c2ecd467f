"""Store listing queries. Each takes a Spark session and a dataset directory, and returns a DataFrame."""

from pyspark.sql import DataFrame, SparkSession

from pantrylake.catalog.staging import PRODUCT_KEY, read_staged
from pantrylake.retail.baskets import build_shopping_baskets
from pantrylake.retail.listings import compare_prices, link_listings
from pantrylake.sources.datasets import read_table


def link_store_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each listing to its logical product by barcode, falling back to brand and title."""
    return _read_linked_listings(spark, data_dir).select(
        "listing_id", "store", "linked_by", PRODUCT_KEY, "candidates"
    )


def store_price_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each logical product's latest prices across stores, including all of its barcodes."""
    return compare_prices(_read_linked_listings(spark, data_dir))


def recipe_shopping_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a basket for each community recipe, choosing the store by ingredient coverage, then by lowest price."""
    recipes_df = read_table(spark, data_dir, "community_recipes")
    return build_shopping_baskets(
        recipes_df, read_staged(spark, data_dir), _read_linked_listings(spark, data_dir)
    )


def _read_linked_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return link_listings(
        read_table(spark, data_dir, "store_listings"), read_staged(spark, data_dir)
    )

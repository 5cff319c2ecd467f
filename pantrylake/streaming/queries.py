"""Entry points that run a streaming job over all available data in a dataset and return its output table.

With `store_root`, a job resumes from that store's checkpoint and reads only new files.
Otherwise, it starts from scratch in a new store.
"""

from pyspark.sql import DataFrame, SparkSession

from pantrylake.sources.datasets import read_table
from pantrylake.sources.feeds import read_feed
from pantrylake.sources.store import Store
from pantrylake.streaming.edits import DailyQuality, EditStaging
from pantrylake.streaming.ingredients import RecipeMatching, TrendingIngredients
from pantrylake.streaming.listings import UnknownBarcodeMonitor
from pantrylake.streaming.products import LogicalProductTracking


def stream_stage_edits(
    spark: SparkSession, data_dir: str, store_root: str | None = None
) -> DataFrame:
    """Stage incoming product edits exactly once."""
    return EditStaging(
        Store(spark, store_root), read_feed(spark, data_dir, "product_edits")
    ).catch_up()


def stream_logical_products(
    spark: SparkSession, data_dir: str, store_root: str | None = None
) -> DataFrame:
    """Update logical products and their score conflicts as edits reassign or delete barcodes."""
    return LogicalProductTracking(
        Store(spark, store_root), read_feed(spark, data_dir, "product_edits")
    ).catch_up()


def stream_daily_quality(
    spark: SparkSession, data_dir: str, store_root: str | None = None
) -> DataFrame:
    """Count missing brands and quality errors in incoming edits per day, quarantining late-arriving edits."""
    return DailyQuality(
        Store(spark, store_root), read_feed(spark, data_dir, "product_edits")
    ).catch_up()


def stream_recipe_matches(
    spark: SparkSession, data_dir: str, store_root: str | None = None
) -> DataFrame:
    """Match edited products with the curated recipes as the edits arrive."""
    edits = read_feed(spark, data_dir, "product_edits")
    recipes = read_table(spark, data_dir, "recipes")
    return RecipeMatching(Store(spark, store_root), edits, recipes).catch_up()


def stream_trending_ingredients(
    spark: SparkSession, data_dir: str, store_root: str | None = None
) -> DataFrame:
    """Track the 20 most frequent ingredients of edited products over a 7-day sliding window."""
    return TrendingIngredients(
        Store(spark, store_root), read_feed(spark, data_dir, "product_edits")
    ).catch_up()


def stream_unknown_barcodes(
    spark: SparkSession, data_dir: str, store_root: str | None = None
) -> DataFrame:
    """Find listed barcodes missing from the product dump, and track whether an edit adds them within two weeks."""
    listings = read_feed(spark, data_dir, "store_listings")
    edits = read_feed(spark, data_dir, "product_edits")
    products = read_table(spark, data_dir, "products")
    return UnknownBarcodeMonitor(
        Store(spark, store_root), listings, edits, products
    ).catch_up()

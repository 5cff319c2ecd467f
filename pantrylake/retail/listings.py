"""Link store listings to logical products and compare prices across stores."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, median, struct, when

from pantrylake.catalog.staging import PRODUCT_KEY, keyed
from pantrylake.functions.barcodes import barcode_number
from pantrylake.functions.names import key_of
from pantrylake.operators.joins import lookup_join
from pantrylake.operators.ranking import latest_per_key


def link_listings(listings_df: DataFrame, staged_df: DataFrame) -> DataFrame:
    """Deduplicate listings and add the product key, `linked_by` ('barcode', 'name' or 'none') and `candidates`.

    Listings are matched on barcode first, ignoring leading zeros and taking the smallest key if several match.
    The fallback is the key derived from the listing's brand and title, if it exists in the catalog.
    """
    products_df = keyed(staged_df)
    barcode_lookup_df = (
        products_df.select(barcode_number("barcode").alias("number"), PRODUCT_KEY)
        .distinct()
        .groupBy("number")
        .agg(F.min(PRODUCT_KEY).alias("barcode_key"), count("*").alias("barcode_keys"))
    )
    name_lookup_df = products_df.select(
        col(PRODUCT_KEY).alias("name_key"), lit(True).alias("name_is_known")
    ).distinct()
    join_key_cols = {
        "number": barcode_number("barcode"),
        "name_key": key_of("brand", "title"),
    }
    offers_df = listings_df.distinct().withColumns(join_key_cols)
    offers_df = lookup_join(
        lookup_join(offers_df, barcode_lookup_df, "number", "left"),
        name_lookup_df,
        "name_key",
        "left",
    )
    has_barcode_match = col("barcode_key").isNotNull()
    has_name_match = col("name_is_known").isNotNull()
    return offers_df.select(
        *listings_df.columns,
        when(has_barcode_match, "barcode")
        .when(has_name_match, "name")
        .otherwise("none")
        .alias("linked_by"),
        coalesce("barcode_key", when(has_name_match, col("name_key"))).alias(
            PRODUCT_KEY
        ),
        coalesce("barcode_keys", has_name_match.cast("long")).alias("candidates"),
    )


def get_latest_store_prices(linked_df: DataFrame) -> DataFrame:
    """Return the latest positive price per product and store as (key, store, price_cents)."""
    priced_df = linked_df.filter(
        col(PRODUCT_KEY).isNotNull() & (col("price_cents") > 0)
    )
    price_history_df = priced_df.select(
        PRODUCT_KEY, "store", "price_cents", "seen_at", "listing_id"
    )
    return latest_per_key(
        price_history_df, [PRODUCT_KEY, "store"], ["seen_at", "listing_id"]
    ).select(PRODUCT_KEY, "store", "price_cents")


def compare_prices(linked_df: DataFrame) -> DataFrame:
    """Return the min, median and max of each product's latest store prices, and the cheapest store.

    Listings are first reduced to one price per product and store, so the median aggregates at most
    one value per store.
    """
    return (
        get_latest_store_prices(linked_df)
        .groupBy(PRODUCT_KEY)
        .agg(
            count("*").alias("stores"),
            F.min("price_cents").alias("min_cents"),
            median("price_cents").alias("median_cents"),
            F.max("price_cents").alias("max_cents"),
            F.min(struct("price_cents", "store"))["store"].alias("cheapest_store"),
        )
    )

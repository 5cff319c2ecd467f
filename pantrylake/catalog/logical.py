"""Logical products: staged rows grouped by product key, regardless of barcode."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from pantrylake.catalog.staging import PRODUCT_KEY, keyed
from pantrylake.operators.joins import lookup_join
from pantrylake.operators.numbering import assign_dense_ids

PRODUCT_ID = "logical_product_id"


def group_products(staged: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return one row per key with the minimum raw brand, minimum normalized name, row count and any `extra_aggs`."""
    return (
        keyed(staged)
        .groupBy(PRODUCT_KEY)
        .agg(
            F.min("brands").alias("canonical_brand"),
            F.min("normalized_product_name").alias("canonical_product_name"),
            count("*").alias("barcode_count"),
            *extra_aggs,
        )
    )


def count_distinct_scores() -> Column:
    """Return a `group_products` aggregate that counts distinct nutrition scores."""
    return count_distinct("nutriscore").alias("nutriscore_variants")


def worst_score() -> Column:
    """Return a `group_products` aggregate for the maximum nutrition score. Lower scores are better."""
    return F.max("nutriscore").alias("worst_score")


def duplicate_groups(products: DataFrame) -> DataFrame:
    """Return logical products with more than one staged row."""
    return products.filter(col("barcode_count") > 1)


def logical_products(staged: DataFrame) -> DataFrame:
    """Return logical products with sequential ids, starting at 1 in key order."""
    return assign_dense_ids(group_products(staged), PRODUCT_ID, order=[PRODUCT_KEY])


def assign_product_ids(staged: DataFrame) -> DataFrame:
    """Return the same ids and keys as `logical_products`, without the aggregates."""
    return assign_dense_ids(
        keyed(staged).select(PRODUCT_KEY).distinct(), PRODUCT_ID, order=[PRODUCT_KEY]
    )


def product_barcode_mapping(barcodes: DataFrame, products: DataFrame) -> DataFrame:
    """Map the record id and barcode of each keyed staged row to its logical product id."""
    return lookup_join(
        barcodes, products.select(PRODUCT_KEY, PRODUCT_ID), PRODUCT_KEY
    ).select("record_id", "barcode", PRODUCT_ID)

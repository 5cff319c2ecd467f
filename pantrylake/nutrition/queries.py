"""Nutrient queries. Each takes a SparkSession and a dataset directory, and returns a DataFrame."""

from pyspark.sql import DataFrame, SparkSession

from pantrylake import tables
from pantrylake.catalog.staging import read_staged
from pantrylake.nutrition import spread
from pantrylake.sources.store import Store


def group_nutrient_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the spread of nutrient amounts across the records of each logical product."""
    return spread.compute_product_spread(read_staged(spark, data_dir))


def nutrient_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find nutrient amounts that are outliers within the record's food group."""
    return spread.find_outliers(read_staged(spark, data_dir))


def approx_nutrient_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of each nutrient per food group."""
    return spread.estimate_typical_ranges(read_staged(spark, data_dir))

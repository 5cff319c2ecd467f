"""Partition the global dump into one Parquet folder per country, each usable as rebuild input."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    explode_outer,
    left,
    lit,
    lower,
    regexp_replace,
    xxhash64,
)

from pantrylake import tables
from pantrylake.functions.tags import distinct_tags
from pantrylake.sources.store import Store

FOLDER = "market"
UNKNOWN_FOLDER = "unknown"

_MAX_SLUG_LENGTH = 40


def split_by_country(store: Store, dump: DataFrame) -> DataFrame:
    """Overwrite the country partitions and return the stored records with their `country` (null if untagged).

    A record is written to every country it is sold in. Each task writes its own files without a shuffle,
    so skew (one country holds half the dump) does not cause a straggler.
    """
    country = explode_outer(array_remove(distinct_tags("countries_tags"), ""))
    records = dump.withColumn("country", country).withColumn(
        FOLDER, _folder_name(col("country"))
    )
    return store.publish(tables.PRODUCTS_BY_COUNTRY, records, partition_by=[FOLDER])


def country_path(store: Store, country: str | None) -> str:
    """Return the partition path for a country tag, or for untagged records if `country` is None."""
    folder = (
        store.spark.range(1)
        .select(_folder_name(lit(country).cast("string")))
        .first()[0]
    )
    return f"{store.path(tables.PRODUCTS_BY_COUNTRY)}/{FOLDER}={folder}"


def country_sizes(records: DataFrame) -> DataFrame:
    """Count records and distinct barcodes per country in the output of `split_by_country`."""
    return records.groupBy("country").agg(
        count("*").alias("records"), count_distinct("code").alias("barcodes")
    )


def _folder_name(country: Column) -> Column:
    """Build a filesystem-safe name. The hash prevents collisions between tags differing only in case or accents."""
    slug = left(
        regexp_replace(lower(country), "[^a-z0-9]+", "-"), lit(_MAX_SLUG_LENGTH)
    )
    return coalesce(
        concat(slug, lit("-"), lower(F.hex(xxhash64(country)))), lit(UNKNOWN_FOLDER)
    )

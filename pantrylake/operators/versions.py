"""Detect incoming records that are newer than the versions already stored in a table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from pantrylake.operators.joins import lookup_join


def filter_newer_than_stored(
    incoming: DataFrame, stored: DataFrame, key_col: str, version_cols: Sequence[str]
) -> DataFrame:
    """Return incoming rows whose version is higher than every stored version of their key. Nulls sort lowest.

    `incoming` must have one row per key. The added `replaces` column is true if the key exists in `stored`.
    Only the key and version columns of `stored` are read, and they are not shuffled for a small batch.
    """
    matched = lookup_join(stored, incoming.select(key_col), key_col, "left_semi")
    latest_versions = matched.groupBy(key_col).agg(
        F.max(struct(*version_cols)).alias("_newest")
    )
    joined = incoming.join(latest_versions, key_col, "left").withColumn(
        "replaces", col("_newest").isNotNull()
    )
    return joined.filter(
        ~col("replaces") | (struct(*version_cols) > col("_newest"))
    ).drop("_newest")

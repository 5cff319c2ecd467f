"""Clustering of logical products by shared barcodes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from pantrylake.catalog.staging import PRODUCT_KEY, keyed
from pantrylake.functions.barcodes import barcode_number
from pantrylake.operators.components import with_component
from pantrylake.operators.joins import lookup_join
from pantrylake.operators.lineage import materialize


def cluster_products(staged: DataFrame) -> DataFrame:
    """Group product keys into clusters: connected components of keys that share a barcode.

    Leading zeros in barcodes are ignored. Each key gets an edge to the barcode's smallest key, so a
    barcode with n keys produces n edges instead of n^2.
    """
    key_barcodes = materialize(
        keyed(staged).select(PRODUCT_KEY, barcode_number("barcode").alias("number"))
    )
    shared_barcodes = (
        key_barcodes.groupBy("number")
        .agg(F.min(PRODUCT_KEY).alias("smallest"), F.max(PRODUCT_KEY).alias("largest"))
        .filter(col("smallest") < col("largest"))
    )
    edges = lookup_join(key_barcodes, shared_barcodes, "number").select(
        "smallest", PRODUCT_KEY
    )
    members = with_component(
        key_barcodes.groupBy(PRODUCT_KEY).agg(count("*").alias("rows")),
        PRODUCT_KEY,
        edges,
        "cluster_key",
    )
    clusters = members.groupBy("cluster_key").agg(
        count("*").alias("cluster_products"), F.sum("rows").alias("cluster_rows")
    )
    return lookup_join(
        members.select(PRODUCT_KEY, "cluster_key"), clusters, "cluster_key"
    )

"""Row count audits for checking a run's output and reconciling the stored tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from pantrylake import tables
from pantrylake.catalog.logical import PRODUCT_ID
from pantrylake.catalog.staging import PRODUCT_KEY
from pantrylake.functions.measures import zero_if_null
from pantrylake.operators.joins import lookup_join, union_by_name
from pantrylake.sources.store import Store


def row_count(metric: str, df: DataFrame) -> DataFrame:
    """Return the row count of `df` as a single (metric, row_count) row."""
    return df.agg(lit(metric).alias("metric"), count("*").alias("row_count"))


def table_sizes(store: Store, table_names: Sequence[str]) -> DataFrame:
    """Return the row count of each table by qualified name. All tables are counted in one stage."""
    placeholders = store.spark.tvf.explode(lit(list(table_names))).toDF("metric")
    table_dfs = [
        store.read(name).select(lit(name).alias("metric"), lit(1).alias("row"))
        for name in table_names
    ]
    return (
        union_by_name([placeholders, *table_dfs])
        .groupBy("metric")
        .agg(count("row").alias("row_count"))
    )


def product_row_counts(store: Store) -> DataFrame:
    """Count the barcode mapping rows and their ingredient matches for each logical product.

    This joins three tables by id, so `mapped_rows` equals `barcode_count` only if they come from the same build.
    """
    match_counts = store.read(tables.INGREDIENT_MATCHES).groupBy("record_id").count()
    mapping_counts = (
        store.read(tables.PRODUCT_BARCODES)
        .join(match_counts, "record_id", "left")
        .groupBy(PRODUCT_ID)
        .agg(count("*").alias("mapped"), F.sum("count").alias("matched"))
    )
    products = store.read(tables.LOGICAL_PRODUCTS).join(
        mapping_counts, PRODUCT_ID, "left"
    )
    count_cols = [
        zero_if_null("mapped").alias("mapped_rows"),
        zero_if_null("matched").alias("match_rows"),
    ]
    return products.select(PRODUCT_ID, PRODUCT_KEY, "barcode_count", *count_cols)


def record_row_counts(store: Store) -> DataFrame:
    """Return each staged record with its logical product and its ingredient and match row counts."""
    records = store.read(tables.BARCODES).select("record_id", "barcode")
    for name, table in {
        "ingredient_rows": tables.PRODUCT_INGREDIENTS,
        "match_rows": tables.INGREDIENT_MATCHES,
    }.items():
        counts = store.read(table, count_by="record_id").withColumnRenamed(
            "count", name
        )
        records = records.join(counts, "record_id", "left").withColumn(
            name, zero_if_null(name)
        )
    mapped = records.join(
        store.read(tables.PRODUCT_BARCODES).drop("barcode"), "record_id", "left"
    )
    enriched = lookup_join(
        mapped, store.read(tables.LOGICAL_PRODUCTS), PRODUCT_ID, "left"
    )
    return enriched.select(
        "record_id",
        "barcode",
        PRODUCT_KEY,
        "barcode_count",
        "ingredient_rows",
        "match_rows",
    )

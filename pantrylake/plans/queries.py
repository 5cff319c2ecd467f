"""Batch job entry points. Each runs on a dataset folder and returns a DataFrame read from its stored output.

If `store_root` is given, the job resumes from that store's current state; otherwise it creates a new store.
Any required layers missing from the store are built from the dataset first.
"""

from pyspark.sql import DataFrame, SparkSession

from pantrylake import tables
from pantrylake.ingredients.flatten import recipe_ingredients
from pantrylake.plans import (
    analysis,
    audit,
    countries,
    extract,
    product_updates,
    propagation,
    recipe_updates,
    sql_access,
    transform,
)
from pantrylake.sources.datasets import (
    read_product_dump,
    read_table,
    read_table_with_all_columns,
    table_path,
)
from pantrylake.sources.store import Store


def load_products(
    spark: SparkSession, data_dir: str, store_root: str | None = None
) -> DataFrame:
    """Load the product dump into the raw layer, keeping the eight columns that the model needs."""
    return extract.load_products(
        Store(spark, store_root), table_path(data_dir, "products")
    )


def load_audit(
    spark: SparkSession, data_dir: str, store_root: str | None = None
) -> DataFrame:
    """Count the rows of the two raw tables."""
    return extract.load_audit(_ensure_loaded_store(spark, data_dir, store_root))


def publish_table(
    spark: SparkSession, data_dir: str, store_root: str | None = None
) -> DataFrame:
    """Publish the community recipe ingredients and read them back by their registered SQL name."""
    store = Store(spark, store_root)
    store.publish(
        tables.COMMUNITY_INGREDIENTS,
        recipe_ingredients(read_table(spark, data_dir, "community_recipes")),
    )
    return spark.table(store.register(tables.COMMUNITY_INGREDIENTS))


def transform_layers(
    spark: SparkSession, data_dir: str, store_root: str | None = None
) -> DataFrame:
    """Rebuild the three staging and three analytical tables from the raw layer and return their row counts."""
    return transform.run_transform(_ensure_loaded_store(spark, data_dir, store_root))


def transform_audit(
    spark: SparkSession, data_dir: str, store_root: str | None = None
) -> DataFrame:
    """Return the current row counts of the staging and analytical tables, and the number of duplicate groups."""
    return transform.transform_audit(_ensure_built_store(spark, data_dir, store_root))


def analysis_reports(
    spark: SparkSession, data_dir: str, store_root: str | None = None
) -> DataFrame:
    """Compute the nine reports on duplicates, missing data, scores and ingredients from the stored tables."""
    return analysis.report_lines(_ensure_built_store(spark, data_dir, store_root))


def query_layers_by_name(
    spark: SparkSession, data_dir: str, store_root: str | None = None
) -> DataFrame:
    """Register the eight tables for SQL access and count each recipe's matches and matched logical products."""
    return sql_access.recipe_reach(_ensure_built_store(spark, data_dir, store_root))


def split_dump_by_country(
    spark: SparkSession, data_dir: str, store_root: str | None = None
) -> DataFrame:
    """Partition the dump by country and count the records and distinct barcodes in each partition."""
    dump = read_table_with_all_columns(spark, data_dir, "products")
    return countries.country_sizes(
        countries.split_by_country(Store(spark, store_root), dump)
    )


def merge_product_edits(
    spark: SparkSession, data_dir: str, store_root: str | None = None, batches: int = 2
) -> DataFrame:
    """Merge the change feed's upserts and deletes into the stored product records, batched by arrival time."""
    table = product_updates.current_products(
        Store(spark, store_root), read_table(spark, data_dir, "products")
    )
    edit_batches = product_updates.batch_by_arrival_time(
        read_table(spark, data_dir, "product_edits"), batches
    )
    return product_updates.merge_edits(table, edit_batches)


def refresh_logical_products(
    spark: SparkSession, data_dir: str, store_root: str | None = None
) -> DataFrame:
    """Update the stored logical products from the change feed, with stable ids, and report what changed."""
    dump = read_table(spark, data_dir, "products")
    edits = read_table(spark, data_dir, "product_edits")
    table = product_updates.current_logical_products(Store(spark, store_root), dump)
    records = product_updates.apply_edits(dump, edits)
    keys = product_updates.get_affected_keys(dump, edits)
    return product_updates.refresh_logical_products(table, records, keys)


def propagate_edits_through_layers(
    spark: SparkSession, data_dir: str, store_root: str | None = None, batches: int = 2
) -> DataFrame:
    """Propagate the change feed through a built store and return downstream row counts per staged record."""
    store = _ensure_built_store(spark, data_dir, store_root)
    propagation.init_record_versions(store, read_table(spark, data_dir, "products"))
    for edits in product_updates.batch_by_arrival_time(
        read_table(spark, data_dir, "product_edits"), batches
    ):
        propagation.propagate_edits(store, edits)
    return audit.record_row_counts(store)


def ingest_recipe_files(
    spark: SparkSession, data_dir: str, store_root: str | None = None
) -> DataFrame:
    """Ingest new recipe files, validating each line and quarantining invalid ones."""
    return recipe_updates.ingest_deliveries(
        Store(spark, store_root), read_table(spark, data_dir, "recipe_csv_lines")
    )


def upsert_recipes(
    spark: SparkSession, data_dir: str, store_root: str | None = None
) -> DataFrame:
    """Upsert recipes from the delivered files into the recipe and recipe ingredient tables."""
    initial = read_table(spark, data_dir, "community_recipes")
    lines = read_table(spark, data_dir, "recipe_csv_lines")
    return recipe_updates.upsert_recipes(Store(spark, store_root), initial, lines)


def _ensure_loaded_store(
    spark: SparkSession, data_dir: str, store_root: str | None
) -> Store:
    store = Store(spark, store_root)
    if not all(map(store.exists, extract.RAW_TABLES)):
        products = read_product_dump(spark, table_path(data_dir, "products"))
        extract.publish_raw_layer(
            store, products, read_table(spark, data_dir, "recipes")
        )
    return store


def _ensure_built_store(
    spark: SparkSession, data_dir: str, store_root: str | None
) -> Store:
    store = _ensure_loaded_store(spark, data_dir, store_root)
    if not any(map(store.exists, transform.DERIVED_TABLES)):
        transform.run_transform(store)
    return store

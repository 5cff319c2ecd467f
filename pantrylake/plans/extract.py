"""Extract phase of a rebuild: load every row of the product dump and recipe CSV into the raw layer."""

from pyspark.sql import DataFrame

from pantrylake import tables
from pantrylake.plans.audit import table_sizes
from pantrylake.session import run_concurrently
from pantrylake.sources.datasets import read_product_dump
from pantrylake.sources.recipe_csv import read_recipe_csv
from pantrylake.sources.store import Store

RAW_TABLES = (tables.RAW_PRODUCTS, tables.RAW_RECIPES)


def load_products(store: Store, path: str) -> DataFrame:
    """Overwrite the raw products with the eight modelled columns of a Parquet dump and return the stored rows."""
    return store.publish(tables.RAW_PRODUCTS, read_product_dump(store.spark, path))


def load_recipes(store: Store, path: str, infer_types: bool = False) -> DataFrame:
    """Overwrite the raw recipes from a CSV file or folder and return the stored rows."""
    return store.publish(
        tables.RAW_RECIPES, read_recipe_csv(store.spark, path, infer_types)
    )


def run_extract(
    store: Store, products_path: str, recipes_path: str, infer_types: bool = False
) -> DataFrame:
    """Load both inputs and return `load_audit`. `infer_types` enables type inference for extra recipe columns.

    A missing file, missing column or malformed record raises `InputError` before either table is written.
    """
    products = read_product_dump(store.spark, products_path)
    recipes = read_recipe_csv(store.spark, recipes_path, infer_types)
    publish_raw_layer(store, products, recipes)
    return load_audit(store)


def publish_raw_layer(store: Store, products: DataFrame, recipes: DataFrame) -> None:
    """Overwrite both raw tables with the given DataFrames."""
    run_concurrently(
        store.spark,
        lambda: store.publish(tables.RAW_PRODUCTS, products),
        lambda: store.publish(tables.RAW_RECIPES, recipes),
    )


def load_audit(store: Store) -> DataFrame:
    """Return the row count of each raw table."""
    return table_sizes(store, RAW_TABLES)

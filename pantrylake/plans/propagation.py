"""Propagate the change feed through a built store, from raw products to recipe matches.

Each batch stages only its own records and regroups only the affected products. Changes to all tables are
committed atomically, so an interrupted batch leaves the tables consistent and can be retried.
"""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from pantrylake import schemas, tables
from pantrylake.catalog.logical import (
    PRODUCT_ID,
    group_products,
    product_barcode_mapping,
)
from pantrylake.catalog.staging import BARCODE_COLUMNS, PRODUCT_KEY, staged_rows
from pantrylake.functions.measures import zero_if_null
from pantrylake.ingredients.flatten import product_ingredients
from pantrylake.ingredients.matching import ingredient_matches
from pantrylake.operators.joins import lookup_join, broadcast_if_small, union_by_name
from pantrylake.operators.lineage import materialize_counted, materialize_table
from pantrylake.operators.numbering import assign_dense_ids
from pantrylake.plans.product_updates import (
    VERSION_COLUMNS,
    effective_edits,
    with_initial_version,
)
from pantrylake.plans.transform import require_consistent_build
from pantrylake.sources.amendments import Amendment
from pantrylake.sources.incremental import IS_DELETED
from pantrylake.sources.store import Store


def init_record_versions(store: Store, dump: DataFrame) -> None:
    """Store each record's last-modified time, which the raw layer omits. Required once per loaded dump."""
    if not store.is_built_from(tables.PRODUCT_VERSIONS, [tables.RAW_PRODUCTS]):
        versions = with_initial_version(dump).select("code", *VERSION_COLUMNS)
        store.publish(
            tables.PRODUCT_VERSIONS, versions, built_from=[tables.RAW_PRODUCTS]
        )


def propagate_edits(store: Store, edits: DataFrame) -> None:
    """Apply a batch of edits to the raw products and five downstream tables. Call `init_record_versions` first.

    Unchanged records and retained keys keep their ids. Edits no newer than the stored version are ignored.
    """
    require_consistent_build(store)
    changes, change_count = materialize_counted(
        effective_edits(store.read(tables.PRODUCT_VERSIONS), edits)
    )
    if not change_count:
        return
    codes = broadcast_if_small(changes.select("code"))
    upserts = changes.filter(~col(IS_DELETED)).select(*schemas.RAW_PRODUCTS)
    barcodes = codes.toDF("barcode")
    stored = store.read(tables.BARCODES)
    old_keys, max_id = _get_keys_and_max_id(stored, barcodes, "record_id")
    staged = _assign_ids_after(
        max_id, staged_rows(upserts).select(*BARCODE_COLUMNS), "record_id"
    )
    ingredients = product_ingredients(staged)

    keys = broadcast_if_small(
        union_by_name([old_keys, staged]).select(PRODUCT_KEY).dropna().distinct()
    )
    unchanged = lookup_join(
        lookup_join(stored, keys, PRODUCT_KEY, "left_semi"),
        barcodes,
        "barcode",
        "left_anti",
    )
    products = _with_stable_ids(
        store.read(tables.LOGICAL_PRODUCTS),
        group_products(union_by_name([unchanged, staged])),
        keys,
    )

    matches = ingredient_matches(store.read(tables.RECIPE_INGREDIENTS), ingredients)
    store.amend(
        {
            tables.PRODUCT_VERSIONS: Amendment(
                codes, changes.select("code", *VERSION_COLUMNS)
            ),
            tables.RAW_PRODUCTS: Amendment(codes, upserts),
            tables.BARCODES: Amendment(barcodes, staged),
            tables.LOGICAL_PRODUCTS: Amendment(keys, products),
            tables.PRODUCT_BARCODES: Amendment(
                barcodes, product_barcode_mapping(staged, products)
            ),
            tables.PRODUCT_INGREDIENTS: Amendment(barcodes, ingredients),
            tables.INGREDIENT_MATCHES: Amendment(barcodes, matches),
        }
    )


def _get_keys_and_max_id(
    stored: DataFrame, affected: DataFrame, id_col: str
) -> tuple[DataFrame, int]:
    """Return the max id per product key of the `affected` rows, and the max id of all stored rows (0 if empty).

    All other rows are aggregated into one null-key group, so both results come from a single pass.
    """
    flagged = lookup_join(
        stored, affected.withColumn("is_touched", lit(True)), affected.columns, "left"
    )
    max_ids = flagged.groupBy(
        when(col("is_touched"), col(PRODUCT_KEY)).alias(PRODUCT_KEY)
    ).agg(F.max(id_col).alias(id_col))
    observation = Observation()
    materialized = materialize_table(
        max_ids.observe(observation, zero_if_null(F.max(id_col)).alias("last_id"))
    )
    return materialized.dropna(subset=PRODUCT_KEY), observation.get["last_id"]


def _assign_ids_after(max_id: int, df: DataFrame, id_col: str) -> DataFrame:
    return assign_dense_ids(df, id_col, first=max_id + 1)


def _with_stable_ids(
    stored: DataFrame, regrouped: DataFrame, keys: DataFrame
) -> DataFrame:
    existing_ids, max_id = _get_keys_and_max_id(stored, keys, PRODUCT_ID)
    products = materialize_table(regrouped.join(existing_ids, PRODUCT_KEY, "left"))
    new_products = products.filter(col(PRODUCT_ID).isNull()).drop(PRODUCT_ID)
    return union_by_name(
        [
            products.dropna(subset=PRODUCT_ID),
            _assign_ids_after(max_id, new_products, PRODUCT_ID),
        ]
    )

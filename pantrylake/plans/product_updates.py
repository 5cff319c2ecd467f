"""Incrementally update stored products from the change feed.

An edit is applied only if it is newer than every stored version of its code, including tombstones.
Results are therefore unaffected by redelivery, arrival order, batch boundaries and restarts.
"""

from collections.abc import Iterable
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from pantrylake import schemas, tables
from pantrylake.catalog.edits import is_upsert, get_latest_edits, stage_edits
from pantrylake.catalog.logical import PRODUCT_ID, group_products, logical_products
from pantrylake.catalog.staging import PRODUCT_KEY, keyed, staged_rows
from pantrylake.functions.measures import zero_if_null
from pantrylake.operators.joins import lookup_join, broadcast_if_small, union_by_name
from pantrylake.operators.lineage import materialize_table
from pantrylake.operators.numbering import assign_dense_ids
from pantrylake.operators.versions import filter_newer_than_stored
from pantrylake.sources.incremental import IS_DELETED, KeyedTable
from pantrylake.sources.store import Store

# Dump records have no edit id, so an edit with the same timestamp supersedes them.
VERSION_COLUMNS = ("last_modified", "edit_id")

_DESCRIPTION_COLUMNS = ("canonical_brand", "canonical_product_name", "barcode_count")


def current_products(store: Store, dump: DataFrame) -> KeyedTable:
    """Return the product records table, initializing it from the dump if it does not exist."""
    table = KeyedTable(store, tables.CURRENT_PRODUCTS, "code")
    if not table.exists():
        table.load(with_initial_version(dump))
    return table


def merge_edits(table: KeyedTable, batches: Iterable[DataFrame]) -> DataFrame:
    """Merge batches of edits into the table, one commit per batch, and return the resulting records."""
    for edits in batches:
        table.merge(effective_edits(table.read_with_deleted(), edits))
    return table.read()


def batch_by_arrival_time(edits: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split edits into equal arrival-time windows, so an interrupted run loses at most one batch of work."""
    arrival_us = unix_micros("received_at")
    min_us, max_us = edits.agg(
        zero_if_null(F.min(arrival_us)), zero_if_null(F.max(arrival_us))
    ).first()
    bounds = [
        timestamp_micros(lit(min_us + (max_us + 1 - min_us) * i // num_batches))
        for i in range(num_batches + 1)
    ]
    received_at = col("received_at")
    return [
        edits.filter((received_at >= start) & (received_at < end))
        for start, end in pairwise(bounds)
    ]


def apply_edits(dump: DataFrame, edits: DataFrame) -> DataFrame:
    """Return the records that `merge_edits` would produce, without writing to the store."""
    records = with_initial_version(dump)
    changes = materialize_table(effective_edits(records, edits))
    unchanged = lookup_join(records, changes.select("code"), "code", "left_anti")
    return unchanged.unionByName(changes.filter(~col(IS_DELETED)).drop(IS_DELETED))


def current_logical_products(store: Store, dump: DataFrame) -> KeyedTable:
    """Return the logical products table, initializing it from the dump if it does not exist."""
    table = KeyedTable(store, tables.CURRENT_LOGICAL_PRODUCTS, PRODUCT_KEY)
    if not table.exists():
        table.load(logical_products(staged_rows(dump)))
    return table


def get_affected_keys(dump: DataFrame, edits: DataFrame) -> DataFrame:
    """Return the distinct product keys of edited barcodes across the dump and all edits."""
    edited = lookup_join(dump, edits.select("code").distinct(), "code", "left_semi")
    return union_by_name(
        keyed(df).select(PRODUCT_KEY)
        for df in (staged_rows(edited), stage_edits(edits))
    ).distinct()


def refresh_logical_products(
    table: KeyedTable, records: DataFrame, keys: DataFrame | None = None
) -> DataFrame:
    """Refresh the stored logical products from `records` and return a change report for all old and new keys.

    Only changed products are written. A removed product leaves a tombstone that reserves its id, so the
    id is never reassigned and is restored if the key reappears. New keys get the next available ids.
    If given, `keys` must be distinct and cover every product that may have changed; only those are regrouped.
    """
    stored = affected = table.read_with_deleted()
    staged, unaffected_dfs = staged_rows(records), []
    if keys is not None:
        keys, barcode_count = broadcast_if_small(keys), col("barcode_count")
        affected, staged = (
            lookup_join(df, keys, PRODUCT_KEY, "left_semi") for df in (stored, staged)
        )
        unchanged_cols = {
            "old_count": barcode_count,
            "new_count": barcode_count,
            "change": lit("unchanged"),
        }
        unaffected_dfs = [
            lookup_join(table.read(), keys, PRODUCT_KEY, "left_anti")
            .withColumns(unchanged_cols)
            .drop("barcode_count")
        ]
    diff = materialize_table(_diff_logical_products(affected, group_products(staged)))
    next_id = stored.agg(zero_if_null(F.max(PRODUCT_ID))).first()[0] + 1
    is_new = col(PRODUCT_ID).isNull()
    new_products = assign_dense_ids(
        diff.filter(is_new).drop(PRODUCT_ID),
        PRODUCT_ID,
        order=[PRODUCT_KEY],
        first=next_id,
    )
    report = union_by_name([diff.filter(~is_new), new_products])

    changes = report.filter(col("change") != "unchanged").withColumnRenamed(
        "new_count", "barcode_count"
    )
    table.merge(
        changes.select(
            PRODUCT_ID,
            PRODUCT_KEY,
            *_DESCRIPTION_COLUMNS,
            (col("change") == "removed").alias(IS_DELETED)
        )
    )
    return union_by_name([report, *unaffected_dfs])


def with_initial_version(dump: DataFrame) -> DataFrame:
    """Return the dump's records with `VERSION_COLUMNS`, using a null `edit_id`."""
    return dump.select(
        *schemas.RAW_PRODUCTS, "last_modified", lit(None).cast("long").alias("edit_id")
    )


def effective_edits(stored: DataFrame, edits: DataFrame) -> DataFrame:
    """Return the latest edit per code as an upsert or tombstone, if it is newer than the stored version."""
    latest = get_latest_edits(edits).select(
        *schemas.RAW_PRODUCTS,
        col("edited_at").alias("last_modified"),
        "edit_id",
        (~is_upsert()).alias(IS_DELETED)
    )
    return filter_newer_than_stored(latest, stored, "code", VERSION_COLUMNS).select(
        *latest.columns
    )


def _diff_logical_products(stored: DataFrame, regrouped: DataFrame) -> DataFrame:
    description = struct(*_DESCRIPTION_COLUMNS)
    previous = stored.select(
        PRODUCT_KEY, PRODUCT_ID, when(~col(IS_DELETED), description).alias("old")
    )
    old, new = col("old"), col("new")
    change_type = (
        when(old.isNull(), "added")
        .when(new.isNull(), "removed")
        .when(old != new, "changed")
    )
    latest_description = coalesce(new, old)
    return (
        previous.join(
            regrouped.select(PRODUCT_KEY, description.alias("new")), PRODUCT_KEY, "full"
        )
        .filter(latest_description.isNotNull())
        .select(
            PRODUCT_KEY,
            PRODUCT_ID,
            latest_description["canonical_brand"].alias("canonical_brand"),
            latest_description["canonical_product_name"].alias(
                "canonical_product_name"
            ),
            zero_if_null("old.barcode_count").alias("old_count"),
            zero_if_null("new.barcode_count").alias("new_count"),
            change_type.otherwise("unchanged").alias("change"),
        )
    )

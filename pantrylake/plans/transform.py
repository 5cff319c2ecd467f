"""Transform phase of a rebuild: build the staging and analytical tables from stored upstream tables.

IDs are reassigned on every build, so tables from different builds must never be joined. Each table
records its input versions, which identifies the tables that are still stale after an interrupted run.
"""

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from pantrylake import tables
from pantrylake.catalog.logical import (
    duplicate_groups,
    logical_products,
    product_barcode_mapping,
)
from pantrylake.catalog.staging import stage_barcodes
from pantrylake.errors import InconsistentStoreError
from pantrylake.ingredients.flatten import product_ingredients, recipe_ingredients
from pantrylake.ingredients.matching import ingredient_matches
from pantrylake.plans.audit import row_count, table_sizes
from pantrylake.plans.extract import RAW_TABLES
from pantrylake.session import run_concurrently
from pantrylake.sources.store import Store


class Step(NamedTuple):
    """A derived table, its build function and the input tables passed to that function."""

    table: str
    build: Callable[..., DataFrame]
    inputs: tuple[str, ...]


STEPS = (
    Step(tables.BARCODES, stage_barcodes, (tables.RAW_PRODUCTS,)),
    Step(tables.LOGICAL_PRODUCTS, logical_products, (tables.BARCODES,)),
    Step(
        tables.PRODUCT_BARCODES,
        product_barcode_mapping,
        (tables.BARCODES, tables.LOGICAL_PRODUCTS),
    ),
    Step(tables.RECIPE_INGREDIENTS, recipe_ingredients, (tables.RAW_RECIPES,)),
    Step(tables.PRODUCT_INGREDIENTS, product_ingredients, (tables.BARCODES,)),
    Step(
        tables.INGREDIENT_MATCHES,
        ingredient_matches,
        (tables.RECIPE_INGREDIENTS, tables.PRODUCT_INGREDIENTS),
    ),
)
DERIVED_TABLES = tuple(step.table for step in STEPS)


def run_transform(store: Store, resume: bool = False) -> DataFrame:
    """Rebuild the six derived tables from the stored raw layer and return `transform_audit`.

    Independent tables are built concurrently. With `resume`, tables that an interrupted run
    already built from the current raw layer are skipped.
    """

    def rebuild_table(
        table: str, build: Callable[..., DataFrame], inputs: tuple[str, ...]
    ) -> None:
        if not (resume and store.is_built_from(table, inputs)):
            store.publish(table, build(*map(store.read, inputs)), built_from=inputs)

    store.require(*RAW_TABLES)
    built_tables = set(RAW_TABLES)
    while ready_steps := [
        step
        for step in STEPS
        if step.table not in built_tables and built_tables.issuperset(step.inputs)
    ]:
        run_concurrently(
            store.spark, *[partial(rebuild_table, *step) for step in ready_steps]
        )
        built_tables.update(step.table for step in ready_steps)
    return transform_audit(store)


def transform_audit(store: Store) -> DataFrame:
    """Return each derived table's row count and the number of logical products that are duplicate groups."""
    duplicate_count_df = row_count(
        "duplicate_groups", duplicate_groups(store.read(tables.LOGICAL_PRODUCTS))
    )
    return table_sizes(store, DERIVED_TABLES).unionByName(duplicate_count_df)


def require_consistent_build(store: Store) -> None:
    """Raise unless all derived tables exist and are mutually consistent. The raw layer may be newer."""
    store.require(*DERIVED_TABLES)
    downstream_steps = [
        step for step in STEPS if set(step.inputs).isdisjoint(RAW_TABLES)
    ]
    stale_tables = [
        step.table
        for step in downstream_steps
        if not store.is_built_from(step.table, step.inputs)
    ]
    if stale_tables:
        raise InconsistentStoreError(
            f"left over from an earlier build: {', '.join(stale_tables)}; resume the transform"
        )

"""Incrementally ingest recipe files, provided as (file_name, line_no, line_text) rows.

Both jobs write several tables under one batch number and write the table that tracks progress last.
If a run stops before that write, the retry overwrites the same batch, so no duplicates are stored.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_size, col, lit, when

from pantrylake import schemas, tables
from pantrylake.functions.measures import zero_if_null
from pantrylake.functions.tags import recipe_tags
from pantrylake.ingredients.flatten import recipe_ingredients
from pantrylake.operators.joins import lookup_join, union_by_name
from pantrylake.operators.lineage import materialize
from pantrylake.operators.ranking import latest_per_key
from pantrylake.operators.versions import filter_newer_than_stored
from pantrylake.sources.incremental import AppendTable, KeyedTable
from pantrylake.sources.recipe_csv import (
    STATUS_OK,
    get_accepted_lines,
    parse_recipe_lines,
    get_rejected_lines,
)
from pantrylake.sources.store import Store

# File names sort in delivery order, so the line key also serves as the recipe version.
LINE_KEY = ("file_name", "line_no")


def ingest_deliveries(store: Store, lines: DataFrame) -> DataFrame:
    """Append valid lines from new files to the raw layer and quarantine invalid ones.

    Returns all lines stored so far with their status and, for valid lines, the parsed recipe.
    """
    accepted = AppendTable(store, tables.DELIVERED_RECIPES)
    rejected = AppendTable(store, tables.BAD_DELIVERED_LINES)
    loaded_files = AppendTable(store, tables.DELIVERED_FILES)
    batch_no = loaded_files.next_batch_no()
    if loaded_files.exists():
        lines = lookup_join(lines, loaded_files.read(), "file_name", "left_anti")

    parsed = materialize(parse_recipe_lines(lines))
    accepted.append(get_accepted_lines(parsed), batch_no)
    rejected.append(get_rejected_lines(parsed), batch_no)
    loaded_files.append(lines.select("file_name").distinct(), batch_no)
    return union_by_name(
        [accepted.read().withColumn("status", lit(STATUS_OK)), rejected.read()]
    ).select(*LINE_KEY, "status", *schemas.RECIPES)


def upsert_recipes(store: Store, initial: DataFrame, lines: DataFrame) -> DataFrame:
    """Upsert the latest delivered version of each recipe into the recipe and recipe ingredient tables.

    The tables are initialized from the `initial` recipes if they do not exist. Returns the stored
    recipes with their `origin` ('kept', 'updated' or 'inserted') and ingredient row count.
    """
    recipes = KeyedTable(store, tables.CURRENT_RECIPES, "id")
    ingredients = KeyedTable(store, tables.CURRENT_RECIPE_INGREDIENTS, "recipe_id")
    if not recipes.exists():
        null_line_key = [
            lit(None).cast(schemas.RECIPE_CSV_LINES[name]).alias(name)
            for name in LINE_KEY
        ]
        ingredients.load(recipe_ingredients(initial))
        recipes.load(
            initial.select(
                *schemas.RECIPES, *null_line_key, lit("kept").alias("origin")
            )
        )

    batch_no = recipes.next_batch_no()
    parsed = materialize(parse_recipe_lines(lines))
    _quarantine(
        AppendTable(store, tables.BAD_MERGED_LINES),
        get_rejected_lines(parsed),
        batch_no,
    )
    latest = latest_per_key(get_accepted_lines(parsed), ["id"], LINE_KEY)
    origin = when(col("replaces"), "updated").otherwise("inserted").alias("origin")
    changes = filter_newer_than_stored(latest, recipes.read(), "id", LINE_KEY).select(
        *schemas.RECIPES, *LINE_KEY, origin
    )
    changes = materialize(changes)
    ingredients.replace_keys(
        changes.select(col("id").alias("recipe_id")),
        recipe_ingredients(changes),
        batch_no,
    )
    recipes.merge(changes, batch_no)

    ingredient_count = zero_if_null(array_size(recipe_tags("ingredients"))).cast("long")
    return recipes.read().select(
        *schemas.RECIPES, "origin", ingredient_count.alias("ingredient_rows")
    )


def _quarantine(table: AppendTable, rejected: DataFrame, batch_no: int) -> None:
    if table.exists(before=batch_no):
        rejected = rejected.join(
            table.read(before=batch_no), list(LINE_KEY), "left_anti"
        )
    table.append(rejected, batch_no)

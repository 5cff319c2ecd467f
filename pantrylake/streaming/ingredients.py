"""Streaming jobs that match edited products to recipes and track trending ingredients."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_add,
    date_sub,
    desc,
    explode,
    lit,
)
from pyspark.sql.streaming import DataStreamWriter

from pantrylake import tables
from pantrylake.catalog.reports import REPORT_ROW_LIMIT
from pantrylake.functions.measures import utc_day
from pantrylake.functions.tags import ingredient_set
from pantrylake.ingredients.flatten import INGREDIENT, explode_ingredients, recipe_sets
from pantrylake.operators.joins import fan_out_join
from pantrylake.operators.lineage import materialize
from pantrylake.operators.ranking import top_per_group
from pantrylake.sources.incremental import AppendTable, KeyedTable
from pantrylake.sources.store import Store
from pantrylake.streaming.edits import stage_deduplicated_edits
from pantrylake.streaming.job import StreamingJob


class RecipeMatching(StreamingJob):
    """Appends the shared ingredient count for each staged edit and curated recipe with an ingredient in common."""

    table = tables.EDIT_RECIPE_MATCHES

    def __init__(self, store: Store, edits: DataFrame, recipes: DataFrame):
        super().__init__(store)
        self.edits = edits
        self.recipe_sets = materialize(recipe_sets(recipes))
        self.matches = AppendTable(store, self.table)

    def writer(self) -> DataStreamWriter:
        edits = stage_deduplicated_edits(
            self.edits, "barcode", "ingredients_original_tags"
        ).filter(col("name_no") == 1)
        return edits.writeStream.foreachBatch(self.apply)

    def result(self) -> DataFrame:
        return self.matches.read()

    def apply(self, edits: DataFrame, batch_id: int) -> None:
        """Append the batch's recipe matches. An edit never spans batches, so the aggregation is stateless."""
        ingredient = explode(ingredient_set("ingredients_original_tags")).alias(
            INGREDIENT
        )
        edit_ingredients = edits.select("edit_id", "barcode", ingredient)
        grouped_matches = fan_out_join(
            edit_ingredients, self.recipe_sets, INGREDIENT
        ).groupBy("edit_id", "recipe_id", "barcode")
        self.matches.append(grouped_matches.agg(count("*").alias("shared")), batch_id)


class TrendingIngredients(StreamingJob):
    """Maintains the `k` most frequent ingredients per sliding window of `days` days, aligned to UTC midnight.

    Occurrences are pre-aggregated by day before being exploded into windows. Each batch re-ranks
    only the windows that overlap its date range, however old they are.
    """

    table = tables.TRENDING_INGREDIENTS

    def __init__(
        self, store: Store, edits: DataFrame, days: int = 7, k: int = REPORT_ROW_LIMIT
    ):
        super().__init__(store)
        self.edits = edits
        self.days = days
        self.k = k
        self.daily_counts = AppendTable(store, tables.DAILY_INGREDIENTS)
        self.rankings = KeyedTable(store, self.table, "window_start")

    def writer(self) -> DataStreamWriter:
        staged_edits = stage_deduplicated_edits(
            self.edits, utc_day("edited_at").alias("day"), "ingredients_original_tags"
        )
        return (
            explode_ingredients(staged_edits, "day")
            .dropna()
            .writeStream.foreachBatch(self.apply)
        )

    def result(self) -> DataFrame:
        return self.rankings.read()

    def apply(self, occurrences: DataFrame, batch_id: int) -> None:
        """Append the batch's daily counts, then upsert the rankings of the affected windows."""
        batch_counts = self.daily_counts.append(
            occurrences.groupBy("day", INGREDIENT).count(), batch_id
        )
        max_day_offset = self.days - 1
        first_start, last_start = map(
            lit,
            batch_counts.agg(
                date_sub(F.min("day"), max_day_offset), F.max("day")
            ).first(),
        )
        frequencies = (
            self.daily_counts.read()
            .filter(
                col("day").between(first_start, date_add(last_start, max_day_offset))
            )
            .withColumn(
                "window_start",
                explode(
                    array(*[date_sub("day", offset) for offset in range(self.days)])
                ),
            )
            .filter(col("window_start").between(first_start, last_start))
            .groupBy("window_start", INGREDIENT)
            .agg(F.sum("count").alias("frequency"))
        )
        top_ingredients = top_per_group(
            frequencies, ["window_start"], [desc("frequency"), INGREDIENT], self.k
        )
        self.rankings.merge(
            top_ingredients.select("window_start", "place", INGREDIENT, "frequency"),
            batch_id,
        )

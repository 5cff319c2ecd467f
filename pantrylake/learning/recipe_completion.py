"""Recommend additional ingredients for a recipe based on ingredient co-occurrence.

A candidate's score is its support (the fraction of recipes that use it), plus a gain for each ingredient
in the recipe with which it co-occurs more often than that baseline. Few pairs have such a gain. A recipe's
top candidates either have one or are among the most frequent ingredients, so only those are scored.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    explode,
    inline,
    lit,
    pmod,
    sequence,
    struct,
)

from pantrylake.functions.measures import integer_divide
from pantrylake.ingredients.flatten import INGREDIENT, recipe_sets
from pantrylake.operators.itemsets import frequent_pairs
from pantrylake.operators.joins import (
    repartition_for_fan_out,
    lookup_join,
    union_by_name,
)
from pantrylake.operators.lineage import (
    materialize,
    materialize_counted,
    materialize_table,
)
from pantrylake.operators.numbering import assign_dense_ids
from pantrylake.operators.ranking import top_per_group
from pantrylake.operators.sliced_window import (
    SlicedWindow,
    over_preceding,
    over_following,
)

MIN_INGREDIENTS = 3
HOLD_OUT_EVERY = 5

# A pair must occur in at least MIN_RECIPES recipes and have a gain of at least MIN_GAIN after shrinkage,
# which adds a pseudo-count of SHRINKAGE_RECIPES recipes with no gain.
MIN_RECIPES = 2
MIN_GAIN = 0.02
SHRINKAGE_RECIPES = 10


def complete_recipes(recipes_df: DataFrame, k: int = 10) -> DataFrame:
    """Return `k` suggestions per recipe, with the held-out ingredient (if any) in `hidden` for evaluation."""
    ingredients_df = materialize(hold_out_ingredients(recipe_sets(recipes_df)))
    holdout_df = ingredients_df.filter("is_hidden").select(
        "recipe_id", col(INGREDIENT).alias("hidden")
    )
    return suggest_ingredients(ingredients_df.filter(~col("is_hidden")), k).join(
        holdout_df, "recipe_id", "left"
    )


def hold_out_ingredients(ingredients_df: DataFrame) -> DataFrame:
    """Drop recipes with too few ingredients and flag held-out ingredients with `is_hidden`.

    Every fifth recipe has one ingredient held out, chosen deterministically from the recipe ID.
    """
    window = SlicedWindow(["recipe_id"], [INGREDIENT])
    ranked_df = window.add(
        window.slice(ingredients_df),
        before=over_preceding("sum", lit(1)),
        after=over_following("sum", lit(1)),
    )
    recipe_size = col("before") + 1 + col("after")
    holdout_idx = pmod(integer_divide("recipe_id", HOLD_OUT_EVERY), recipe_size)
    is_hidden = (col("recipe_id") % HOLD_OUT_EVERY == 0) & (
        col("before") == holdout_idx
    )
    return ranked_df.filter(recipe_size >= MIN_INGREDIENTS).select(
        "recipe_id", INGREDIENT, is_hidden.alias("is_hidden")
    )


def suggest_ingredients(ingredients_df: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` suggestions per recipe as (recipe_id, place, suggestion).

    The input must contain distinct (recipe_id, ingredient) rows and is scanned several times.
    """
    counts_df = ingredients_df.groupBy(INGREDIENT).agg(count("*").alias("uses"))
    vocabulary_df = materialize_table(
        assign_dense_ids(counts_df, "item", order=[desc("uses"), INGREDIENT])
    )
    sizes_df, recipe_count = materialize_counted(
        ingredients_df.groupBy("recipe_id").agg(count("*").alias("size"))
    )
    encoded_df = lookup_join(ingredients_df, vocabulary_df, INGREDIENT).select(
        "recipe_id", "item"
    )
    recipe_items_df = materialize(lookup_join(encoded_df, sizes_df, "recipe_id"))

    gains_df = lookup_join(
        recipe_items_df,
        materialize_table(_compute_cooccurrence_gains(recipe_items_df, recipe_count)),
        "item",
    )
    popular_item = explode(sequence(lit(1), col("size") + k))
    contributions_df = union_by_name(
        [
            gains_df.select("recipe_id", col("companion").alias("item"), "gain"),
            repartition_for_fan_out(sizes_df).select(
                "recipe_id", popular_item.alias("item"), lit(0.0).alias("gain")
            ),
            recipe_items_df.select("recipe_id", "item", lit(True).alias("is_held")),
        ]
    )
    totals_df = contributions_df.groupBy("recipe_id", "item").agg(
        F.sum("gain").alias("gain"), count("is_held").alias("held")
    )
    candidates_df = lookup_join(
        totals_df.filter(col("held") == 0), vocabulary_df, "item"
    )
    # Cast to single precision to mask rounding differences caused by summation order.
    score = (col("gain") + col("uses") / max(recipe_count, 1)).cast("float")
    top_k_df = top_per_group(candidates_df, ["recipe_id"], [score.desc(), "item"], k)
    return top_k_df.select("recipe_id", "place", col(INGREDIENT).alias("suggestion"))


def _compute_cooccurrence_gains(
    recipe_items_df: DataFrame, recipe_count: int
) -> DataFrame:
    """Return (item, companion, gain), computed over recipes of any length.

    The gain is P(companion | item) - P(companion), shrunk towards zero.
    """
    pairs_df = frequent_pairs(recipe_items_df.select("recipe_id", "item"), MIN_RECIPES)
    excess_count = col("together") - col("baskets_a") * (
        col("baskets_b") / max(recipe_count, 1)
    )
    rules = [
        struct(
            col(f"item_{antecedent}").alias("item"),
            col(f"item_{consequent}").alias("companion"),
            (excess_count / (col(f"baskets_{antecedent}") + SHRINKAGE_RECIPES)).alias(
                "gain"
            ),
        )
        for antecedent, consequent in ("ab", "ba")
    ]
    return pairs_df.select(inline(array(*rules))).filter(col("gain") >= MIN_GAIN)

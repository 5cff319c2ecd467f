"""Approximate heavy-hitter detection for ingredients, without keeping a counter for every misspelt tag."""

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, count, inline, lit

from pantrylake.ingredients.flatten import INGREDIENT
from pantrylake.operators.sketches import MERGE_GROUP, with_merge_group


def find_heavy_hitters(occurrences: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Return every ingredient with at least `min_share` of all occurrences, and none with less than half that.

    Each task builds a fixed-size frequent-items sketch, and only the sketches are shuffled. With
    c counters the error is at most 3.5/c of the total, here under a quarter of `min_share`, so a
    threshold at three quarters of `min_share` satisfies both guarantees.
    """
    num_counters = ceil(16 / min_share)
    max_results = ceil(2 / min_share)
    sketch = call_function(
        "approx_top_k_accumulate", col(INGREDIENT), lit(num_counters)
    )
    merged_sketch = call_function(
        "approx_top_k_combine", col("sketch"), lit(num_counters)
    )
    non_null = with_merge_group(occurrences.dropna(subset=INGREDIENT))
    partial_sketches = non_null.groupBy(MERGE_GROUP).agg(
        sketch.alias("sketch"), count("*").alias("total")
    )
    # Group by a constant: in a global aggregate, a task with no sketches still emits a result, and combining empty input fails.
    summary = partial_sketches.groupBy(lit(True)).agg(
        merged_sketch.alias("sketch"), F.sum("total").alias("total")
    )
    estimates = call_function("approx_top_k_estimate", col("sketch"), lit(max_results))
    candidates = summary.select(
        inline(estimates).alias(INGREDIENT, "frequency"), "total"
    )
    return candidates.filter(col("frequency") >= 0.75 * min_share * col("total"))

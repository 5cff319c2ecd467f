"""Exact order statistics for groups of any size.

Spark's `percentile` holds all distinct values of a group in one aggregation buffer. This module counts
each distinct value first and ranks the results with a sliced window, so no task has to hold a whole group.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, when

from pantrylake.operators.sliced_window import (
    SlicedWindow,
    over_preceding,
    over_following,
)


def rank_values(df: DataFrame, group_cols: Sequence[str], value_col: str) -> DataFrame:
    """Return one row per group and distinct value, with the range of positions it occupies in ascending order.

    `first_position` and `last_position` are 1-based, and `group_size` is the group's row count.
    """
    window = SlicedWindow(group_cols, [value_col])
    value_counts = window.slice(
        df.groupBy(*group_cols, value_col).agg(count("*").alias("copies"))
    )
    ranked = window.add(
        value_counts,
        below=over_preceding("sum", "copies"),
        above=over_following("sum", "copies"),
    )
    last_position = col("below") + col("copies")
    return ranked.select(
        *group_cols,
        value_col,
        (col("below") + 1).alias("first_position"),
        last_position.alias("last_position"),
        (last_position + col("above")).alias("group_size"),
    )


def value_at(value_col: str, position: Column) -> Column:
    """Aggregate `rank_values` output to the value at `position`, which may be derived from `group_size`."""
    return F.max(
        when(
            position.between(col("first_position"), col("last_position")),
            col(value_col),
        )
    )


def quantile(value_col: str, fraction: float) -> Column:
    """Aggregate `rank_values` output to the smallest value whose cumulative distribution is at least `fraction`."""
    return value_at(value_col, ceil(col("group_size") * fraction))


def median(value_col: str) -> Column:
    """Aggregate `rank_values` output to the median, averaging the two middle values for even-sized groups."""
    return (
        quantile(value_col, 0.5) / 2
        + value_at(value_col, floor(col("group_size") / 2) + 1) / 2
    )

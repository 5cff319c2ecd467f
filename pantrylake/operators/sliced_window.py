"""Running aggregates within groups that are too large for one task.

A window partitioned by group sorts the whole group in one task. This module first range-partitions rows
by (group, order) into evenly sized slices, so a skewed group spans many slices. The window runs within
each slice, and the result is combined with one summary row from each of the group's other slices.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    col,
    count,
    desc,
    greatest,
    least,
    spark_partition_id,
    struct,
)

from pantrylake.functions import ColumnOrName
from pantrylake.functions.measures import zero_if_null
from pantrylake.operators.joins import lookup_join
from pantrylake.operators.lineage import materialize

SLICE = "_slice"

# Aggregate name -> (aggregate function, function that merges two partial results).
_AGGREGATES = {
    "sum": (F.sum, lambda left, right: zero_if_null(left) + zero_if_null(right)),
    "min": (F.min, least),
    "max": (F.max, greatest),
}


class RunningAggregate(NamedTuple):
    """An aggregate ('sum', 'min' or 'max') over the rows preceding or following the current row in its group."""

    aggregate: str
    value: ColumnOrName
    looks_ahead: bool


def over_preceding(aggregate: str, value: ColumnOrName) -> RunningAggregate:
    """Aggregate the rows before the current row. For an empty frame, sum is 0 and min and max are null."""
    return RunningAggregate(aggregate, value, looks_ahead=False)


def over_following(aggregate: str, value: ColumnOrName) -> RunningAggregate:
    """Aggregate the rows after the current row. For an empty frame, sum is 0 and min and max are null."""
    return RunningAggregate(aggregate, value, looks_ahead=True)


class SlicedWindow(NamedTuple):
    """A window partitioned by `group` and sorted ascending by `order`. Together they must uniquely identify a row."""

    group: Sequence[str]
    order: Sequence[str]

    def slice(self, df: DataFrame) -> DataFrame:
        """Range-partition the rows and add `SLICE`. Checkpointed because each query resamples the range bounds."""
        return materialize(
            df.repartitionByRange(*self.group, *self.order).withColumn(
                SLICE, spark_partition_id()
            )
        )

    def add(self, sliced: DataFrame, **columns: RunningAggregate) -> DataFrame:
        """Add the given running aggregates as columns to the output of `slice`, or any subset of it."""
        combined = {}
        for name, spec in columns.items():
            agg_fn, merge_fn = _AGGREGATES[spec.aggregate]
            local_agg = agg_fn(spec.value).over(
                _build_window_spec([SLICE, *self.group], self.order, spec.looks_ahead)
            )
            combined[name] = merge_fn(local_agg, col(name))
        cross_slice_totals = broadcast(self._from_other_slices(sliced, columns))
        return lookup_join(
            sliced, cross_slice_totals, [SLICE, *self.group], "left", match_nulls=True
        ).withColumns(combined)

    def _from_other_slices(
        self, sliced: DataFrame, columns: dict[str, RunningAggregate]
    ) -> DataFrame:
        """For each slice and group, return the partial aggregates from the group's other slices.

        There are at most two rows per slice, since only its first and last groups can span slices.
        """
        slice_aggs: list[Column] = []
        cross_slice_aggs: list[Column] = []
        for name, spec in columns.items():
            agg_fn, _ = _AGGREGATES[spec.aggregate]
            slice_aggs.append(agg_fn(spec.value).alias(name))
            cross_slice_aggs.append(
                agg_fn(name)
                .over(_build_window_spec(self.group, [SLICE], spec.looks_ahead))
                .alias(name)
            )
        num_slices = count("*").over(Window.partitionBy(*self.group)).alias("_slices")
        group_key = struct(*self.group)
        bounds = sliced.groupBy(SLICE).agg(
            F.min(group_key).alias("_first"), F.max(group_key).alias("_last")
        )
        boundary_rows = sliced.join(broadcast(bounds), SLICE).filter(
            (group_key == col("_first")) | (group_key == col("_last"))
        )
        summaries = boundary_rows.groupBy(SLICE, *self.group).agg(*slice_aggs)
        return (
            summaries.select(SLICE, *self.group, num_slices, *cross_slice_aggs)
            .filter(col("_slices") > 1)
            .drop("_slices")
        )


def _build_window_spec(
    partition_cols: Sequence[str], order_cols: Sequence[str], looks_ahead: bool
) -> WindowSpec:
    """Build a window over the preceding rows, or over the following rows if `looks_ahead` is set.

    The latter reverses the sort order, since Spark recomputes an unbounded-following frame for every row.
    """
    direction = desc if looks_ahead else asc
    return (
        Window.partitionBy(*partition_cols)
        .orderBy(*map(direction, order_cols))
        .rowsBetween(Window.unboundedPreceding, -1)
    )

"""Forward as-of join: find the next event for a key at or after a timestamp."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from pantrylake.operators.joins import lookup_join
from pantrylake.operators.sliced_window import SlicedWindow, over_following


def with_next_event(
    df: DataFrame, events: DataFrame, key: str, row_time: str, event_time: str
) -> DataFrame:
    """Add `event_time`: the time of the earliest event with the same key at or after `row_time`, or null.

    A range join would pair every row of a key with each of its events. Instead, the distinct
    timestamps of both sides are unioned into one timeline and scanned once with a sliced window.
    """
    row_timestamps = df.select(key, row_time, lit(False).alias("is_event"))
    event_timestamps = events.select(
        key, col(event_time).alias(row_time), lit(True).alias("is_event")
    )
    window = SlicedWindow([key], [row_time, "is_event"])
    timeline = window.slice(row_timestamps.unionByName(event_timestamps).distinct())
    next_event = over_following("min", when(col("is_event"), col(row_time)))
    lookup = window.add(timeline, **{event_time: next_event}).filter(~col("is_event"))
    return lookup_join(
        df, lookup.select(key, row_time, event_time), [key, row_time], "left"
    )

"""Join utilities for data with skewed keys."""

from collections.abc import Iterable, Sequence
from functools import reduce
from math import ceil

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
    xxhash64,
)

from pantrylake.operators.lineage import materialize_table
from pantrylake.session import SHUFFLE_PARTITIONS

BROADCAST_BYTES = 32 * 2**20
PAIRS_PER_TILE = 10_000_000
ROWS_PER_TASK = 1_000_000

NUM_TILES = "_tiles"
TILE_ID = "_tile"


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    match_nulls: bool = False,
) -> DataFrame:
    """Join a potentially skewed DataFrame to a lookup table with few rows per key.

    No join hint is applied: Spark broadcasts the lookup if its measured size is small and otherwise
    splits skewed partitions. AQE only splits them when both sides come directly from a shuffle and
    no downstream operator relies on the partitioning. That rules out the most common lookup, an
    aggregate on the join key. Also joining on the key's hash forces dedicated shuffles, which
    satisfies both conditions.
    """
    keys = [on] if isinstance(on, str) else list(on)
    input_types = dict(rows.dtypes)
    lookup_types = dict(lookup.dtypes)
    if any(input_types[key] != lookup_types[key] for key in keys):
        raise TypeError(
            f"both sides need the same types for {', '.join(keys)}, or equal keys would hash differently"
        )
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    key_conditions = [
        col(key).eqNullSafe(col(alias)) if match_nulls else col(key) == col(alias)
        for key, alias in key_aliases.items()
    ]
    hash_condition = F.hash(*keys) == F.hash(*key_aliases.values())
    return rows.join(
        lookup.withColumnsRenamed(key_aliases), [*key_conditions, hash_condition], how
    ).drop(*key_aliases.values())


def broadcast_if_small(
    lookup: DataFrame, broadcast_bytes: int = BROADCAST_BYTES
) -> DataFrame:
    """Materialize the lookup and add a broadcast hint if its size as JSON is at most `broadcast_bytes`.

    The size is measured during the write. Spark's own decision is conservative and based on file sizes,
    so use this when the other side of the join is expensive to shuffle.
    """
    observation = Observation()
    row_struct = struct(
        *[lookup[name].alias(str(i)) for i, name in enumerate(lookup.columns)]
    )
    table = materialize_table(
        lookup.observe(
            observation, F.sum(octet_length(to_json(row_struct))).alias("bytes")
        )
    )
    return (
        broadcast(table)
        if (observation.get["bytes"] or 0) <= broadcast_bytes
        else table
    )


def fan_out_join(
    rows: DataFrame,
    right: DataFrame,
    on: str,
    broadcast_bytes: int = BROADCAST_BYTES,
    pairs_per_tile: int = PAIRS_PER_TILE,
) -> DataFrame:
    """Run a many-to-many join whose output may be much larger than its input.

    `right` is measured and broadcast if small enough. Otherwise each key is tiled according to its output
    row count, since Spark detects skew from input size only. Both sides may be scanned more than once.
    """
    size_bytes = right.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0
    if size_bytes <= broadcast_bytes:
        return rows.join(broadcast(right), on)
    key_counts = (
        rows.groupBy(on).count().toDF(on, "rows").join(right.groupBy(on).count(), on)
    )
    num_tiles = least(
        "rows", F.ceil(col("rows") * (col("count") / pairs_per_tile))
    ).alias(NUM_TILES)
    tile_counts = materialize_table(key_counts.select(on, num_tiles))
    joined = tiled_join(
        lookup_join(rows, tile_counts, on), lookup_join(right, tile_counts, on), on
    )
    return joined.select(on, *rows.drop(on).columns, *right.drop(on).columns)


def tiled_join(
    salted_side: DataFrame, replicated_side: DataFrame, on: str
) -> DataFrame:
    """Run a salted many-to-many join that splits each key's output into `NUM_TILES` tiles.

    Both sides must have the key's `NUM_TILES` column. Each row of `salted_side` goes to one tile and each
    row of `replicated_side` to all tiles, so a key with small input but large output still spans tasks.
    """
    return (
        replicate_across_tiles(replicated_side)
        .join(assign_tile(salted_side).hint("merge"), [on, TILE_ID])
        .drop(TILE_ID)
    )


def assign_tile(rows: DataFrame) -> DataFrame:
    """Replace `NUM_TILES` with a `TILE_ID` salt derived from the row's hash. Identical rows get the same tile."""
    return rows.withColumn(TILE_ID, pmod(xxhash64(*rows.columns), col(NUM_TILES))).drop(
        NUM_TILES
    )


def replicate_across_tiles(rows: DataFrame) -> DataFrame:
    """Replicate each row once per tile, replacing `NUM_TILES` with `TILE_ID`."""
    return rows.withColumn(
        TILE_ID, explode(sequence(lit(0), col(NUM_TILES).cast("long") - 1))
    ).drop(NUM_TILES)


def repartition_for_fan_out(
    rows: DataFrame, by: Sequence[str] = (), work: int = 0
) -> DataFrame:
    """Repartition across all cores before a fan-out, since Spark sizes tasks by input only.

    If the `by` columns uniquely identify a row, a downstream aggregation that groups by them needs no shuffle.
    `work` is the number of narrow rows the step will hold. Higher values add tasks rather than enlarging them.
    """
    return rows.repartition(task_count(rows.sparkSession, work), *by)


def task_count(spark: SparkSession, work: int) -> int:
    """Return a task count that uses all cores and splits `work` rows into at most about `ROWS_PER_TASK` per task."""
    shuffle_partitions = int(spark.conf.get(SHUFFLE_PARTITIONS, "1"))
    return max(
        spark.sparkContext.defaultParallelism,
        shuffle_partitions,
        ceil(work / ROWS_PER_TASK),
    )


def with_suffix(rows: DataFrame, suffix: str, keep: Sequence[str] = ()) -> DataFrame:
    """Append a suffix to every column name not in `keep`, to disambiguate one side of a self-join."""
    return rows.toDF(
        *[name if name in keep else name + suffix for name in rows.columns]
    )


def union_by_name(parts: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), parts)

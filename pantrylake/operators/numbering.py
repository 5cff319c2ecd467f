"""Consecutive row IDs without a single-partition window."""

from collections.abc import Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    monotonically_increasing_id,
    shiftright,
)

from pantrylake.functions import ColumnOrName
from pantrylake.operators.lineage import materialize_table

# monotonically_increasing_id stores the position within the partition in its low bits and the partition ID above them.
_POSITION_BITS = 33


def assign_dense_ids(
    df: DataFrame, id_col: str, order: Sequence[ColumnOrName] = (), first: int = 1
) -> DataFrame:
    """Prepend a bigint column of consecutive IDs starting at `first`.

    If `order` is given, the IDs follow it at the cost of one range shuffle; otherwise the rows are not
    shuffled. Row positions are materialized to Parquet before the partitions are counted, so task
    retries cannot change the IDs and the count scans a single column. Only one count per partition
    is collected and broadcast.
    """
    if order:
        df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    indexed = materialize_table(df.withColumn("_place", monotonically_increasing_id()))
    indexed = indexed.withColumn("_partition", shiftright("_place", _POSITION_BITS))

    partition_sizes = dict(sorted(indexed.groupBy("_partition").count().collect()))
    start_ids = accumulate(partition_sizes.values(), initial=first)
    offsets = [
        start_id - (partition_id << _POSITION_BITS)
        for partition_id, start_id in zip(partition_sizes, start_ids)
    ]
    offsets_df = df.sparkSession.createDataFrame(
        pa.table(
            {
                "_partition": pa.array(list(partition_sizes), pa.int64()),
                "_shift": pa.array(offsets, pa.int64()),
            }
        )
    )
    with_offsets = indexed.join(broadcast(offsets_df), "_partition")
    return with_offsets.select(
        (col("_place") + col("_shift")).alias(id_col), *df.columns
    )

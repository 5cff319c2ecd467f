"""Two-stage sketch merging, so that no single task has to read the sketches of all input partitions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import floor, spark_partition_id

MERGE_GROUP = "_merge_group"

_MERGE_GROUPS = 1024
_NEIGHBOURING_TASKS = 8


def with_merge_group(df: DataFrame) -> DataFrame:
    """Add a `MERGE_GROUP` column that is constant within a partition. Build a sketch per group, then merge them."""
    return df.withColumn(
        MERGE_GROUP, floor(spark_partition_id() / _NEIGHBOURING_TASKS) % _MERGE_GROUPS
    )

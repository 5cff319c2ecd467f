"""Streaming file sources for directories that continuously receive new files."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from pantrylake import schemas
from pantrylake.sources.datasets import require_path, table_path

# Process a backlog in micro-batches of this size to limit the work lost on interruption.
BYTES_PER_BATCH = 64 * 2**30


def read_feed(
    spark: SparkSession, data_dir: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a dataset table as a Parquet file stream with its declared schema."""
    path = table_path(data_dir, table)
    require_path(spark, path)
    # Spark can stream a directory or a glob but not a single file. Converting the path to a glob supports both.
    glob_pattern = re.sub(r"(.)\Z", r"[\1]", path)
    return (
        _reader(spark, files_per_batch)
        .schema(schemas.to_ddl(schemas.INPUT_TABLES[table]))
        .parquet(glob_pattern)
    )


def _reader(spark: SparkSession, files_per_batch: int | None) -> DataStreamReader:
    if files_per_batch is None:
        return spark.readStream.option("maxBytesPerTrigger", BYTES_PER_BATCH)
    return spark.readStream.option("maxFilesPerTrigger", files_per_batch)

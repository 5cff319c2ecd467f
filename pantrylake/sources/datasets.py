"""Parquet inputs. A dataset is a directory with one `<table>.parquet` file or directory per input table."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from pantrylake import schemas
from pantrylake.errors import InputError
from pantrylake.sources import files

# Minimum amount of Parquet data that justifies the overhead of a separate task.
_MIN_BYTES_PER_TASK = 512 * 2**10


def require_path(spark: SparkSession, path: str) -> None:
    """Raise `InputError` if the path does not exist."""
    if not files.exists(spark, path):
        raise InputError(f"{path} does not exist")


def require_columns(
    actual_columns: Iterable[str], required_columns: Iterable[str], path: str
) -> None:
    """Raise `InputError` listing any required columns that are missing from the input."""
    available_columns = {name.lower() for name in actual_columns}
    missing_columns = [
        name for name in required_columns if name not in available_columns
    ]
    if missing_columns:
        raise InputError(f"{path} lacks the columns {', '.join(missing_columns)}")


def read_parquet(
    spark: SparkSession, path: str, required_columns: Iterable[str]
) -> DataFrame:
    """Read a Parquet input with its stored schema and validate that the required columns exist.

    Reading with an explicit schema would silently fill a missing column with nulls.
    """
    require_path(spark, path)
    df = spark.read.parquet(path)
    require_columns(df.columns, required_columns, path)
    return _repartition_if_needed(df, path)


def table_path(data_dir: str, table: str) -> str:
    """Return the path of a table within a dataset."""
    return f"{str(data_dir).rstrip('/')}/{table}.parquet"


def read_table_with_all_columns(
    spark: SparkSession, data_dir: str, table: str
) -> DataFrame:
    """Read a dataset table as stored, including columns outside its declared schema."""
    return read_parquet(spark, table_path(data_dir, table), schemas.INPUT_TABLES[table])


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read the declared columns of a dataset table and cast them to their declared types."""
    cast_exprs = [
        f"CAST({name} AS {data_type}) AS {name}"
        for name, data_type in schemas.INPUT_TABLES[table].items()
    ]
    return read_table_with_all_columns(spark, data_dir, table).selectExpr(*cast_exprs)


def read_product_dump(spark: SparkSession, path: str) -> DataFrame:
    """Read the eight product dump columns that the model needs, preserving their values and types."""
    return read_parquet(spark, path, schemas.RAW_PRODUCTS).select(*schemas.RAW_PRODUCTS)


def _repartition_if_needed(df: DataFrame, path: str) -> DataFrame:
    """Repartition the input if it has too few row groups to use the available cores.

    A row group is the smallest Parquet split, so a file with only one would be cleaned, exploded
    and written by a single task. Inputs with enough splits, including all large ones, are not shuffled.
    """
    spark = df.sparkSession
    file_count, total_bytes = files.get_file_count_and_size(spark, path)
    num_partitions = min(
        spark.sparkContext.defaultParallelism, total_bytes // _MIN_BYTES_PER_TASK
    )
    if num_partitions > file_count and num_partitions > 2 * sum(
        files.count_row_groups(spark, file) for file in df.inputFiles()
    ):
        return df.repartition(num_partitions)
    return df

"""Materialize intermediate results to shared storage so that they survive executor loss."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count_if, expr

from pantrylake.session import scratch_path, shared_folder, unless_set

# Without this, a finished query's shuffle files stay on executor disks until its plan is garbage-collected.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def materialize(rows: DataFrame) -> DataFrame:
    """Write a reliable checkpoint. Use for results that are reused or must not change between reads."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_table(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame as a Parquet table and read it back.

    A checkpoint inherits its plan's size estimate, which compounds across iterations. A table has a
    measured size, so iterative algorithms use this to ensure Spark only broadcasts small results.
    """
    return _write_table(rows, scratch_path(rows.sparkSession, "table"))


@contextmanager
def temporary_table(rows: DataFrame) -> Iterator[DataFrame]:
    """Like `materialize_table`, but delete the directory on exit. The result must not be read after the block."""
    spark = rows.sparkSession
    path = scratch_path(spark, "table")
    try:
        yield _write_table(rows, path)
    finally:
        hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
            hadoop_path, True
        )


def materialize_counted(
    rows: DataFrame, *conditions: str
) -> tuple[DataFrame, *tuple[int, ...]]:
    """Like `materialize_table`, but also return a row count per SQL condition, or the total if none is given.

    Counts are collected during the write, which avoids an extra job.
    """
    observation = Observation()
    counts = array(*[count_if(expr(condition)) for condition in conditions or ["true"]])
    return (
        materialize_table(rows.observe(observation, counts.alias("counts"))),
        *observation.get["counts"],
    )


def materialize_summed(rows: DataFrame, value: Column) -> tuple[DataFrame, int]:
    """Like `materialize_table`, but also return the sum of `value` over all rows."""
    observation = Observation()
    return (
        materialize_table(rows.observe(observation, F.sum(value).alias("sum"))),
        observation.get["sum"] or 0,
    )


def _write_table(rows: DataFrame, path: str) -> DataFrame:
    with unless_set(rows.sparkSession, _SHUFFLE_CLEANUP_SETTINGS):
        rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)

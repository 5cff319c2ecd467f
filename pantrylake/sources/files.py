"""Helpers for file metadata and small marker files on any Hadoop-compatible file system."""

import uuid
from urllib.parse import unquote

from pyspark.sql import SparkSession


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    return [status.getPath().toString() for status in _glob_status(spark, pattern)]


def exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any file or directory matches the path or glob pattern."""
    return len(_glob_status(spark, pattern)) > 0


def get_file_count_and_size(spark: SparkSession, path: str) -> tuple[int, int]:
    """Return the recursive file count and total size in bytes, or (0, 0) for a missing path or glob pattern."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return 0, 0
    summary = fs.getContentSummary(hadoop_path)
    return summary.getFileCount(), summary.getLength()


def count_row_groups(spark: SparkSession, url: str) -> int:
    """Return the number of row groups in a Parquet file, which is its maximum read parallelism."""
    fs, hadoop_path = _get_filesystem_and_path(spark, unquote(url))
    reader = getattr(spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
    return reader.readFooter(fs.getConf(), hadoop_path).getBlocks().size()


def ensure_directory(spark: SparkSession, path: str) -> str:
    """Create a directory if it does not exist and return its fully qualified path, including the scheme."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    return fs.makeQualified(hadoop_path).toString()


def write_text_atomic(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file. Raise `FileExistsError` if it already exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    _, temp_path = _get_filesystem_and_path(
        spark, f"{hadoop_path.getParent().toString()}/.{uuid.uuid4().hex}"
    )
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(path)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a file written by `write_text_atomic`, or return an empty string if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return ""
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _glob_status(spark: SparkSession, pattern: str):
    fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
    return fs.globStatus(hadoop_path) or []

"""Read text corpus tables from a dataset directory."""

from pyspark.sql import DataFrame, SparkSession

from pantrylake.sources.datasets import read_parquet, table_path

REQUIRED_COLUMNS = {
    "documents": ("doc_id", "text"),
    "benchmark": ("item_id", "text"),
    "pages": ("page_id", "url", "html"),
}


def read_corpus_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a corpus table with all its columns, validating that the required columns are present."""
    return read_parquet(spark, table_path(data_dir, table), REQUIRED_COLUMNS[table])

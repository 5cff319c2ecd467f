"""Read text files as numbered lines or CSV records, in parallel across file splits."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    ceil,
    col,
    collect_list,
    count_if,
    endswith,
    left,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    replace,
    sort_array,
    struct,
    when,
)

from pantrylake.functions.measures import zero_if_null
from pantrylake.sources.datasets import require_path

_SPLIT_KEY_COLUMNS = ["file_path", "file_block_start"]


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a file or directory as (file_name, line_no, line_text), with 1-based line numbers and no line endings."""
    lines = _read_lines_with_running_counts(spark, path, line_no=lit(True))
    return lines.select(
        "file_name",
        col("line_no").cast("int"),
        _strip_trailing_cr("value").alias("line_text"),
    )


def read_csv_records(spark: SparkSession, path: str) -> DataFrame:
    """Read raw CSV records as (file_name, line_no, is_header, record), where `line_no` is the record's first line.

    Lines end in LF or CRLF, and empty lines between records are skipped. Quotes in a field are escaped by doubling,
    so a line with an odd number of quotes starts a multiline record and the next such line ends it.
    """
    has_odd_quotes = (
        octet_length("value") - octet_length(replace("value", lit('"'), lit("")))
    ) % 2 == 1
    is_non_empty = ~col("value").isin("", "\r")
    lines = _read_lines_with_running_counts(
        spark,
        path,
        line_no=lit(True),
        odd_lines=has_odd_quotes,
        filled_lines=is_non_empty,
    )
    is_multiline = has_odd_quotes | (col("odd_lines") % 2 == 1)
    sorted_lines = sort_array(collect_list(struct("line_no", "value")))["value"]
    multiline_records = (
        lines.filter(is_multiline)
        .groupBy(
            "file_path", ceil(col("odd_lines") / 2).alias("record_no"), "file_name"
        )
        .agg(F.min("line_no"), F.min("filled_lines"), array_join(sorted_lines, "\n"))
        .drop("file_path", "record_no")
    )
    records = (
        lines.filter(~is_multiline & is_non_empty)
        .select("file_name", "line_no", "filled_lines", "value")
        .union(multiline_records)
    )
    is_header = (col("filled_lines") == 1).alias("is_header")
    return records.select(
        "file_name", "line_no", is_header, _strip_trailing_cr("value").alias("record")
    )


def _read_lines_with_running_counts(
    spark: SparkSession, path: str, **conditions: Column
) -> DataFrame:
    """Read each line as `value`, with an inclusive per-file running count of the lines matching each condition.

    Running counts are computed within each split, then offset by the aggregated totals of the file's earlier splits.
    """
    require_path(spark, path)
    metadata_columns = [
        f"_metadata.{name}" for name in [*_SPLIT_KEY_COLUMNS, "file_name"]
    ]
    lines = spark.read.text(path, lineSep="\n").select(*metadata_columns, "value")
    split_totals = lines.groupBy(_SPLIT_KEY_COLUMNS).agg(
        *[count_if(condition).alias(name) for name, condition in conditions.items()]
    )
    offset_window = (
        Window.partitionBy("file_path")
        .orderBy("file_block_start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    split_offsets = split_totals.withColumns(
        {name: zero_if_null(F.sum(name).over(offset_window)) for name in conditions}
    )

    lines_with_offsets = lines.withColumn(
        "position", monotonically_increasing_id()
    ).join(split_offsets, _SPLIT_KEY_COLUMNS)
    running_window = (
        Window.partitionBy(_SPLIT_KEY_COLUMNS)
        .orderBy("position")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return lines_with_offsets.withColumns(
        {
            name: col(name) + count_if(condition).over(running_window)
            for name, condition in conditions.items()
        }
    )


def _strip_trailing_cr(column: str) -> Column:
    return when(
        endswith(column, lit("\r")), left(column, length(column) - 1)
    ).otherwise(col(column))

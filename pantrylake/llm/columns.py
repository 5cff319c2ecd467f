"""Helpers for adding result columns to a DataFrame of documents while preserving its other columns."""

import uuid
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    inline,
    length,
    lit,
    make_valid_utf8,
    sha2,
    struct,
    substring,
    unhex,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from pantrylake.llm.arrays import to_bytes_and_offsets, iter_batch_slices

DIGEST_BYTES = 16
ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 4 * 10**6

# Per-row overhead counted towards the batch size, which bounds the row count when texts are short.
_ROW_BYTES = 64


def sanitize_text(col_name: str = "text") -> Column:
    """Sanitize a text column as all operators expect: null becomes empty and invalid UTF-8 becomes U+FFFD."""
    return coalesce(make_valid_utf8(col(col_name).cast("string")), lit(""))


def digest(value: Column) -> Column:
    """Return SHA-256 truncated to 128 bits, to shuffle in place of a long value. Null maps to an empty digest."""
    return coalesce(unhex(substring(sha2(value, 256), 1, 2 * DIGEST_BYTES)), lit(b""))


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with input columns."""
    return f"_{uuid.uuid4().hex}"


def with_struct_fields(
    df: DataFrame, struct_col: Column, field_names: Sequence[str]
) -> DataFrame:
    """Expand a struct's fields into top-level columns, replacing any columns with the same names.

    A generator expression unpacks the struct so that a downstream filter on one field does not recompute it.
    """
    return df.drop(*field_names).select(
        "*", inline(array(struct_col)).alias(*field_names)
    )


def with_text(docs_df: DataFrame, new_text: Column) -> DataFrame:
    """Replace `text` wherever `new_text` is not null, and update `n_chars` if that column exists."""
    temp_col = temp_column_name()
    updates = {"text": coalesce(temp_col, "text")}
    if "n_chars" in docs_df.columns:
        updates["n_chars"] = coalesce(
            length(temp_col).cast(docs_df.schema["n_chars"].dataType), "n_chars"
        )
    return docs_df.withColumn(temp_col, new_text).withColumns(updates).drop(temp_col)


def apply_batched_udf(
    function_factory: Callable[[], Callable[..., pa.Array]],
    kind: str,
    batch_bytes: int,
    *input_cols: Column,
) -> Column:
    """Compute a column of SQL type `kind` with an Arrow UDF. The first input column must be text.

    Each task calls `function_factory` once to create its batch function. To bound memory, that function
    receives whole rows with at most `batch_bytes` of text per call, or a single oversized row.
    """
    result_type = DataType.fromDDL(kind)
    arrow_type = to_arrow_type(result_type)

    @arrow_udf(result_type)
    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        function = None
        for batch in _iter_with_memory_release(batches):
            function = function or function_factory()
            cumulative_bytes = to_bytes_and_offsets(batch.field(0))[
                1
            ] + _ROW_BYTES * np.arange(len(batch) + 1)
            for row_slice in iter_batch_slices(cumulative_bytes, batch_bytes):
                yield function(*batch[row_slice].flatten()).cast(arrow_type)

    _limit_arrow_batch_size(SparkSession.active())
    return compute(struct(*input_cols))


def map_batches(
    df: DataFrame, function: Callable[[Iterator], Iterator], schema: str
) -> DataFrame:
    """Run `mapInArrow` over rows of full texts, limiting Arrow memory use as `apply_batched_udf` does."""
    _limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(
        lambda batches: function(_iter_with_memory_release(batches)), schema
    )


def where_matching(
    texts: pa.Array, trigger: str, function: Callable[[str], object], kind: pa.DataType
) -> pa.Array:
    """Apply `function` to texts containing the RE2 pattern `trigger`. Other texts skip the Python call and get null."""
    matched_indices = np.flatnonzero(pc.match_substring_regex(texts, trigger))
    results = [None] * len(texts)
    for row_idx, text in zip(matched_indices, texts.take(matched_indices).to_pylist()):
        results[row_idx] = function(text)
    return pa.array(results, kind)


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size unless the user has already configured it.

    With Spark's defaults, a batch of documents takes tens of megabytes and is held in memory several times.
    """
    if spark.conf.get(ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_KEY, ARROW_BATCH_BYTES)


def _iter_with_memory_release(batches: Iterator) -> Iterator:
    """Yield batches, releasing unused Arrow memory after each one.

    Workers are reused across tasks, so Arrow's memory pool would otherwise retain its peak allocation.
    """
    for batch in batches:
        yield batch
        pa.default_memory_pool().release_unused()

"""Diff two full product dumps, for sources that do not provide a change feed.

Values are hashed to 64 bits on read, so only codes and hashes are shuffled. Every step uses map-side
partial aggregation, so heavily skewed codes need no special handling.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    collect_set,
    lit,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)

from pantrylake import schemas
from pantrylake.operators.joins import lookup_join
from pantrylake.operators.lineage import materialize_table
from pantrylake.sources.datasets import read_product_dump

_COMPARED_COLUMNS = [name for name in schemas.RAW_PRODUCTS if name != "code"]


def compare_dumps(spark: SparkSession, old_path: str, new_path: str) -> DataFrame:
    """Read two Parquet dumps and compare them with `find_changed_codes`."""
    return find_changed_codes(
        read_product_dump(spark, old_path), read_product_dump(spark, new_path)
    )


def find_changed_codes(old_dump: DataFrame, new_dump: DataFrame) -> DataFrame:
    """Return each code (including null) whose records differ, with `change`, `old_records` and `new_records`.

    Row order is ignored, but duplicate counts are compared. For codes in both dumps, `changed_columns`
    lists the columns whose distinct values differ.
    """
    old_count = col("old_records")
    new_count = col("new_records")
    count_aggs = [F.sum(name).alias(name) for name in ("old_records", "new_records")]
    hashed = _hash_records(old_dump, is_new=False).union(
        _hash_records(new_dump, is_new=True)
    )
    records = materialize_table(
        hashed.groupBy("code", *_COMPARED_COLUMNS).agg(*count_aggs)
    )
    codes = records.groupBy("code").agg(
        *count_aggs, bool_or(old_count != new_count).alias("differs")
    )
    codes = materialize_table(codes.filter("differs"))

    modified = lookup_join(
        records,
        codes.filter((old_count > 0) & (new_count > 0)),
        "code",
        "left_semi",
        match_nulls=True,
    )
    values = modified.unpivot(
        ["code", old_count, new_count], _COMPARED_COLUMNS, "column", "value"
    ).groupBy("code", "column", "value")
    unmatched_values = values.agg(*count_aggs).filter(
        (old_count == 0) | (new_count == 0)
    )
    column_diffs = unmatched_values.groupBy("code").agg(
        sort_array(collect_set("column")).alias("columns")
    )

    change_type = (
        when(old_count == 0, "added")
        .when(new_count == 0, "removed")
        .otherwise("changed")
    )
    changed_columns = when(
        change_type == "changed", coalesce("columns", array())
    ).alias("changed_columns")
    diff = lookup_join(codes, column_diffs, "code", "left", match_nulls=True)
    return diff.select(
        "code", change_type.alias("change"), old_count, new_count, changed_columns
    )


def _hash_records(dump: DataFrame, is_new: bool) -> DataFrame:
    """Hash each compared column as JSON to distinguish null, [] and [null], since Spark's hashes skip nulls."""
    hashes = [xxhash64(to_json(struct(name))).alias(name) for name in _COMPARED_COLUMNS]
    counts = {"old_records": lit(int(not is_new)), "new_records": lit(int(is_new))}
    return dump.select("code", *hashes).withColumns(counts)

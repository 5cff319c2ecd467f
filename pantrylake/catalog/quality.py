"""Data quality checks on raw product records: column profiling, staging outcomes and barcode validation."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    coalesce,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    struct,
    when,
)
from pyspark.sql.types import ArrayType, StringType, StructField

from pantrylake import schemas
from pantrylake.functions.barcodes import barcode_status, standard_code
from pantrylake.functions.names import get_main_names
from pantrylake.functions.tags import distinct_tags, first_tag
from pantrylake.functions.text import is_blank, trim_spaces
from pantrylake.operators.joins import lookup_join

# Outcomes for records that are dropped during staging.
DROPPED_OUTCOMES = ("no_code", "no_name_list", "empty_name_list", "no_main_name")


def profile_columns(products: DataFrame) -> DataFrame:
    """Compute null, empty and populated counts and the maximum length of each raw column in a single pass."""
    profiles = [
        _profile_column(field)
        for field in products.select(*schemas.RAW_PRODUCTS).schema
    ]
    return products.agg(array(*profiles).alias("profiles")).select(inline("profiles"))


def with_staging_outcome(products: DataFrame) -> DataFrame:
    """Add an `outcome` column with the first reason a record gets no product key, or 'keyed' if it gets one."""
    names = get_main_names("product_name")
    return products.withColumn(
        "outcome",
        when(col("code").isNull(), "no_code")
        .when(col("product_name").isNull(), "no_name_list")
        .when(array_size("product_name") == 0, "empty_name_list")
        .when(array_size(names) == 0, "no_main_name")
        .when(is_blank("brands"), "no_brand")
        .when(array_size(array_compact(names)) == 0, "no_name_text")
        .otherwise("keyed"),
    )


def get_dropped_records(products: DataFrame) -> DataFrame:
    """Return the records dropped during staging, with all original columns and their `outcome`."""
    return with_staging_outcome(products).filter(col("outcome").isin(*DROPPED_OUTCOMES))


def summarize_staging_outcomes(products: DataFrame) -> DataFrame:
    """Return the record count, staged row count and share of all records for each outcome present in the data."""
    staged_row_count = when(col("outcome").isin(*DROPPED_OUTCOMES), 0).otherwise(
        array_size(get_main_names("product_name"))
    )
    return (
        with_staging_outcome(products)
        .groupBy("outcome")
        .agg(count("*").alias("records"), F.sum(staged_row_count).alias("staged_rows"))
        .withColumn(
            "share", col("records") / F.sum("records").over(Window.partitionBy())
        )
    )


def validate_barcodes(products: DataFrame) -> DataFrame:
    """Return each code's status and, if valid, its 14-digit form and the number of codes that normalize to it."""
    codes = (
        products.filter(col("code").isNotNull())
        .groupBy("code")
        .agg(count("*").alias("records"))
    )
    is_valid = col("status") == "valid"
    # Window partitions stay small: a number has at most four valid formats, and each invalid code has its own partition.
    code_window = Window.partitionBy("status", coalesce("standard_code", "code"))
    return (
        codes.withColumn("status", barcode_status("code"))
        .withColumn("standard_code", when(is_valid, standard_code("code")))
        .withColumn("spellings", when(is_valid, count("*").over(code_window)))
    )


def count_errors_by_food_group(staged: DataFrame) -> DataFrame:
    """Return the count and share of rows with each error tag within each main food group."""
    rows = staged.select(
        first_tag("food_groups_tags").alias("food_group"), "data_quality_errors_tags"
    )
    group_sizes = rows.groupBy("food_group").agg(count("*").alias("group_rows"))
    error_counts = (
        rows.withColumn("error_tag", explode(distinct_tags("data_quality_errors_tags")))
        .groupBy("food_group", "error_tag")
        .agg(count("*").alias("error_rows"))
    )
    joined = lookup_join(error_counts, group_sizes, "food_group", match_nulls=True)
    return joined.withColumn("share", col("error_rows") / col("group_rows"))


def _profile_column(field: StructField) -> Column:
    value = col(field.name)
    if isinstance(field.dataType, ArrayType):
        length = array_size(value)
        is_empty = array_size(value) == 0
    elif isinstance(field.dataType, StringType):
        length = F.length(value)
        is_empty = trim_spaces(value) == ""
    else:
        length, is_empty = lit(None), lit(False)
    return struct(
        lit(field.name).alias("column_name"),
        count_if(value.isNull()).alias("null_rows"),
        count_if(is_empty).alias("empty_rows"),
        (count(value) - count_if(is_empty)).alias("filled_rows"),
        F.max(length.cast("long")).alias("max_length"),
    )

"""Stage raw product records as one row per record and main name, with quality flags and a product key.

Every step is row-level and preserves its input columns, so the same code stages both the dump and
the change feed, and column pruning limits each query to the columns it uses.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, isnotnull, posexplode

from pantrylake.functions.measures import zero_if_null
from pantrylake.functions.names import MAIN_LANGUAGE, logical_key, get_main_names
from pantrylake.functions.text import is_blank, normalize
from pantrylake.operators.numbering import assign_dense_ids
from pantrylake.sources.datasets import read_table

PRODUCT_KEY = "logical_product_key"

BARCODE_COLUMNS = (
    "brands",
    "normalized_brand",
    "barcode",
    "normalized_product_name",
    "data_quality_errors_tags",
    "has_quality_errors",
    "quality_error_count",
    "food_groups_tags",
    "ingredients_original_tags",
    "nutriments",
    "nutriscore",
    "product_name",
    "is_groupable",
    PRODUCT_KEY,
)


def drop_unidentified(products: DataFrame) -> DataFrame:
    """Drop records with a null code or a null name list. Empty codes are kept."""
    return products.filter(col("code").isNotNull() & col("product_name").isNotNull())


def extract_main_names(products: DataFrame) -> DataFrame:
    """Explode main names into rows with `main_product_name` and `name_no`, dropping records that have none."""
    entries = products.select("*", posexplode("product_name").alias("_place", "_entry"))
    main_name_ordinal = array_size(
        get_main_names(F.slice("product_name", 1, col("_place") + 1))
    )
    main_entries = entries.filter(col("_entry.lang") == MAIN_LANGUAGE)
    with_names = main_entries.withColumns(
        {"name_no": main_name_ordinal, "main_product_name": col("_entry.text")}
    )
    return with_names.drop("_place", "_entry")


def normalize_identity(rows: DataFrame) -> DataFrame:
    """Add the normalized brand and main name used for matching."""
    return rows.withColumns(
        {
            "normalized_brand": normalize("brands"),
            "normalized_product_name": normalize("main_product_name"),
        }
    )


def flag_quality(rows: DataFrame) -> DataFrame:
    """Add `has_quality_errors` (true for any non-null error list, even an empty one) and `quality_error_count`."""
    errors = col("data_quality_errors_tags")
    return rows.withColumns(
        {
            "has_quality_errors": errors.isNotNull(),
            "quality_error_count": zero_if_null(array_size(errors)).cast("long"),
        }
    )


def flag_groupable(rows: DataFrame) -> DataFrame:
    """Add `is_groupable`: true for a non-blank brand and a non-empty name list, regardless of the name text."""
    return rows.withColumn(
        "is_groupable",
        ~is_blank("brands") & (zero_if_null(array_size("product_name")) > 0),
    )


def build_logical_key(rows: DataFrame) -> DataFrame:
    """Add the logical product key, which is null unless the row is groupable and has a non-null main name."""
    has_key = col("is_groupable") & isnotnull("main_product_name")
    return rows.withColumn(
        PRODUCT_KEY, logical_key(has_key, "normalized_brand", "normalized_product_name")
    )


def staged_rows(products: DataFrame) -> DataFrame:
    """Apply all staging steps and rename `code` to `barcode` and `nutriscore_score` to `nutriscore`.

    Duplicates are preserved.
    """
    return (
        products.transform(drop_unidentified)
        .transform(extract_main_names)
        .transform(normalize_identity)
        .transform(flag_quality)
        .transform(flag_groupable)
        .transform(build_logical_key)
        .withColumnsRenamed({"code": "barcode", "nutriscore_score": "nutriscore"})
    )


def read_staged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and stage a dataset's products, without assigning record IDs."""
    return staged_rows(read_table(spark, data_dir, "products"))


def keyed(staged: DataFrame) -> DataFrame:
    """Return the staged rows with a non-null logical product key."""
    return staged.filter(col(PRODUCT_KEY).isNotNull())


def with_record_ids(staged: DataFrame, *columns: str) -> DataFrame:
    """Select the given columns and prepend a consecutive `record_id` starting at 1."""
    return assign_dense_ids(staged.select(*columns), "record_id")


def stage_barcodes(products: DataFrame) -> DataFrame:
    """Build the barcode-level staging table."""
    return with_record_ids(staged_rows(products), *BARCODE_COLUMNS)

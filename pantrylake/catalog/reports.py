"""Summary reports on duplicates, missing data and scores. All rates use the total staged row count as denominator."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_size, col, count, count_if, desc

from pantrylake.catalog.logical import (
    duplicate_groups,
    group_products,
    count_distinct_scores,
)
from pantrylake.catalog.staging import PRODUCT_KEY
from pantrylake.functions.measures import percentage
from pantrylake.functions.text import is_blank
from pantrylake.operators.ranking import top_rows

REPORT_ROW_LIMIT = 20


def count_barcode_rows(staged: DataFrame) -> DataFrame:
    """Count the staged rows."""
    return staged.agg(count("*").alias("barcode_rows"))


def count_duplicate_groups(products: DataFrame) -> DataFrame:
    """Count the logical products with more than one staged row."""
    return duplicate_groups(products).agg(count("*").alias("duplicate_groups"))


def compute_missing_brand_rate(staged: DataFrame) -> DataFrame:
    """Return the count and percentage of rows with a null or blank brand."""
    return staged.agg(*_missing_brand_metrics())


def compute_quality_error_rate(staged: DataFrame) -> DataFrame:
    """Return the count and percentage of rows with a non-null error list in the source."""
    return staged.agg(*_quality_error_metrics())


def compute_empty_name_rate(staged: DataFrame) -> DataFrame:
    """Return the count and percentage of rows with an empty name list. A nonzero count means staging was bypassed."""
    return staged.agg(*_empty_name_metrics())


def compute_barcode_rates(staged: DataFrame) -> DataFrame:
    """Compute the staged row count and all three rates in a single pass."""
    return staged.agg(
        count("*").alias("barcode_rows"),
        *_missing_brand_metrics(),
        *_quality_error_metrics(),
        *_empty_name_metrics()
    )


def summarize_catalog(staged: DataFrame, products: DataFrame) -> DataFrame:
    """Combine the five single-row reports into one summary row."""
    rates = compute_barcode_rates(staged)
    duplicate_group_count = (
        count_duplicate_groups(products).scalar().alias("duplicate_groups")
    )
    return rates.select("barcode_rows", duplicate_group_count, *rates.columns[1:])


def top_duplicate_groups(products: DataFrame, k: int = REPORT_ROW_LIMIT) -> DataFrame:
    """Return the `k` largest duplicate groups in order, with their rank in `place`. Ties break by ascending key."""
    top_groups = top_rows(
        duplicate_groups(products), [desc("barcode_count"), PRODUCT_KEY], k
    )
    return top_groups.select(
        "canonical_brand", "canonical_product_name", "barcode_count", "place"
    )


def nutriscore_variants(staged: DataFrame, k: int = REPORT_ROW_LIMIT) -> DataFrame:
    """Return the `k` duplicate groups with the most distinct scores, with their rank in `place`.

    Ties break by descending group size, then by ascending key.
    """
    groups = duplicate_groups(group_products(staged, count_distinct_scores()))
    report = groups.select(PRODUCT_KEY, "barcode_count", "nutriscore_variants")
    return top_rows(
        report, [desc("nutriscore_variants"), desc("barcode_count"), PRODUCT_KEY], k
    )


def _missing_brand_metrics() -> list[Column]:
    return _rate_metrics(
        is_blank("brands"), "missing_brands_rows", "missing_percentage"
    )


def _quality_error_metrics() -> list[Column]:
    return _rate_metrics(
        col("has_quality_errors"),
        "rows_with_quality_errors",
        "percentage_quality_errors",
    )


def _empty_name_metrics() -> list[Column]:
    return _rate_metrics(
        array_size("product_name") == 0,
        "empty_product_name_rows",
        "empty_product_name_percent",
    )


def _rate_metrics(
    condition: Column, count_alias: str, percentage_alias: str
) -> list[Column]:
    match_count = count_if(condition)
    return [
        match_count.alias(count_alias),
        percentage(match_count, count("*")).alias(percentage_alias),
    ]

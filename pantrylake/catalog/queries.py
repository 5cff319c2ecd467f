"""Product catalogue queries. Each takes a SparkSession and a dataset directory, and returns a DataFrame."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last

from pantrylake import tables
from pantrylake.catalog import (
    brands,
    clusters,
    consolidation,
    edits,
    key_audit,
    logical,
    markets,
    quality,
    reports,
    staging,
)
from pantrylake.catalog.staging import PRODUCT_KEY, read_staged
from pantrylake.operators import numbering
from pantrylake.sources.datasets import read_table
from pantrylake.sources.store import Store


def drop_unidentified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the code, brand and names of records that have both a code and a name list."""
    return staging.drop_unidentified(read_table(spark, data_dir, "products")).select(
        "code", "brands", "product_name"
    )


def extract_main_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per main name, with the record's code and the name's position among its main names."""
    main_names = staging.extract_main_names(read_table(spark, data_dir, "products"))
    return main_names.select("code", "name_no", "main_product_name")


def normalize_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the normalized brand and main name of each staged row."""
    return read_staged(spark, data_dir).select(
        "barcode", "normalized_brand", "normalized_product_name"
    )


def flag_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag records that have an error list from the source, and count their errors."""
    flagged = staging.flag_quality(read_table(spark, data_dir, "products"))
    return flagged.select("code", "has_quality_errors", "quality_error_count")


def flag_groupable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag records that have the brand and name list required for grouping."""
    return staging.flag_groupable(read_table(spark, data_dir, "products")).select(
        "code", "brands", "is_groupable"
    )


def build_logical_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each staged row's product key and the columns it is derived from."""
    identity_cols = [
        "brands",
        "main_product_name",
        "normalized_brand",
        "normalized_product_name",
        "is_groupable",
    ]
    return read_staged(spark, data_dir).select("barcode", *identity_cols, PRODUCT_KEY)


def assign_dense_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number staged rows by barcode, name, brand and score, so the ids are independent of the file layout."""
    sort_cols = ["barcode", "normalized_product_name", "brands", "nutriscore"]
    rows = read_staged(spark, data_dir).select(*sort_cols)
    return numbering.assign_dense_ids(
        rows, "row_no", order=[asc_nulls_last(name) for name in sort_cols]
    )


def stage_barcodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the barcode-level staging table with record ids, quality flags and product keys."""
    return staging.stage_barcodes(read_table(spark, data_dir, "products"))


def logical_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group barcode records into logical products by normalized brand and name, and assign ids."""
    return logical.logical_products(read_staged(spark, data_dir))


def product_barcode_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each keyed barcode record to its logical product."""
    barcodes = staging.with_record_ids(
        read_staged(spark, data_dir), "barcode", PRODUCT_KEY
    )
    return logical.product_barcode_mapping(
        barcodes, logical.assign_product_ids(barcodes)
    )


def barcode_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count staged rows."""
    return reports.count_barcode_rows(read_staged(spark, data_dir))


def duplicate_group_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count logical products with more than one staged row."""
    return reports.count_duplicate_groups(
        logical.group_products(read_staged(spark, data_dir))
    )


def missing_brand_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and percentage of staged rows without a brand."""
    return reports.compute_missing_brand_rate(read_staged(spark, data_dir))


def quality_error_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and percentage of staged rows with an error list."""
    return reports.compute_quality_error_rate(read_staged(spark, data_dir))


def empty_name_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and percentage of staged rows with an empty name list."""
    return reports.compute_empty_name_rate(read_staged(spark, data_dir))


def catalog_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a one-row summary of staged rows, duplicate groups, and missing brand, error and empty name rates."""
    staged = read_staged(spark, data_dir)
    return reports.summarize_catalog(staged, logical.group_products(staged))


def top_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 products by barcode count."""
    return reports.top_duplicate_groups(
        logical.group_products(read_staged(spark, data_dir))
    ).drop("place")


def nutriscore_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 duplicate groups by number of distinct nutrition scores."""
    return reports.nutriscore_variants(read_staged(spark, data_dir)).drop("place")


def group_size_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count logical products by group size, showing how much the key deduplicates the catalogue."""
    return key_audit.compute_group_size_distribution(
        logical.group_products(read_staged(spark, data_dir))
    )


def compare_identity_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare five product key designs by their group, duplicate and score conflict counts."""
    return key_audit.compare_identity_keys(read_staged(spark, data_dir))


def identity_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find barcodes that map to multiple products, and key collisions between different (brand, name) pairs."""
    return key_audit.find_identity_conflicts(read_staged(spark, data_dir))


def key_accuracy_on_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the key's precision and recall against the labels of reviewed barcode pairs."""
    return key_audit.evaluate_key_accuracy(
        read_table(spark, data_dir, "reviewed_pairs"), read_staged(spark, data_dir)
    )


def sample_groups_for_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic, weighted sample of up to 50 duplicate groups from each of four size strata."""
    return key_audit.sample_groups(logical.group_products(read_staged(spark, data_dir)))


def group_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure score and ingredient consistency within each duplicate group."""
    return consolidation.compute_group_consistency(read_staged(spark, data_dir))


def golden_product_records(
    spark: SparkSession, data_dir: str, store_root: str | None = None
) -> DataFrame:
    """Publish one consolidated record per logical product, and return the stored table."""
    records = consolidation.build_golden_records(read_staged(spark, data_dir))
    return Store(spark, store_root).publish(tables.GOLDEN_RECORDS, records)


def product_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster logical products by shared barcodes."""
    return clusters.cluster_products(read_staged(spark, data_dir))


def profile_raw_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the eight raw product columns for nulls, empty values and maximum length."""
    return quality.profile_columns(read_table(spark, data_dir, "products"))


def staging_losses(
    spark: SparkSession, data_dir: str, store_root: str | None = None
) -> DataFrame:
    """Quarantine records dropped during staging, and summarize the staging outcomes of all records."""
    products = read_table(spark, data_dir, "products")
    Store(spark, store_root).publish(
        tables.DROPPED_PRODUCTS, quality.get_dropped_records(products)
    )
    return quality.summarize_staging_outcomes(products)


def validate_barcodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each code and identify valid codes that differ only in leading zeros."""
    return quality.validate_barcodes(read_table(spark, data_dir, "products"))


def quality_errors_by_food_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rate of each data quality error per main food group."""
    return quality.count_errors_by_food_group(read_staged(spark, data_dir))


def brand_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product, duplicate and error counts and the mean nutrition score per brand."""
    return brands.build_brand_scorecard(read_staged(spark, data_dir))


def brand_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find brands that get different keys due to accents, punctuation or spaces, and suggest a preferred spelling."""
    return brands.find_spelling_variants(read_staged(spark, data_dir))


def similar_names_within_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match product names within each brand to find likely typos."""
    return brands.find_similar_names(read_staged(spark, data_dir))


def brand_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group brands into families by their co-occurrence in records."""
    return brands.find_brand_families(read_staged(spark, data_dir))


def display_names_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve English and French display names, with fallbacks, for each record with a code."""
    return markets.resolve_display_names(read_table(spark, data_dir, "products"))


def approx_catalog_cardinalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct barcode, product, brand and ingredient counts per country and overall."""
    return markets.estimate_cardinalities(read_staged(spark, data_dir))


def food_group_country_cube(
    spark: SparkSession, data_dir: str, store_root: str | None = None
) -> DataFrame:
    """Publish row counts, product counts and mean scores by food group and country, and return the stored cube."""
    cube = markets.food_group_country_cube(read_staged(spark, data_dir))
    return Store(spark, store_root).publish(tables.COUNTRY_CUBE, cube)


def barcode_identity_history(
    spark: SparkSession, data_dir: str, store_root: str | None = None
) -> DataFrame:
    """Publish the SCD Type 2 product history of each edited barcode, and return the stored table."""
    history = edits.build_identity_history(read_table(spark, data_dir, "product_edits"))
    return Store(spark, store_root).publish(tables.IDENTITY_HISTORY, history)

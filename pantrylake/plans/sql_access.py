"""Expose the built catalog as named tables for Spark SQL queries."""

from pyspark.sql import DataFrame

from pantrylake import tables
from pantrylake.operators.joins import task_count
from pantrylake.plans.extract import RAW_TABLES
from pantrylake.plans.transform import DERIVED_TABLES, require_consistent_build
from pantrylake.session import unless_set
from pantrylake.sources.store import Store

# Read counts from the Parquet footers. Only the DataSource V2 Parquet reader supports aggregate pushdown.
_AGGREGATE_PUSHDOWN_SETTINGS = {
    "spark.sql.parquet.aggregatePushdown": "true",
    "spark.sql.sources.useV1SourceList": "avro,csv,json,kafka,orc,text",
}

# Both aggregations produce nearly one row per match, so repartition first, sized by the match count.
# Records without a logical product are partitioned by their record id instead.
_RECIPE_REACH_SQL = """
WITH recipes AS (SELECT DISTINCT id AS recipe_id FROM raw_layer.recipes WHERE id IS NOT NULL),
listed AS (SELECT recipe_id, count(*) AS tags FROM staging_layer.recipe_ingredients GROUP BY recipe_id),
matched AS (
    SELECT /*+ REPARTITION({tasks}, record_id) */ recipe_id, record_id FROM analytical_layer.ingredient_tag_match),
records AS (SELECT recipe_id, record_id, count(*) AS matches FROM matched GROUP BY ALL),
owners AS (
    SELECT record_id, logical_product_id, barcode_count > 1 AS is_duplicate
    FROM analytical_layer.product_barcode_mapping
    LEFT JOIN analytical_layer.logical_products USING (logical_product_id)),
described AS (
    SELECT /*+ REPARTITION({tasks}, recipe_id, owner) */
           recipe_id, coalesce(logical_product_id, record_id) AS owner, logical_product_id IS NOT NULL AS is_product,
           is_duplicate, matches, nutriscore
    FROM records JOIN staging_layer.barcodes USING (record_id) LEFT JOIN owners USING (record_id)),
products AS (
    SELECT recipe_id, owner, is_product, is_duplicate, sum(matches) AS matches, count(*) AS records,
           sum(nutriscore) AS score_sum, count(nutriscore) AS scores
    FROM described GROUP BY ALL),
reach AS (
    SELECT recipe_id, sum(matches) AS matches, sum(records) AS records, count_if(is_product) AS products,
           count_if(is_duplicate) AS duplicates, try_divide(sum(score_sum), sum(scores)) AS mean_score
    FROM products GROUP BY recipe_id)
SELECT recipe_id, coalesce(tags, 0) AS ingredient_rows, coalesce(matches, 0) AS match_rows,
       coalesce(records, 0) AS matched_records, coalesce(products, 0) AS product_count,
       coalesce(duplicates, 0) AS duplicate_groups, mean_score
FROM recipes LEFT JOIN listed USING (recipe_id) LEFT JOIN reach USING (recipe_id)
"""


def register_layers(store: Store) -> list[str]:
    """Register all eight tables of a built store for SQL access. If any is missing, nothing is registered."""
    store.require(*RAW_TABLES, *DERIVED_TABLES)
    require_consistent_build(store)
    return [store.register(table) for table in (*RAW_TABLES, *DERIVED_TABLES)]


def recipe_reach(store: Store) -> DataFrame:
    """Count each recipe's matches, matched records and logical products with a SQL query across the layers."""
    register_layers(store)
    with unless_set(store.spark, _AGGREGATE_PUSHDOWN_SETTINGS):
        num_partitions = task_count(
            store.spark, store.read(tables.INGREDIENT_MATCHES).count()
        )
    return store.spark.sql(_RECIPE_REACH_SQL.format(tasks=num_partitions))

"""DuckDB reference queries that compute each streaming job's expected output from the complete feeds."""

from pantrylake.functions.sql import (
    logical_products_sql,
    staged_rows_sql,
    recipe_ingredients_sql,
)

_WITH_EDITS = f"""
WITH edits AS (
    SELECT *, timezone('UTC', edited_at)::DATE AS edit_day,
           row_number() OVER (PARTITION BY code ORDER BY edited_at DESC, edit_id DESC) = 1 AS is_latest
    FROM (SELECT DISTINCT ON (edit_id) * FROM product_edits)),
staged AS ({staged_rows_sql("(FROM edits WHERE edit_kind = 'upsert')")})"""

STREAM_STAGE_EDITS = f"""{_WITH_EDITS}
SELECT edit_id, name_no, edited_at, barcode, normalized_brand, normalized_product_name, is_groupable,
       logical_product_key, has_quality_errors, quality_error_count, nutriscore
FROM staged"""

STREAM_LOGICAL_PRODUCTS = f"""{_WITH_EDITS}
SELECT logical_product_key, canonical_brand, canonical_product_name, barcode_count, nutriscore_variants
FROM ({logical_products_sql("(FROM staged WHERE is_latest)")})"""

STREAM_DAILY_QUALITY = f"""{_WITH_EDITS}
SELECT edit_day, count(*) FILTER (on_time) AS staged_rows,
       count(*) FILTER (on_time AND NOT is_groupable) AS missing_brand_rows,
       count(*) FILTER (on_time AND has_quality_errors) AS flagged_rows,
       count(*) FILTER (on_time AND quality_error_count > 0) AS error_rows, count(*) FILTER (NOT on_time) AS late_rows
FROM (SELECT *, received_at <= edited_at + INTERVAL 48 HOURS AS on_time FROM staged) GROUP BY edit_day"""

STREAM_RECIPE_MATCHES = f"""{_WITH_EDITS}
SELECT edit_id, recipe_id, barcode, count(DISTINCT normalized_ingredient) AS shared
FROM (SELECT edit_id, barcode, unnest(ingredient_set) AS normalized_ingredient FROM staged)
JOIN ({recipe_ingredients_sql("recipes")}) USING (normalized_ingredient) WHERE recipe_id IS NOT NULL GROUP BY 1, 2, 3"""

STREAM_TRENDING_INGREDIENTS = f"""{_WITH_EDITS},
counted AS (
    SELECT edit_day - back::INT AS window_start, normalized_ingredient, count(*) AS frequency
    FROM (SELECT *, unnest(range(7)) AS back FROM staged), unnest(ingredient_list) AS listed(normalized_ingredient)
    WHERE normalized_ingredient IS NOT NULL GROUP BY 1, 2)
SELECT window_start, (row_number() OVER best_first)::INT AS place, normalized_ingredient, frequency FROM counted
WINDOW best_first AS (PARTITION BY window_start ORDER BY frequency DESC, normalized_ingredient) QUALIFY place <= 20"""

STREAM_UNKNOWN_BARCODES = """
SELECT listing_id, store, barcode, seen_at,
       min(edited_at) FILTER (edit_kind = 'upsert' AND edited_at BETWEEN seen_at AND seen_at + INTERVAL 336 HOURS)
       AS added_at
FROM (FROM store_listings ANTI JOIN products ON ltrim(code, '0') = ltrim(barcode, '0'))
LEFT JOIN product_edits ON ltrim(code, '0') = ltrim(barcode, '0')
WHERE ltrim(barcode, '0') <> '' GROUP BY listing_id, store, barcode, seen_at"""

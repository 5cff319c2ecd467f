"""DuckDB reference queries over the input tables, giving each batch job's expected output on a new store."""

from pantrylake.catalog.sql import (
    CATALOG_SUMMARY,
    NUTRISCORE_VARIANTS,
    TOP_DUPLICATE_GROUPS,
)
from pantrylake.functions.sql import (
    WITH_CATALOG,
    logical_products_sql,
    staged_rows_sql,
    recipe_tags_sql,
)
from pantrylake.ingredients.sql import RECIPE_INGREDIENTS, TOP_INGREDIENTS
from pantrylake.schemas import RAW_PRODUCTS

_RAW_COLUMNS = ", ".join(RAW_PRODUCTS)

LOAD_PRODUCTS = f"SELECT {_RAW_COLUMNS} FROM products"

PUBLISH_TABLE = RECIPE_INGREDIENTS

LOAD_AUDIT = """
SELECT 'raw_layer.products' AS metric, count(*) AS row_count FROM products
UNION ALL SELECT 'raw_layer.recipes', count(*) FROM recipes"""

TRANSFORM_LAYERS = f"""{WITH_CATALOG}
SELECT 'staging_layer.barcodes' AS metric, count(*) AS row_count FROM staged
UNION ALL SELECT 'analytical_layer.logical_products', count(*) FROM logical
UNION ALL SELECT 'analytical_layer.product_barcode_mapping', count(*) FROM keyed
UNION ALL SELECT 'staging_layer.recipe_ingredients', count(*) FROM curated
UNION ALL SELECT 'staging_layer.product_ingredient_mapping', count(*) FROM occurrences
UNION ALL SELECT 'analytical_layer.ingredient_tag_match', count(*)
          FROM curated JOIN occurrences USING (normalized_ingredient)
UNION ALL SELECT 'duplicate_groups', count(*) FILTER (barcode_count > 1) FROM logical"""

TRANSFORM_AUDIT = TRANSFORM_LAYERS

ANALYSIS_REPORTS = f"""{WITH_CATALOG},
summary AS ({CATALOG_SUMMARY}),
lines(report, line_no, label, detail, row_count, variants, percentage) AS (
    SELECT 'barcode_rows', 1, NULL, NULL, barcode_rows, NULL, NULL FROM summary
    UNION ALL SELECT 'duplicate_groups', 1, NULL, NULL, duplicate_groups, NULL, NULL FROM summary
    UNION ALL SELECT 'missing_brands', 1, NULL, NULL, missing_brands_rows, NULL, missing_percentage FROM summary
    UNION ALL SELECT 'quality_errors', 1, NULL, NULL, rows_with_quality_errors, NULL, percentage_quality_errors
              FROM summary
    UNION ALL SELECT 'empty_names', 1, NULL, NULL, empty_product_name_rows, NULL, empty_product_name_percent
              FROM summary
    UNION ALL SELECT 'top_duplicate_groups', row_number() OVER (), *, NULL, NULL FROM ({TOP_DUPLICATE_GROUPS})
    UNION ALL SELECT 'nutriscore_variants', row_number() OVER (), logical_product_key, NULL, barcode_count,
                     nutriscore_variants, NULL
              FROM ({NUTRISCORE_VARIANTS})
    UNION ALL SELECT 'top_ingredients', row_number() OVER (), normalized_ingredient, NULL, frequency, NULL, NULL
              FROM ({TOP_INGREDIENTS})
    UNION ALL SELECT 'unmatched_ingredients', row_number() OVER (ORDER BY item), item, NULL, NULL, NULL, NULL
              FROM (SELECT normalized_ingredient AS item FROM curated
                    EXCEPT SELECT normalized_ingredient FROM occurrences))
FROM lines"""

QUERY_LAYERS_BY_NAME = f"""{WITH_CATALOG},
matched AS (
    SELECT recipe_id, record_no, logical_product_key, nutriscore, count(*) AS matches
    FROM curated JOIN (SELECT row_no AS record_no, logical_product_key, nutriscore, unnest(ingredient_list) AS item
                       FROM staged) ON item = normalized_ingredient
    GROUP BY ALL)
SELECT id AS recipe_id, (SELECT count(*) FROM curated WHERE curated.recipe_id = id) AS ingredient_rows,
       coalesce(sum(matches), 0)::BIGINT AS match_rows, count(record_no) AS matched_records,
       count(DISTINCT logical_product_key) AS product_count,
       count(DISTINCT logical_product_key) FILTER (barcode_count > 1) AS duplicate_groups, avg(nutriscore) AS mean_score
FROM (SELECT DISTINCT id FROM recipes WHERE id IS NOT NULL) LEFT JOIN matched ON matched.recipe_id = id
LEFT JOIN logical USING (logical_product_key) GROUP BY id"""

SPLIT_DUMP_BY_COUNTRY = """
SELECT country, count(*) AS records, count(DISTINCT code) AS barcodes
FROM products LEFT JOIN unnest(list_distinct([tag FOR tag IN countries_tags IF tag <> ''])) AS tags(country) ON true
GROUP BY country"""

MERGE_PRODUCT_EDITS = f"""
WITH latest AS (
    FROM product_edits QUALIFY row_number() OVER (PARTITION BY code ORDER BY edited_at DESC, edit_id DESC) = 1),
effective AS (FROM latest ANTI JOIN products ON products.code = latest.code AND last_modified > edited_at)
SELECT {_RAW_COLUMNS}, edited_at AS last_modified, edit_id FROM effective WHERE edit_kind = 'upsert'
UNION ALL SELECT {_RAW_COLUMNS}, last_modified, NULL FROM products ANTI JOIN effective USING (code)"""

REFRESH_LOGICAL_PRODUCTS = f"""{WITH_CATALOG},
restaged AS ({staged_rows_sql(f"({MERGE_PRODUCT_EDITS})")})
SELECT logical_product_key,
       coalesce(was.logical_product_id, row_number() OVER (ORDER BY was.logical_product_id, logical_product_key))
       AS logical_product_id,
       coalesce(now.canonical_brand, was.canonical_brand) AS canonical_brand,
       coalesce(now.canonical_product_name, was.canonical_product_name) AS canonical_product_name,
       coalesce(was.barcode_count, 0) AS old_count, coalesce(now.barcode_count, 0) AS new_count,
       CASE WHEN old_count = 0 THEN 'added' WHEN new_count = 0 THEN 'removed'
            WHEN old_count = new_count AND was.canonical_brand = now.canonical_brand
                 AND was.canonical_product_name = now.canonical_product_name THEN 'unchanged'
            ELSE 'changed' END AS change
FROM logical was FULL JOIN ({logical_products_sql("restaged")}) now USING (logical_product_key)"""

UNNUMBERED_PROPAGATED_RECORDS = f"""{WITH_CATALOG},
restaged AS MATERIALIZED ({staged_rows_sql(f"({MERGE_PRODUCT_EDITS})")}),
matched AS (
    SELECT tags.row_no, count(*) AS matches
    FROM (SELECT row_no, unnest(ingredient_list) AS item FROM restaged) tags
    JOIN curated ON item = normalized_ingredient GROUP BY tags.row_no)
SELECT barcode, logical_product_key, barcode_count, coalesce(len(ingredient_list), 0) AS ingredient_rows,
       coalesce(matches, 0) AS match_rows
FROM restaged LEFT JOIN ({logical_products_sql("restaged")}) USING (logical_product_key) LEFT JOIN matched USING (row_no)"""

INGEST_RECIPE_FILES = """
WITH cut AS (
    SELECT *, [nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')
               FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,"]*),', 1)] AS fields
    FROM recipe_csv_lines WHERE line_no > 1),
judged AS (
    SELECT file_name, line_no,
           CASE WHEN coalesce(line_text, '') = '' THEN 'blank'
                WHEN NOT regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^,"]*),)+') THEN 'bad_quoting'
                WHEN len(fields) <> 4 THEN 'wrong_field_count'
                WHEN regexp_full_match(fields[1], '[0-9]+') AND try_cast(fields[1] AS BIGINT) >= 0 THEN 'ok'
                ELSE 'bad_id' END AS status,
           if(status = 'ok', fields, NULL) AS recipe
    FROM cut)
SELECT file_name, line_no, status, recipe[1]::BIGINT AS id, recipe[2] AS name, recipe[3] AS url,
       recipe[4] AS ingredients
FROM judged"""

UPSERT_RECIPES = f"""
WITH winners AS (
    SELECT id, name, url, ingredients FROM ({INGEST_RECIPE_FILES}) WHERE status = 'ok'
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY file_name DESC, line_no DESC) = 1),
merged AS (
    SELECT *, 'kept' AS origin FROM community_recipes ANTI JOIN winners USING (id)
    UNION ALL SELECT *, 'updated' FROM winners SEMI JOIN community_recipes USING (id)
    UNION ALL SELECT *, 'inserted' FROM winners ANTI JOIN community_recipes USING (id))
SELECT *, coalesce(len({recipe_tags_sql("ingredients")}), 0) AS ingredient_rows FROM merged"""

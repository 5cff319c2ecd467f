"""DuckDB reference SQL for the product queries. Record IDs are omitted because their order is unspecified."""

from pantrylake.functions.sql import (
    WITH_CATALOG,
    edit_distance_sql,
    fold_text_sql,
    main_names_sql,
    percentage,
)

DROP_UNIDENTIFIED = "SELECT code, brands, product_name FROM products WHERE NOT (code IS NULL OR product_name IS NULL)"

EXTRACT_MAIN_NAMES = (
    f"SELECT code, name_no, main_product_name FROM ({main_names_sql('products')})"
)

NORMALIZE_IDENTITY = f"{WITH_CATALOG} SELECT barcode, normalized_brand, normalized_product_name FROM staged"

FLAG_QUALITY = """
SELECT code, data_quality_errors_tags IS NOT NULL AS has_quality_errors,
       coalesce(len(data_quality_errors_tags), 0) AS quality_error_count
FROM products"""

FLAG_GROUPABLE = """
SELECT code, brands, coalesce(trim(brands) <> '' AND len(product_name) > 0, false) AS is_groupable FROM products"""

BUILD_LOGICAL_KEY = f"""{WITH_CATALOG}
SELECT barcode, brands, main_product_name, normalized_brand, normalized_product_name, is_groupable, logical_product_key
FROM staged"""

ASSIGN_DENSE_IDS = f"""{WITH_CATALOG}
SELECT row_number() OVER (ORDER BY barcode, normalized_product_name, brands, nutriscore) AS row_no,
       barcode, normalized_product_name, brands, nutriscore
FROM staged"""

UNNUMBERED_BARCODES = f"""{WITH_CATALOG}
SELECT brands, normalized_brand, barcode, normalized_product_name, data_quality_errors_tags, has_quality_errors,
       quality_error_count, food_groups_tags, ingredients_original_tags, nutriments, nutriscore, product_name,
       is_groupable, logical_product_key
FROM staged"""

LOGICAL_PRODUCTS = f"""{WITH_CATALOG}
SELECT logical_product_id, logical_product_key, canonical_brand, canonical_product_name, barcode_count FROM logical"""

UNNUMBERED_BARCODE_MAPPING = f"""{WITH_CATALOG}
SELECT barcode, dense_rank() OVER (ORDER BY logical_product_key) AS logical_product_id FROM keyed"""

CATALOG_SUMMARY = f"""{WITH_CATALOG}
SELECT count(*) AS barcode_rows, (SELECT count(*) FILTER (barcode_count > 1) FROM logical) AS duplicate_groups,
       count(*) FILTER (NOT is_groupable) AS missing_brands_rows,
       {percentage("NOT is_groupable")} AS missing_percentage,
       count(*) FILTER (has_quality_errors) AS rows_with_quality_errors,
       {percentage("has_quality_errors")} AS percentage_quality_errors,
       count(*) FILTER (len(product_name) = 0) AS empty_product_name_rows,
       {percentage("len(product_name) = 0")} AS empty_product_name_percent
FROM staged"""

BARCODE_ROW_COUNT = f"SELECT barcode_rows FROM ({CATALOG_SUMMARY})"
DUPLICATE_GROUP_COUNT = f"SELECT duplicate_groups FROM ({CATALOG_SUMMARY})"
MISSING_BRAND_RATE = (
    f"SELECT missing_brands_rows, missing_percentage FROM ({CATALOG_SUMMARY})"
)
QUALITY_ERROR_RATE = f"SELECT rows_with_quality_errors, percentage_quality_errors FROM ({CATALOG_SUMMARY})"
EMPTY_NAME_RATE = f"SELECT empty_product_name_rows, empty_product_name_percent FROM ({CATALOG_SUMMARY})"

TOP_DUPLICATE_GROUPS = f"""{WITH_CATALOG}
SELECT canonical_brand, canonical_product_name, barcode_count FROM logical
WHERE barcode_count > 1 ORDER BY barcode_count DESC, logical_product_key LIMIT 20"""

NUTRISCORE_VARIANTS = f"""{WITH_CATALOG}
SELECT logical_product_key, barcode_count, nutriscore_variants FROM logical
WHERE barcode_count > 1 ORDER BY nutriscore_variants DESC, barcode_count DESC, logical_product_key LIMIT 20"""

GROUP_SIZE_DISTRIBUTION = f"""{WITH_CATALOG}
SELECT *, sum(staged_rows) OVER (ORDER BY barcode_count) / sum(staged_rows) OVER () AS cumulative_share
FROM (SELECT barcode_count, count(*) AS product_count, sum(barcode_count)::BIGINT AS staged_rows
      FROM logical GROUP BY barcode_count)"""

COMPARE_IDENTITY_KEYS = f"""{WITH_CATALOG},
identities(design, parts, nutriscore) AS (
    SELECT 'raw_brand_name', [brands, main_product_name], nutriscore FROM keyed
    UNION ALL SELECT 'brand_name', [logical_product_key], nutriscore FROM keyed
    UNION ALL SELECT 'brand_name_quantity', [logical_product_key, lower(trim(quantity))], nutriscore FROM keyed
    UNION ALL SELECT 'name_only', [normalized_product_name], nutriscore FROM keyed
    UNION ALL SELECT 'folded_brand_name', [{fold_text_sql("brands")}, {fold_text_sql("main_product_name")}], nutriscore FROM keyed),
sizes AS (SELECT design, count(*) AS size, count(DISTINCT nutriscore) AS scores FROM identities GROUP BY design, parts)
SELECT design, count(size) AS group_count, count(*) FILTER (size > 1) AS duplicate_groups,
       coalesce(max(size), 0) AS largest_group, count(*) FILTER (scores > 1) AS score_conflicts
FROM unnest(['raw_brand_name', 'brand_name', 'brand_name_quantity', 'name_only', 'folded_brand_name']) AS d(design)
LEFT JOIN sizes USING (design) GROUP BY design"""

IDENTITY_CONFLICTS = f"""{WITH_CATALOG}
FROM (SELECT 'barcode' AS conflict, barcode AS subject, count(DISTINCT logical_product_key) AS variants,
             count(*) AS staged_rows
      FROM keyed GROUP BY barcode
      UNION ALL
      SELECT 'key', logical_product_key, count(DISTINCT [normalized_brand, normalized_product_name]), count(*)
      FROM keyed GROUP BY logical_product_key)
WHERE variants > 1"""

KEY_ACCURACY_ON_REVIEWS = f"""{WITH_CATALOG},
key_lists AS (SELECT barcode, list(logical_product_key) AS keys FROM keyed GROUP BY barcode),
answers AS (
    SELECT same_product AS truth, coalesce(list_has_any(a.keys, b.keys), false) AS said
    FROM reviewed_pairs LEFT JOIN key_lists a ON a.barcode = code_a LEFT JOIN key_lists b ON b.barcode = code_b)
SELECT count(*) FILTER (said AND truth) AS true_positives, count(*) FILTER (said AND NOT truth) AS false_positives,
       count(*) FILTER (NOT said AND truth) AS false_negatives,
       count(*) FILTER (NOT said AND NOT truth) AS true_negatives,
       true_positives / nullif(true_positives + false_positives, 0) AS key_precision,
       true_positives / nullif(true_positives + false_negatives, 0) AS key_recall
FROM answers"""

GROUP_CONSISTENCY = f"""{WITH_CATALOG},
agreeing AS (
    SELECT logical_product_key, count(DISTINCT barcode) AS distinct_barcodes, min(nutriscore) AS min_score,
           list(ingredient_set) FILTER (len(ingredient_set) > 0) AS lists
    FROM keyed GROUP BY logical_product_key)
SELECT logical_product_key, barcode_count, distinct_barcodes, min_score, worst_score AS max_score,
       coalesce(len(lists), 0) AS listed_rows, coalesce(len(ingredient_set), 0) AS any_ingredients,
       coalesce(len(list_reduce(lists, lambda one, other: list_intersect(one, other))), 0) AS shared_ingredients,
       shared_ingredients / nullif(any_ingredients, 0) AS agreement
FROM logical JOIN agreeing USING (logical_product_key) WHERE barcode_count > 1"""

GOLDEN_PRODUCT_RECORDS = f"""{WITH_CATALOG},
voted AS (
    SELECT *, count(*) OVER (PARTITION BY logical_product_key, trim(brands)) AS brand_votes,
           count(*) OVER (PARTITION BY logical_product_key, trim(main_product_name)) AS name_votes,
           count(*) FILTER (len(ingredient_set) > 0) OVER (PARTITION BY logical_product_key) AS listed_rows
    FROM keyed),
majority AS (
    SELECT logical_product_key, ingredient FROM voted, unnest(ingredient_set) AS listed(ingredient)
    GROUP BY logical_product_key, ingredient HAVING 2 * count(*) > max(listed_rows)),
records AS (
    SELECT logical_product_key, first(trim(brands) ORDER BY brand_votes DESC, trim(brands)) AS display_brand,
           first(trim(main_product_name) ORDER BY name_votes DESC, trim(main_product_name)) AS display_name,
           any_value(nutriscore ORDER BY last_modified DESC NULLS LAST, nutriscore) AS nutriscore,
           list_sort(list(DISTINCT barcode)) AS barcodes
    FROM voted GROUP BY logical_product_key)
SELECT rank() OVER (ORDER BY logical_product_key) AS logical_product_id, records.*,
       coalesce(listed, []) AS ingredients
FROM records LEFT JOIN (SELECT logical_product_key, list_sort(list(ingredient)) AS listed FROM majority GROUP BY 1)
USING (logical_product_key)"""

PRODUCT_CLUSTERS = f"""{WITH_CATALOG},
uses AS (SELECT DISTINCT logical_product_key AS node, nullif(ltrim(barcode, '0'), '') AS number FROM keyed),
links AS (SELECT DISTINCT a.node, b.node AS neighbour FROM uses a JOIN uses b USING (number)),
reached(node, origin) AS (
    SELECT node, min(coalesce(neighbour, node)) FROM uses LEFT JOIN links USING (node) GROUP BY node
    UNION SELECT neighbour, origin FROM reached JOIN links USING (node))
SELECT logical_product_key, cluster_key, count(*) OVER cluster AS cluster_products,
       (sum(barcode_count) OVER cluster)::BIGINT AS cluster_rows
FROM logical JOIN (SELECT node, min(origin) AS cluster_key FROM reached GROUP BY node) ON node = logical_product_key
WINDOW cluster AS (PARTITION BY cluster_key)"""

PROFILE_RAW_PRODUCTS = " UNION ALL ".join(
    f"""
    SELECT '{column}' AS column_name, count(*) - count({column}) AS null_rows, count(*) FILTER ({empty_condition}) AS empty_rows,
           count({column}) - empty_rows AS filled_rows, max({length_expr})::BIGINT AS max_length
    FROM products"""
    for column, empty_condition, length_expr in [
        ("brands", "trim(brands) = ''", "length(brands)"),
        ("code", "trim(code) = ''", "length(code)"),
        (
            "data_quality_errors_tags",
            "len(data_quality_errors_tags) = 0",
            "len(data_quality_errors_tags)",
        ),
        ("food_groups_tags", "len(food_groups_tags) = 0", "len(food_groups_tags)"),
        (
            "ingredients_original_tags",
            "len(ingredients_original_tags) = 0",
            "len(ingredients_original_tags)",
        ),
        ("nutriments", "len(nutriments) = 0", "len(nutriments)"),
        ("nutriscore_score", "false", "NULL"),
        ("product_name", "len(product_name) = 0", "len(product_name)"),
    ]
)

STAGING_LOSSES = """
WITH judged AS (
    SELECT [entry.text FOR entry IN product_name IF entry.lang = 'main'] AS mains, code,
           CASE WHEN code IS NULL THEN 'no_code' WHEN product_name IS NULL THEN 'no_name_list'
                WHEN len(product_name) = 0 THEN 'empty_name_list' WHEN len(mains) = 0 THEN 'no_main_name'
                WHEN coalesce(trim(brands), '') = '' THEN 'no_brand' WHEN list_count(mains) = 0 THEN 'no_name_text'
                ELSE 'keyed' END AS outcome
    FROM products)
SELECT outcome, count(*) AS records, coalesce(sum(len(mains)) FILTER (code IS NOT NULL), 0)::BIGINT AS staged_rows,
       count(*) / (SELECT count(*) FROM products) AS share
FROM judged GROUP BY outcome"""

VALIDATE_BARCODES = """
WITH judged AS (
    SELECT code, count(*) AS records,
           CASE WHEN NOT regexp_full_match(code, '[0-9]+') THEN 'not_digits'
                WHEN length(code) NOT IN (8, 12, 13, 14) THEN 'bad_length'
                WHEN list_sum([code[-back]::INT * (3 - back % 2 * 2) FOR back IN range(1, length(code) + 1)]) % 10 > 0
                THEN 'bad_check_digit' ELSE 'valid' END AS status,
           if(status = 'valid', lpad(code, 14, '0'), NULL) AS standard_code
    FROM products WHERE code IS NOT NULL GROUP BY code)
SELECT *, nullif(count(standard_code) OVER (PARTITION BY standard_code), 0) AS spellings FROM judged"""

QUALITY_ERRORS_BY_FOOD_GROUP = f"""{WITH_CATALOG}
SELECT main_group AS food_group, error_tag, count(*) AS error_rows, group_rows, count(*) / group_rows AS share
FROM (SELECT *, count(*) OVER (PARTITION BY main_group) AS group_rows FROM staged),
     unnest(list_distinct(data_quality_errors_tags)) AS errors(error_tag)
GROUP BY main_group, error_tag, group_rows"""

BRAND_SCORECARD = f"""{WITH_CATALOG}
SELECT nullif(normalized_brand, '') AS normalized_brand, count(*) AS staged_rows, count(DISTINCT barcode) AS barcodes,
       count(DISTINCT logical_product_key) AS product_count,
       count(DISTINCT logical_product_key) FILTER (copies > 1) AS duplicate_groups,
       count(*) FILTER (quality_error_count > 0) AS rows_with_errors, avg(nutriscore) AS mean_score
FROM (SELECT *, count(*) OVER (PARTITION BY normalized_brand, logical_product_key) AS copies FROM staged)
GROUP BY 1"""

BRAND_SPELLING_VARIANTS = f"""{WITH_CATALOG}
SELECT *, first(normalized_brand) OVER (form ORDER BY staged_rows DESC, normalized_brand) AS preferred_brand
FROM (SELECT normalized_brand, {fold_text_sql("normalized_brand")} AS folded_brand, count(*) AS staged_rows
      FROM staged GROUP BY normalized_brand)
WHERE folded_brand <> '' WINDOW form AS (PARTITION BY folded_brand) QUALIFY count(*) OVER form > 1"""

SIMILAR_NAMES_WITHIN_BRAND = f"""{WITH_CATALOG},
names AS (SELECT DISTINCT normalized_brand, normalized_product_name AS name FROM keyed WHERE length(name) >= 8),
pairs AS MATERIALIZED (
    SELECT normalized_brand, a.name AS name_a, b.name AS name_b FROM names a JOIN names b USING (normalized_brand)
    WHERE a.name < b.name AND abs(length(a.name) - length(b.name)) <= 2)
SELECT *, {edit_distance_sql("name_a", "name_b")} AS distance FROM pairs WHERE distance <= 2"""

BRAND_FAMILIES = f"""{WITH_CATALOG},
mentions AS (
    SELECT row_no, lower(trim(piece)) AS brand
    FROM staged, unnest(split(brands, ',')) AS pieces(piece) WHERE brand <> ''),
links AS (SELECT DISTINCT a.brand, b.brand AS neighbour FROM mentions a JOIN mentions b USING (row_no)),
reached(brand, origin) AS (
    SELECT brand, min(neighbour) FROM links GROUP BY brand
    UNION SELECT neighbour, origin FROM reached JOIN links USING (brand)),
members AS (SELECT brand, min(origin) AS family FROM reached GROUP BY brand)
FROM members JOIN (
    SELECT family, count(DISTINCT brand) AS family_brands, count(DISTINCT row_no) AS family_rows
    FROM members JOIN mentions USING (brand) GROUP BY family) USING (family)"""

DISPLAY_NAMES_BY_LANGUAGE = """
WITH wanted AS (
    SELECT code, unnest(['en', 'fr']) AS wanted_lang,
           [entry FOR entry IN product_name IF entry.lang IS NOT NULL AND trim(entry.text) <> ''] AS usable
    FROM products WHERE code IS NOT NULL),
ranked AS (
    SELECT *, ([entry FOR entry IN usable IF entry.lang = wanted_lang]
               || [entry FOR entry IN usable IF entry.lang = 'main'] || usable)[1] AS chosen
    FROM wanted)
SELECT code AS barcode, wanted_lang, trim(chosen.text) AS display_name, chosen.lang AS source_lang FROM ranked"""

EXACT_CATALOG_CARDINALITIES = f"""{WITH_CATALOG}
SELECT country, count(DISTINCT row_no) AS staged_rows, count(DISTINCT barcode) AS barcodes,
       count(DISTINCT logical_product_key) AS product_count,
       count(DISTINCT nullif(normalized_brand, '')) AS brand_count,
       coalesce(list_unique(flatten(list(ingredient_set))), 0) AS ingredient_count
FROM staged LEFT JOIN unnest(list_distinct(countries_tags)) AS countries(country) ON true
GROUP BY ROLLUP (country) HAVING country IS NOT NULL OR grouping(country) = 1"""

FOOD_GROUP_COUNTRY_CUBE = f"""{WITH_CATALOG},
tagged AS (
    SELECT row_no, food_group, country FROM staged,
           unnest(coalesce(nullif(list_distinct(food_groups_tags), []), [NULL])) AS food_groups(food_group),
           unnest(coalesce(nullif(list_distinct(countries_tags), []), [NULL])) AS countries(country)),
cells AS (
    SELECT ['both', 'food_group', 'country', 'all'][grouping(food_group, country) + 1] AS grain,
           food_group, country, row_no
    FROM tagged GROUP BY row_no, CUBE (food_group, country))
SELECT grain, food_group, country, count(*) AS staged_rows, count(DISTINCT logical_product_key) AS product_count,
       count(*) FILTER (NOT is_groupable) AS missing_brand_rows, avg(nutriscore) AS mean_score
FROM cells JOIN staged USING (row_no) GROUP BY grain, food_group, country"""

BARCODE_IDENTITY_HISTORY = """
WITH states AS (
    SELECT DISTINCT edit_id, edited_at, code AS barcode, edit_kind <> 'upsert' AS is_deleted,
           if(is_deleted, NULL, nullif(lower(trim(brands)), '') || '_'
              || lower(trim([entry.text FOR entry IN product_name IF entry.lang = 'main'][1]))) AS logical_product_key
    FROM product_edits),
compared AS (
    SELECT *, is_deleted IS DISTINCT FROM lag(is_deleted) OVER in_order
              OR logical_product_key IS DISTINCT FROM lag(logical_product_key) OVER in_order AS is_change
    FROM states WINDOW in_order AS (PARTITION BY barcode ORDER BY edited_at, edit_id)),
versioned AS (
    SELECT *, count(*) FILTER (is_change) OVER (PARTITION BY barcode ORDER BY edited_at, edit_id) AS version_no
    FROM compared)
SELECT barcode, version_no, is_deleted, logical_product_key, min(edited_at) AS valid_from,
       lead(min(edited_at)) OVER (PARTITION BY barcode ORDER BY version_no) AS valid_to, count(*) AS edits
FROM versioned GROUP BY barcode, version_no, is_deleted, logical_product_key"""

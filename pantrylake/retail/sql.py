"""DuckDB SQL equivalents of the store listing queries."""

from pantrylake.functions.sql import WITH_CATALOG

_WITH_LINKS = f"""{WITH_CATALOG},
numbers AS (
    SELECT nullif(ltrim(barcode, '0'), '') AS number, list_sort(list(DISTINCT logical_product_key)) AS keys
    FROM keyed GROUP BY 1),
linked AS (
    SELECT DISTINCT listing_id, store, price_cents, seen_at,
           CASE WHEN keys IS NOT NULL THEN 'barcode' WHEN barcode_count > 0 THEN 'name' ELSE 'none' END AS linked_by,
           coalesce(keys[1], logical.logical_product_key) AS logical_product_key,
           coalesce(len(keys), sign(barcode_count), 0) AS candidates
    FROM store_listings LEFT JOIN numbers ON number = ltrim(barcode, '0')
    LEFT JOIN logical ON logical.logical_product_key = nullif(lower(trim(brand)), '') || '_' || lower(trim(title)))"""

LINK_STORE_LISTINGS = f"{_WITH_LINKS} SELECT listing_id, store, linked_by, logical_product_key, candidates FROM linked"

_WITH_PRICES = f"""{_WITH_LINKS},
latest AS (
    FROM linked WHERE logical_product_key IS NOT NULL AND price_cents > 0
    QUALIFY row_number() OVER (PARTITION BY logical_product_key, store ORDER BY seen_at DESC, listing_id DESC) = 1)"""

STORE_PRICE_COMPARISON = f"""{_WITH_PRICES}
SELECT logical_product_key, count(*) AS stores, min(price_cents) AS min_cents, median(price_cents) AS median_cents,
       max(price_cents) AS max_cents, first(store ORDER BY price_cents, store) AS cheapest_store
FROM latest GROUP BY logical_product_key"""

RECIPE_SHOPPING_BASKETS = f"""{_WITH_PRICES},
offers AS (
    SELECT normalized_ingredient, store, logical_product_key, price_cents
    FROM latest JOIN (SELECT logical_product_key, unnest(ingredient_set) AS normalized_ingredient FROM logical)
    USING (logical_product_key)
    QUALIFY row_number() OVER (
        PARTITION BY normalized_ingredient, store ORDER BY price_cents, logical_product_key) = 1),
wanted AS (
    SELECT DISTINCT recipe_id, normalized_ingredient FROM community
    WHERE recipe_id IS NOT NULL AND normalized_ingredient <> ''),
chosen AS (
    SELECT recipe_id, store, sum(price_cents)::BIGINT AS basket_cents
    FROM wanted JOIN offers USING (normalized_ingredient) GROUP BY recipe_id, store
    QUALIFY row_number() OVER (PARTITION BY recipe_id ORDER BY count(*) DESC, basket_cents, store) = 1)
SELECT recipe_id, normalized_ingredient, store, logical_product_key, price_cents, basket_cents
FROM wanted LEFT JOIN chosen USING (recipe_id) LEFT JOIN offers USING (normalized_ingredient, store)"""

"""DuckDB SQL fragments for the row-level rules, shared by each package's `sql` module.

Those modules are reference implementations written for clarity rather than scale. Jobs never run
them; the tests use them to verify the Spark results.
"""


def staged_rows_sql(source_table: str) -> str:
    """Build a query that stages a table of product records. `row_no` distinguishes duplicate rows."""
    return f"""
    SELECT *, row_number() OVER () AS row_no, code AS barcode, nutriscore_score AS nutriscore,
           lower(trim(brands)) AS normalized_brand, lower(trim(main_product_name)) AS normalized_product_name,
           coalesce(normalized_brand <> '', false) AS is_groupable,
           nullif(normalized_brand, '') || '_' || normalized_product_name AS logical_product_key,
           data_quality_errors_tags IS NOT NULL AS has_quality_errors,
           coalesce(len(data_quality_errors_tags), 0) AS quality_error_count,
           [replace(tag, 'en:', '') FOR tag IN ingredients_original_tags] AS ingredient_list,
           list_distinct([item FOR item IN ingredient_list IF item <> '']) AS ingredient_set,
           [tag FOR tag IN food_groups_tags IF tag IS NOT NULL][1] AS main_group
    FROM ({main_names_sql(source_table)}) WHERE code IS NOT NULL"""


def main_names_sql(source_table: str) -> str:
    """Build a query that returns one row per record and main name."""
    return f"""
    SELECT * EXCLUDE (mains), unnest(mains) AS main_product_name, generate_subscripts(mains, 1)::INT AS name_no
    FROM (SELECT *, [entry.text FOR entry IN product_name IF entry.lang = 'main'] AS mains FROM {source_table})"""


def logical_products_sql(staged_table: str) -> str:
    """Build a query that aggregates staged rows into logical products, with their worst score and ingredient set."""
    return f"""
    SELECT rank() OVER (ORDER BY logical_product_key) AS logical_product_id, logical_product_key,
           count(*) AS barcode_count, count(DISTINCT nutriscore) AS nutriscore_variants, max(nutriscore) AS worst_score,
           min(brands) AS canonical_brand, min(normalized_product_name) AS canonical_product_name,
           list_distinct(flatten(list(ingredient_set))) AS ingredient_set
    FROM {staged_table} GROUP BY logical_product_key HAVING logical_product_key IS NOT NULL"""


def recipe_tags_sql(text: str) -> str:
    """Build an expression that parses a recipe's ingredient text into a list of tags."""
    return f"""[trim(piece) FOR piece IN split(translate({text}, '[]"', ''), ',') IF trim(piece) <> '']"""


def recipe_ingredients_sql(source_table: str) -> str:
    """Build a query that explodes recipes into ingredient rows. `row_no` identifies the source recipe row."""
    return f"""
    SELECT row_no, id AS recipe_id, name AS recipe_name, url AS recipe_url, ingredient_tag,
           replace(ingredient_tag, 'en:', '') AS normalized_ingredient
    FROM (SELECT *, row_number() OVER () AS row_no FROM {source_table}),
         unnest({recipe_tags_sql("ingredients")}) AS pieces(ingredient_tag)"""


def fold_text_sql(text: str) -> str:
    """Build an expression that lowercases text, strips accents and keeps only letters and digits."""
    return (
        rf"regexp_replace(strip_accents(lower({text})), '[^\p{{L}}\p{{Nd}}]', '', 'g')"
    )


def edit_distance_sql(left: str, right: str) -> str:
    """Build an expression for the Levenshtein distance in code points.

    DuckDB counts bytes, so multibyte characters are first mapped to single-byte control characters.
    """
    multibyte_chars = rf"array_to_string(list_distinct(regexp_extract_all({left} || {right}, '[^\x00-\x7f]')), '')"
    control_chars = "array_to_string([chr(code::INT) FOR code IN range(1, 32) IF code NOT IN (9, 10, 13)], '')"
    return f"levenshtein(translate({left}, {multibyte_chars}, {control_chars}), translate({right}, {multibyte_chars}, {control_chars}))::INT"


def percentage(condition: str) -> str:
    """Build an aggregate for the percentage of rows matching `condition`, rounded to two decimal places."""
    return f"round(100::DOUBLE * count(*) FILTER ({condition}) / nullif(count(*), 0) * 100) / 100"


# Shared WITH clause defining the CTEs that most queries need.
WITH_CATALOG = f"""
WITH RECURSIVE staged AS ({staged_rows_sql("products")}),
keyed AS (FROM staged WHERE logical_product_key IS NOT NULL),
logical AS ({logical_products_sql("staged")}),
occurrences AS (SELECT barcode, logical_product_key, unnest(ingredient_list) AS normalized_ingredient FROM staged),
community AS ({recipe_ingredients_sql("community_recipes")}),
curated AS ({recipe_ingredients_sql("recipes")})"""

"""DuckDB reference SQL for the ingredient queries. Record ids are omitted because their order is unspecified."""

from pantrylake.functions.sql import WITH_CATALOG, edit_distance_sql

_WITH_SETS = f"""{WITH_CATALOG},
wanted AS (SELECT DISTINCT normalized_ingredient FROM community WHERE normalized_ingredient <> ''),
held AS (SELECT *, len(ingredient_set) AS size, unnest(ingredient_set) AS normalized_ingredient FROM logical),
baskets AS (SELECT row_no, unnest(ingredient_set) AS item FROM staged),
alike AS (
    SELECT a.logical_product_key AS key_a, b.logical_product_key AS key_b, a.worst_score - b.worst_score AS score_gain,
           count(*) / (a.size + b.size - count(*)) AS similarity
    FROM held a JOIN held b USING (normalized_ingredient) WHERE a.size >= 5 AND b.size >= 5
    GROUP BY key_a, key_b, score_gain, a.size, b.size)"""

RECIPE_INGREDIENTS = f"{WITH_CATALOG} SELECT * EXCLUDE (row_no) FROM community"

UNNUMBERED_PRODUCT_INGREDIENTS = (
    f"{WITH_CATALOG} SELECT barcode, normalized_ingredient FROM occurrences"
)

UNNUMBERED_INGREDIENT_MATCHES = f"""{WITH_CATALOG}
SELECT recipe_id, recipe_name, recipe_url, normalized_ingredient, barcode, normalized_ingredient AS product_ingredient
FROM curated JOIN occurrences USING (normalized_ingredient)"""

TOP_INGREDIENTS = f"""{WITH_CATALOG}
SELECT normalized_ingredient, count(*) AS frequency FROM occurrences
GROUP BY 1 ORDER BY 2 DESC, 1 NULLS LAST LIMIT 20"""

UNMATCHED_INGREDIENTS = f"""{WITH_CATALOG}
SELECT normalized_ingredient FROM community EXCEPT SELECT normalized_ingredient FROM occurrences ORDER BY 1"""

INGREDIENT_MATCH_VOLUME = f"""{WITH_CATALOG}
SELECT normalized_ingredient, recipe_occurrences, count(barcode) AS product_occurrences,
       recipe_occurrences * count(barcode) AS match_rows, count(DISTINCT logical_product_key) AS product_count
FROM (SELECT normalized_ingredient, count(*) AS recipe_occurrences FROM community GROUP BY 1)
LEFT JOIN occurrences USING (normalized_ingredient) GROUP BY 1, 2"""

RECIPE_COVERAGE = f"""{WITH_CATALOG},
needed AS (
    SELECT DISTINCT recipe_id, normalized_ingredient AS item,
           EXISTS (FROM occurrences o WHERE o.normalized_ingredient = c.normalized_ingredient) AS is_matched
    FROM community c WHERE normalized_ingredient <> '')
SELECT id AS recipe_id, count(item) AS ingredient_count, count(*) FILTER (is_matched) AS matched_count,
       matched_count / nullif(ingredient_count, 0) AS coverage,
       coalesce(list(item ORDER BY item) FILTER (NOT is_matched), []) AS missing
FROM (SELECT DISTINCT id FROM community_recipes WHERE id IS NOT NULL) LEFT JOIN needed ON id = recipe_id GROUP BY id"""

TOP_PRODUCTS_PER_RECIPE = f"""{_WITH_SETS},
needed AS (
    SELECT recipe_id, normalized_ingredient, count(*) OVER (PARTITION BY recipe_id) AS recipe_size FROM curated
    WHERE recipe_id IS NOT NULL AND normalized_ingredient <> '' GROUP BY 1, 2),
scored AS (
    SELECT recipe_id, logical_product_key, count(*) AS shared, shared / (recipe_size + size - shared) AS similarity
    FROM needed JOIN held USING (normalized_ingredient) GROUP BY recipe_id, logical_product_key, recipe_size, size)
SELECT recipe_id, (row_number() OVER best_first)::INT AS place, logical_product_key, shared, similarity FROM scored
WINDOW best_first AS (PARTITION BY recipe_id ORDER BY similarity DESC, logical_product_key) QUALIFY place <= 10"""

BEST_SCORED_PRODUCTS_PER_INGREDIENT = f"""{_WITH_SETS}
SELECT normalized_ingredient, (row_number() OVER best_first)::INT AS place, logical_product_key, worst_score,
       barcode_count
FROM wanted JOIN held USING (normalized_ingredient) WHERE worst_score IS NOT NULL
WINDOW best_first AS (PARTITION BY normalized_ingredient ORDER BY worst_score, barcode_count DESC, logical_product_key)
QUALIFY place <= 5"""

SUGGEST_TAGS_FOR_UNMATCHED = f"""{WITH_CATALOG},
unmatched AS (SELECT normalized_ingredient FROM community EXCEPT SELECT normalized_ingredient FROM occurrences),
known AS (SELECT normalized_ingredient AS suggestion, count(*) AS frequency FROM occurrences GROUP BY 1),
pairs AS MATERIALIZED (
    FROM unmatched JOIN known ON suggestion <> '' AND abs(length(normalized_ingredient) - length(suggestion)) <= 2
    WHERE levenshtein(normalized_ingredient, suggestion) <= 8),
nearest AS (
    SELECT normalized_ingredient, suggestion, {edit_distance_sql("normalized_ingredient", "suggestion")} AS distance,
           frequency
    FROM pairs WHERE distance <= 2
    QUALIFY row_number() OVER (PARTITION BY normalized_ingredient ORDER BY distance, frequency DESC, suggestion) = 1)
FROM unmatched LEFT JOIN nearest USING (normalized_ingredient)"""

RECIPE_TAG_DEFECTS = rf"""{WITH_CATALOG},
checked AS (
    SELECT recipe_id, ingredient_tag, count(*) AS occurrences,
           NOT regexp_matches(ingredient_tag, '^[a-z][a-z]:') AS no_prefix,
           contains(ingredient_tag[2:], 'en:') AS inner_prefix, ingredient_tag = 'en:' AS prefix_only,
           regexp_matches(ingredient_tag, '[\p{{Zs}}\t\n\r]') AS white_space,
           regexp_matches(ingredient_tag, '[A-Z]') AS upper_case, count(*) > count(DISTINCT row_no) AS repeated
    FROM community GROUP BY recipe_id, ingredient_tag)
SELECT recipe_id, ingredient_tag, defect, occurrences FROM checked
UNPIVOT (applies FOR defect IN (no_prefix, inner_prefix, prefix_only, white_space, upper_case, repeated))
WHERE applies"""

SEARCH_PRODUCTS_BY_NAME = rf"""{WITH_CATALOG},
names AS (
    SELECT logical_product_key, regexp_extract_all(canonical_product_name, '[\p{{L}}\p{{Nd}}]+') AS words,
           len(words) / avg(len(words)) OVER () AS relative_length, count(*) OVER () AS n
    FROM logical),
postings AS (
    SELECT logical_product_key, relative_length, n, word, count(*) AS tf, count(*) OVER (PARTITION BY word) AS df
    FROM names, unnest(words) AS listed(word) GROUP BY 1, 2, 3, 4),
terms AS (
    SELECT DISTINCT normalized_ingredient,
           unnest(regexp_extract_all(lower(normalized_ingredient), '[\p{{L}}\p{{Nd}}]+')) AS word
    FROM curated),
scored AS (
    SELECT normalized_ingredient, logical_product_key,
           sum(ln(1 + (n - df + 0.5) / (df + 0.5)) * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * relative_length))) AS score
    FROM terms JOIN postings USING (word) GROUP BY 1, 2)
SELECT normalized_ingredient, (row_number() OVER best_first)::INT AS place, logical_product_key, score FROM scored
WINDOW best_first AS (PARTITION BY normalized_ingredient ORDER BY round(score, 6) DESC, logical_product_key)
QUALIFY place <= 5"""

INGREDIENT_ANCESTORS = """
WITH RECURSIVE steps AS (
    SELECT tag AS child, unnest(list_distinct(parents)) AS parent FROM ingredient_taxonomy),
paths(tag, ancestor, visited) AS (
    SELECT child, parent, [parent] FROM steps
    UNION ALL
    SELECT tag, parent, visited || [parent] FROM paths JOIN steps ON child = ancestor WHERE parent NOT IN visited)
SELECT tag, ancestor, min(len(visited))::INT AS distance FROM paths GROUP BY tag, ancestor"""

MATCH_THROUGH_SYNONYMS = f"""{_WITH_SETS},
meanings AS (
    SELECT replace(wording, 'en:', '') AS item,
           first(replace(tag, 'en:', '') ORDER BY wording <> tag, replace(tag, 'en:', '')) AS meaning
    FROM ingredient_taxonomy, unnest(list_concat([tag], synonyms)) AS wordings(wording) GROUP BY 1),
offered AS (SELECT row_no, item, coalesce(meaning, item) AS resolved FROM baskets LEFT JOIN meanings USING (item)),
asked AS (
    SELECT normalized_ingredient, coalesce(meaning, normalized_ingredient) AS resolved
    FROM wanted LEFT JOIN meanings ON item = normalized_ingredient)
SELECT normalized_ingredient, resolved, count(*) FILTER (item = normalized_ingredient) AS direct_rows,
       count(DISTINCT row_no) AS resolved_rows
FROM asked LEFT JOIN offered USING (resolved) GROUP BY 1, 2"""

MATCH_THROUGH_HIERARCHY = f"""{_WITH_SETS},
steps AS (
    SELECT replace(tag, 'en:', '') AS child, replace(unnest(parents), 'en:', '') AS parent FROM ingredient_taxonomy),
covers(ingredient, covered) AS (
    SELECT normalized_ingredient, normalized_ingredient FROM wanted
    UNION SELECT ingredient, child FROM covers JOIN steps ON parent = covered)
SELECT ingredient AS normalized_ingredient, count(DISTINCT covered) AS covered_tags,
       count(logical_product_key) FILTER (covered = ingredient) AS direct_products,
       count(DISTINCT logical_product_key) AS covered_products
FROM covers LEFT JOIN held ON held.normalized_ingredient = covered GROUP BY ingredient"""

INGREDIENT_PAIR_AFFINITY = f"""{_WITH_SETS},
counted AS (SELECT *, count(*) OVER (PARTITION BY item) AS uses FROM baskets)
SELECT a.item AS ingredient_a, b.item AS ingredient_b, count(*) AS together, a.uses AS baskets_a, b.uses AS baskets_b,
       count(*) * (SELECT count(DISTINCT row_no) FROM baskets) / (a.uses * b.uses) AS lift
FROM counted a JOIN counted b ON a.row_no = b.row_no AND a.item < b.item
GROUP BY a.item, b.item, a.uses, b.uses HAVING count(*) >= 10"""

FREQUENT_INGREDIENT_SETS = f"""{_WITH_SETS},
common AS (
    SELECT *, count(DISTINCT row_no) OVER () AS n FROM baskets QUALIFY 100 * count(*) OVER (PARTITION BY item) >= n),
subsets(row_no, n, ingredients) AS (
    SELECT row_no, n, [item] FROM common
    UNION ALL
    SELECT row_no, common.n, ingredients || [item] FROM subsets JOIN common USING (row_no)
    WHERE len(ingredients) < 4 AND item > ingredients[-1])
SELECT ingredients, len(ingredients)::INT AS set_size, count(*) AS baskets, count(*) / n AS support
FROM subsets GROUP BY ingredients, n HAVING count(*) >= 20 AND 100 * count(*) >= n"""

NEAR_DUPLICATE_PRODUCTS = f"""{_WITH_SETS}
SELECT key_a, key_b, similarity FROM alike WHERE key_a < key_b AND similarity >= 0.8::DOUBLE"""

HEALTHIER_ALTERNATIVES = f"""{_WITH_SETS}
SELECT key_a AS logical_product_key, key_b AS alternative_key, similarity, score_gain FROM alike
WHERE score_gain > 0 AND similarity >= 0.6::DOUBLE
QUALIFY row_number() OVER (PARTITION BY key_a ORDER BY similarity DESC, key_b) <= 3"""

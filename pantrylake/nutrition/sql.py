"""DuckDB reference SQL for the nutrient queries."""

from pantrylake.functions.nutrients import MAIN_NUTRIENTS
from pantrylake.functions.sql import WITH_CATALOG

_AMOUNT = "[entry.value FOR entry IN nutriments IF entry.name = {} AND isfinite(entry.value)][1]"

_WITH_AMOUNTS = f"""{WITH_CATALOG},
named AS (SELECT *, unnest(list_distinct([entry.name FOR entry IN nutriments])) AS nutrient FROM staged),
amounts AS (FROM (SELECT *, {_AMOUNT.format("nutrient")} AS amount FROM named) WHERE amount IS NOT NULL)"""

NUTRIENT_FACTS = f"""{WITH_CATALOG}
SELECT barcode, logical_product_key,
       {", ".join(_AMOUNT.format(repr(name)) + " AS " + column for column, name in MAIN_NUTRIENTS.items())}
FROM staged"""

GROUP_NUTRIENT_SPREAD = f"""{_WITH_AMOUNTS}
SELECT logical_product_key, nutrient, count(*) AS amounts, count(DISTINCT amount) AS distinct_amounts,
       min(amount) AS min_amount, median(amount) AS median_amount, max(amount) AS max_amount
FROM amounts WHERE logical_product_key IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 1"""

NUTRIENT_OUTLIERS = f"""{_WITH_AMOUNTS},
quartiles AS (
    SELECT main_group AS food_group, nutrient, list_sort(list(amount))[(count(*) + 3) // 4] AS q1,
           list_sort(list(amount))[(3 * count(*) + 3) // 4] AS q3
    FROM amounts GROUP BY 1, 2)
SELECT barcode, food_group, a.nutrient, amount, q1, q3
FROM amounts a JOIN quartiles q ON main_group IS NOT DISTINCT FROM food_group AND a.nutrient = q.nutrient
WHERE amount < q1 - 3 * (q3 - q1) OR amount > q3 + 3 * (q3 - q1)"""

SORTED_AMOUNTS_BY_FOOD_GROUP = f"""{_WITH_AMOUNTS}
SELECT food_group, nutrient, list_sort(list(amount)) AS amounts
FROM amounts, unnest(list_distinct(food_groups_tags)) AS food_groups(food_group) GROUP BY 1, 2"""

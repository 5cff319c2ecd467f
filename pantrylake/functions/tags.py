"""Column expressions for tag arrays: ingredients, food groups, countries and error tags."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_remove,
    coalesce,
    get,
    lit,
    regexp_replace,
    replace,
    split,
    transform,
)

from pantrylake.functions import ColumnOrName
from pantrylake.functions.text import trim_spaces

DEFAULT_PREFIX = "en:"


def strip_prefix(tag: ColumnOrName) -> Column:
    """Remove every occurrence of 'en:' anywhere in the tag, preserving other prefixes, case and spaces."""
    return replace(tag, lit(DEFAULT_PREFIX), lit(""))


def distinct_tags(tags: ColumnOrName) -> Column:
    """Return the distinct non-null tags, or an empty array for null input."""
    return coalesce(array_distinct(array_compact(tags)), array())


def first_tag(tags: ColumnOrName) -> Column:
    """Return the first non-null tag, or null if there is none."""
    return get(array_compact(tags), 0)


def ingredient_set(tags: ColumnOrName) -> Column:
    """Return the distinct non-null, non-empty ingredients in a product's tags, or an empty array for null input."""
    ingredients = F.filter(
        transform(tags, strip_prefix), lambda ingredient: ingredient != ""
    )
    return coalesce(array_distinct(ingredients), array())


def recipe_tags(text: ColumnOrName) -> Column:
    """Parse a recipe's ingredient text into tags, preserving order and duplicates. Return null for null input.

    The text resembles a JSON array but is often malformed, so it is parsed as plain text: remove
    brackets and double quotes, split on every comma, and drop blank tokens.
    """
    tokens = split(regexp_replace(text, r'[\[\]"]', ""), ",")
    return array_remove(transform(tokens, trim_spaces), "")

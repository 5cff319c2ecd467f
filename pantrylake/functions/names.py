"""Column expressions for multilingual product names and logical product keys."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, concat_ws, get, isnotnull, when

from pantrylake.functions import ColumnOrName
from pantrylake.functions.text import is_blank, normalize

MAIN_LANGUAGE = "main"
KEY_SEPARATOR = "_"


def filter_by_language(names: ColumnOrName, language: Column | str) -> Column:
    """Return the name entries that exactly match `language`, preserving order."""
    return F.filter(names, lambda entry: entry["lang"] == language)


def get_main_names(names: ColumnOrName) -> Column:
    """Return the text of each entry marked as main, including nulls."""
    return filter_by_language(names, MAIN_LANGUAGE)["text"]


def logical_key(
    has_key: Column, normalized_brand: ColumnOrName, normalized_name: ColumnOrName
) -> Column:
    """Return the key '<brand>_<name>' where `has_key` is true, otherwise null.

    The separator is not escaped, so ('a_b', 'c') and ('a', 'b_c') collide. The concatenation is never
    null, which lets Spark simplify a null check on the key to `has_key` and skip normalization.
    """
    return when(has_key, concat_ws(KEY_SEPARATOR, normalized_brand, normalized_name))


def key_of(brand: ColumnOrName, name: ColumnOrName) -> Column:
    """Return the key for a raw brand and name, or null for a blank brand or null name. Empty names are valid."""
    return logical_key(
        ~is_blank(brand) & isnotnull(name), normalize(brand), normalize(name)
    )


def filter_usable_entries(names: ColumnOrName) -> Column:
    """Return the name entries with a non-null language and non-blank text."""
    return F.filter(
        names, lambda entry: entry["lang"].isNotNull() & ~is_blank(entry["text"])
    )


def get_preferred_entry(entries: ColumnOrName, language: Column | str) -> Column:
    """Return the first entry in `language`, falling back to the first main entry, then the first entry overall."""
    return coalesce(
        get(filter_by_language(entries, language), 0),
        get(filter_by_language(entries, MAIN_LANGUAGE), 0),
        get(entries, 0),
    )

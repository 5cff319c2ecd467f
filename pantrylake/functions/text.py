"""Column expressions for trimming, lowercasing, accent folding and tokenizing free text."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    btrim,
    coalesce,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
)
from pyspark.sql.types import StringType

from pantrylake.functions import ColumnOrName

# Unicode space separators (category Zs), which exclude tabs and line breaks.
SPACE_SEPARATORS = "".join(
    map(chr, [0x0020, 0x00A0, 0x1680, *range(0x2000, 0x200B), 0x202F, 0x205F, 0x3000])
)

_LETTERS_AND_DIGITS = r"\p{L}\p{Nd}"


def trim_spaces(text: ColumnOrName) -> Column:
    """Trim leading and trailing space separators. Spark's built-in `trim` does not remove non-breaking spaces."""
    return btrim(text, lit(SPACE_SEPARATORS))


def is_blank(text: ColumnOrName) -> Column:
    """Check whether text is null, empty or contains only space separators. The result is never null."""
    return coalesce(trim_spaces(text) == "", lit(True))


def lower_case(text: ColumnOrName) -> Column:
    """Lowercase each code point independently.

    Spark's `lower` expands a dotted capital I into two code points and chooses the form of sigma by
    its position in the word, so those two letters are mapped first.
    """
    return lower(replace(replace(text, lit("İ"), lit("i")), lit("Σ"), lit("σ")))


def normalize(text: ColumnOrName) -> Column:
    """Trim and lowercase text, preserving accents, punctuation and internal spaces."""
    return lower_case(trim_spaces(text))


def words(text: ColumnOrName) -> Column:
    """Tokenize text into lowercase runs of letters and decimal digits, preserving order and duplicates."""
    return regexp_extract_all(lower_case(text), lit(f"[{_LETTERS_AND_DIGITS}]+"), 0)


def fold(text: ColumnOrName) -> Column:
    """Lowercase, strip accents and keep only letters and digits: 'Café  Olé!' becomes 'cafeole'.

    Spark has no built-in Unicode decomposition, so that step uses an Arrow UDF.
    """
    decomposed = arrow_udf(_normalize_nfd, StringType())(lower_case(text))
    return regexp_replace(decomposed, f"[^{_LETTERS_AND_DIGITS}]+", "")


def _normalize_nfd(texts: pa.Array) -> pa.Array:
    return pc.utf8_normalize(texts, "NFD")

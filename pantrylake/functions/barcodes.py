"""Barcode (GTIN) normalization and validation. Barcodes are kept as strings to preserve leading zeros."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import length, lit, lpad, ltrim, nullif, substring, when

from pantrylake.functions import ColumnOrName, as_column

# The digit counts of GTIN-8, GTIN-12, GTIN-13 and GTIN-14.
VALID_LENGTHS = (8, 12, 13, 14)
STANDARD_LENGTH = max(VALID_LENGTHS)


def barcode_number(code: ColumnOrName) -> Column:
    """Strip leading zeros, since sources pad codes inconsistently. Return null if the result is empty."""
    return nullif(ltrim(code, lit("0")), lit(""))


def standard_code(code: ColumnOrName) -> Column:
    """Left-pad a valid code with zeros to GTIN-14 length."""
    return lpad(code, STANDARD_LENGTH, "0")


def barcode_status(code: ColumnOrName) -> Column:
    """Return 'valid' or the first validation failure: 'not_digits', 'bad_length' or 'bad_check_digit'."""
    code = as_column(code)
    padded = standard_code(code)
    checksum = sum(
        (F.ascii(substring(padded, -position, 1)) - ord("0"))
        * (1 if position % 2 else 3)
        for position in range(1, STANDARD_LENGTH + 1)
    )
    return (
        when(~code.rlike(r"\A[0-9]+\z"), "not_digits")
        .when(~length(code).isin(*VALID_LENGTHS), "bad_length")
        .when(checksum % 10 != 0, "bad_check_digit")
        .otherwise("valid")
    )

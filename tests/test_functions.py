"""Tests for column functions on synthetic values, especially where they differ from Spark's default behaviour."""

import sys
import unicodedata
from datetime import UTC, date, datetime

import pytest
from pyspark.sql.functions import lit

from pantrylake.functions.barcodes import barcode_number, barcode_status
from pantrylake.functions.measures import percentage, utc_day
from pantrylake.functions.names import key_of
from pantrylake.functions.tags import ingredient_set, recipe_tags, strip_prefix
from pantrylake.functions.text import (
    SPACE_SEPARATORS,
    fold,
    lower_case,
    normalize,
    trim_spaces,
    words,
)
from tests.support import collect_rows, create_dataframe


@pytest.mark.parametrize(
    ("rule", "arguments", "expected"),
    [
        (trim_spaces, [" a b  "], "a b"),
        (trim_spaces, ["\ta\n"], "\ta\n"),
        (normalize, [" İ ΟΔΟΣ ÉCLAIR "], "i οδοσ éclair"),
        (fold, ["Café  Olé! ²2"], "cafeole2"),
        (words, ["Crème-brûlée_2, crème"], ["crème", "brûlée", "2", "crème"]),
        (key_of, [" ACME ", "Oat Milk"], "acme_oat milk"),
        (key_of, ["Bolt", " "], "bolt_"),
        (key_of, ["Bolt", None], None),
        (key_of, [" ", "Tea"], None),
        (strip_prefix, ["en:green:tea"], "gretea"),
        (strip_prefix, ["een:n:x"], "en:x"),
        (
            ingredient_set,
            [["en:salt", "salt", "en:", None, "fr:sel"]],
            ["salt", "fr:sel"],
        ),
        (
            recipe_tags,
            ['["en:salt, coarse", "", " en: oats"'],
            ["en:salt", "coarse", "en: oats"],
        ),
        (recipe_tags, ["[]"], []),
        (barcode_status, ["4006381333931"], "valid"),
        (barcode_status, ["96385074"], "valid"),
        (barcode_status, ["4006381333932"], "bad_check_digit"),
        (barcode_status, ["004006381333931"], "bad_length"),
        (barcode_status, ["96385074\n"], "not_digits"),
        (barcode_number, ["00120"], "120"),
        (barcode_number, ["000"], None),
        (percentage, [23, 4000], 0.57),
        (percentage, [41, 4000], 1.02),
        (percentage, [0, 0], None),
        (utc_day, [datetime(2025, 3, 1, 0, 30, tzinfo=UTC)], date(2025, 3, 1)),
        (utc_day, [datetime(1969, 12, 31, 23, 59, tzinfo=UTC)], date(1969, 12, 31)),
    ],
)
def test_column_function_returns_expected_value(spark, rule, arguments, expected):
    assert spark.range(1).select(rule(*map(lit, arguments))).first()[0] == expected


def test_space_separators_match_unicode_zs_category():
    characters = map(chr, range(sys.maxunicode))
    assert set(SPACE_SEPARATORS) == {
        character for character in characters if unicodedata.category(character) == "Zs"
    }


def test_lower_case_maps_each_letter_to_one_code_point_regardless_of_position(spark):
    uppercase = [
        letter for letter in map(chr, range(0x20000)) if letter.lower() != letter
    ]
    words_df = create_dataframe(
        spark, [(f"a{letter}",) for letter in uppercase], "text string"
    )
    assert collect_rows(words_df.select(lower_case("text"))) == [
        (f"a{letter.lower()[0]}",) for letter in uppercase
    ]

"""Threshold-based quality rules, compiled into a single expression of built-in Spark functions.

Metrics and rules are evaluated per row, with no shuffle and no Python UDFs.
"""

from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_remove,
    concat_ws,
    flatten,
    get,
    left,
    length,
    lit,
    ltrim,
    regexp_count,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from pantrylake.llm.columns import sanitize_text, with_struct_fields


class QualityRule(NamedTuple):
    """Bounds on one of the `METRICS`. A document fails if the value is below `least` or above `most`."""

    measure: str
    least: float = 0.0
    most: float = float("inf")


RULES = (
    QualityRule("words", least=50),
    QualityRule("mean_word_length", least=2.0, most=12.0),
    QualityRule("symbols_per_word", most=0.25),
    QualityRule("stop_word_share", least=0.02),
    QualityRule("shouted_word_share", most=0.4),
    QualityRule("repeated_word_share", most=0.5),
    QualityRule("duplicate_line_share", most=0.5),
    QualityRule("bullet_line_share", most=0.9),
    QualityRule("ellipsis_line_share", most=0.5),
)

# Metric name -> (numerator, denominator). The denominator is None for raw counts.
METRICS = {
    "words": ("n_words", None),
    "lines": ("n_lines", None),
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "stop_word_share": ("n_stop_words", "n_words"),
    "shouted_word_share": ("n_shouted_words", "n_words"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
    "duplicate_line_share": ("n_dup_lines", "n_lines"),
    "bullet_line_share": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_share": ("n_ellipsis_lines", "n_lines"),
}

# The most common function words in English, German, French and Spanish.
STOP_WORDS = frozenset("""
    the of and to a in is that for it was on with as be this by are at from have not or
    der die und den von zu das mit sich des auf für ist im dem nicht ein eine als auch
    de la le et les en un du une que est pour qui dans au par sur pas avec ou
    el y los se del las por su con una no para es al lo como más
    """.split())
REPEAT_WINDOW = 3

_WORD = r"[^\x20\x09-\x0D]"
_SPACE = r"[\x20\x09-\x0D]"
_SYMBOL = r"[#*$%&|<>]"
# Enough bits to hold any array index.
_START_BITS = 31


def assess_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Iterable[str] = STOP_WORDS,
) -> DataFrame:
    """Add text counts, `failed_rules` (the metric names of the failed rules) and a `kept` flag to each document.

    Words are split on ASCII whitespace, and only lines containing a word are counted. The counts are `n_words`,
    `word_chars` (code points in words), `n_symbols`, `n_stop_words`, `n_shouted_words` (runs of uppercase letters),
    `n_repeat_words` (words covered by a trigram that repeats within the text), `n_lines`, `n_dup_lines`
    (duplicates of an earlier line), `n_bullet_lines` and `n_ellipsis_lines`.

    Thresholds are inclusive. Null and empty texts have zero counts and null ratios, so they can only fail
    count-based rules. Each row is evaluated independently, without truncation or deduplication, and only the
    text column is read. Empty input returns no rows.
    """
    text_counts = _compute_text_counts(sanitize_text(), stop_words)
    count_names = docs.select(text_counts).schema[0].dataType.names

    def build_assessment(counts: Column) -> Column:
        failed = _failed_rules(counts, rules)
        return struct(
            *[counts[name] for name in count_names], failed, size(failed) == 0
        )

    return with_struct_fields(
        docs,
        _let(text_counts, build_assessment),
        [*count_names, "failed_rules", "kept"],
    )


def drop_low_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Iterable[str] = STOP_WORDS,
) -> DataFrame:
    """Return the documents that pass `assess_quality`, without adding any columns."""
    return docs.filter(
        _let(
            _compute_text_counts(sanitize_text(), stop_words),
            lambda counts: size(_failed_rules(counts, rules)) == 0,
        )
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once. Spark does not share subexpressions across lambdas."""
    return transform(array(value), body)[0]


def _failed_rules(counts: Column, rules: Sequence[QualityRule]) -> Column:
    failures = []
    for rule in rules:
        if rule.measure not in METRICS:
            raise ValueError(
                f"{rule.measure} is not one of the measures {', '.join(METRICS)}"
            )
        numerator, denominator = METRICS[rule.measure]
        value = (
            try_divide(counts[numerator], counts[denominator])
            if denominator
            else counts[numerator]
        )
        failures.append(when(~value.between(rule.least, rule.most), rule.measure))
    return array_compact(array(*failures).cast("array<string>"))


def _compute_text_counts(text: Column, stop_words: Iterable[str]) -> Column:
    stop_word_variants = sorted(
        {variant for word in stop_words for variant in (word, word.capitalize())}
    )

    def split_text(full_text: Column) -> Column:
        words = array_remove(split(full_text, _SPACE), "")
        lines = F.filter(split(full_text, "\n"), lambda line: line.rlike(_WORD))
        return struct(
            full_text.alias("whole"), words.alias("words"), lines.alias("lines")
        )

    def compute_counts(parts: Column) -> Column:
        full_text = parts["whole"]
        words = parts["words"]
        lines = parts["lines"]
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(full_text, lit(_SYMBOL)),
            "n_stop_words": size(
                F.filter(words, lambda word: word.isin(stop_word_variants))
            ),
            "n_shouted_words": regexp_count(full_text, lit(r"\p{Lu}{2,}")),
            "n_repeat_words": when(
                size(words) > REPEAT_WINDOW, _count_repeated_words(words)
            ).otherwise(0),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_bullet_lines": size(
                F.filter(lines, lambda line: left(ltrim(line), lit(1)).isin(*"-*•"))
            ),
            "n_ellipsis_lines": size(
                F.filter(lines, lambda line: line.endswith("...") | line.endswith("…"))
            ),
        }
        return struct(
            *[value.cast("long").alias(name) for name, value in counts.items()]
        )

    return _let(_let(text, split_text), compute_counts)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a repeated n-gram.

    Sorting makes equal n-grams adjacent, so a text of n words takes O(n log n) rather than O(n²).
    N-grams are first sorted as integers, with a hash in the high bits and the start index in the low bits.
    Only those that share a hash are built as strings and sorted again, which keeps the count exact.
    """

    def get_ngram(start: Column) -> list[Column]:
        return [
            get(words, start + offset if offset else start)
            for offset in range(REPEAT_WINDOW)
        ]

    def build_ngram_struct(start: Column) -> Column:
        return struct(
            concat_ws(" ", *get_ngram(start)).alias("words"), start.alias("start")
        )

    starts = sequence(lit(0), size(words) - REPEAT_WINDOW)
    hashed = transform(
        starts,
        lambda start: shiftleft(xxhash64(*get_ngram(start)), _START_BITS) + start,
    )
    candidates = _filter_duplicates_by_key(
        hashed, lambda packed: shiftright(packed, _START_BITS)
    )
    starts = transform(
        candidates, lambda packed: packed.bitwiseAND(2**_START_BITS - 1).cast("int")
    )
    starts = _filter_duplicates_by_key(
        transform(starts, build_ngram_struct), lambda ngram: ngram["words"]
    )["start"]
    positions = transform(
        starts,
        lambda start: array(*[start + offset for offset in range(REPEAT_WINDOW)]),
    )
    return size(array_distinct(flatten(positions)))


def _filter_duplicates_by_key(
    values: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the array elements whose key occurs more than once. Elements must sort by that key first."""

    def keep_duplicates(sorted_values: Column) -> Column:
        def has_duplicate(value: Column, index: Column) -> Column:
            return (key(value) == key(get(sorted_values, index - 1))) | (
                key(value) == key(get(sorted_values, index + 1))
            )

        return F.filter(sorted_values, has_duplicate)

    return _let(sort_array(values), keep_duplicates)

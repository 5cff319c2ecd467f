"""Exact similarity join for texts within a Levenshtein distance of two.

Texts are first bucketed by group and length. To split an oversized bucket, each text is divided into six
blocks: two edits affect at most two of them, so a true match shares the other four for some choice of
two. The matched blocks form the sub-bucket key, and the two unmatched blocks (the `open` column, a third
of the text) are the input to the next split. The work per text therefore does not grow with its length.
"""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    expr,
    greatest,
    inline,
    least,
    length,
    levenshtein,
    lit,
    monotonically_increasing_id,
    when,
    xxhash64,
)

from pantrylake.operators.buckets import BUCKET, IS_PROBE, candidate_pairs
from pantrylake.operators.joins import lookup_join, with_suffix
from pantrylake.operators.lineage import materialize

MAX_EDITS = 2
BUCKET_SIZE = 64
_BLOCKS = 6

# Unmatched substrings up to this length are cheap enough to compare in every bucket that a pair shares.
_QUICK_LENGTH = 64

# A layout holds the block boundaries where the matched prefix ends, the matched middle starts and ends, and the matched
# suffix starts, plus the middle's shift caused by an earlier edit. Adjacent unmatched blocks have no middle.
_LAYOUT_SCHEMA = "head int, middle_from int, middle_to int, tail int, moved int"
_LAYOUTS = [(first, first, first, first + 2, 0) for first in range(_BLOCKS - 1)] + [
    (first, first + 1, second, second + 1, shift)
    for first, second in combinations(range(_BLOCKS), 2)
    if second > first + 1
    for shift in (-1, 0, 1)
]


def fuzzy_self_join(texts: DataFrame, bucket_size: int = BUCKET_SIZE) -> DataFrame:
    """Return (group, text_a, text_b, distance) for fuzzy matches within each group, with text_a < text_b.

    `texts` must have two columns, group and text, and no duplicate rows.
    """
    texts = _assign_ids(texts.toDF("group", "text"))
    is_canonical_order = (col("growth_b") > 0) | (col("id_a") < col("id_b"))
    pairs = _find_fuzzy_matches(
        texts, texts, range(MAX_EDITS + 1), is_canonical_order, bucket_size
    )
    smaller = least("text_a", "text_b").alias("text_a")
    larger = greatest("text_a", "text_b").alias("text_b")
    return pairs.select(col("group_a").alias("group"), smaller, larger, "distance")


def fuzzy_join(
    index_df: DataFrame, probe_df: DataFrame, bucket_size: int = BUCKET_SIZE
) -> DataFrame:
    """Return (known, sought, distance) for fuzzy matches between two single-column DataFrames of distinct texts."""
    index_df, probe_df = (
        _assign_ids(df.toDF("text").withColumn("group", lit(0)))
        for df in (index_df, probe_df)
    )
    pairs = _find_fuzzy_matches(
        index_df, probe_df, range(-MAX_EDITS, MAX_EDITS + 1), lit(True), bucket_size
    )
    return pairs.select(
        col("text_a").alias("known"), col("text_b").alias("sought"), "distance"
    )


def _assign_ids(texts: DataFrame) -> DataFrame:
    return materialize(texts.withColumn("id", monotonically_increasing_id()))


def _find_fuzzy_matches(
    index_df: DataFrame,
    probe_df: DataFrame,
    length_diffs: Sequence[int],
    pair_filter: Column,
    bucket_size: int,
) -> DataFrame:
    """Generate candidates from IDs and unmatched substrings only, then compare full texts once per candidate pair."""
    members = _build_index_rows(index_df).unionByName(
        _build_probe_rows(probe_df, length_diffs)
    )
    pairs = candidate_pairs(
        members, _split_buckets, length("open") > MAX_EDITS, bucket_size
    )
    is_candidate = (length("open_a") > _QUICK_LENGTH) | (
        levenshtein("open_a", "open_b", MAX_EDITS) >= 0
    )
    pairs = pairs.filter(pair_filter & is_candidate).select("id_a", "id_b").distinct()
    pairs = lookup_join(
        lookup_join(pairs, with_suffix(index_df, "_a"), "id_a"),
        with_suffix(probe_df, "_b"),
        "id_b",
    )
    distance = when(
        col("group_a") == col("group_b"), levenshtein("text_a", "text_b", MAX_EDITS)
    )
    return pairs.withColumn("distance", distance).filter(col("distance") >= 0)


def _build_index_rows(texts: DataFrame) -> DataFrame:
    return _bucket_by_length(
        texts.withColumns({"growth": lit(0), IS_PROBE: lit(False)})
    )


def _build_probe_rows(texts: DataFrame, length_diffs: Sequence[int]) -> DataFrame:
    """Explode each text into one probe row per allowed length difference (probe minus index, in code points)."""
    return _bucket_by_length(
        texts.withColumn("growth", explode(lit(list(length_diffs)))).withColumn(
            IS_PROBE, lit(True)
        )
    )


def _bucket_by_length(texts: DataFrame) -> DataFrame:
    bucket = xxhash64("group", length("text") - col("growth"))
    return texts.select(
        bucket.alias(BUCKET), IS_PROBE, "id", "growth", col("text").alias("open")
    )


def _split_buckets(members: DataFrame) -> DataFrame:
    """Assign each member to a sub-bucket for every layout compatible with its length difference."""
    length_diff = col("growth")
    shift = col("moved")
    layouts = expr(f"array({', '.join(map(str, _LAYOUTS))})").cast(
        f"array<struct<{_LAYOUT_SCHEMA}>>"
    )
    exploded = members.withColumn("width", length("open") - length_diff).select(
        "*", inline(layouts)
    )

    def block_offset(boundary_col: str) -> Column:
        return (col(boundary_col).cast("long") * col("width") / _BLOCKS).cast("int")

    def substring(start: Column, end: Column) -> Column:
        return F.substring("open", start + 1, end - start)

    head = block_offset("head")
    tail = block_offset("tail") + length_diff
    middle_from = block_offset("middle_from") + shift
    middle_to = block_offset("middle_to") + shift
    has_middle = col("middle_from") < col("middle_to")
    is_compatible = when(
        col(IS_PROBE) & has_middle, F.abs(length_diff - shift) <= 1
    ).otherwise(shift == 0)
    key_parts = [
        substring(lit(0), head),
        substring(middle_from, middle_to),
        substring(tail, col("width") + length_diff),
    ]
    rebucketed = exploded.filter(
        is_compatible & (head <= middle_from) & (middle_to <= tail)
    ).withColumns(
        {
            BUCKET: xxhash64(BUCKET, "head", "tail", *key_parts),
            "open": concat(substring(head, middle_from), substring(middle_to, tail)),
        }
    )
    return rebucketed.select(*members.columns)

"""Exact self-join of sets by Jaccard similarity.

When items are sorted by ascending frequency, two similar sets must share an item in a short prefix
of each (prefix filtering; Xiao, Wang, Lin and Yu, 2008). Sets are indexed by every item in that prefix,
and oversized buckets are split by the second common item, then the third and the fourth.
A bucket that fits in one task is split locally, without further shuffles.
Sets that are indistinguishable to every other set are first grouped into equivalence classes, so
many duplicates cost the same as a single set.
"""

from fractions import Fraction
from functools import partial
from math import ceil
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_intersect,
    array_size,
    bit_count,
    call_function,
    col,
    collect_list,
    count_if,
    explode,
    floor,
    get,
    greatest,
    isnotnull,
    isnull,
    lag,
    lit,
    log2,
    monotonically_increasing_id,
    sequence,
    sha2,
    sort_array,
    struct,
    unhex,
    when,
    xxhash64,
)

from pantrylake.functions.measures import integer_divide
from pantrylake.operators.buckets import BUCKET, IS_PROBE, Transform, candidate_pairs
from pantrylake.operators.joins import (
    NUM_TILES,
    repartition_for_fan_out,
    lookup_join,
    broadcast_if_small,
    union_by_name,
    tiled_join,
    with_suffix,
)
from pantrylake.operators.lineage import materialize_table
from pantrylake.operators.numbering import assign_dense_ids
from pantrylake.operators.prefix_splits import (
    MEMBER_COLUMNS,
    PAIR_COLUMNS,
    split_buckets_in_partitions,
)

BUCKET_SIZE = 256
MEMBERS_PER_TASK = 2**18
_MAX_DEPTH = 4
# Approximate number of sub-bucket rows produced per member of a split bucket.
_SPLIT_GROWTH_FACTOR = 8


class SimilarSets(NamedTuple):
    """Result of a set similarity join.

    `members` has columns (owner, set_class). `pairs` has (class_a, class_b, similarity), one row per pair.
    The similarity applies to any two distinct owners from the paired classes. A class is paired with
    itself if it has multiple owners and their similarity meets the threshold.
    """

    members: DataFrame
    pairs: DataFrame

    def neighbours(self) -> DataFrame:
        """Return (set_class, other_class, similarity) for both directions of each pair. Self-pairs appear once."""
        directed_pairs = self.pairs.withColumn(
            "set_class", explode(array_distinct(array("class_a", "class_b")))
        )
        other_class = when(
            col("set_class") == col("class_a"), col("class_b")
        ).otherwise(col("class_a"))
        return directed_pairs.select(
            "set_class", other_class.alias("other_class"), "similarity"
        )

    def owner_pairs(self, owners_per_tile: int = BUCKET_SIZE) -> DataFrame:
        """Return (owner_a, owner_b, similarity) with owner_a < owner_b. Large classes are tiled across tasks."""
        members = self.members
        tile_counts = members.groupBy("set_class").agg(
            F.ceil(F.count("*") / owners_per_tile).alias(NUM_TILES)
        )
        tile_counts = tile_counts.withColumnRenamed("set_class", "class_b")
        pairs_with_owner_a = lookup_join(self.pairs, tile_counts, "class_b").join(
            members.toDF("owner_a", "class_a"), "class_a"
        )
        members_b = lookup_join(
            members.toDF("owner_b", "class_b"), tile_counts, "class_b"
        )
        owner_a = col("owner_a")
        owner_b = col("owner_b")
        return (
            tiled_join(members_b, pairs_with_owner_a, "class_b")
            .filter((col("class_a") != col("class_b")) | (owner_a < owner_b))
            .select(
                F.least(owner_a, owner_b).alias("owner_a"),
                greatest(owner_a, owner_b).alias("owner_b"),
                "similarity",
            )
        )


class SetClasses(NamedTuple):
    """Equivalence classes of sets. `classes` is keyed by `id`, and `members` has columns (owner, set_class)."""

    classes: DataFrame
    members: DataFrame
    min_size: int

    def candidates(
        self,
        threshold: float,
        bucket_size: int = BUCKET_SIZE,
        shortlist: Transform | None = None,
        seekers: DataFrame | None = None,
    ) -> DataFrame:
        """Return the candidate pairs that `similar` evaluates, with one row per pair and shared bucket."""
        min_similarity = _to_fraction(threshold)
        classes = materialize_table(_with_sketches(self.classes, seekers))
        members = _build_initial_buckets(classes, min_similarity)
        members = members if seekers is None else _restrict_to_query_pairs(members)
        max_depth = min(
            _MAX_DEPTH, ceil(_min_overlap_fraction(min_similarity) * self.min_size)
        )
        local_pairs, members = _split_buckets_locally(
            members, min_similarity, max_depth, bucket_size
        )
        remaining_pairs = candidate_pairs(
            members,
            split=lambda crowd: _by_next_item(
                lookup_join(crowd, classes.select("id", "items"), "id")
            ).drop("items"),
            can_split=col("depth") < max_depth,
            bucket_size=bucket_size,
            leaders=(
                partial(
                    _select_top_candidates,
                    self.classes,
                    self.members.toDF("owner", "id"),
                    shortlist,
                )
                if shortlist
                else None
            ),
        )
        return local_pairs.union(remaining_pairs.select(*PAIR_COLUMNS))

    def similar(self, threshold: float, **options: object) -> SimilarSets:
        """Return the pairs whose similarity is at least `threshold`.

        The threshold must not be lower than the one passed to `group_equivalent_sets`.

        Near-duplicates produce a quadratic number of pairs. Callers that only need each set's top matches
        can avoid this with two options. `shortlist` receives rows with `owner` and `tie` columns, where owners
        with the same `tie` are interchangeable as matches, and returns the rows the ranking may prefer.
        `seekers` is a single-column DataFrame of query classes, those that still need matches; pairs
        without a query class are skipped.
        """
        pairs = self.candidates(threshold, **options).filter(
            _may_be_similar(_to_fraction(threshold))
        )
        pairs = (
            pairs.select("id_a", "id_b")
            .distinct()
            .union(self.classes.filter("owners > 1").select("id", "id"))
        )
        return SimilarSets(
            self.members,
            _score_candidates(pairs, self.classes).filter(
                col("similarity") >= threshold
            ),
        )


def group_equivalent_sets(
    items: DataFrame, threshold: float, min_size: int
) -> SetClasses:
    """Group sets into equivalence classes for similarity search.

    `items` must contain distinct (owner, item) rows, where the owner identifies the set. Only sets
    that have at least `min_size` items and might have a match at `threshold` are kept.
    """
    if not 0 < threshold <= 1 or min_size < 1:
        raise ValueError(
            "the threshold must be above 0 and at most 1, and min_size at least 1"
        )
    items = materialize_table(items.toDF("owner", "item"))
    owners = _filter_comparable_owners(items, _to_fraction(threshold), min_size)
    sets = materialize_table(_fingerprint_sets(items, owners, _to_fraction(threshold)))
    classes = materialize_table(
        sets.groupBy("fingerprint", "items", "size")
        .agg(F.count("*").alias("owners"))
        .withColumn("id", monotonically_increasing_id())
    )
    members = lookup_join(
        sets, classes.select("fingerprint", "id"), "fingerprint"
    ).join(owners, "owner_no")
    return SetClasses(
        classes,
        materialize_table(members.select("owner", col("id").alias("set_class"))),
        min_size,
    )


def similar_sets(
    items: DataFrame, threshold: float, min_size: int, **options: object
) -> SimilarSets:
    """Return all set pairs with similarity of at least `threshold`. See `group_equivalent_sets` and `SetClasses.similar`."""
    return group_equivalent_sets(items, threshold, min_size).similar(
        threshold, **options
    )


def _to_fraction(threshold: float) -> Fraction:
    return Fraction(threshold).limit_denominator(10_000)


def _split_buckets_locally(
    members: DataFrame, least: Fraction, max_depth: int, bucket_size: int
) -> tuple[DataFrame, DataFrame]:
    """Split oversized buckets that fit in one task. Return their candidate pairs and the members still to be paired."""
    sizes = members.groupBy(BUCKET).agg(
        count_if(~col(IS_PROBE)).alias("filed"), F.count("*").alias("members")
    )
    local_buckets = broadcast_if_small(
        sizes.filter(
            (col("filed") > bucket_size) & (col("members") <= MEMBERS_PER_TASK)
        )
    )
    estimated_rows = _SPLIT_GROWTH_FACTOR * (
        local_buckets.agg(F.sum("members")).first()[0] or 0
    )
    slice_length = (col("spare") + max_depth - 1 - col("position")).cast("int")
    later_items = F.slice("items", col("position") + 2, slice_length).alias(
        "later_items"
    )
    local_members = (
        lookup_join(members, local_buckets, BUCKET, "left_semi")
        .select(*MEMBER_COLUMNS, later_items)
        .filter(lit(estimated_rows > 0))
    )
    split_results = split_buckets_in_partitions(
        repartition_for_fan_out(local_members, [BUCKET], estimated_rows),
        max_depth,
        bucket_size,
        float(1 - _min_overlap_fraction(least)),
    )
    split_results = materialize_table(
        split_results.filter(isnotnull(BUCKET) | _may_be_similar(least))
    )
    remaining = lookup_join(members, local_buckets, BUCKET, "left_anti").drop("items")
    still_oversized = split_results.dropna(subset=BUCKET).select(
        *[col(name).cast(dtype) for name, dtype in remaining.dtypes]
    )
    return split_results.filter(isnull(BUCKET)).select(*PAIR_COLUMNS), union_by_name(
        [remaining, still_oversized]
    )


def _restrict_to_query_pairs(members: DataFrame) -> DataFrame:
    """Split each bucket in two so that query classes probe all classes and the rest probe only query classes."""
    is_query = col("seeks").isNotNull()
    sub_buckets = when(col(IS_PROBE), array(is_query)).otherwise(
        array_distinct(array(lit(True), ~is_query))
    )
    exploded = members.withColumn("twin", explode(sub_buckets))
    return exploded.withColumn(BUCKET, xxhash64(BUCKET, "twin")).drop("seeks", "twin")


def _fingerprint_sets(
    items: DataFrame, owners: DataFrame, least: Fraction
) -> DataFrame:
    """Return each owner's set size, the items it shares with other owners, and a fingerprint of both.

    Owners are encoded as `owner_no` and items as their rank by ascending frequency. Owners with too few
    shared items to reach the similarity threshold `least` are dropped.
    """
    shared_items = items.groupBy("item").count().filter(col("count") > 1)
    item_ranks = broadcast_if_small(
        assign_dense_ids(shared_items, "rank", order=["count", "item"]).drop("count")
    )
    sets = (
        lookup_join(lookup_join(items, owners, "owner"), item_ranks, "item")
        .groupBy("owner_no", "size")
        .agg(sort_array(collect_list("rank")).alias("items"))
        .filter(_max_missing_items(least) >= 0)
    )
    return sets.withColumn(
        "fingerprint", unhex(sha2(struct("size", "items").cast("string"), 256))
    )


def _filter_comparable_owners(
    items: DataFrame, least: Fraction, min_size: int
) -> DataFrame:
    """Return (owner, size, owner_no), excluding sets smaller than `min_size` or too large to match any other.

    This keeps outlier sets from being collected into arrays. The unpartitioned window is safe because
    N item rows yield at most sqrt(2N) distinct set sizes.
    """
    sizes = (
        items.groupBy("owner")
        .agg(F.count("*").alias("size"))
        .filter(col("size") >= min_size)
    )
    sizes = materialize_table(
        sizes.withColumn("owner_no", monotonically_increasing_id())
    )
    next_smaller = when(col("count") > 1, col("size")).otherwise(
        lag("size").over(Window.orderBy("size"))
    )
    matchable_size = when(
        next_smaller >= _ceil_fraction_of(least, col("size")), col("size")
    ).alias("size")
    max_size = (
        sizes.groupBy("size")
        .count()
        .select(matchable_size)
        .agg(F.max("size"))
        .first()[0]
    )
    return sizes.filter(col("size") <= (max_size or 0))


def _with_sketches(classes: DataFrame, seekers: DataFrame | None) -> DataFrame:
    """Add a 64-bit sketch of each class's items, and flag the query classes in `seekers` if given."""
    item_bitmap = aggregate(
        "items",
        lit(0).cast("long"),
        lambda acc, item: acc.bitwiseOR(
            call_function("shiftleft", lit(1).cast("long"), F.hash(item))
        ),
    )
    sketches = classes.select("id", "size", "items", item_bitmap.alias("bits"))
    if seekers is None:
        return sketches
    return sketches.join(
        seekers.toDF("id").withColumn("seeks", lit(True)), "id", "left"
    )


def _build_initial_buckets(sketches: DataFrame, least: Fraction) -> DataFrame:
    """Bucket each class as both an index entry (the smaller set of a pair) and a probe (the larger set)."""
    size = col("size")
    indexed = sketches.withColumns(
        {
            BUCKET: _size_band(size),
            IS_PROBE: lit(False),
            "spare": _max_missing_items(_min_overlap_fraction(least)),
        }
    )
    candidate_bands = sequence(
        _size_band(_ceil_fraction_of(least, size)), _size_band(size)
    )
    probes = sketches.withColumns(
        {IS_PROBE: lit(True), "spare": _max_missing_items(least)}
    )
    probes = probes.withColumn(BUCKET, explode(candidate_bands))
    initial_members = indexed.unionByName(probes).withColumns(
        {"depth": lit(0), "position": lit(-1)}
    )
    return _by_next_item(initial_members.filter(col("spare") >= 0))


def _by_next_item(members: DataFrame) -> DataFrame:
    """Assign each member to a sub-bucket per possible next common item, skipping at most `spare` items in total."""
    start = col("position") + 1
    end = F.least(col("spare") + col("depth"), array_size("items") - 1).cast("int")
    exploded = members.withColumn(
        "position", explode(when(start <= end, sequence(start, end)))
    )
    return exploded.withColumns(
        {BUCKET: xxhash64(BUCKET, get("items", "position")), "depth": col("depth") + 1}
    )


def _select_top_candidates(
    classes: DataFrame, members: DataFrame, shortlist: Transform, crowd: DataFrame
) -> DataFrame:
    """Apply `shortlist` to the tied members of oversized buckets.

    A bucket determines a pair's first common items, so sets in it with the same size and suffix are tied.
    """
    later_items = F.slice("items", col("position") + 2, array_size("items"))
    tie_key = xxhash64(BUCKET, IS_PROBE, "size", later_items)
    with_tie_key = (
        lookup_join(crowd, classes.select("id", "items"), "id")
        .withColumn("tie", tie_key)
        .drop("items")
    )
    return (
        shortlist(lookup_join(members, with_tie_key, "id"))
        .select(*crowd.columns)
        .distinct()
    )


def _may_be_similar(least: Fraction) -> Column:
    """Return a predicate for pairs that are ordered smaller set first and pass the size and sketch filters."""
    size_a, size_b = col("size_a"), col("size_b")
    is_ordered = (size_a < size_b) | ((size_a == size_b) & (col("id_a") < col("id_b")))
    diff_lower_bound = greatest(
        bit_count(col("bits_a").bitwiseXOR(col("bits_b"))), size_b - size_a
    )
    max_allowed_diff = (
        size_a + size_b - 2 * _ceil_fraction_of(least / (1 + least), size_a + size_b)
    )
    return is_ordered & (diff_lower_bound <= max_allowed_diff)


def _score_candidates(candidates: DataFrame, classes: DataFrame) -> DataFrame:
    for suffix in ("_a", "_b"):
        candidates = lookup_join(
            candidates, with_suffix(classes, suffix), f"id{suffix}"
        )
    return candidates.withColumn(
        "common", array_size(array_intersect("items_a", "items_b"))
    ).select(
        col("id_a").alias("class_a"),
        col("id_b").alias("class_b"),
        (col("common") / (col("size_a") + col("size_b") - col("common"))).alias(
            "similarity"
        ),
    )


def _min_overlap_fraction(least: Fraction) -> Fraction:
    """Return the minimum fraction of the smaller set that must overlap to reach Jaccard similarity `least`."""
    return 2 * least / (1 + least)


def _ceil_fraction_of(fraction: Fraction, count: Column) -> Column:
    """Return ceil(fraction * count), using integer arithmetic to avoid floating-point error."""
    return integer_divide(
        count * fraction.numerator + (fraction.denominator - 1), fraction.denominator
    )


def _max_missing_items(min_overlap: Fraction) -> Column:
    """Return how many of `items` a match may lack while still containing the fraction `min_overlap` of the full set."""
    return array_size("items") - _ceil_fraction_of(min_overlap, col("size"))


def _size_band(size: Column) -> Column:
    """Return a logarithmic size band. Sets of very different sizes cannot be similar, so they get separate buckets."""
    return floor(log2(size) / 2)

"""Single-linkage clustering of sets within groups of any size, equivalent to all-pairs comparison per group.

Members are first compared with a few pivots of their group, which resolves large near-duplicate clusters in
linear time. In groups that still have multiple clusters, members with too little overlap with other clusters
are pruned, which resolves large groups that only share a passage. For the rest, outliers (members outside
the group's main cluster) are compared with all members in tiles of bounded size. Each tile emits a spanning
forest instead of all matching pairs.

The last step is quadratic in the number of outliers. While there are many, linear reduction passes run first,
comparing the members of each random block with each other and with the group's most representative member.
"""

from fractions import Fraction
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from pantrylake.llm.arrays import changes, lengths_to_parent_indices
from pantrylake.operators.components import connected_components
from pantrylake.operators.joins import lookup_join, with_suffix
from pantrylake.operators.lineage import materialize_counted, materialize_table

BLOCK_FEATURES = 2**17

# Minimum load that a set contributes to a block, which bounds the dimensions of a tile's overlap matrix.
_MIN_LOAD = 128
_FEATURES_PER_MATMUL = 1024
# Larger groups use two random pivots in addition to the lowest-weight member, in case that one is an outlier.
_SMALL_GROUP_SIZE = 16
# Reduce outliers until they fit in this many blocks. After _MIN_PASSES, also stop once a pass removes 10% or less.
_BLOCK_COUNT_THRESHOLD = 4
_MIN_PASSES = 3


def build_candidate_groups(members: DataFrame) -> DataFrame:
    """Drop singleton groups and attach each group's pivots to its members, as input for `link_similar`.

    `members` has `group`, `node`, the `size` of the node's set and a `weight`. A node may be in several groups.
    The lowest-weight member is a pivot because it adds the least to the features that the group shares.
    """
    pivots = [
        min_by("node", sort_key)
        for sort_key in ("weight", F.hash("node"), xxhash64("node"))
    ]
    groups = members.groupBy("group").agg(
        F.count("*").alias("members"),
        F.min("size").alias("least_size"),
        array(*pivots).alias("pivots"),
    )
    return materialize_table(
        lookup_join(members.drop("weight"), groups.filter("members > 1"), "group")
    )


def link_similar(
    members: DataFrame,
    feature_sets: DataFrame,
    threshold: Fraction,
    block_features: int = BLOCK_FEATURES,
) -> DataFrame:
    """Return (node, component), linking nodes in the same group whose Jaccard similarity is at least `threshold`.

    `members` comes from `build_candidate_groups`, and `feature_sets` has each `node` with its distinct `features`.
    Isolated nodes are omitted. `block_features` bounds task memory; neither it nor the pivots affect the result.
    """
    clusters = connected_components(_link_to_pivots(members, feature_sets, threshold))

    unresolved, num_unresolved = _get_unresolved_members(
        members.filter("members > 2").drop("members", "pivots"), clusters
    )
    if num_unresolved:
        unresolved, num_unresolved = materialize_counted(
            _prune_by_overlap_bound(unresolved, feature_sets, threshold)
        )
    outlier_load = 0
    for pass_idx in count():
        if not num_unresolved:
            return clusters
        group_stats = materialize_table(_find_mixed_groups(unresolved))
        prev_load = outlier_load
        outlier_load = (
            group_stats.agg(F.max(col("load") - col("main.load"))).first()[0] or 0
        )
        should_reduce = outlier_load > _BLOCK_COUNT_THRESHOLD * block_features and (
            pass_idx < _MIN_PASSES or outlier_load < 0.9 * prev_load
        )
        with_stats = lookup_join(unresolved, group_stats, "group")
        tiles = (
            _assign_tiles(with_stats, block_features, pass_idx)
            if should_reduce
            else _tiled(with_stats, block_features)
        )
        tiles = lookup_join(tiles, feature_sets, "node").groupBy("group", "low", "high")
        edges = tiles.applyInArrow(
            lambda tile: _link_tile(tile, threshold), "node bigint, component bigint"
        )
        clusters = connected_components(clusters.unionByName(edges))
        unresolved, num_unresolved = (
            _get_unresolved_members(unresolved, clusters)
            if should_reduce
            else (unresolved, 0)
        )


def _is_similar(overlap, size_sum, threshold: Fraction):
    """Check whether Jaccard similarity meets `threshold` using integer arithmetic. Accepts columns or arrays."""
    return (
        overlap * (threshold.numerator + threshold.denominator)
        >= size_sum * threshold.numerator
    )


def _link_to_pivots(
    members: DataFrame, feature_sets: DataFrame, threshold: Fraction
) -> DataFrame:
    pivots = when(col("members") > _SMALL_GROUP_SIZE, col("pivots")).otherwise(
        F.slice("pivots", 1, 1)
    )
    pairs = members.select(col("node").alias("node_a"), explode(pivots).alias("node_b"))
    pairs = pairs.filter("node_a != node_b").distinct()
    for suffix in ("_a", "_b"):
        pairs = lookup_join(pairs, with_suffix(feature_sets, suffix), f"node{suffix}")
    overlap = size(array_intersect("features_a", "features_b")).cast("long")
    size_sum = size("features_a").cast("long") + size("features_b")
    return pairs.filter(_is_similar(overlap, size_sum, threshold)).select(
        "node_a", "node_b"
    )


def _get_unresolved_members(
    members: DataFrame, clusters: DataFrame
) -> tuple[DataFrame, int]:
    """Return the members of multi-cluster groups, with their cluster id as `class`, and the row count."""
    labeled = lookup_join(members, clusters, "node", "left").withColumn(
        "class", coalesce("component", "node")
    )
    return materialize_counted(
        lookup_join(labeled, _find_mixed_groups(labeled), "group", "left_semi").drop(
            "component"
        )
    )


def _find_mixed_groups(members: DataFrame) -> DataFrame:
    """Return multi-cluster groups with their total `load`, and the highest-load cluster and its load as `main`."""
    clusters = members.groupBy("group", "class").agg(
        F.sum(greatest("size", lit(_MIN_LOAD))).alias("load")
    )
    groups = clusters.groupBy("group").agg(
        F.max(struct("load", "class")).alias("main"), F.sum("load").alias("load")
    )
    return groups.filter(col("load") > col("main.load"))


def _prune_by_overlap_bound(
    members: DataFrame, feature_sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Drop members that share too few features with other clusters to reach the similarity threshold.

    Adds `support`, the sum over a member's shared features of the number of sets containing each one.
    """
    nodes = members.select("node", "class").distinct()
    node_features = nodes.join(feature_sets, "node").select(
        "node", "class", explode("features").alias("feature")
    )
    frequency = when(F.min("class") < F.max("class"), F.count("*")).alias("holders")
    shared_features = lookup_join(
        node_features,
        node_features.groupBy("feature").agg(frequency).dropna(),
        "feature",
    )
    overlap_stats = shared_features.groupBy("node").agg(
        F.count("*").alias("shared"), F.sum("holders").alias("support")
    )
    min_match_size = greatest("shared", "least_size")
    return members.join(overlap_stats, "node").filter(
        _is_similar(col("shared"), col("size") + min_match_size, threshold)
    )


def _assign_tiles(members: DataFrame, block_features: int, pass_idx: int) -> DataFrame:
    """Hash each group's members into tiles, replicating the one with the most support for its size to every tile."""
    centrality = struct(col("support") / (col("size") + col("least_size")), "node")
    centres = members.groupBy("group").agg(F.max(centrality)["node"].alias("centre"))
    num_blocks = ceil(col("load") / block_features)
    hashed_tile = array(pmod(xxhash64("node", lit(pass_idx)), num_blocks))
    tiles = when(
        col("node") == col("centre"), sequence(lit(0), num_blocks - 1)
    ).otherwise(hashed_tile)
    assigned = lookup_join(members, centres, "group").select(
        "group", explode(tiles).alias("low"), "node", "class"
    )
    return assigned.withColumn("high", lit(0))


def _tiled(members: DataFrame, block_features: int) -> DataFrame:
    """Replicate each member to every block pair (low, high) that includes its block, skipping pairs within `main`."""
    main_load = when(col("load") > block_features, col("main.load")).otherwise(0)
    main_blocks = ceil(main_load / block_features)
    outlier_blocks = ceil((col("load") - main_load) / block_features)
    is_main = (main_blocks > 0) & (col("class") == col("main.class"))
    node_hash = xxhash64("node")
    block = when(is_main, outlier_blocks + pmod(node_hash, main_blocks)).otherwise(
        pmod(node_hash, outlier_blocks)
    )
    partner_blocks = sequence(
        lit(0),
        when(is_main, outlier_blocks).otherwise(outlier_blocks + main_blocks) - 1,
    )
    assigned = members.select(
        "group",
        "node",
        "class",
        block.alias("block"),
        explode(partner_blocks).alias("partner"),
    )
    low = least("block", "partner").alias("low")
    high = greatest("block", "partner").alias("high")
    return assigned.select("group", low, high, "node", "class")


def _link_tile(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Return edges spanning the clusters connected by similar pairs in the tile, using breadth-first search."""
    features = tile["features"].combine_chunks()
    cluster_ids = tile["class"].to_numpy()
    sizes = features.value_lengths().to_numpy().astype(np.int64)
    overlaps = _compute_pairwise_overlaps(
        features.flatten().to_numpy(), lengths_to_parent_indices(sizes), cluster_ids
    )
    roots = np.arange(len(sizes))
    is_unvisited = np.ones(len(sizes), bool)
    for root in range(len(sizes)):
        queue, is_unvisited[root] = [root] if is_unvisited[root] else [], False
        for row in queue:
            matches = np.flatnonzero(
                is_unvisited & _is_similar(overlaps[row], sizes[row] + sizes, threshold)
            )
            roots[matches], is_unvisited[matches] = root, False
            queue.extend(matches)
    is_new_edge = cluster_ids != cluster_ids[roots]
    return pa.table(
        {"node": cluster_ids[is_new_edge], "component": cluster_ids[roots[is_new_edge]]}
    )


def _compute_pairwise_overlaps(
    features: np.ndarray, rows: np.ndarray, cluster_ids: np.ndarray
) -> np.ndarray:
    """Count shared features per pair of rows by matrix multiplication, ignoring features unique to one cluster."""
    order = np.argsort(features)
    rows = rows[order]
    is_first = changes(features[order])
    feature_ids = np.cumsum(is_first) - 1
    is_shared = np.bincount(feature_ids, changes(cluster_ids[rows]) & ~is_first) > 0
    mask = is_shared[feature_ids]
    rows = rows[mask]
    columns = np.cumsum(is_first[mask]) - 1
    overlaps = np.zeros((len(cluster_ids), len(cluster_ids)), np.int64)
    for start in range(0, is_shared.sum(), _FEATURES_PER_MATMUL):
        batch = slice(*np.searchsorted(columns, [start, start + _FEATURES_PER_MATMUL]))
        incidence = np.zeros(
            (len(cluster_ids), columns[batch][-1] - start + 1), np.float32
        )
        incidence[rows[batch], columns[batch] - start] = 1
        np.add(overlaps, incidence @ incidence.T, out=overlaps, casting="unsafe")
    return overlaps

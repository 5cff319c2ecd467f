"""Near-duplicate detection using LSH banding over DartMinHash signatures of weighted word shingles.

Identical texts are deduplicated first. Texts that share a band and most of their signature are grouped into
*candidate clusters* without shuffling any text. Only those candidates are then shingled again, and their exact
weighted Jaccard similarity determines the final clusters.
"""

import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    first,
    isnull,
    lit,
    min_by,
    monotonically_increasing_id,
    shiftleft,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from pantrylake.llm.arrays import lengths_to_offsets, struct_array
from pantrylake.llm.columns import (
    digest,
    apply_batched_udf,
    temp_column_name,
    sanitize_text,
)
from pantrylake.llm.dart_minhash import compute_signatures, build_weighted_shingles
from pantrylake.llm.linkage import BLOCK_FEATURES, link_similar, build_candidate_groups
from pantrylake.operators.joins import lookup_join, broadcast_if_small
from pantrylake.operators.lineage import materialize_table
from pantrylake.operators.vectors import as_lists

SHINGLE_WORDS = 5
THRESHOLD = 0.8
BANDS = 25
BAND_ROWS = 5

# Pairs whose signature agreement is up to this many standard deviations below the threshold still get an exact check.
_MARGIN = 5
_BATCH_BYTES = 2**18


def near_duplicate_classes(docs: DataFrame, **options: float) -> DataFrame:
    """Add `class_id`, the smallest `doc_id` in each document's cluster, and `class_size`, the cluster's row count.

    Two documents are linked if their texts are identical, or if their shingles of `shingle_words` words (see
    `build_weighted_shingles`) have a weighted Jaccard similarity of at least `threshold`. Clusters are the
    connected components. There are no false positives. A link is missed only if the signatures share none of
    their `bands` bands of `band_rows` values. With the defaults, the false negative rate is 1 in 20,000 pairs
    at the threshold and 1 in 5 billion at a similarity of 0.9.

    Null text is treated as empty. Texts without words only match identical texts, and long texts are not
    truncated. Duplicate rows count as copies and are all returned. Ids do not affect linking: a cluster with
    only null ids has a null `class_id`, and an id present in two clusters may label both. Empty input returns
    no rows.
    """
    join_key = temp_column_name()
    clusters = broadcast_if_small(
        _find_duplicate_clusters(docs, **options).select(
            col("digest").alias(join_key), "class_id", "class_size"
        )
    )
    joined = lookup_join(
        docs.drop("class_id", "class_size").withColumn(
            join_key, digest(sanitize_text())
        ),
        clusters,
        join_key,
        "left",
    )
    class_id = when(col("class_size").isNull(), col("doc_id")).otherwise(
        col("class_id")
    )
    return joined.withColumns(
        {"class_id": class_id, "class_size": coalesce("class_size", lit(1))}
    ).drop(join_key)


def drop_near_duplicates(docs: DataFrame, **options: float) -> DataFrame:
    """Keep exactly one unmodified row per `near_duplicate_classes` cluster, preferring the smallest non-null id."""
    clusters = broadcast_if_small(
        _find_duplicate_clusters(docs, **options).select(
            "digest", "class_id", "is_first", "is_tied"
        )
    )
    keyed = docs.select(
        digest(sanitize_text()).alias("digest"), struct("*").alias("row")
    )
    joined = lookup_join(keyed, clusters, "digest", "left")
    is_canonical = col("is_first") & col("row.doc_id").eqNullSafe(col("class_id"))
    deduplicated = joined.filter(
        col("is_first").isNull() | is_canonical & ~col("is_tied")
    ).select("row")
    if not clusters.filter("is_first AND is_tied").isEmpty():
        resolved_ties = (
            joined.filter(is_canonical & col("is_tied"))
            .groupBy("digest")
            .agg(first("row").alias("row"))
        )
        deduplicated = deduplicated.union(resolved_ties.select("row"))
    return deduplicated.select("row.*")


def _find_duplicate_clusters(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    bands: int = BANDS,
    band_rows: int = BAND_ROWS,
    block_features: int = BLOCK_FEATURES,
) -> DataFrame:
    """Return one row per distinct text in each cluster that has more than one input row.

    `is_first` marks the cluster's canonical text, and `is_tied` marks a text whose smallest id is duplicated.
    """
    num_hashes = bands * band_rows
    texts = materialize_table(_compute_text_signatures(docs, shingle_words, num_hashes))

    band_keys = [
        xxhash64(lit(start), F.slice("signature", start, band_rows))
        for start in range(1, num_hashes + 1, band_rows)
    ]
    bucket = explode(array(*band_keys)).alias("group")
    buckets = build_candidate_groups(
        texts.filter("weight > 0").select(
            bucket, "node", "weight", lit(num_hashes).alias("size")
        )
    )
    # Most texts share no band with another text, so filter out their signatures early.
    candidates = materialize_table(
        texts.join(
            broadcast_if_small(buckets.select("node").distinct()), "node", "left_semi"
        )
    )
    signature_features = transform(
        "signature",
        lambda value, position: shiftleft(position.cast("long"), 32) + value,
    )
    min_matches = max(
        1,
        math.floor(
            num_hashes * threshold
            - _MARGIN * math.sqrt(num_hashes * threshold * (1 - threshold))
        ),
    )
    signature_threshold = Fraction(min_matches, 2 * num_hashes - min_matches)
    candidate_clusters = link_similar(
        buckets,
        candidates.select("node", signature_features.alias("features")),
        signature_threshold,
        block_features,
    )

    candidate_keys = broadcast_if_small(
        candidate_clusters.join(texts, "node").select(
            "digest", "node", col("component").alias("group")
        )
    )
    shingled = materialize_table(
        _build_shingle_features(docs, candidate_keys, shingle_words)
    )
    members = shingled.drop("features").withColumn("weight", col("size"))
    feature_sets = shingled.select("node", "features")
    components = link_similar(
        build_candidate_groups(members),
        feature_sets,
        Fraction(threshold).limit_denominator(),
        block_features,
    )

    texts = (
        texts.drop("signature")
        .join(components, "node", "left")
        .filter("component IS NOT NULL OR copies > 1")
    )
    texts = texts.withColumn("component", coalesce("component", "node"))
    clusters = texts.groupBy("component").agg(
        F.min("doc_id").alias("class_id"),
        F.sum("copies").alias("class_size"),
        min_by("digest", struct(isnull("doc_id"), "doc_id", "digest")).alias("first"),
    )
    return lookup_join(texts, clusters, "component").withColumn(
        "is_first", col("digest") == col("first")
    )


def _compute_text_signatures(
    docs: DataFrame, shingle_words: int, num_hashes: int
) -> DataFrame:
    """Return the digest, signature, total weight, smallest id, copy count and `node` id of each distinct text."""

    def compute_batch_signatures(texts: pa.Array) -> pa.Array:
        shingles = build_weighted_shingles(texts, shingle_words)
        weights = np.diff(lengths_to_offsets(shingles.weights)[shingles.offsets])
        return struct_array(
            weight=weights, signature=as_lists(compute_signatures(shingles, num_hashes))
        )

    signature_col = apply_batched_udf(
        lambda: compute_batch_signatures,
        "struct<weight:bigint,signature:array<int>>",
        _BATCH_BYTES,
        sanitize_text(),
    )
    signatures = docs.select(
        digest(sanitize_text()).alias("digest"), "doc_id", signature_col.alias("signed")
    )
    # The smallest id is duplicated if its first and last rows differ. One aggregation lets duplicates combine map-side.
    earliest, latest = (
        F.min(struct(isnull("doc_id"), "doc_id", order_col))
        for order_col in ("ahead", "back")
    )
    indexed = signatures.withColumn("ahead", monotonically_increasing_id()).withColumn(
        "back", -col("ahead")
    )
    texts = indexed.groupBy("digest").agg(
        first("signed").alias("signed"),
        earliest["doc_id"].alias("doc_id"),
        (earliest["ahead"] != -latest["back"]).alias("is_tied"),
        count("*").alias("copies"),
    )
    node = monotonically_increasing_id().alias("node")
    return texts.select(node, "digest", "signed.*", "doc_id", "is_tied", "copies")


def _build_shingle_features(
    docs: DataFrame, candidate_keys: DataFrame, shingle_words: int
) -> DataFrame:
    """Expand candidate texts to one feature per unit of shingle weight, so set overlap equals weighted overlap."""

    def shingle_batch(texts: pa.Array) -> pa.Array:
        units = build_weighted_shingles(texts, shingle_words).units()
        return pa.ListArray.from_arrays(
            units.offsets.astype(np.int32), units.elements.view(np.int64)
        )

    candidate_docs = lookup_join(
        docs.select(digest(sanitize_text()).alias("digest"), "text"),
        candidate_keys,
        "digest",
    )
    texts = candidate_docs.groupBy("node", "group").agg(first("text").alias("text"))
    features = apply_batched_udf(
        lambda: shingle_batch, "array<bigint>", _BATCH_BYTES, sanitize_text()
    ).alias("features")
    return texts.select("node", "group", features).withColumn(
        "size", size("features").cast("long")
    )

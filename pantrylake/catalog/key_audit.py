"""Metrics for auditing normalized brand and name as a product key: group sizes, conflicts and accuracy."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    least,
    lit,
    struct,
    try_divide,
    when,
    xxhash64,
)

from pantrylake.catalog.logical import duplicate_groups
from pantrylake.catalog.staging import PRODUCT_KEY, keyed
from pantrylake.functions import ColumnOrName, as_column
from pantrylake.functions.measures import zero_if_null
from pantrylake.functions.text import fold, normalize
from pantrylake.operators.joins import lookup_join
from pantrylake.operators.lineage import materialize
from pantrylake.operators.ranking import top_per_group

# Minimum row count of a duplicate group in each sampling stratum, in descending order.
STRATA = {"large": 21, "medium": 6, "small": 3, "pair": 2}


def compute_group_size_distribution(products: DataFrame) -> DataFrame:
    """Count logical products by group size, with the cumulative share of all keyed rows.

    N rows produce at most sqrt(2N) distinct sizes, so an unpartitioned window is safe for the running total.
    """
    sizes = products.groupBy("barcode_count").agg(count("*").alias("product_count"))
    row_total = F.sum("staged_rows")
    running_window = Window.orderBy("barcode_count")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return sizes.withColumn(
        "staged_rows", col("barcode_count") * col("product_count")
    ).withColumn(
        "cumulative_share", row_total.over(running_window) / row_total.over(full_window)
    )


def compare_identity_keys(staged: DataFrame) -> DataFrame:
    """Compare five key designs by their group, duplicate and score conflict counts on the keyed rows."""
    null_string = lit(None).cast("string")
    designs = {
        "raw_brand_name": ("brands", "main_product_name"),
        "brand_name": (PRODUCT_KEY, null_string),
        "brand_name_quantity": (PRODUCT_KEY, normalize("quantity")),
        "name_only": ("normalized_product_name", null_string),
        "folded_brand_name": (fold("brands"), fold("main_product_name")),
    }
    key_structs = [
        _named_struct(design=lit(name), first=first, second=second)
        for name, (first, second) in designs.items()
    ]
    groups = (
        keyed(staged)
        .select("nutriscore", inline(array(*key_structs)))
        .groupBy("design", "first", "second")
        .agg(
            count("*").alias("rows"),
            (F.min("nutriscore") < F.max("nutriscore")).alias("has_conflict"),
        )
    )
    all_designs = staged.sparkSession.tvf.explode(lit(list(designs))).toDF("design")
    return (
        groups.unionByName(all_designs, allowMissingColumns=True)
        .groupBy("design")
        .agg(
            count("rows").alias("group_count"),
            count_if(col("rows") > 1).alias("duplicate_groups"),
            zero_if_null(F.max("rows")).alias("largest_group"),
            count_if("has_conflict").alias("score_conflicts"),
        )
    )


def find_identity_conflicts(staged: DataFrame) -> DataFrame:
    """Find barcodes with multiple keys, and key collisions between different (brand, name) pairs.

    Within a key the brand determines the name, so counting distinct brands is equivalent to counting pairs.
    """
    mappings = array(
        _named_struct(conflict=lit("barcode"), subject="barcode", variant=PRODUCT_KEY),
        _named_struct(
            conflict=lit("key"), subject=PRODUCT_KEY, variant="normalized_brand"
        ),
    )
    return (
        keyed(staged)
        .select(inline(mappings))
        .groupBy("conflict", "subject")
        .agg(
            count_distinct("variant").alias("variants"), count("*").alias("staged_rows")
        )
        .filter(col("variants") > 1)
    )


def with_shared_key_flag(pairs: DataFrame, staged: DataFrame) -> DataFrame:
    """Add a `shares_key` column indicating whether `code_a` and `code_b` have a product key in common.

    For each distinct pair, expand the barcode with fewer keys and semi-join against the other's keys. This
    avoids a per-pair fan-out on placeholder barcodes, which can have a very large number of keys.
    """
    barcode_keys = materialize(keyed(staged).select("barcode", PRODUCT_KEY).distinct())
    key_counts = barcode_keys.groupBy("barcode").count()
    distinct_pairs = pairs.select("code_a", "code_b").distinct()
    for side in "ab":
        distinct_pairs = lookup_join(
            distinct_pairs,
            key_counts.toDF(f"code_{side}", f"keys_{side}"),
            f"code_{side}",
        )
    a_has_fewer_keys = col("keys_a") <= col("keys_b")
    ordered_pairs = distinct_pairs.withColumns(
        {
            "expanded": when(a_has_fewer_keys, col("code_a")).otherwise(col("code_b")),
            "looked_up": when(a_has_fewer_keys, col("code_b")).otherwise(col("code_a")),
        }
    )
    candidates = lookup_join(
        ordered_pairs, barcode_keys.toDF("expanded", PRODUCT_KEY), "expanded"
    )
    matches = lookup_join(
        candidates,
        barcode_keys.toDF("looked_up", PRODUCT_KEY),
        ["looked_up", PRODUCT_KEY],
        "left_semi",
    )
    match_flags = matches.select(
        "code_a", "code_b", lit(True).alias("shares_key")
    ).distinct()
    return lookup_join(pairs, match_flags, ["code_a", "code_b"], "left").fillna(
        {"shares_key": False}
    )


def evaluate_key_accuracy(reviews: DataFrame, staged: DataFrame) -> DataFrame:
    """Compute the key's confusion matrix, precision and recall over all barcode pair reviews with a non-null label."""
    predicted = col("shares_key")
    actual = col("same_product")
    true_positives = count_if(predicted & actual)
    return with_shared_key_flag(reviews.filter(actual.isNotNull()), staged).agg(
        true_positives.alias("true_positives"),
        count_if(predicted & ~actual).alias("false_positives"),
        count_if(~predicted & actual).alias("false_negatives"),
        count_if(~predicted & ~actual).alias("true_negatives"),
        try_divide(true_positives, count_if(predicted)).alias("key_precision"),
        try_divide(true_positives, count_if(actual)).alias("key_recall"),
    )


def sample_groups(
    products: DataFrame, per_stratum: int = 50, seed: int = 0
) -> DataFrame:
    """Return a weighted sample of duplicate groups, stratified by size, for manual review of the key.

    Selecting the groups with the lowest seeded key hashes makes the sample uniform within each stratum
    and deterministic regardless of input order or partitioning.
    """
    stratum = coalesce(
        *[
            when(col("barcode_count") >= min_rows, name)
            for name, min_rows in STRATA.items()
        ]
    )
    groups = duplicate_groups(products).select(
        PRODUCT_KEY, stratum.alias("stratum"), "barcode_count"
    )
    stratum_sizes = groups.groupBy("stratum").agg(count("*").alias("stratum_size"))
    sampled = top_per_group(
        groups,
        ["stratum"],
        [xxhash64(lit(seed), PRODUCT_KEY), PRODUCT_KEY],
        per_stratum,
    )
    weight = col("stratum_size") / least("stratum_size", lit(per_stratum))
    return sampled.join(broadcast(stratum_sizes), "stratum").select(
        *groups.columns, "stratum_size", weight.alias("weight")
    )


def _named_struct(**fields: ColumnOrName) -> Column:
    return struct(*[as_column(value).alias(name) for name, value in fields.items()])

"""Impute the broad food group from a record's names, ingredients and nutrients.

Naive Bayes needs only counts, so it trains in one pass and treats missing features as no evidence.
The model is a sparse table of co-occurring groups and terms. The most frequent terms, up to a size
limit, are broadcast and scored map-side. The rest are looked up with a join, so the model supports
a vocabulary of any size.
"""

from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    arrow_udf,
    col,
    collect_list,
    concat,
    explode,
    lit,
    log,
    monotonically_increasing_id,
    octet_length,
    struct,
)
from pyspark.sql.types import ArrayType

from pantrylake.functions.tags import first_tag, ingredient_set
from pantrylake.learning.features import (
    is_training_row,
    nutrient_terms,
    split_of,
    text_terms,
)
from pantrylake.nutrition.facts import with_main_amounts
from pantrylake.operators.joins import BROADCAST_BYTES, lookup_join, union_by_name
from pantrylake.operators.lineage import materialize_table
from pantrylake.operators.numbering import assign_dense_ids
from pantrylake.operators.sieves import possibly_among, split_among
from pantrylake.operators.vectors import concat_ranges

# Most terms never occur with most groups, so add-one smoothing would overwhelm the observed counts.
SMOOTHING = 0.1

# Log-likelihoods are summed in fixed point (millionths), so the result does not depend on row order.
_FIXED_POINT_SCALE = 10**6
_SCORES_PER_BATCH = 2**18


def classify_food_groups(
    staged: DataFrame, broadcast_bytes: int = BROADCAST_BYTES
) -> DataFrame:
    """Return (barcode, split, food_group, predicted) for every staged row.

    Predicts the most likely group that shares a term with the row, falling back to the most frequent group.
    Predictions are null if there are no training rows. `broadcast_bytes` affects performance only.
    """
    food_group = first_tag("food_groups_tags")
    terms = concat(
        text_terms("product_name.text", ingredient_set("ingredients_original_tags")),
        nutrient_terms(),
    )
    features = materialize_table(
        with_main_amounts(staged).select(
            monotonically_increasing_id().alias("row_id"),
            "barcode",
            split_of(food_group, "barcode").alias("split"),
            food_group.alias("food_group"),
            array_distinct(terms).alias("terms"),
        )
    )
    training = features.filter(is_training_row())
    count_aggs = [F.count("*").alias("rows"), F.sum(array_size("terms")).alias("terms")]
    groups = assign_dense_ids(
        training.groupBy("food_group").agg(*count_aggs),
        "group",
        order=["food_group"],
        first=0,
    )
    model = materialize_table(_train_naive_bayes(training, groups))
    term_bytes = octet_length("term") + 16 + 16 * array_size("gains")
    freq_histogram = sorted(
        model.groupBy("uses").agg(F.count("*"), F.sum(term_bytes)).collect(),
        reverse=True,
    )
    cumulative_bytes = accumulate(num_bytes for _, _, num_bytes in freq_histogram)
    max_rare_freq = next(
        (
            row["uses"]
            for row, total in zip(freq_histogram, cumulative_bytes)
            if total > broadcast_bytes
        ),
        0,
    )
    common_terms = model.filter(col("uses") > max_rare_freq)
    rare_terms = model.filter(col("uses") <= max_rare_freq)

    unseen_prob = SMOOTHING / (
        col("terms") + SMOOTHING * max(1, sum(count for _, count, _ in freq_histogram))
    )
    groups = groups.withColumns(
        {
            "prior": _fixed_point_log(col("rows")),
            "unseen": _fixed_point_log(unseen_prob),
        }
    )
    broadcast_model = staged.sparkSession.sparkContext.broadcast(
        (groups.toArrow().sort_by("group"), common_terms.toArrow())
    )

    def predict(terms: pa.Array, rare_gains: pa.Array) -> pa.Array:
        return _predict_groups(*broadcast_model.value, terms, rare_gains)

    null_gains = lit(None).cast(ArrayType(model.schema["gains"].dataType))
    features = (
        _with_rare_term_gains(features, rare_terms)
        if max_rare_freq
        else features.withColumn("rare_gains", null_gains)
    )
    predicted = arrow_udf(predict, "string")("terms", "rare_gains").alias("predicted")
    return features.select("barcode", "split", "food_group", predicted)


def _train_naive_bayes(training: DataFrame, groups: DataFrame) -> DataFrame:
    """Compute each term's frequency (`uses`) and, per group it occurs in, its log-likelihood `gain` over an unseen term."""
    counts = (
        training.select("food_group", explode("terms").alias("term"))
        .groupBy("food_group", "term")
        .count()
    )
    group_gain = struct(
        "group", _fixed_point_log(1 + col("count") / SMOOTHING).alias("gain")
    )
    indexed_counts = lookup_join(counts, groups, "food_group")
    return indexed_counts.groupBy("term").agg(
        F.sum("count").alias("uses"), collect_list(group_gain).alias("gains")
    )


def _with_rare_term_gains(features: DataFrame, rare_terms: DataFrame) -> DataFrame:
    """Add the gains of each row's rare terms as `rare_gains`. Most rows have none and are not shuffled."""
    candidates = possibly_among(
        features.select("row_id", explode("terms").alias("term")),
        rare_terms.select("term"),
    )
    row_gains = (
        lookup_join(candidates, rare_terms, "term")
        .groupBy("row_id")
        .agg(collect_list("gains").alias("rare_gains"))
    )
    row_gains = materialize_table(row_gains)
    passthrough_rows, rows_to_join = split_among(features, row_gains.select("row_id"))
    return union_by_name(
        [passthrough_rows, rows_to_join.join(row_gains, "row_id", "left")]
    )


def _fixed_point_log(value: Column) -> Column:
    return (log(value) * _FIXED_POINT_SCALE).cast("long")


def _predict_groups(
    groups: pa.Table, common_terms: pa.Table, terms: pa.Array, rare_gains: pa.Array
) -> pa.Array:
    """Predict each row's group from its common terms and rare-term gains. Ties are broken by lowest group id."""
    if not groups.num_rows:
        return pa.nulls(len(terms), pa.string())
    log_prior, unseen_log_prob, group_sizes = (
        groups[name].to_numpy() for name in ("prior", "unseen", "rows")
    )
    gain_lists = common_terms["gains"].combine_chunks(), rare_gains.flatten()
    lengths = np.concatenate([part.value_lengths().to_numpy() for part in gain_lists])
    offsets = np.cumsum(lengths) - lengths
    group_ids, gains = (
        np.concatenate([part.flatten().field(name).to_numpy() for part in gain_lists])
        for name in ("group", "gain")
    )

    term_ids = (
        pc.index_in(terms.flatten(), common_terms["term"].combine_chunks())
        .fill_null(-1)
        .to_numpy()
    )
    term_ids = np.concatenate(
        [term_ids, np.arange(common_terms.num_rows, len(lengths))]
    )
    row_indices = np.concatenate(
        [part.value_parent_indices().to_numpy() for part in (terms, rare_gains)]
    )
    predictions = []
    batch_size = max(1, _SCORES_PER_BATCH // groups.num_rows)
    for start in range(0, len(terms), batch_size):
        row_count = min(batch_size, len(terms) - start)
        mask = (
            (term_ids >= 0) & (row_indices >= start) & (row_indices < start + row_count)
        )
        batch_rows = row_indices[mask] - start
        batch_term_ids = term_ids[mask]
        gain_indices = concat_ranges(offsets[batch_term_ids], lengths[batch_term_ids])
        flat_indices = (
            np.repeat(batch_rows * groups.num_rows, lengths[batch_term_ids])
            + group_ids[gain_indices]
        )
        gain_sums = np.bincount(
            flat_indices, gains[gain_indices], row_count * groups.num_rows
        ).reshape(row_count, -1)
        scores = np.where(
            gain_sums > 0,
            log_prior
            + np.bincount(batch_rows, minlength=row_count)[:, None] * unseen_log_prob
            + gain_sums,
            -np.inf,
        )
        predictions.append(
            np.where(gain_sums.any(axis=1), scores.argmax(axis=1), group_sizes.argmax())
        )
    return groups["food_group"].combine_chunks().take(np.concatenate(predictions))

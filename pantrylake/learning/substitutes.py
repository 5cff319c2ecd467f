"""Find ingredient substitutes by comparing the contexts in which ingredients occur.

An ingredient's context embedding (`company`) is the mean embedding of the lists that contain it, in a
latent space learned from all product and recipe lists. Its weight grows with the number of lists. One or
two lists give little signal, so rare ingredients, which are often typos, rely more on character trigrams.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    arrow_udf,
    col,
    concat,
    count,
    explode,
    hypot,
    lit,
    regexp_extract_all,
    transform,
)

from pantrylake.functions.tags import ingredient_set, recipe_tags
from pantrylake.functions.text import words
from pantrylake.ingredients.flatten import INGREDIENT
from pantrylake.operators.joins import union_by_name
from pantrylake.operators.latent_space import TERM_BUCKETS, learn_space, term_buckets
from pantrylake.operators.lineage import materialize
from pantrylake.operators.neighbours import nearest_neighbours
from pantrylake.operators.vectors import (
    VECTOR_TYPE,
    as_lists,
    as_matrix,
    normalize_rows,
    vector_sum,
)

CONTEXT_DIMENSIONS = 32
TRIGRAM_DIMENSIONS = 128

# List count at which an ingredient's context and trigram embeddings have equal weight.
EQUAL_WEIGHT_LIST_COUNT = 4

# Pseudo-count that shrinks the similarity of tags found in few product records, which may be typos themselves.
SHRINKAGE_RECORDS = 0.5


def embed_ingredients(
    staged_df: DataFrame, recipes_df: DataFrame, num_buckets: int = TERM_BUCKETS
) -> DataFrame:
    """Return every non-empty ingredient with its context embedding (`company`) and occurrence counts.

    `lists` counts the lists that contain the ingredient, and `records` counts those from product records.
    """
    lists_df = union_by_name(
        [
            staged_df.select(
                ingredient_set("ingredients_original_tags").alias("listed"),
                lit(True).alias("is_record"),
            ),
            recipes_df.select(
                ingredient_set(recipe_tags("ingredients")).alias("listed")
            ),
        ]
    )
    lists_df = materialize(
        lists_df.withColumn("buckets", term_buckets("listed", num_buckets))
    ).filter(array_size("listed") > 0)
    embedded_df = lists_df.withColumn(
        "vector",
        learn_space(lists_df, CONTEXT_DIMENSIONS, num_buckets).embed("buckets"),
    )
    count_cols = [count("*").alias("lists"), count("is_record").alias("records")]
    return (
        embedded_df.select(explode("listed").alias(INGREDIENT), "is_record", "vector")
        .groupBy(INGREDIENT)
        .agg(vector_sum("vector", CONTEXT_DIMENSIONS).alias("company"), *count_cols)
    )


def find_substitutes_for_unmatched(
    staged_df: DataFrame,
    recipes_df: DataFrame,
    k: int = 3,
    num_buckets: int = TERM_BUCKETS,
) -> DataFrame:
    """Find the `k` most similar product ingredients for each unmatched recipe ingredient.

    The result has columns (ingredient, place, substitute, similarity).
    """
    return propose_substitutes(
        materialize(embed_ingredients(staged_df, recipes_df, num_buckets)), k
    )


def propose_substitutes(ingredients_df: DataFrame, k: int) -> DataFrame:
    """Rank substitutes from the output of `embed_ingredients`. See `find_substitutes_for_unmatched` for the schema."""

    def build_vectors(
        df: DataFrame, company_weight: Column, wording_weight: Column
    ) -> DataFrame:
        input_cols = [
            "company",
            _hash_trigrams(INGREDIENT),
            company_weight,
            wording_weight,
        ]
        return df.select(
            INGREDIENT, arrow_udf(_combine_embeddings, VECTOR_TYPE)(*input_cols)
        )

    list_count = col("lists")
    record_count = col("records")
    norm = hypot(list_count, lit(EQUAL_WEIGHT_LIST_COUNT))
    candidate_weight = record_count / (record_count + SHRINKAGE_RECORDS) / 2**0.5
    unmatched_df = build_vectors(
        ingredients_df.filter(record_count == 0),
        list_count / norm,
        EQUAL_WEIGHT_LIST_COUNT / norm,
    )
    candidates_df = build_vectors(
        ingredients_df.filter(record_count > 0), candidate_weight, candidate_weight
    )
    return nearest_neighbours(unmatched_df, candidates_df, k).toDF(
        INGREDIENT, "place", "substitute", "similarity"
    )


def _hash_trigrams(text_col: str) -> Column:
    padded = concat(lit(" "), array_join(words(text_col), " "), lit(" "))
    return transform(
        regexp_extract_all(padded, lit("(?=(...))"), 1), lambda trigram: F.hash(trigram)
    )


def _combine_embeddings(
    company: pa.Array,
    trigram_hashes: pa.Array,
    company_weight: pa.Array,
    wording_weight: pa.Array,
) -> pa.Array:
    """Concatenate the normalized, weighted context and trigram vectors, plus a dimension that pads to unit norm.

    Trigrams use signed feature hashing so that collisions tend to cancel out.
    """
    hashes = trigram_hashes.flatten().to_numpy()
    row_indices = trigram_hashes.value_parent_indices().to_numpy()
    trigram_vectors = np.zeros((len(company), TRIGRAM_DIMENSIONS), np.float32)
    np.add.at(
        trigram_vectors, (row_indices, hashes % TRIGRAM_DIMENSIONS), np.sign(hashes)
    )
    weights = np.column_stack([company_weight, wording_weight])
    norm_padding = np.sqrt(np.maximum(1 - (weights**2).sum(axis=1, keepdims=True), 0))
    components = [
        weights[:, :1] * normalize_rows(as_matrix(company)),
        weights[:, 1:] * normalize_rows(trigram_vectors),
        norm_padding,
    ]
    return as_lists(np.hstack(components).astype(np.float32))

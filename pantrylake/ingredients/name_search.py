"""Full-text search of product names, to find products that are an ingredient rather than contain it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    array_size,
    avg,
    col,
    collect_list,
    count,
    explode,
    explode_outer,
    lit,
    log,
    sort_array,
)

from pantrylake.catalog.staging import PRODUCT_KEY
from pantrylake.functions.text import words
from pantrylake.ingredients.flatten import INGREDIENT
from pantrylake.operators.joins import repartition_for_fan_out, lookup_join
from pantrylake.operators.lineage import materialize, materialize_table
from pantrylake.operators.ranking import top_per_group

# Standard BM25 parameters: term frequency saturation (k1) and length normalization (b).
BM25_K1 = 1.2
BM25_B = 0.75

# Round scores to this precision when ranking, so floating-point summation order cannot change the result.
_RANKING_DECIMALS = 6


def search_names(ingredients: DataFrame, products: DataFrame, k: int = 5) -> DataFrame:
    """For each of the distinct ingredients, return the top `k` logical products by BM25 score of their name.

    Names with the same length and matching query terms tie for every ingredient, so only the `k` smallest
    keys in each such group are scored, regardless of how many names contain a common term.
    """
    query_terms = materialize_table(
        ingredients.withColumn("word", explode(array_distinct(words(INGREDIENT))))
    )
    names = materialize(_extract_matching_terms(products, query_terms))
    name_count, mean_length = names.agg(count("*"), avg("length")).first()

    word = explode(array_distinct("words")).alias("word")
    idf = log(1 + (name_count - count("*") + 0.5) / (count("*") + 0.5))
    idf_by_term = names.select(word).groupBy("word").agg(idf.alias("rarity"))
    weighted_terms = materialize_table(query_terms.join(idf_by_term, "word"))

    candidates = repartition_for_fan_out(
        top_per_group(names, ["length", "words"], [PRODUCT_KEY], k), by=[PRODUCT_KEY]
    )
    tf = array_size("words") - array_size(array_remove("words", col("word")))
    length_norm = BM25_K1 * (1 - BM25_B + BM25_B * col("length") / lit(mean_length))
    postings = candidates.select("*", word).select(
        PRODUCT_KEY, "word", (tf / (tf + length_norm)).alias("presence")
    )
    scores = (
        lookup_join(postings, weighted_terms, "word")
        .groupBy(INGREDIENT, PRODUCT_KEY)
        .agg(F.sum(col("rarity") * col("presence") * (BM25_K1 + 1)).alias("score"))
    )
    top_k = top_per_group(
        scores,
        [INGREDIENT],
        [F.round("score", _RANKING_DECIMALS).desc(), PRODUCT_KEY],
        k,
    )
    return top_k.select(INGREDIENT, "place", PRODUCT_KEY, "score")


def _extract_matching_terms(products: DataFrame, query_terms: DataFrame) -> DataFrame:
    """Return each product name's token count (`length`) and its sorted tokens that match a query term (`words`)."""
    names = products.select(PRODUCT_KEY, words("canonical_product_name").alias("words"))
    tokens = names.select(
        PRODUCT_KEY,
        array_size("words").alias("length"),
        explode_outer("words").alias("word"),
    )
    joined = lookup_join(
        tokens,
        query_terms.select("word", col("word").alias("sought")).distinct(),
        "word",
        "left",
    )
    return joined.groupBy(PRODUCT_KEY, "length").agg(
        sort_array(collect_list("sought")).alias("words")
    )

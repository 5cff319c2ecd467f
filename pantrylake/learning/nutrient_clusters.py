"""K-means clustering of the catalogue by nutrient profile."""

from functools import reduce
from operator import and_

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, count, lit, stddev_pop

from pantrylake.learning.features import is_plausible
from pantrylake.nutrition.facts import with_main_amounts
from pantrylake.operators.lineage import materialize

PROFILE_NUTRIENTS = ("fat", "carbohydrates", "sugars", "proteins", "salt")


def cluster_profiles(
    staged: DataFrame, num_clusters: int = 12, seed: int = 0
) -> DataFrame:
    """Return the barcode, nutrient profile and `cluster_no` of every staged row whose five amounts are all plausible.

    Amounts are standardized first, so that salt contributes as much to the distance as carbohydrates.
    """
    amounts = materialize(
        with_main_amounts(staged).select("barcode", *PROFILE_NUTRIENTS)
    )
    profiles = amounts.filter(reduce(and_, map(is_plausible, PROFILE_NUTRIENTS)))
    row_count, *stats = profiles.agg(
        count("*"), *[array(avg(name), stddev_pop(name)) for name in PROFILE_NUTRIENTS]
    ).first()
    if not row_count:
        return profiles.withColumn("cluster_no", lit(0))
    standardized = [
        (col(name) - mean) / (stddev or 1.0)
        for name, (mean, stddev) in zip(PROFILE_NUTRIENTS, stats)
    ]
    features = profiles.withColumn("features", array_to_vector(array(*standardized)))
    model = KMeans(k=num_clusters, seed=seed, predictionCol="cluster_no").fit(features)
    return model.transform(features).drop("features")

"""Machine learning queries. Each trains a model on a dataset directory's tables and returns its predictions."""

from pyspark.sql import DataFrame, SparkSession

from pantrylake.catalog.staging import read_staged
from pantrylake.learning import (
    food_groups,
    nutrient_clusters,
    nutriscore,
    recipe_completion,
    substitutes,
)
from pantrylake.sources.datasets import read_table


def predict_nutriscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the Nutri-Score from nutrient amounts for both labelled and unlabelled records."""
    return nutriscore.predict_scores(read_staged(spark, data_dir))


def classify_food_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the broad food group of every staged row from its name, ingredients and nutrients."""
    return food_groups.classify_food_groups(read_staged(spark, data_dir))


def cluster_nutrient_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the catalogue's products into twelve clusters by nutrient profile."""
    return nutrient_clusters.cluster_profiles(read_staged(spark, data_dir))


def complete_recipes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest ten additional ingredients per community recipe, with a held-out ingredient for evaluation."""
    return recipe_completion.complete_recipes(
        read_table(spark, data_dir, "community_recipes")
    )


def ingredient_substitutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest three product ingredients as substitutes for each unmatched recipe ingredient."""
    recipes_df = read_table(spark, data_dir, "community_recipes")
    return substitutes.find_substitutes_for_unmatched(
        read_staged(spark, data_dir), recipes_df
    )

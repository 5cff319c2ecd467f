"""Predict the Nutri-Score from the eight main nutrient amounts.

The score is a sum of per-nutrient points, so the model is additive, with one linear spline per nutrient.
This reduces to a linear regression, which MLlib solves in a single pass over the training rows.
"""

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, isnull, lit

from pantrylake.functions.nutrients import MAIN_NUTRIENTS
from pantrylake.learning.features import is_training_row, nutrient_level, split_of
from pantrylake.nutrition.facts import with_main_amounts
from pantrylake.operators.lineage import materialize

# Nutrient levels at which a spline's slope can change.
SPLINE_KNOTS = (0.0, 0.1, 0.15, 0.2, 0.3, 0.45, 0.65)
RIDGE_PENALTY = 0.001

# Further decimals would only reflect floating-point summation order across tasks.
_DECIMALS = 3


def predict_scores(staged_df: DataFrame) -> DataFrame:
    """Return (barcode, split, nutriscore, predicted) for rows with at least one main nutrient amount.

    `predicted` is null if there are no training rows.
    """
    nutrients_df = with_main_amounts(staged_df).dropna(
        how="all", subset=list(MAIN_NUTRIENTS)
    )
    level_cols = [
        nutrient_level(nutrient).alias(nutrient) for nutrient in MAIN_NUTRIENTS
    ]
    split_col = split_of("nutriscore", "barcode").alias("split")
    dataset_df = materialize(
        nutrients_df.select("barcode", split_col, "nutriscore", *level_cols)
    )
    if dataset_df.filter(is_training_row()).isEmpty():
        scored_df = dataset_df.withColumn("prediction", lit(None).cast("double"))
    else:
        dataset_df = _with_features(dataset_df)
        regression = LinearRegression(
            labelCol="nutriscore", solver="normal", regParam=RIDGE_PENALTY
        )
        scored_df = regression.fit(dataset_df.filter(is_training_row())).transform(
            dataset_df
        )
    return scored_df.select(
        "barcode",
        "split",
        "nutriscore",
        F.round("prediction", _DECIMALS).alias("predicted"),
    )


def _with_features(levels_df: DataFrame) -> DataFrame:
    features = {}
    for nutrient in MAIN_NUTRIENTS:
        features[f"{nutrient}_unknown"] = isnull(nutrient)
        for knot_idx, knot in enumerate(SPLINE_KNOTS):
            features[f"{nutrient}_above_{knot_idx}"] = expr(
                f"greatest({nutrient} - {knot}d, 0d)"
            )
    return VectorAssembler(inputCols=list(features), outputCol="features").transform(
        levels_df.withColumns(features)
    )

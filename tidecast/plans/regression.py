"""One demand model for all restaurants and items, learnt from the order features.

A linear model on hashed categories (restaurant, item, month, weekday) and the
lag, rolling and average features.  Units span several orders of magnitude and
include returns, so targets and features are read on an asinh scale, which is
close to a logarithm for large values and defined for negative ones.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidecast.functions.model_terms import floor_at_zero
from tidecast.operators.features import daily_demand_features
from tidecast.schemas import FEATURE_NAMES
from tidecast.session import cut_lineage

CATEGORIES = ["restaurant_id", "item_id", "month", "day_of_week", "is_weekend"]
HASHED_FEATURES = 1 << 16
REGULARISATION = 0.001


def model_inputs(features: DataFrame) -> DataFrame:
    """The model's columns: a missing feature reads 0 and sets a flag of its own."""
    known = {n: F.nanvl(F.col(n).cast("double"), F.lit(None).cast("double")) for n in FEATURE_NAMES}
    return features.select(
        "restaurant_id", "item_id", "date", "units", F.month("date").cast("string").alias("month"),
        F.col("day_of_week").cast("string").alias("day_of_week"), F.col("is_weekend").cast("string").alias("is_weekend"),
        *[F.coalesce(F.asinh(c), F.lit(0.0)).alias(n) for n, c in known.items()],
        *[c.isNull().cast("double").alias(f"no_{n}") for n, c in known.items()],
        F.asinh(F.col("units").cast("double")).alias("label"))


def train_regressor(orders: DataFrame, items: DataFrame, path: str, horizon: int = 15) -> DataFrame:
    """Train on all days but the last ``horizon``, predict those, and save the model
    (``path/model``) with its mean absolute and mean squared error (``path/metrics``).

    Returns the test rows with ``predicted_units``, never negative, null or NaN.  Needs
    orders from before the test days."""
    rows = cut_lineage(model_inputs(daily_demand_features(orders, items, materialize=True))
                       .where(F.col("units").isNotNull()), "regressor-rows")
    first_test_day = F.date_sub(rows.select(F.max("date")).scalar(), horizon - 1)
    numbers = [*FEATURE_NAMES, *[f"no_{n}" for n in FEATURE_NAMES]]
    hasher = FeatureHasher(inputCols=[*CATEGORIES, *numbers], outputCol="features", numFeatures=HASHED_FEATURES)
    regression = LinearRegression(regParam=REGULARISATION, solver="l-bfgs", maxIter=50)
    model = Pipeline(stages=[hasher, regression]).fit(rows.where(F.col("date") < first_test_day))
    model.write().save(f"{path}/model")
    scored = model.transform(rows.where(F.col("date") >= first_test_day)).select(
        "restaurant_id", "item_id", "date", "units", floor_at_zero(F.sinh("prediction")).alias("predicted_units"))
    error = F.col("units") - F.col("predicted_units")
    scored.agg(F.avg(F.abs(error)).alias("mae"), F.avg(error * error).alias("mse")).write.parquet(f"{path}/metrics")
    return scored

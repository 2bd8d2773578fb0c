"""Trip duration prediction from distance, zones and pickup time.

The model is a ridge regression on log pace (minutes per mile). Rush hours and slow zones therefore
have multiplicative effects, and the prediction targets the median, which is robust to a few very
slow trips.
"""

import math
import sys
from collections.abc import Mapping

from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterhouse.models import training
from meterhouse.models.training import CellModel, FeatureSpec

_SUNDAY, _SATURDAY = 1, 7
# Sub-second trips are recorded with a duration of 0 and are treated as lasting half a second.
_MIN_DURATION_MINUTES = 0.5 / 60
# The effect of a zone or hour with this many trips is shrunk by half.
_PRIOR_TRIPS = 6


def fit_pace_model(trips: DataFrame) -> CellModel:
    """Fit the pace model to curated trips, down-weighting those with implausible speeds."""
    distance = training.scaled_distance(step=0.025)
    is_weekend = F.col("pickup_weekday").isin(_SUNDAY, _SATURDAY)
    feature_spec = FeatureSpec(
        categories={
            "weekend": is_weekend,
            "hour": F.col("pickup_hour"),
            "weekend_hour": F.when(is_weekend, F.col("pickup_hour")),
            "origin": F.col("PULocationID"),
            "destination": F.col("DOLocationID"),
        },
        numbers={"distance": distance, "distance_squared": distance * distance},
    )
    log_pace = F.log(
        F.greatest("trip_duration_minutes", F.lit(_MIN_DURATION_MINUTES))
    ) - F.log(training.imputed_miles())
    typical_pace = training.TYPICAL_MINUTES_PER_MILE
    return training.fit(
        trips,
        feature_spec,
        log_pace,
        _fit_ridge,
        math.log(typical_pace),
        training.robust_weight(log_pace, typical_pace),
    )


def predict_minutes(model: CellModel, trips: DataFrame) -> DataFrame:
    """Add ``predicted_minutes`` to curated trips. The prediction is finite and non-negative for any input."""
    minutes = F.least(
        F.exp("log_pace") * training.imputed_miles(), F.lit(sys.float_info.max)
    )
    return (
        model.predict(trips, "log_pace")
        .withColumn("predicted_minutes", minutes)
        .drop("log_pace")
    )


def _fit_ridge(cells: DataFrame, metrics: Mapping[str, float]) -> LinearRegressionModel:
    # MLlib divides the penalty by the standard deviation of the labels.
    reg_param = _PRIOR_TRIPS / metrics["weight"] * metrics["spread"]
    ridge = LinearRegression(
        solver="l-bfgs",
        weightCol="weight",
        standardization=False,
        regParam=reg_param,
        tol=1e-2,
    )
    return ridge.fit(cells)

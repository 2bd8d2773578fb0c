"""Prediction of whether a rider paying by card will tip. Meters only record tips for card payments."""

from collections.abc import Mapping

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterhouse.functions.numbers import is_finite
from meterhouse.models import training
from meterhouse.models.training import CellModel, FeatureSpec

CARD_PAYMENT_TYPE = 1
# With this penalty, the effect of a category with about fifteen trips is shrunk by half.
_REGULARIZATION = 2.5


def label_card_trips(trips: DataFrame) -> DataFrame:
    """Filter to card trips with a known tip amount and add the ``tipped`` label."""
    card_trips = trips.filter(
        (F.col("payment_type") == CARD_PAYMENT_TYPE) & is_finite("tip_amount")
    )
    return card_trips.withColumn("tipped", F.col("tip_amount") > 0)


def fit_tipping_model(labelled_trips: DataFrame) -> CellModel:
    """Fit a logistic regression to the output of :func:`label_card_trips`. Amounts are excluded to avoid target leakage."""
    feature_spec = FeatureSpec(
        categories={
            "vendor": F.col("VendorID"),
            "hour": F.col("pickup_hour"),
            "origin": F.col("PULocationID"),
            "in_company": F.col("passenger_count") > 1,
        },
        numbers={"distance": training.scaled_distance(step=0.125)},
    )
    return training.fit(
        labelled_trips,
        feature_spec,
        F.col("tipped").cast("double"),
        _fit_logistic_regression,
        default=0.5,
    )


def predict_tip_probability(model: CellModel, trips: DataFrame) -> DataFrame:
    """Add ``tip_probability`` to curated trips."""
    return model.predict(
        trips, "tip_probability", vector_to_array(F.col("probability"))[1]
    )


def _fit_logistic_regression(
    cells: DataFrame, metrics: Mapping[str, float]
) -> LogisticRegressionModel:
    """Fit the classifier. A cell's label is its tip rate, so each cell expands to a weighted positive and negative row."""
    examples = cells.selectExpr(
        "features",
        "stack(2, 1D, weight * label, 0D, weight * (1 - label)) AS (label, weight)",
    )
    reg_param = _REGULARIZATION / metrics["weight"]
    return LogisticRegression(
        weightCol="weight", standardization=False, regParam=reg_param, tol=1e-4
    ).fit(examples)

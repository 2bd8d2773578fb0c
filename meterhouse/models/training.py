"""Scalable training of linear MLlib models on trips.

All features are categorical or coarsely rounded numbers, so trips with identical features are
aggregated into one weighted row, called a cell. Trips are scanned once, and the solver runs only on
the cells.
"""

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.ml import Model, Pipeline, PipelineModel
from pyspark.ml.feature import CountVectorizer, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterhouse.functions.logic import to_column
from meterhouse.functions.numbers import is_finite
from meterhouse.sources.layouts import quoted
from meterhouse.sources.scratch import cached, stored_briefly

# Imputed when the distance is null, NaN or infinite.
TYPICAL_MILES = 3.0
TYPICAL_MINUTES_PER_MILE = 5.0

# A ratio that differs from the typical one by this factor, such as 90 miles an hour, gets half weight.
_OUTLIER_FACTOR = 7.5
_MAX_CATEGORIES = 2**31 - 1


def robust_weight(log_ratio: Column, typical_ratio: float) -> Column:
    """Return a weight that is near 1 for typical ratios and decays smoothly, never reaching 0, for likely meter faults."""
    return 1 / (
        1 + ((log_ratio - math.log(typical_ratio)) / math.log(_OUTLIER_FACTOR)) ** 8
    )


def damped_count() -> Column:
    """Return a group's log-damped row count as its weight, so that heavily duplicated records cannot dominate the fit."""
    return 1 + F.log(F.count("*"))


def imputed_miles() -> Column:
    """Return the trip distance if it is positive and finite, otherwise :data:`TYPICAL_MILES`."""
    miles = F.col("trip_distance")
    return F.when((miles > 0) & is_finite(miles), miles).otherwise(TYPICAL_MILES)


def scaled_distance(step: float) -> Column:
    """Return the distance on a scale that is logarithmic for typical trips and saturates at -1 and 1.

    This keeps fitted effects finite for any distance. The result is rounded to a multiple of ``step``.
    """
    return F.rint(F.tanh(F.log(imputed_miles()) / 4) / step) * step


@dataclass(frozen=True)
class FeatureSpec:
    """A model's input features. Categorical features may be null; numeric features must be finite."""

    categories: Mapping[str, Column]
    numbers: Mapping[str, Column]

    def columns(self) -> dict[str, Column]:
        """Return all feature expressions, keyed by name."""
        return {**self.categories, **self.numbers}

    def tokens(self) -> Column:
        """Return an array with one token, such as ``vendor=2``, per non-null categorical feature."""
        token_exprs = (
            F.concat(F.lit(f"{name}="), F.col(name).cast("string"))
            for name in self.categories
        )
        return F.array_compact(F.array(*token_exprs))


@dataclass(frozen=True)
class CellModel:
    """A fitted model. It predicts ``constant`` if there were no training cells or all had the same label."""

    inputs: FeatureSpec
    fitted: PipelineModel | None
    constant: float

    def predict(
        self,
        trips: DataFrame,
        output_column: str,
        prediction: Column | str = "prediction",
    ) -> DataFrame:
        """Add the model's ``prediction`` as ``output_column``, without a shuffle. Unseen categories are ignored."""
        if self.fitted is None:
            return trips.withColumn(output_column, F.lit(self.constant))
        tokenised = trips.withColumns(self.inputs.columns()).withColumn(
            "tokens", self.inputs.tokens()
        )
        return self.fitted.transform(tokenised).select(
            *map(quoted, trips.columns), to_column(prediction).alias(output_column)
        )


def fit(
    trips: DataFrame,
    feature_spec: FeatureSpec,
    label: Column,
    solver: Callable[[DataFrame, Mapping[str, float]], Model],
    default: float,
    sample_weight: Column | float = 1.0,
) -> CellModel:
    """Aggregate trips into cells and call ``solver`` to fit a model to their ``features``, ``label`` and ``weight``.

    The solver also receives the cells' total ``weight`` and label standard deviation, ``spread``. Every
    trip contributes in proportion to its ``sample_weight``, and every category value gets a coefficient.
    """
    feature_columns = (
        value.alias(name) for name, value in feature_spec.columns().items()
    )
    labelled_trips = trips.select(
        *feature_columns, label.alias("label"), F.lit(sample_weight).alias("trust")
    )
    aggregated = labelled_trips.groupBy(*feature_spec.columns()).agg(
        (F.sum(F.col("label") * F.col("trust")) / F.sum("trust")).alias("label"),
        (F.avg("trust") * damped_count()).alias("weight"),
    )
    label_stats = {
        "lowest": F.min("label"),
        "highest": F.max("label"),
        "spread": F.stddev_pop("label"),
    }
    with stored_briefly(aggregated, weight=F.sum("weight"), **label_stats) as cells:
        if cells.metrics["lowest"] == cells.metrics["highest"]:
            return CellModel(
                feature_spec, None, cells.metrics["lowest"] if cells.size else default
            )
        tokenised = cells.rows.withColumn("tokens", feature_spec.tokens())
        encoder = Pipeline(
            stages=[
                CountVectorizer(
                    inputCol="tokens", outputCol="indicators", vocabSize=_MAX_CATEGORIES
                ),
                VectorAssembler(
                    inputCols=[*feature_spec.numbers, "indicators"],
                    outputCol="features",
                ),
            ]
        ).fit(tokenised)
        with cached(
            encoder.transform(tokenised).select("features", "label", "weight")
        ) as encoded:
            model = solver(encoded, cells.metrics)
    return CellModel(
        feature_spec,
        PipelineModel([encoder, _drop_training_summary(model, trips)]),
        default,
    )


def _drop_training_summary(model: Model, df: DataFrame) -> Model:
    """Drop the training summary. It references the session, which is not serialisable once it has observed metrics."""
    model._java_obj.setSummary(df.sparkSession._jvm.scala.Option.empty())
    return model

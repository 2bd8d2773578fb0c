"""Anomaly detection for trips with an inconsistent distance, duration, fare and route.

Each trip is scored on three log-scale z-scores: distance given route, duration given distance, and
fare given both. The last two come from a multivariate Gaussian over the three log features, whitened
by its Cholesky factor. The first updates a prior from the two zones with the route's other trips.
Rare routes are therefore scored like any other, only with a larger variance.

All trips are used in training, but records are weighted by plausibility and duplicate counts are
log-damped. An outlier therefore remains an outlier however often it is duplicated.
"""

from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterhouse.functions.logic import all_not_null
from meterhouse.models.training import (
    TYPICAL_MINUTES_PER_MILE,
    robust_weight,
    damped_count,
)
from meterhouse.operators.joins import join_lookup
from meterhouse.schema import ROUTE
from meterhouse.sources.scratch import Stored, materialize, stored_briefly

ANOMALY_THRESHOLD = 6.0

_MEASURES = {
    "distance": "trip_distance",
    "duration": "trip_duration_minutes",
    "fare": "fare_amount",
}
_LOG_COLUMNS = tuple(f"log_{name}" for name in _MEASURES)
_COVARIANCE_PAIRS = tuple(combinations_with_replacement(range(len(_LOG_COLUMNS)), 2))
# Values are clamped to this range, so zero, NaN and infinity get high but finite scores.
_LEAST_VALUE, _GREATEST_VALUE = 1e-3, 1e9
# Variance floor: assume at least one percent noise in each measure, even if all training trips are identical.
_MIN_VARIANCE = 1e-4
_TYPICAL_FARE_PER_MINUTE = 1.0


@dataclass(frozen=True)
class OrdinaryTrips:
    """The model of normal trips fitted by :func:`fit_anomaly_model`.

    ``routes`` holds each route's ``route_weight``, its weighted ``route_sum`` of log distances, and
    ``zone_guess``, the prior for their mean. ``between_routes`` is the variance of route means around
    that prior, and ``within_routes`` is the variance of trips around their route mean. ``mean`` and
    ``whitening`` parameterise the Gaussian. Anomalies found by the first-pass model, ``draft``, are
    down-weighted in all of these estimates.
    """

    routes: Stored
    within_routes: float
    between_routes: float
    mean: np.ndarray
    whitening: np.ndarray
    draft: "OrdinaryTrips | None"

    def score(self, trips: DataFrame, in_sample: bool = True) -> DataFrame:
        """Add the three ``*_surprise`` z-scores, ``anomaly_score``, ``is_anomaly`` and ``main_reason``.

        A z-score is positive when the value is higher than expected. Use ``in_sample`` for training
        trips, so that each trip is excluded from its own route's statistics (leave-one-out).
        """
        weighted = (
            _with_sample_weights(trips, self.draft)
            if in_sample
            else _with_log_features(trips).withColumn("trust", F.lit(0.0))
        )
        z_scores = {
            "distance_surprise": self._detour(F.col("trust")),
            "duration_surprise": self._whitened("log_duration"),
            "fare_surprise": self._whitened("log_fare"),
        }
        score = F.sqrt(sum(F.col(name) * F.col(name) for name in z_scores))
        max_abs_z_score = F.greatest(*map(F.abs, z_scores))
        reason = F.coalesce(
            *(
                F.when(F.abs(f"{name}_surprise") == max_abs_z_score, name)
                for name in _MEASURES
            )
        )
        return (
            join_lookup(weighted, self.routes, ROUTE, "left")
            .select(
                *trips.columns,
                *(z_score.alias(name) for name, z_score in z_scores.items()),
            )
            .withColumns(
                {
                    "anomaly_score": score,
                    "is_anomaly": score > ANOMALY_THRESHOLD,
                    "main_reason": reason,
                }
            )
        )

    def _detour(self, sample_weight: Column) -> Column:
        """Return the z-score of log distance given the route. Trips with a null zone have no route and use only the prior."""
        peer_weight, peer_sum = (
            F.zeroifnull(F.when(all_not_null(*ROUTE), total))
            for total in (
                F.col("route_weight") - sample_weight,
                F.col("route_sum") - sample_weight * F.col("log_distance"),
            )
        )
        prior_weight = self.within_routes / self.between_routes
        prior_mean = F.coalesce("zone_guess", F.lit(float(self.mean[0])))
        posterior_mean = (peer_sum + prior_weight * prior_mean) / (
            peer_weight + prior_weight
        )
        return (F.col("log_distance") - posterior_mean) / F.sqrt(
            self.within_routes * (1 + 1 / (peer_weight + prior_weight))
        )

    def _whitened(self, log_column: str) -> Column:
        """Return the z-score of a log feature, conditional on the preceding features."""
        weights = self.whitening[_LOG_COLUMNS.index(log_column)].tolist()
        return sum(
            (F.col(name) - mean) * weight
            for name, mean, weight in zip(_LOG_COLUMNS, self.mean.tolist(), weights)
        )


def fit_anomaly_model(trips: DataFrame) -> OrdinaryTrips:
    """Fit the model to cleaned trips, then refit with the first pass's anomalies down-weighted."""
    with stored_briefly(
        trips.groupBy(*ROUTE, *_MEASURES.values()).agg(damped_count().alias("copies"))
    ) as records:
        return _fit(records.rows, draft=_fit(records.rows, draft=None))


def _with_log_features(trips: DataFrame) -> DataFrame:
    clamped = (
        F.least(F.greatest(name, F.lit(_LEAST_VALUE)), F.lit(_GREATEST_VALUE))
        for name in _MEASURES.values()
    )
    return trips.withColumns(
        {name: F.log(value) for name, value in zip(_LOG_COLUMNS, clamped)}
    )


def _with_sample_weights(trips: DataFrame, draft: OrdinaryTrips | None) -> DataFrame:
    """Add the log features and the sample weight column, ``trust``."""
    pace_weight = robust_weight(
        F.col("log_duration") - F.col("log_distance"), TYPICAL_MINUTES_PER_MILE
    )
    sample_weight = pace_weight * robust_weight(
        F.col("log_fare") - F.col("log_duration"), _TYPICAL_FARE_PER_MINUTE
    )
    if draft is None:
        return _with_log_features(trips).withColumn("trust", sample_weight)
    anomaly_penalty = 1 + (F.col("anomaly_score") / ANOMALY_THRESHOLD) ** 8
    return _with_log_features(draft.score(trips)).withColumn(
        "trust", sample_weight / anomaly_penalty
    )


def _fit(records: DataFrame, draft: OrdinaryTrips | None) -> OrdinaryTrips:
    """Estimate the model from per-route weighted sums of the log features and their pairwise products."""
    terms = {
        "route_weight": F.lit(1.0),
        "squared_weights": F.col("weight"),
        **{name: F.col(name) for name in _LOG_COLUMNS},
        **{
            f"product_{i}_{j}": F.col(_LOG_COLUMNS[i]) * F.col(_LOG_COLUMNS[j])
            for i, j in _COVARIANCE_PAIRS
        },
    }
    weighted = _with_sample_weights(records, draft).withColumn(
        "weight", F.col("copies") * F.col("trust")
    )
    route_sums = weighted.groupBy(*ROUTE).agg(
        *(F.sum(term * F.col("weight")).alias(name) for name, term in terms.items())
    )

    route_weight = F.col("route_weight")
    has_route = all_not_null(*ROUTE)
    route_mean = F.col("log_distance") / route_weight
    zone_windows = [Window.partitionBy(zone) for zone in ROUTE]
    prior_mean = sum(
        F.sum("log_distance").over(window) / F.sum(route_weight).over(window)
        for window in zone_windows
    ) / len(zone_windows)
    within_sum_of_squares = F.sum(
        F.when(has_route, F.col("product_0_0") - route_mean * F.col("log_distance"))
    )
    degrees_of_freedom = F.sum(
        F.when(has_route, route_weight - F.col("squared_weights") / route_weight)
    )
    # Weight routes roughly equally, regardless of trip volume.
    capped_weight = F.when(has_route, route_weight / (1 + route_weight))
    routes = materialize(
        route_sums.withColumn("zone_guess", prior_mean),
        within=within_sum_of_squares / (degrees_of_freedom + _MIN_VARIANCE),
        between=F.sum(capped_weight * (route_mean - F.col("zone_guess")) ** 2)
        / F.sum(capped_weight),
        **{
            name: F.zeroifnull(F.try_divide(F.sum(name), F.sum(route_weight)))
            for name in terms
        },
    )

    mean = np.array([routes.metrics[name] for name in _LOG_COLUMNS])
    covariance = _MIN_VARIANCE * np.eye(len(_LOG_COLUMNS)) - np.outer(mean, mean)
    for i, j in _COVARIANCE_PAIRS:
        covariance[i, j] = covariance[j, i] = (
            covariance[i, j] + routes.metrics[f"product_{i}_{j}"]
        )
    return OrdinaryTrips(
        routes=routes.derive(
            routes.rows.select(
                *ROUTE,
                route_weight,
                F.col("log_distance").alias("route_sum"),
                "zone_guess",
            )
        ),
        within_routes=(routes.metrics["within"] or 0) + _MIN_VARIANCE,
        between_routes=(routes.metrics["between"] or 0) + _MIN_VARIANCE,
        mean=mean,
        whitening=np.linalg.inv(np.linalg.cholesky(covariance)),
        draft=draft,
    )

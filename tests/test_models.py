"""Test the models against exact solutions, held-out trips and unseen inputs."""

import random
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from meterhouse import Month
from meterhouse.models import (
    anomalies,
    duration,
    forecast,
    queries,
    rhythms,
    tariff,
    tipping,
)
from meterhouse.operators.features import curate
from meterhouse.schema import PICKUP, PICKUP_MONTH
from meterhouse.sources.deliveries import read_trips
from meterhouse.statements import prepend_shared_ctes
from tests.support import (
    INF,
    NAN,
    assert_rows_equal,
    at,
    create_dataframe,
    kept_trips,
    collect_sorted_rows,
    run_sql,
    trip,
)


def run_query_to_pandas(query, spark, data_dir):
    return query(spark, data_dir).toArrow().to_pandas()


def test_tariffs_match_least_squares_solution(spark, data_dir):
    metered_trips = kept_trips(data_dir).query(
        "rate_code == 1 and fare_amount <= 500 and trip_distance <= 100 and trip_duration_minutes <= 180"
    )
    tariff_rows = collect_sorted_rows(queries.fit_fare_tariff(spark, data_dir))
    for row, (month, trips) in zip(
        tariff_rows, metered_trips.groupby(list(PICKUP_MONTH)), strict=True
    ):
        design_matrix = np.column_stack(
            [np.ones(len(trips)), trips.trip_distance, trips.trip_duration_minutes]
        )
        coefficients, residual_sum_squares, rank, _ = np.linalg.lstsq(
            design_matrix, trips.fare_amount
        )
        assert row[:3] == (*month, len(trips))
        if len(trips) < 10 or rank < 3:
            assert row[3:] == (None,) * 4
        else:
            assert row[3:] == pytest.approx(
                [*coefficients, np.sqrt(residual_sum_squares[0] / len(trips))], rel=1e-8
            )


def test_fit_tariffs_recovers_exact_coefficients_and_returns_null_when_collinear(spark):
    exact_trips = [
        trip(
            seconds=60 * (n % 4 + 1),
            trip_distance=n / 10,
            fare_amount=3 + n / 4 + (n % 4 + 1) / 2,
        )
        for n in range(1, 11)
    ]
    collinear_trips = [
        trip(
            "2024-02-02 08:00:00",
            60 + 30 * n,
            trip_distance=n / 10,
            fare_amount=5.0 + n,
        )
        for n in range(1, 21)
    ]
    tariffs_df = tariff.fit_tariffs(
        curate(create_dataframe(spark, exact_trips + collinear_trips))
    )
    assert_rows_equal(
        tariffs_df,
        [(2024, 1, 10, 3.0, 2.5, 0.5, 0.0), (2024, 2, 20, None, None, None, None)],
    )


def test_duration_model_outperforms_constant_pace_baseline(spark, sample_dir):
    trips = kept_trips(sample_dir)
    predictions = run_query_to_pandas(queries.predict_trip_duration, spark, sample_dir)
    train_trips = trips[trips.pickup_year < 2025]
    median_pace = (
        train_trips.trip_duration_minutes / train_trips.trip_distance
    ).median()
    error = (
        (predictions.predicted_minutes - predictions.trip_duration_minutes)
        .abs()
        .median()
    )
    assert len(predictions) == len(trips) - len(train_trips)
    assert (
        error
        <= 0.5
        * (median_pace * predictions.trip_distance - predictions.trip_duration_minutes)
        .abs()
        .median()
    )


def test_predicted_duration_is_monotonic_and_finite_for_long_distances(
    spark, sample_dir
):
    pace_model = duration.fit_pace_model(curate(read_trips(spark, sample_dir)))
    trips_df = curate(
        create_dataframe(
            spark,
            [
                trip(trip_distance=miles)
                for miles in (3.0, 30.0, 100.0, 101.0, 150.0, 1e308)
            ],
        )
    )
    minutes = [
        row.predicted_minutes
        for row in duration.predict_minutes(pace_model, trips_df)
        .sort("trip_distance")
        .collect()
    ]
    assert minutes == sorted(minutes) and minutes[4] > 100 and minutes[5] < INF


def test_models_learn_rare_zone_effect_at_high_cardinality(spark):
    common_trips = [
        trip(f"2024-01-07 {hour:02}:00:00", PULocationID=zone)
        for zone in range(3_000)
        for hour in range(8)
    ]
    rare_trips = [
        trip(f"2024-01-07 {hour:02}:00:00", 5_400, PULocationID=9_999, tip_amount=0.0)
        for hour in range(7)
    ]
    train_df = tipping.label_card_trips(
        curate(create_dataframe(spark, common_trips + rare_trips))
    )
    scored_df = duration.predict_minutes(
        duration.fit_pace_model(train_df),
        curate(create_dataframe(spark, [common_trips[0], rare_trips[0]])),
    )
    common_row, rare_row = (
        tipping.predict_tip_probability(tipping.fit_tipping_model(train_df), scored_df)
        .orderBy("PULocationID")
        .collect()
    )
    assert rare_row.predicted_minutes > 1.5 * common_row.predicted_minutes
    assert 1 - rare_row.tip_probability > 5 * (1 - common_row.tip_probability)


def assert_tips_are_well_predicted(predictions):
    n_tipped = predictions.tipped.sum()
    n_untipped = (~predictions.tipped).sum()
    rank_sum = predictions.tip_probability.rank()[predictions.tipped].sum()
    roc_auc = (rank_sum - n_tipped * (n_tipped + 1) / 2) / n_tipped / n_untipped
    assert roc_auc >= 0.75
    assert predictions.tip_probability.mean() == pytest.approx(
        predictions.tipped.mean(), abs=0.03
    )


def test_tip_model_meets_auc_and_calibration_thresholds(spark, sample_dir):
    assert_tips_are_well_predicted(
        run_query_to_pandas(queries.predict_card_tip, spark, sample_dir)
    )


@pytest.mark.parametrize("tip", [0.0, 5.0])
def test_tip_model_is_robust_to_heavy_duplication(spark, sample_dir, tip):
    trips_df = read_trips(spark, sample_dir)
    duplicates_df = create_dataframe(spark, [trip(tip_amount=tip)]).withColumn(
        "copy", F.explode(F.sequence(F.lit(1), F.lit(200_000)))
    )
    train_df = tipping.label_card_trips(
        curate(
            trips_df.where("src_year < 2025").unionByName(duplicates_df.drop("copy"))
        )
    )
    holdout_df = tipping.label_card_trips(curate(trips_df.where("src_year >= 2025")))
    assert_tips_are_well_predicted(
        tipping.predict_tip_probability(tipping.fit_tipping_model(train_df), holdout_df)
        .toArrow()
        .to_pandas()
    )


def test_edge_case_trips_get_valid_predictions(spark, awkward_dir):
    holdout_trips = kept_trips(awkward_dir).query("pickup_year >= 2025")
    minutes = run_query_to_pandas(
        queries.predict_trip_duration, spark, awkward_dir
    ).predicted_minutes
    probabilities = run_query_to_pandas(
        queries.predict_card_tip, spark, awkward_dir
    ).tip_probability
    assert (
        len(minutes) == len(holdout_trips)
        and np.isfinite(minutes).all()
        and (minutes >= 0).all()
    )
    assert (
        len(probabilities)
        == (
            (holdout_trips.payment_type == 1) & np.isfinite(holdout_trips.tip_amount)
        ).sum()
    )
    assert probabilities.between(0, 1).all()


@pytest.mark.parametrize(
    "history",
    [[], [trip()], [trip(), trip(seconds=900, PULocationID=3, tip_amount=0.0)]],
    ids=["no trips", "one trip", "two trips"],
)
def test_models_avoid_target_leakage_and_handle_minimal_training_data(spark, history):
    train_df = tipping.label_card_trips(curate(create_dataframe(spark, history)))
    unseen_features = {
        "VendorID": None,
        "PULocationID": 77,
        "DOLocationID": None,
        "trip_distance": NAN,
    }
    same_feature_trips = [
        trip(**unseen_features),
        trip(
            seconds=60,
            fare_amount=3.0,
            tip_amount=0.0,
            total_amount=3.0,
            **unseen_features,
        ),
    ]
    scored_df = duration.predict_minutes(
        duration.fit_pace_model(train_df),
        curate(create_dataframe(spark, same_feature_trips)),
    )
    scored_df = tipping.predict_tip_probability(
        tipping.fit_tipping_model(train_df), scored_df
    )
    first, second = collect_sorted_rows(
        scored_df.select("predicted_minutes", "tip_probability")
    )
    assert first == second
    assert 0 < first[0] < INF and 0 <= first[1] <= 1


def test_forecast_covers_every_known_zone_and_date(spark, data_dir):
    trips = kept_trips(data_dir).assign(day=lambda df: df[PICKUP].dt.date)
    train_trips = trips[trips.day < date(2025, 2, 1)]
    daily_counts = trips.groupby(["PULocationID", "day"]).size()
    expected = [
        (zone, day, daily_counts.get((zone, day), 0))
        for zone in train_trips.PULocationID.dropna().astype(int).unique()
        for day in pd.date_range("2025-02-01", "2025-02-28").date
    ]
    result = queries.forecast_zone_demand(spark, data_dir).toArrow()
    assert_rows_equal(result.drop_columns("forecast_trips"), expected)

    predictions = result.to_pandas()
    daily_mean = predictions.PULocationID.map(
        train_trips.PULocationID.value_counts() / train_trips.day.nunique()
    )
    assert (predictions.forecast_trips >= 0).all()
    error = np.linalg.norm(predictions.forecast_trips - predictions.actual_trips)
    assert error <= 1.02 * np.linalg.norm(daily_mean - predictions.actual_trips)


def test_forecast_learns_weekly_seasonality_and_ignores_spikes_and_future_data(spark):
    days = [at("2024-01-01 12:00:00") + timedelta(days=offset) for offset in range(182)]
    history = [
        trip(day) for day in days for _ in range(60 if day.weekday() == 4 else 30)
    ]
    noise = [trip("2024-03-05 12:00:00")] * 4_000 + [trip("2024-07-01 12:00:00")] * 80
    predictions = forecast.forecast_pickups(
        curate(create_dataframe(spark, history + noise)), Month(2024, 7)
    ).collect()
    assert len(predictions) == 31
    for row in predictions:
        assert row.forecast_trips == pytest.approx(
            60 if row.pickup_date.weekday() == 4 else 30, rel=0.03
        )


def test_forecast_adapts_to_fourfold_level_shift(spark):
    days = [at("2024-01-01 12:00:00") + timedelta(days=offset) for offset in range(182)]
    history = [trip(day) for day in days for _ in range(40 if day.month == 6 else 10)]
    predictions = forecast.forecast_pickups(
        curate(create_dataframe(spark, history)), Month(2024, 7)
    ).collect()
    assert all(row.forecast_trips == pytest.approx(40, rel=0.1) for row in predictions)


def test_forecast_outperforms_daily_mean_on_high_volume_data(spark, sample_dir):
    large_sample_dir = sample_dir.replace("sf0.01", "sf0.1")
    train_sql = f"SELECT PULocationID, {PICKUP}::DATE AS day FROM kept_trips WHERE day < '2025-02-01'"
    train_trips = run_sql(large_sample_dir, prepend_shared_ctes(train_sql)).to_pandas()
    predictions = run_query_to_pandas(
        queries.forecast_zone_demand, spark, large_sample_dir
    )
    daily_mean = predictions.PULocationID.map(
        train_trips.PULocationID.value_counts() / train_trips.day.nunique()
    )
    assert predictions.actual_trips.sum() > 20_000
    error = np.linalg.norm(predictions.forecast_trips - predictions.actual_trips)
    assert error <= 0.95 * np.linalg.norm(daily_mean - predictions.actual_trips)


def test_zone_clustering_converges(spark, data_dir):
    trips = kept_trips(data_dir)
    zone_counts = pd.crosstab(trips.PULocationID, trips.pickup_hour)
    assignments = (
        run_query_to_pandas(queries.cluster_zones_by_hour, spark, data_dir)
        .set_index("PULocationID")
        .sort_index()
    )
    assert assignments.trip_count.to_dict() == zone_counts.sum(axis=1).to_dict()
    assert [
        (cluster_id, cluster_id) for cluster_id in sorted(set(assignments.cluster_id))
    ] == [
        (cluster_id, zones.index.min())
        for cluster_id, zones in assignments.groupby("cluster_id")
    ]

    def normalize_rows(hourly_counts):
        return hourly_counts.div(hourly_counts.sum(axis=1), axis=0).to_numpy()

    cluster_counts = zone_counts.groupby(assignments.cluster_id.to_numpy()).sum()
    distances = np.linalg.norm(
        normalize_rows(zone_counts)[:, None] - normalize_rows(cluster_counts), axis=2
    )
    assert len(cluster_counts) == 4
    centroid_indices = cluster_counts.index.get_indexer(assignments.cluster_id)
    assert assignments.centre_distance.tolist() == pytest.approx(
        distances[range(len(assignments)), centroid_indices]
    )
    assert assignments.centre_distance.tolist() == pytest.approx(
        distances.min(axis=1), abs=1e-6
    )


def test_zones_with_equal_profiles_share_a_cluster(spark):
    pickups = [(5, 8), (5, 9), (3, 8), (3, 8), (3, 9), (3, 9), (7, 23), (None, 1)]
    trips_df = curate(
        create_dataframe(
            spark,
            [
                trip(f"2024-01-07 {hour:02d}:00:00", PULocationID=zone)
                for zone, hour in pickups
            ],
        )
    )
    assert_rows_equal(
        rhythms.cluster_zones(trips_df),
        [(3, 4, 3, 0.0), (5, 2, 3, 0.0), (7, 1, 7, 0.0)],
    )


def test_injected_anomalies_are_flagged_with_correct_reason(spark):
    rng = random.Random(1)

    def make_trip(
        zone,
        expected_reason=None,
        distance_factor=1.0,
        duration_factor=1.0,
        fare_factor=1.0,
    ):
        miles = zone * rng.lognormvariate(0, 0.1) * distance_factor
        minutes = 4 * miles * rng.lognormvariate(0, 0.15) * duration_factor
        fare = (
            (2.5 * miles + 0.02 * minutes) * rng.lognormvariate(0, 0.05) * fare_factor
        )
        return trip(
            seconds=60 * minutes,
            DOLocationID=zone,
            trip_distance=miles,
            fare_amount=fare,
            meter_note=expected_reason,
        )

    normal_trips = [make_trip(rng.randint(1, 12)) for _ in range(2_000)] + [
        make_trip(5) | {"PULocationID": None}
    ]
    normal_trips += [make_trip(2) | {"PULocationID": 77} for _ in range(3)] + [
        make_trip(7) | {"PULocationID": 78}
    ]
    anomalous_trips = [
        make_trip(1, "distance", distance_factor=9),
        make_trip(2, "distance", distance_factor=5) | {"PULocationID": 77},
        make_trip(3, "duration", duration_factor=6),
        make_trip(4, "fare", fare_factor=3),
        make_trip(8, "fare", fare_factor=0.3),
        make_trip(2, "fare", fare_factor=NAN),
    ]
    trips_df = curate(create_dataframe(spark, normal_trips + anomalous_trips))
    scored = anomalies.fit_anomaly_model(trips_df).score(trips_df).toArrow().to_pandas()
    flagged = scored[scored.is_anomaly]
    assert (
        len(scored) == len(normal_trips + anomalous_trips)
        and np.isfinite(scored.anomaly_score).all()
    )
    assert len(flagged) == len(anomalous_trips)
    assert flagged.main_reason.tolist() == flagged.meter_note.tolist()


def test_extreme_outliers_are_flagged_and_anomaly_rate_is_low(spark, sample_dir):
    scored = run_query_to_pandas(queries.score_trip_anomalies, spark, sample_dir)
    outliers = scored.query(
        "fare_amount > 2000 or trip_distance > 500 or trip_duration_minutes > 600"
    )
    assert len(scored) == len(kept_trips(sample_dir))
    assert len(outliers) and outliers.is_anomaly.all()
    assert scored.is_anomaly.mean() < 0.02
    assert (scored.distance_surprise != 0).all()


def test_outlier_stays_flagged_when_its_duplicates_are_a_third_of_all_rows(
    spark, sample_dir
):
    trips_df = read_trips(spark, sample_dir)
    duplicates_df = create_dataframe(
        spark,
        [trip(seconds=420, trip_distance=1.0, fare_amount=300.0, meter_note="flood")]
        * 15_000,
    )

    def count_anomalies(df):
        anomalies_df = (
            anomalies.fit_anomaly_model(curate(df))
            .score(curate(df))
            .where("is_anomaly")
        )
        return dict(
            anomalies_df.groupBy(F.col("meter_note").eqNullSafe("flood"))
            .count()
            .collect()
        )

    baseline_counts = count_anomalies(trips_df)
    counts_with_duplicates = count_anomalies(trips_df.unionByName(duplicates_df))
    assert counts_with_duplicates[True] == 15_000
    assert counts_with_duplicates[False] == pytest.approx(
        baseline_counts[False], rel=0.05
    )

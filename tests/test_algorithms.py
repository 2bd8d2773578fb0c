"""Compare operators that split large groups against brute-force results, on inputs that stress the splitting."""

import math
import random
from collections import defaultdict
from datetime import timedelta
from itertools import accumulate, combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from meterhouse.audits import copies, feeds, resends
from meterhouse.functions.numbers import value_bands
from meterhouse.operators.components import connected_components
from meterhouse.operators.features import curate
from meterhouse.operators.joins import join_lookup
from meterhouse.operators.ranks import nearest_rank, quantiles, values_at
from meterhouse.operators.sequences import running_extremes, with_lag
from meterhouse.reports import fleet
from meterhouse.schema import DROPOFF, PICKUP
from meterhouse.sources.scratch import materialize
from tests.support import (
    INF,
    assert_rows_equal,
    at,
    create_dataframe,
    collect_sorted_rows,
    table,
    trip,
)


def find_connected_components(nodes, edges):
    """Compute connected components by merging node sets and return them as sorted lists."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return sorted(
        sorted(members)
        for members in {
            id(members): members for members in components.values()
        }.values()
    )


def test_value_bands_preserve_sort_order(spark):
    values = [
        -INF,
        -1e300,
        -1.0,
        -5e-324,
        0.0,
        5e-324,
        1e-9,
        1.0,
        math.nextafter(1.0, 2),
        1.5,
        1e300,
        INF,
    ]
    bands_df = table(spark, enumerate(values), "position int, value double").select(
        "position", *value_bands("value")
    )
    for bands in zip(*collect_sorted_rows(bands_df)):
        assert list(bands) == sorted(bands)


@pytest.mark.parametrize("max_values_per_sort", [1_000_000, 3])
def test_order_statistics(spark, either_join, max_values_per_sort):
    rng = random.Random(1)
    groups = {
        "spread": [rng.lognormvariate(0, 9) * rng.choice([1, -1]) for _ in range(301)],
        "crowded": [
            10 + rng.random() * 10.0 ** -rng.randint(3, 13) for _ in range(400)
        ],
        "copies": [7.0] * 200 + [0.0, -INF, INF],
        None: [4.0],
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    percents = (1, 25, 50, 70, 100)
    positions = {f"p{percent}": nearest_rank(percent / 100) for percent in percents}
    actual = values_at(
        table(spark, rows, "key string, x double"),
        ["key"],
        "x",
        positions,
        None,
        max_values_per_sort,
    )
    expected = [
        (
            key,
            len(values),
            *(
                sorted(values)[math.ceil(len(values) * percent / 100) - 1]
                for percent in percents
            ),
        )
        for key, values in groups.items()
    ]
    assert_rows_equal(actual, expected)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_lookup_join_matches_hot_null_and_rare_keys_once(spark, either_join, how):
    keys = [7] * 300 + [None] * 100 + list(range(50))
    names = {None: "null", 7: "hot", 8: "rare", 99: "unused"}
    df = table(spark, enumerate(keys), "id int, key int").repartition(5, "id")
    lookup_df = materialize(table(spark, names.items(), "key int, name string"))
    expected = [
        (row_id, key, names.get(key))
        for row_id, key in enumerate(keys)
        if key in names or how == "left"
    ]
    assert_rows_equal(
        join_lookup(df, lookup_df, ["key"], how),
        [row[:2] for row in expected] if how == "left_semi" else expected,
    )


def test_quantiles_interpolate_like_numpy(spark):
    rng = random.Random(2)
    groups = {
        size: [float(rng.randint(0, 40)) for _ in range(size)] for size in range(1, 25)
    }
    df = table(
        spark,
        [(key, value) for key, values in groups.items() for value in values],
        "key int, x double",
    )
    probabilities = {"least": 0, "median": 0.5, "tail": 0.9, "most": 1}
    expected = [
        (key, key, *np.quantile(values, list(probabilities.values())).tolist())
        for key, values in groups.items()
    ]
    assert_rows_equal(quantiles(df, ["key"], "x", probabilities), expected)


def test_lag_crosses_bucket_boundaries(spark):
    numbers = sorted(random.Random(3).sample(range(1_000), 150))
    df = table(
        spark,
        [(key, number) for key in (None, 1) for number in numbers],
        "key int, n int",
    )
    expected = [
        (key, *pair) for key in (None, 1) for pair in zip(numbers, [None, *numbers])
    ]
    assert_rows_equal(
        with_lag(df, ["key"], F.floor(F.col("n") / 10), ["n"], "n", "before"), expected
    )


def test_running_extremes_over_nested_buckets(spark):
    rng = random.Random(4)
    deltas_by_key = {key: [rng.randint(-2, 2) for _ in range(300)] for key in range(8)}
    rows = [
        (key, index, delta)
        for key, deltas in deltas_by_key.items()
        for index, delta in enumerate(deltas)
    ]
    buckets = [F.floor(F.col("index") / size) for size in (49, 7)]
    actual = running_extremes(
        table(spark, rows, "key int, index int, change int"),
        ["key"],
        buckets,
        "index",
        "change",
    )
    running_sums = {
        key: list(accumulate(deltas)) for key, deltas in deltas_by_key.items()
    }
    expected = [
        (key, sums[-1], max(sums), sums.index(max(sums)), min(sums))
        for key, sums in running_sums.items()
    ]
    assert_rows_equal(
        actual.select("key", "total", "highest", "highest_at", "lowest"), expected
    )


def test_connected_components_of_chain_star_and_random_graphs(spark, either_join):
    rng = random.Random(5)
    chain = rng.sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((1_000, leaf) for leaf in range(1_000, 1_100)),
        *((-rng.randint(1, 200), -rng.randint(1, 200)) for _ in range(120)),
    ]
    members = defaultdict(list)
    for node, component in collect_sorted_rows(
        connected_components(table(spark, edges, "a long, b long")).rows
    ):
        members[component].append(node)
    assert sorted(members.values()) == find_connected_components(
        {node for edge in edges for node in edge}, edges
    )


def test_resent_groups_match_brute_force_near_time_tolerance(spark):
    rng = random.Random(6)
    start = at("2024-01-31 23:55:00")
    minute = timedelta(minutes=1)

    def jitter(max_seconds):
        return timedelta(
            seconds=rng.randrange(0, max_seconds, 10),
            microseconds=rng.choice([0, 0, 1, 500_000]),
        )

    records, expected = [], []
    for vendor in range(60):
        times = sorted(
            (start + jitter(600), start + 60 * minute + jitter(600))
            for _ in range(rng.randint(20, 110))
        )
        records += [
            trip(pickup, VendorID=vendor) | {DROPOFF: dropoff}
            for pickup, dropoff in times
        ]
        edges = [
            (a, b)
            for a, b in combinations(range(len(times)), 2)
            if all(
                abs(time_a - time_b) <= minute
                for time_a, time_b in zip(times[a], times[b])
            )
        ]
        groups = (
            group
            for group in find_connected_components(range(len(times)), edges)
            if len(group) > 1
        )
        expected += [
            (vendor, *times[group[0]], times[group[-1]][0], len(group))
            for group in groups
        ]
    actual = resends.resent_groups(curate(create_dataframe(spark, records)))
    assert_rows_equal(
        actual.select(
            "VendorID", "first_pickup", "first_dropoff", "last_pickup", "n_records"
        ),
        expected,
    )


def test_resends_are_grouped_transitively_across_days(spark):
    records = [
        trip(at("2024-01-30 12:00:30") + timedelta(minutes=step))
        for step in range(3_000)
        if step != 2_500
    ]
    assert_rows_equal(
        resends.resent_groups(curate(create_dataframe(spark, records))).select(
            "n_records"
        ),
        [(2_500,), (499,)],
    )


def test_shareable_trips_are_counted_across_time_buckets(spark):
    rng = random.Random(7)
    start = at("2024-01-31 22:00:00")
    pickups = [
        start
        + timedelta(seconds=100 * rng.randrange(150), microseconds=rng.randrange(2))
        for _ in range(70)
    ]
    match_counts = defaultdict(list)
    for pickup in pickups:
        match_counts[pickup.month].append(
            sum(abs(pickup - other) <= timedelta(seconds=300) for other in pickups) - 1
        )
    expected = [
        (2024, month, 1, len(counts), sum(map(bool, counts)), sum(counts))
        for month, counts in match_counts.items()
    ]
    assert_rows_equal(
        fleet.shareable_trips(curate(create_dataframe(spark, map(trip, pickups)))),
        expected,
    )


def test_peak_concurrency_at_day_boundaries(spark):
    intervals = [
        ("2024-01-01 10:00:00", "2024-01-04 00:00:00"),
        ("2024-01-01 11:00:00", "2024-01-02 00:00:00"),
        ("2024-01-06 08:00:00", "2024-01-06 09:00:00"),
        ("2024-01-06 09:00:00", "2024-01-07 09:00:00"),
    ]
    trips_df = curate(
        create_dataframe(
            spark,
            [
                trip() | {PICKUP: at(start), DROPOFF: at(end)}
                for start, end in intervals
            ],
        )
    )
    peaks = [
        (2, "2024-01-01 11:00"),
        (1, "2024-01-02"),
        (1, "2024-01-03"),
        (1, "2024-01-06 08:00"),
        (1, "2024-01-07"),
    ]
    assert_rows_equal(
        fleet.peak_concurrent_trips(trips_df),
        [(at(time).date(), peak, at(time)) for peak, time in peaks],
    )


def test_column_profile_distinguishes_large_consecutive_ids(spark):
    raw_df = create_dataframe(
        spark, [trip(PULocationID=2**60), trip(PULocationID=2**60 + 1)]
    )
    assert_rows_equal(
        feeds.column_profile(raw_df, ("PULocationID",)).select("n_distinct"), [(2,)]
    )


def test_duplicates_are_counted_across_many_years_of_files(spark):
    files = [
        {"src_year": 2010 + offset // 12, "src_month": offset % 12 + 1}
        for offset in range(140)
    ]
    dense_files = files + files[:5]
    sparse_files = files[::63]
    raw_df = create_dataframe(
        spark,
        [trip(**file) for file in dense_files]
        + [trip(VendorID=2, **file) for file in sparse_files],
    )
    assert_rows_equal(
        copies.duplicate_trips(raw_df).select("VendorID", "n_copies", "n_files"),
        [(1, 145, 140), (2, 3, 3)],
    )

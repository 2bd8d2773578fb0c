"""Test the zone graph algorithms against dense linear algebra reference solutions."""

import random

import numpy as np
import pytest

from meterhouse.network import communities, flow_rank, paths, queries
from meterhouse.operators.features import curate
from meterhouse.schema import ZONES
from meterhouse.statements import prepend_shared_ctes
from tests.support import (
    assert_rows_equal,
    create_dataframe,
    collect_sorted_rows,
    run_sql,
    table,
    trip,
)


def load_routes(data_dir):
    routes_sql = "SELECT PULocationID, DOLocationID FROM kept_trips WHERE PULocationID + DOLocationID IS NOT NULL"
    return collect_sorted_rows(run_sql(data_dir, prepend_shared_ctes(routes_sql)))


def create_trips_for_routes(spark, routes):
    return curate(
        create_dataframe(
            spark,
            [
                trip(PULocationID=source, DOLocationID=target)
                for source, target in routes
            ],
        )
    )


def build_flow_matrix(routes):
    zones, endpoint_indices = np.unique(routes, return_inverse=True)
    flows = np.zeros((len(zones), len(zones)))
    np.add.at(flows, tuple(endpoint_indices.reshape(-1, 2).T), 1)
    return zones.tolist(), flows


def assert_is_page_rank(result_df, routes):
    zones, flows = build_flow_matrix(routes)
    flows[flows.sum(axis=1) == 0] = 1
    transition_matrix = flows / flows.sum(axis=1, keepdims=True)
    expected_scores = np.linalg.solve(
        np.eye(len(zones)) - 0.85 * transition_matrix.T,
        np.full(len(zones), 0.15 / len(zones)),
    )
    actual_zones, actual_scores = zip(*collect_sorted_rows(result_df))
    assert list(actual_zones) == zones
    assert np.abs(expected_scores - actual_scores).sum() < 1e-9


def test_flow_rank_matches_page_rank(spark, data_dir):
    assert_is_page_rank(queries.zone_flow_rank(spark, data_dir), load_routes(data_dir))


@pytest.mark.parametrize(
    "routes",
    [[(1, 1)], [(1, 2), (1, 3), (1, 3)], [(1, 2), (2, 1), (3, 1), (4, 4), (5, 6)]],
    ids=["one zone", "dead ends", "closed loops"],
)
def test_flow_rank_handles_dangling_nodes_and_closed_cycles(spark, routes):
    assert_is_page_rank(
        flow_rank.rank_zones(create_trips_for_routes(spark, routes)), routes
    )


def test_shortest_paths_handle_long_chains_and_zero_weight_edges(spark, either_join):
    rng, n_zones = random.Random(1), 30
    edge_weights = {(zone, zone + 1): rng.randint(0, 2) for zone in range(n_zones - 1)}
    edge_weights |= {
        tuple(rng.sample(range(1, n_zones), 2)): rng.randint(5, 60) for _ in range(25)
    }
    shortest = {pair: (cost, 1) for pair, cost in edge_weights.items()}
    for via in range(n_zones):
        for a, b in np.ndindex(n_zones, n_zones):
            if a != b and (a, via) in shortest and (via, b) in shortest:
                candidate = tuple(map(sum, zip(shortest[a, via], shortest[via, b])))
                shortest[a, b] = min(candidate, shortest.get((a, b), candidate))
    edges_df = table(
        spark,
        [(*pair, cost) for pair, cost in edge_weights.items()],
        "from_zone long, to_zone long, seconds long",
    )
    assert_rows_equal(
        paths.find_shortest_paths(edges_df),
        [(*pair, *cost) for pair, cost in shortest.items()],
    )


def test_no_zone_move_or_community_merge_improves_modularity(spark, data_dir):
    zones, flows = build_flow_matrix(
        [(a, b) for a, b in load_routes(data_dir) if a != b]
    )
    adjacency = (flows + flows.T) / (2 * flows.sum())
    modularity_matrix = adjacency - np.outer(
        adjacency.sum(axis=0), adjacency.sum(axis=0)
    )

    def one_hot_encode(labels):
        return np.array(
            [[label == group for group in set(labels)] for label in labels], dtype=float
        )

    actual_zones, labels = zip(
        *collect_sorted_rows(queries.zone_communities(spark, data_dir))
    )
    assert list(actual_zones) == zones
    assert all(label == zones[labels.index(label)] for label in labels)

    community_membership = one_hot_encode(labels)
    community_modularity = (
        community_membership.T @ modularity_matrix @ community_membership
    )
    affinity = (
        modularity_matrix - np.diag(modularity_matrix.diagonal())
    ) @ community_membership
    assert 2 * np.triu(community_modularity, 1).max() <= 1e-4
    assert (
        2
        * (
            affinity.max(axis=1, initial=0)
            - (affinity * community_membership).sum(axis=1)
        ).max()
        <= 1e-4
    )

    district_by_zone = dict(
        collect_sorted_rows(
            run_sql(data_dir, "SELECT location_id, district FROM zones")
        )
    )
    district_membership = one_hot_encode([district_by_zone.get(zone) for zone in zones])
    assert (
        community_modularity.trace()
        >= (district_membership.T @ modularity_matrix @ district_membership).trace()
    )


def test_communities_follow_trip_flows_when_districts_are_misaligned(spark):
    cliques = ([1, 2, 3, 4], [5, 6, 7, 8])
    routes = [(a, b) for clique in cliques for a in clique for b in clique] + [
        (4, 5),
        (9, 9),
        (None, 1),
    ]
    district_by_zone = dict(enumerate(["A", "A", "B", "B", "B", "C", "C"], start=1))
    zones_df = create_dataframe(
        spark,
        [
            {"location_id": zone, "district": name}
            for zone, name in district_by_zone.items()
        ],
        ZONES,
    )
    expected = [(zone, clique[0]) for clique in cliques for zone in clique]
    assert_rows_equal(
        communities.detect_communities(
            create_trips_for_routes(spark, routes), zones_df
        ),
        expected,
    )

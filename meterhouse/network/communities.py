"""Community detection on the zone graph, grouping zones into service areas by modularity.

Modularity is the fraction of trips within communities minus the fraction expected at random.
Communities are initialised from the districts. Zones then move to their best neighbouring community,
and communities merge, until no single move or merge gains enough modularity. This is the local search
of the Louvain method (Blondel et al., 2008), with all moves of an iteration applied in parallel.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterhouse.operators.joins import broadcast_if_small, with_district
from meterhouse.schema import ROUTE
from meterhouse.sources.scratch import Stored, materialize

_ZONE, _AREA = "location_id", "community"
_HASH_RANGE = 2.0**63


def detect_communities(
    trips: DataFrame, zones: DataFrame, min_gain: float = 1e-4
) -> DataFrame:
    """Assign each zone with trips to or from another zone a ``community``, labelled by its lowest zone ID.

    The modularity is at least that of the districts, and neither moving one zone nor merging two
    communities would raise it by more than ``min_gain``.
    """
    edges = materialize(_build_edges(trips), ends=F.sum("trips"))
    degrees = edges.rows.groupBy(_ZONE).agg(
        (F.sum("trips") / edges.metrics["ends"]).alias("ends")
    )
    communities = materialize(
        _group_into_communities(
            with_district(degrees, zones, _ZONE, "district"), F.col("district")
        )
    )
    merged = bool(edges.size)
    while merged:
        communities, _ = _optimize_modularity(edges, communities, _ZONE, min_gain)
        communities, merged = _optimize_modularity(edges, communities, _AREA, min_gain)
    edges.release()
    return communities.rows.select(_ZONE, _AREA)


def _build_edges(trips: DataFrame) -> DataFrame:
    """Build undirected edges from each zone to each ``neighbour``, weighted by trips, with one row per endpoint."""
    pairs = (
        trips.filter(F.col("PULocationID") != F.col("DOLocationID"))
        .groupBy(F.least(*ROUTE).alias("low"), F.greatest(*ROUTE).alias("high"))
        .agg(F.count("*").alias("trips"))
    )
    endpoints = pairs.withColumn(_ZONE, F.explode(F.array("low", "high")))
    neighbour = F.when(F.col(_ZONE) == F.col("low"), F.col("high")).otherwise(
        F.col("low")
    )
    return endpoints.select(_ZONE, neighbour.alias("neighbour"), "trips")


def _group_into_communities(zones: DataFrame, label: Column) -> DataFrame:
    """Group zones into communities by label, and sum their normalised degrees (``ends``) per community."""
    community_window = Window.partitionBy(label)
    community_id = F.min(_ZONE).over(community_window)
    community_degree = F.sum("ends").over(community_window)
    return zones.select(
        _ZONE, "ends", community_id.alias(_AREA), community_degree.alias("area_ends")
    )


def _optimize_modularity(
    edges: Stored, communities: Stored, node_column: str, min_gain: float
) -> tuple[Stored, bool]:
    """Move nodes until no gain exceeds ``min_gain``. Return the communities and whether any node moved.

    A node is a zone or a whole community, depending on ``node_column``. Parallel moves can conflict,
    so a batch is accepted only if it improves modularity enough. Otherwise, half as many moves are
    sampled. The best move is always included and is guaranteed to succeed on its own.
    """
    current = _evaluate_moves(edges, communities, node_column)
    moved = False
    sample_fraction = 1.0
    attempt = 0
    communities.release()
    while (best := current.metrics["best"]).gain is not None and best.gain > min_gain:
        attempt += 1
        is_sampled = (
            F.abs(F.xxhash64(node_column, F.lit(attempt)) / _HASH_RANGE)
            <= sample_fraction
        )
        # A batch moves nodes only to higher IDs or only to lower ones, so two nodes cannot just swap communities.
        same_direction = (F.col("target") > F.col(_AREA)) == best.upwards
        should_move = (
            (F.col("gain") > min_gain)
            & same_direction
            & (is_sampled | (F.col(node_column) == best.mover))
        )
        label = F.when(should_move, F.col("target")).otherwise(F.col(_AREA))
        candidate = _evaluate_moves(
            edges,
            current.derive(_group_into_communities(current.right_sized(), label)),
            node_column,
        )
        if (
            candidate.metrics["modularity"]
            >= current.metrics["modularity"] + best.gain / 2
        ):
            current.release()
            current = candidate
            moved = True
            sample_fraction = min(1.0, 1.5 * sample_fraction)
        else:
            candidate.release()
            sample_fraction /= 2
    return current.derive(current.rows.drop("gain", "target", "modularity")), moved


def _evaluate_moves(edges: Stored, communities: Stored, node_column: str) -> Stored:
    """Join each zone to its node's best move, recording the modularity and overall ``best`` move as metrics."""
    zones = broadcast_if_small(communities)
    target_is_higher = F.col("target") > F.col(_AREA)
    return materialize(
        _find_best_moves(
            _compute_community_weights(edges, zones, node_column), node_column
        ).join(zones, node_column),
        modularity=F.sum(
            F.when(F.col(_ZONE) == F.col(node_column), F.col("modularity"))
        ),
        best=F.max(
            F.struct(
                "gain",
                F.col(node_column).alias("mover"),
                target_is_higher.alias("upwards"),
            )
        ),
    )


def _compute_community_weights(
    edges: Stored, zones: DataFrame, node_column: str
) -> DataFrame:
    """Compute the edge weight (``tie``) from each node to each ``target`` community, as a fraction of total degree."""
    degree_column = "ends" if node_column == _ZONE else "area_ends"
    sources = zones.withColumns(
        {"mover": F.col(node_column), "mover_ends": F.col(degree_column)}
    )
    targets = zones.select(_ZONE, _AREA, "area_ends").toDF(
        "neighbour", "target", "target_ends"
    )
    return (
        edges.right_sized()
        .join(sources, _ZONE)
        .join(targets, "neighbour")
        .groupBy("mover", "mover_ends", _AREA, "area_ends", "target", "target_ends")
        .agg((F.sum("trips") / edges.metrics["ends"]).alias("tie"))
    )


def _find_best_moves(weights: DataFrame, node_column: str) -> DataFrame:
    """Return each node's best ``target``, the ``gain`` of moving there, and its ``modularity`` contribution.

    Moving to a singleton community is not evaluated, because some adjacent community is always better.
    """

    def excess_weight(weight_column: str, degree: Column) -> Column:
        return F.col(weight_column) - F.col("mover_ends") * degree

    is_current_community = F.col("target") == F.col(_AREA)
    candidate = F.struct(
        excess_weight("tie", F.col("target_ends")).alias("pull"), "target"
    )
    node_stats = weights.groupBy("mover", "mover_ends", "area_ends").agg(
        F.sum(F.when(is_current_community, F.col("tie")).otherwise(0.0)).alias(
            "home_tie"
        ),
        F.max(F.when(~is_current_community, candidate)).alias("away"),
    )
    # Moving a whole community preserves its internal edges, so it has no removal cost.
    removal_cost = (
        excess_weight("home_tie", F.col("area_ends") - F.col("mover_ends"))
        if node_column == _ZONE
        else 0
    )
    return node_stats.select(
        F.col("mover").alias(node_column),
        (2 * (F.col("away.pull") - removal_cost)).alias("gain"),
        "away.target",
        excess_weight("home_tie", F.col("area_ends")).alias("modularity"),
    )

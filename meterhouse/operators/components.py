"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterhouse.operators.joins import broadcast_if_small
from meterhouse.sources.scratch import Stored, materialize, stored_briefly


def connected_components(edges: DataFrame) -> Stored:
    """Label the nodes of an undirected graph, given as edges between the bigint columns ``a`` and ``b``.

    Returns ``node`` and ``component``, which is the ID of one of the component's nodes. Each
    iteration replaces every node with the node that has the lowest hash among itself and its neighbours.
    The graph shrinks by a constant factor each time, so a chain of a million nodes takes about
    twenty iterations, each cheaper than the last.
    """
    remaining = materialize(edges.select("a", "b"))
    contractions = []
    while remaining.size or not contractions:
        current_edges = remaining.right_sized()
        contraction = materialize(
            _label_by_min_neighbour(current_edges, seed=len(contractions))
        )
        contractions.append(contraction)
        relabelled = _relabel(
            _relabel(current_edges, "a", contraction), "b", contraction
        ).filter(F.col("a") != F.col("b"))
        contracted = materialize(
            relabelled.select(
                F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
            ).distinct()
        )
        remaining.release()
        remaining = contracted
    remaining.release()
    labels = contractions.pop()
    while contractions:
        earlier_labels = contractions.pop()
        later_labels = labels
        labels = materialize(_relabel(earlier_labels.rows, "component", later_labels))
        earlier_labels.release()
        later_labels.release()
    return labels


def extend_components(labels: Stored, edges: DataFrame) -> Stored:
    """Incrementally update the result of :func:`connected_components` with new edges.

    Each existing component is treated as one node, so the iterations process only the new edges.
    """
    relabelled = _relabel(_relabel(edges.select("a", "b"), "a", labels), "b", labels)
    with stored_briefly(
        relabelled.filter(F.col("a") != F.col("b"))
    ) as cross_component_edges:
        if not cross_component_edges.size:
            return labels
        merged_labels = connected_components(cross_component_edges.rows)
    extended = materialize(
        _relabel(labels.rows, "component", merged_labels)
        .unionByName(merged_labels.rows)
        .distinct()
    )
    merged_labels.release()
    return extended


def _label_by_min_neighbour(edges: DataFrame, seed: int) -> DataFrame:
    min_endpoint = F.least(
        *(
            F.struct(
                F.xxhash64(endpoint, F.lit(seed)).alias("rank"),
                F.col(endpoint).alias("id"),
            )
            for endpoint in ("a", "b")
        )
    )
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"), min_endpoint.alias("offer")
    )
    return candidates.groupBy("node").agg(F.min("offer")["id"].alias("component"))


def _relabel(df: DataFrame, column: str, labels: Stored) -> DataFrame:
    """Replace the nodes in ``column`` with their labels, leaving unlabelled nodes unchanged."""
    label_lookup = (
        broadcast_if_small(labels).select("node", "component").toDF(column, "label")
    )
    labelled = df.join(label_lookup, column, "left")
    return labelled.withColumn(column, F.coalesce("label", column)).select(*df.columns)

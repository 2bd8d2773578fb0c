"""PageRank of the zones, with routes weighted by trip count."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterhouse.functions.logic import all_not_null
from meterhouse.operators.joins import broadcast_if_small
from meterhouse.schema import ROUTE
from meterhouse.sources.scratch import Stored, materialize

_ITERATIONS_PER_JOB = 8


def rank_zones(
    trips: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Compute each zone's PageRank ``score``: the long-run fraction of time a cab spends there.

    With probability ``damping`` the cab follows a random trip out of its zone. Otherwise, and always
    from a zone with no departures (a dangling node), it teleports to a random zone. The L1 error of
    the scores is less than ``tolerance``.
    """
    if not 0 <= damping < 1:
        raise ValueError("damping must be at least 0 and below 1")
    transitions = materialize(_build_transitions(trips))
    ranks = transitions.rows.filter(_is_self_loop()).select(
        "location_id", F.lit(1.0).alias("cabs")
    )
    # The per-zone teleport mass is fixed within a job to avoid a global sum in every iteration. The
    # limit is the same up to scale, and updating the mass between jobs speeds up convergence.
    teleport_mass, previous_state = 1 - damping, None
    while True:
        state = materialize(
            _run_power_iterations(ranks, transitions, damping, teleport_mass),
            total=F.sum("cabs"),
            riding=F.sum(F.when(~F.col("is_dead_end"), F.col("cabs") * damping)),
            change=F.sum(F.abs(F.col("cabs") - F.col("cabs_before"))),
        )
        if previous_state is not None:
            previous_state.release()
        previous_state = state
        ranks = state.rows
        total = state.metrics["total"]
        if (
            not state.size
            or 2 * state.metrics["change"] * damping / (1 - damping) < tolerance * total
        ):
            transitions.release()
            return ranks.select("location_id", (F.col("cabs") / total).alias("score"))
        teleport_mass = (total - state.metrics["riding"]) / state.size


def _run_power_iterations(
    ranks: DataFrame, transitions: Stored, damping: float, teleport_mass: float
) -> DataFrame:
    """Run a batch of iterations and return each zone's last two ranks as ``cabs`` and ``cabs_before``."""
    aggregates = [
        (
            teleport_mass
            + damping * F.zeroifnull(F.sum(F.col("cabs") * F.col("share")))
        ).alias("cabs"),
        F.max(F.when(_is_self_loop(), F.col("cabs"))).alias("cabs_before"),
        F.bool_or(F.isnull("share")).alias("is_dead_end"),
    ]
    ranks = ranks.coalesce(transitions.tasks)
    out_edges = broadcast_if_small(transitions)
    for _ in range(_ITERATIONS_PER_JOB):
        ranks = (
            ranks.join(out_edges, "location_id")
            .groupBy(F.col("target").alias("location_id"))
            .agg(*aggregates)
        )
    return ranks


def _is_self_loop() -> Column:
    return F.col("location_id") == F.col("target")


def _build_transitions(trips: DataFrame) -> DataFrame:
    """Compute the transition probability (``share``) from each zone to each ``target``; null for dangling nodes.

    Every zone gets a self-loop, with zero weight if needed, so that no zone is dropped during an iteration.
    """

    def make_edge(source: str, target: str, count: Column) -> Column:
        return F.struct(
            F.col(source).alias("location_id"),
            F.col(target).alias("target"),
            count.alias("trips"),
        )

    self_loops = (make_edge(zone, zone, F.lit(0).cast("long")) for zone in ROUTE)
    routes = trips.filter(all_not_null(*ROUTE)).groupBy(*ROUTE).count()
    edges = routes.select(
        F.inline(F.array(make_edge(*ROUTE, F.col("count")), *self_loops))
    )
    edges = edges.groupBy("location_id", "target").agg(F.sum("trips").alias("trips"))
    probability = F.try_divide(
        "trips", F.sum("trips").over(Window.partitionBy("location_id"))
    )
    return edges.select("location_id", "target", probability.alias("share"))

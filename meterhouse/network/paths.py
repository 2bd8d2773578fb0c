"""All-pairs shortest paths between zones, using travel times on observed routes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterhouse.functions.clock import to_epoch_seconds
from meterhouse.operators.joins import broadcast_if_small
from meterhouse.operators.ranks import nearest_rank, values_at
from meterhouse.schema import DROPOFF, PICKUP
from meterhouse.sources.scratch import Stored, materialize

_ENDPOINT_COLUMNS = ("from_zone", "to_zone")


def build_route_edges(trips: DataFrame, min_trips: int = 3) -> DataFrame:
    """Return routes between distinct zones that have at least ``min_trips`` trips, with their median ``seconds``."""
    durations = trips.filter(F.col("PULocationID") != F.col("DOLocationID")).select(
        F.col("PULocationID").alias("from_zone"),
        F.col("DOLocationID").alias("to_zone"),
        (to_epoch_seconds(DROPOFF) - to_epoch_seconds(PICKUP)).alias("duration"),
    )
    medians = values_at(
        durations, _ENDPOINT_COLUMNS, "duration", {"seconds": nearest_rank(0.5)}
    )
    return medians.filter(F.col("n_values") >= min_trips).select(
        *_ENDPOINT_COLUMNS, "seconds"
    )


def find_shortest_paths(edges: DataFrame) -> DataFrame:
    """Return the minimum ``total_seconds`` for each connected zone pair, and the fewest legs that achieve it.

    ``edges`` has one row per ``from_zone`` and ``to_zone``, with non-negative ``seconds``. Each
    iteration doubles the maximum number of legs considered (path doubling), so even long paths
    need few iterations.
    """
    direct_paths = materialize(
        edges.select(
            *_ENDPOINT_COLUMNS,
            F.col("seconds").alias("total_seconds"),
            F.lit(1).alias("n_legs")
        )
    )
    paths = direct_paths
    max_legs = 1
    n_extendable = direct_paths.size
    while n_extendable:
        extended = materialize(
            _extend_paths(paths, max_legs),
            extendable=F.count_if(F.col("n_legs") == 2 * max_legs),
        )
        paths.release()
        paths = extended
        max_legs = 2 * max_legs
        n_extendable = extended.metrics["extendable"]
    return paths.rows


def _extend_paths(paths: Stored, max_legs: int) -> DataFrame:
    """Extend shortest paths of up to ``max_legs`` legs to those of up to twice as many.

    Any longer shortest path has a prefix that is a shortest path of exactly ``max_legs`` legs, so
    only those are extended. An empty prefix at every origin preserves the existing paths.
    """
    frontier = paths.rows.filter(F.col("n_legs") == max_legs)
    empty_prefixes = paths.rows.select(
        "from_zone", F.col("from_zone"), F.lit(0), F.lit(0)
    )
    n_partitions = paths.rows.sparkSession.sparkContext.defaultParallelism
    # Repartition explicitly: the join fans out, so input size underestimates the parallelism it needs.
    prefixes = frontier.union(empty_prefixes).toDF(
        "origin", "from_zone", "head_seconds", "head_legs"
    )
    prefixes = prefixes.repartition(n_partitions, "origin").distinct()

    # Pack seconds and legs into one integer so that Spark can find the minimum without sorting.
    leg_bits = (2 * max_legs).bit_length()
    seconds = F.col("head_seconds") + F.col("total_seconds")
    legs = F.col("head_legs") + F.col("n_legs")
    packed_min = F.min(seconds * (1 << leg_bits) + legs)
    best_seconds = F.shiftright(packed_min, leg_bits)
    best_legs = packed_min.bitwiseAND((1 << leg_bits) - 1).cast("int")
    return (
        prefixes.join(broadcast_if_small(paths), "from_zone")
        .filter(F.col("origin") != F.col("to_zone"))
        .groupBy("origin", "to_zone")
        .agg(best_seconds.alias("total_seconds"), best_legs.alias("n_legs"))
        .withColumnRenamed("origin", "from_zone")
    )

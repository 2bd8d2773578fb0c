"""Near-duplicate detection for rides resent with slightly different timestamps.

Two records are linked if they match on vendor, route, distance and fare, and both their pickup and
dropoff times are within a tolerance. Groups are the connected components of the resulting graph.

To avoid pairwise comparisons, records are bucketed into a grid over pickup and dropoff time, with
the tolerance as the cell size. All records in a cell are linked, and any other links are limited to
the eight neighbouring cells, so only those cell pairs need to be checked.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterhouse.functions.clock import (
    period_number,
    interval_since_epoch,
    to_epoch_seconds,
)
from meterhouse.operators.components import connected_components
from meterhouse.operators.joins import join_null_safe, join_lookup
from meterhouse.schema import DROPOFF, PICKUP, ROUTE
from meterhouse.sources.scratch import materialize

MATCH_COLUMNS = ("VendorID", *ROUTE, "trip_distance", "fare_amount")

# x is the pickup time bucket and y is the dropoff time bucket.
_CELL_KEY = (*MATCH_COLUMNS, "x", "y")
# Offsets to four of a cell's eight neighbours. The other four are covered by symmetry.
_NEIGHBOUR_OFFSETS = ((0, 1), (1, -1), (1, 0), (1, 1))


def resent_groups(trips: DataFrame, tolerance_seconds: int = 60) -> DataFrame:
    """Return one row per group of two or more linked records, with its size and earliest record's timestamps."""
    records = trips.select(
        *MATCH_COLUMNS,
        F.col(PICKUP).alias("pickup"),
        F.col(DROPOFF).alias("dropoff"),
        period_number(PICKUP, tolerance_seconds).alias("x"),
        period_number(DROPOFF, tolerance_seconds).alias("y"),
    )
    tolerance = F.lit(timedelta(seconds=tolerance_seconds))
    points = materialize(
        _filter_duplicate_candidates(records)
        .groupBy(*_CELL_KEY, "pickup", "dropoff")
        .count()
    )
    # Materialize the nondeterministic IDs before use so that task retries cannot change them.
    cells = materialize(
        _compute_bounding_boxes(points.right_sized()).withColumn(
            "node", F.monotonically_increasing_id()
        )
    )
    cell_points = join_lookup(
        points.right_sized(),
        cells.derive(cells.rows.select(*_CELL_KEY, "node")),
        _CELL_KEY,
    )

    # Emit each pair once per cell so that points in either cell can join to it on the node ID.
    cell_pairs = materialize(
        _find_close_cell_pairs(cells.rows, tolerance).withColumn(
            "node", F.explode(F.array("a", "b"))
        )
    )
    orthogonal_links = cell_pairs.rows.filter("slope = 0 AND node = a").select("a", "b")
    diagonal_points = join_lookup(
        cell_points, cell_pairs.derive(cell_pairs.rows.filter("slope != 0")), ["node"]
    )
    diagonal_links = _find_diagonal_links(diagonal_points, tolerance)
    components = connected_components(orthogonal_links.unionByName(diagonal_links))

    first_record = F.min(F.struct("pickup", "dropoff"))
    return (
        join_lookup(cell_points, components, ["node"], "left")
        .groupBy(*MATCH_COLUMNS, F.coalesce("component", "node").alias("group"))
        .agg(
            first_record["pickup"].alias("first_pickup"),
            first_record["dropoff"].alias("first_dropoff"),
            F.max("pickup").alias("last_pickup"),
            F.sum("count").alias("n_records"),
        )
        .filter(F.col("n_records") > 1)
        .drop("group")
    )


def _filter_duplicate_candidates(records: DataFrame) -> DataFrame:
    """Keep records that share their match columns with another record in the same or an adjacent pickup bucket.

    This removes nearly all trips, so later steps process only a small fraction of the data. The check
    shuffles only a hash of the match columns; a collision just produces a harmless false positive.
    """
    hashed_records = records.withColumn("kind", F.xxhash64(*MATCH_COLUMNS))
    # Strip n is a sliding window over pickup buckets n - 1 and n.
    windows = hashed_records.select(
        "kind", F.explode(F.array("x", F.col("x") + 1)).alias("strip")
    )
    candidate_windows = (
        windows.groupBy("kind", "strip").count().filter(F.col("count") > 1)
    )
    candidate_buckets = materialize(
        candidate_windows.select(
            "kind", F.explode(F.array(F.col("strip") - 1, "strip")).alias("x")
        )
    )
    return join_lookup(hashed_records, candidate_buckets, ["kind", "x"], "left_semi")


def _compute_bounding_boxes(points: DataFrame) -> DataFrame:
    """Return the minimum and maximum pickup and dropoff times for each non-empty cell."""
    return points.groupBy(*_CELL_KEY).agg(
        *(F.min(column).alias(f"min_{column}") for column in ("pickup", "dropoff")),
        *(F.max(column).alias(f"max_{column}") for column in ("pickup", "dropoff")),
    )


def _find_close_cell_pairs(cells: DataFrame, tolerance: Column) -> DataFrame:
    """Find neighbouring cells ``a`` and ``b`` whose bounding boxes are within the tolerance.

    This guarantees a link for cells that share a side (``slope`` 0). Diagonal pairs (``slope`` 1 or -1)
    need a further check, since the closest pickups and closest dropoffs may come from different records.
    """
    offsets = F.array(
        *(
            F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy"))
            for dx, dy in _NEIGHBOUR_OFFSETS
        )
    )
    probes = cells.select("*", F.inline(offsets)).select(
        *MATCH_COLUMNS,
        (F.col("x") + F.col("dx")).alias("x"),
        (F.col("y") + F.col("dy")).alias("y"),
        (F.col("dx") * F.col("dy")).alias("slope"),
        F.col("node").alias("a"),
        (F.col("max_pickup") + tolerance).alias("latest_pickup"),
        (F.col("min_dropoff") - tolerance).alias("earliest_dropoff"),
        (F.col("max_dropoff") + tolerance).alias("latest_dropoff"),
    )
    within_tolerance = (
        (F.col("min_pickup") <= F.col("latest_pickup"))
        & (F.col("max_dropoff") >= F.col("earliest_dropoff"))
        & (F.col("min_dropoff") <= F.col("latest_dropoff"))
    )
    return (
        join_null_safe(probes, cells, _CELL_KEY)
        .filter(within_tolerance)
        .select("a", F.col("node").alias("b"), "slope")
    )


def _find_diagonal_links(diagonal_points: DataFrame, tolerance: Column) -> DataFrame:
    """Find diagonal cell pairs where a record in ``b`` is within the tolerance of a record in ``a``.

    Records in ``a`` are shifted towards ``b`` by the tolerance, and the dropoff axis is flipped for
    negative slopes. The cells are linked if a record in ``b`` is then less than or equal to a record in
    ``a`` on both axes. A sweep over pickup times checks this, first within each second, then across seconds.
    """
    in_cell_a = F.col("node") == F.col("a")
    signed_dropoff = interval_since_epoch("dropoff") * F.col("slope")
    shifted_pickup = F.when(in_cell_a, F.col("pickup") + tolerance).otherwise(
        F.col("pickup")
    )
    sweep = diagonal_points.groupBy("a", "b", shifted_pickup.alias("at")).agg(
        F.max(F.when(in_cell_a, signed_dropoff + tolerance)).alias("reach"),
        F.min(F.when(~in_cell_a, signed_dropoff)).alias("lowest"),
    )
    sweep = sweep.withColumns(
        {"linked": F.col("lowest") <= F.col("reach"), "second": to_epoch_seconds("at")}
    )
    for partition_keys in (["a", "b", "second"], ["a", "b"]):
        preceding_window = (
            Window.partitionBy(*partition_keys)
            .orderBy("at")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        is_linked = F.col("linked") | (
            F.min("lowest").over(preceding_window) <= F.col("reach")
        )
        sweep = (
            sweep.withColumn("linked", is_linked)
            .groupBy(*partition_keys)
            .agg(
                F.min("at").alias("at"),
                F.max("reach").alias("reach"),
                F.min("lowest").alias("lowest"),
                F.bool_or("linked").alias("linked"),
            )
        )
    return sweep.filter("linked").select("a", "b")

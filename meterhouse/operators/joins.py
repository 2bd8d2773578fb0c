"""Join helpers for null-safe matching, skewed keys and broadcasting based on row counts."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterhouse.sources.scratch import Stored, materialize

# Lookup tables have at most a dozen numeric values per row, so this fits easily in executor memory.
MAX_BROADCAST_ROWS = 500_000
# Approximate limit on distinct keys per task, for keys that are nearly unique per trip. Does not affect results.
KEYS_PER_TASK = 500_000

# Salts are allocated proportionally across buckets, so a salted key holds at most about 1 / _NUM_SALTS
# of the rows, and a lookup table grows by about _NUM_SALTS / _NUM_BUCKETS.
_NUM_BUCKETS = 65_536
_NUM_SALTS = 10_000


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Collection[str], how: str = "inner"
) -> DataFrame:
    """Join on shared key columns using null-safe equality, keeping the key columns of ``left``."""
    right_aliases = {key: f"matched_{key}" for key in keys}
    condition = F.expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in right_aliases.items())
    )
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def find_new_keys(
    incoming: DataFrame, existing: DataFrame, keys: Collection[str], *aggregates: Column
) -> DataFrame:
    """Return the distinct keys of ``incoming`` that are not in ``existing``, with ``aggregates`` per key.

    Combines ``distinct`` and a null-safe anti join in a single aggregation: one shuffle instead of
    three, no sort, and duplicate keys are combined map-side.
    """
    flagged = existing.select(*keys, F.lit(True).alias("is_known"))
    return (
        incoming.unionByName(flagged, allowMissingColumns=True)
        .groupBy(*keys)
        .agg(F.count("is_known").alias("times_known"), *aggregates)
        .filter(F.col("times_known") == 0)
        .drop("times_known")
    )


def find_new_keys_high_cardinality(
    incoming: DataFrame, existing: DataFrame, key: str, n_incoming: int | None = None
) -> DataFrame:
    """Like :func:`find_new_keys`, for a key with nearly as many distinct values as there are rows.

    Spark sizes tasks by compressed bytes, and such a key takes few bytes, so one task would hold
    millions of keys. Instead, rows are counted and repartitioned before aggregating. Duplicates are
    first aggregated per source partition, so a hot key is still spread across tasks.
    Pass ``n_incoming`` if the incoming row count is already known, to avoid an extra scan.
    """
    flagged = incoming.select(key, F.lit(False).alias("is_known")).union(
        existing.select(key, F.lit(True))
    )
    n_rows = flagged.count() if n_incoming is None else n_incoming + existing.count()
    n_partitions = n_rows // KEYS_PER_TASK + 1
    if n_partitions == 1:
        return find_new_keys(incoming, existing, [key])
    is_known = F.max("is_known").alias("is_known")
    repartitioned = flagged.withColumn("origin", F.spark_partition_id()).repartition(
        n_partitions, key, "origin"
    )
    preaggregated = (
        repartitioned.groupBy(key, "origin")
        .agg(is_known)
        .repartition(n_partitions, key)
    )
    return (
        preaggregated.groupBy(key).agg(is_known).filter(~F.col("is_known")).select(key)
    )


def broadcast_if_small(table: Stored) -> DataFrame:
    """Return the table's rows, with a broadcast hint if there are at most ``MAX_BROADCAST_ROWS``.

    The other side of the join should have distinct rows, so that adaptive execution can split its
    hot keys in a shuffle join. For trips, use :func:`join_lookup`.
    """
    return F.broadcast(table.rows) if table.size <= MAX_BROADCAST_ROWS else table.rows


def join_lookup(
    rows: DataFrame, table: Stored, keys: Collection[str], how: str = "inner"
) -> DataFrame:
    """Join trips to a lookup table, handling key skew. Supports inner, left and semi joins.

    A small table is broadcast. For a large one, the keys are hashed into buckets and the trips in
    each are counted. Each bucket is then salted in proportion to its size, and its lookup rows are
    replicated for every salt. Adaptive execution is not enough: it detects skew by size in bytes,
    and identical rows compress to almost nothing.
    """
    if table.size <= MAX_BROADCAST_ROWS:
        return join_null_safe(rows, F.broadcast(table.rows), keys, how)
    bucket = F.pmod(F.xxhash64(*keys), F.lit(_NUM_BUCKETS))
    bucket_counts = materialize(
        rows.groupBy(bucket.alias("bucket")).count(), total=F.sum("count")
    )
    n_salts = F.ceil(
        F.col("count") * _NUM_SALTS / (bucket_counts.metrics["total"] or 1)
    )
    salts_per_bucket = F.broadcast(
        bucket_counts.rows.select("bucket", n_salts.alias("n_salts"))
    )

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        bucketed = df.join(salts_per_bucket, bucket == F.col("bucket"))
        return bucketed.withColumn("salt", salt).drop("bucket", "n_salts")

    # Salt by partition ID rather than randomly, so that a retried task produces the same salt.
    salted_rows = with_salt(rows, F.spark_partition_id() % F.col("n_salts"))
    replicated_lookup = with_salt(
        table.rows, F.explode(F.sequence(F.lit(0), F.col("n_salts") - 1))
    )
    return join_null_safe(salted_rows, replicated_lookup, [*keys, "salt"], how).drop(
        "salt"
    )


def prefilter_by_keys(
    rows: DataFrame, key_table: Stored, keys: Collection[str]
) -> DataFrame:
    """Filter to the keys in ``key_table`` with a broadcast semi join, to reduce a downstream shuffle.

    Returns all rows if ``key_table`` is too large to broadcast, because filtering would itself need a shuffle.
    """
    if key_table.size > MAX_BROADCAST_ROWS:
        return rows
    return join_null_safe(
        rows, F.broadcast(key_table.rows.select(*keys)), keys, "left_semi"
    )


def with_district(
    rows: DataFrame, zones: DataFrame, zone_column: str, name: str
) -> DataFrame:
    """Add each zone's district as ``name``; null if the zone is null or missing from ``zones``.

    Spark broadcasts the zone lookup automatically as long as its files are small enough.
    """
    districts = zones.select(
        F.col("location_id").alias(zone_column), F.col("district").alias(name)
    )
    return rows.join(districts, zone_column, "left")

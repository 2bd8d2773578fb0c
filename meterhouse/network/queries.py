"""Zone graph queries over the curated trips in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from meterhouse.network import communities, flow_rank, paths
from meterhouse.operators.queries import curated_trips
from meterhouse.sources.deliveries import read_zones


def zone_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank zones by where cabs would accumulate if each always took the next rider.

    Returns one row per zone with its PageRank ``score``. The scores sum to 1.
    """
    return flow_rank.rank_zones(curated_trips(spark, data_dir))


def fastest_zone_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate travel times between zones, including pairs with too few direct trips to measure.

    Returns one row per connected pair of zones, with the duration in seconds and the number of legs
    of the fastest path.
    """
    return paths.find_shortest_paths(
        paths.build_route_edges(curated_trips(spark, data_dir))
    )


def zone_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group zones into dispatch areas with few trips between areas.

    Returns one row per zone with its ``community``, labelled by the community's lowest zone ID.
    """
    return communities.detect_communities(
        curated_trips(spark, data_dir), read_zones(spark, data_dir)
    )

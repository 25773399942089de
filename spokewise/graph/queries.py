"""Entry points that run the graph analyses on a data directory's archive with default settings."""

from pyspark.sql import DataFrame, SparkSession

from spokewise.graph import (
    closures,
    communities,
    components,
    connections,
    pagerank,
    transport,
)
from spokewise.sources.archive import read_archive
from spokewise.sources.tables import read_table


def station_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank stations by PageRank, which reflects where bikes tend to end up."""
    return pagerank.station_pagerank(read_archive(spark, data_dir))


def station_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the components of the station graph within which bikes can circulate."""
    return components.station_components(read_archive(spark, data_dir))


def station_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of stations from trip patterns."""
    return communities.station_communities(read_archive(spark, data_dir))


def fastest_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shortest riding time between each pair of connected stations."""
    return connections.fastest_connections(read_archive(spark, data_dir))


def overnight_van_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan the nightly bike moves that rebalance the stations with minimum total distance."""
    stations = read_table(spark, data_dir, "stations")
    return transport.overnight_van_moves(read_archive(spark, data_dir), stations)


def closure_diversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the traffic increase at stations within 500 metres of a closed station."""
    stations = read_table(spark, data_dir, "stations")
    return closures.closure_diversion(read_archive(spark, data_dir), stations)

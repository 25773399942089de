"""Ingestion queries over the tables in a data folder."""

from pyspark.sql import DataFrame, SparkSession

from spokewise.sources import archive, audit, records
from spokewise.sources.folder import filter_input_lines
from spokewise.sources.tables import read_table


def parse_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the valid trips in `trip_lines`, keeping their file paths and line numbers."""
    return records.parse_trips(read_table(spark, data_dir, "trip_lines"))


def source_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the delivered files with their counts of trips, blank lines and invalid lines."""
    return audit.source_files(read_table(spark, data_dir, "trip_lines"))


def union_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the trips from the archive and the delivered files, keeping duplicates."""
    folder_trips_df = records.parse_trips(
        filter_input_lines(read_table(spark, data_dir, "trip_lines"))
    )
    return archive.union_trips(
        archive=archive.read_archive(spark, data_dir), folder=folder_trips_df
    )

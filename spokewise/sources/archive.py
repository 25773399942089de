"""Archive source: trips that were parsed from earlier logs but never validated."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.domains import TRIP_COLUMNS
from spokewise.functions.dates import parse_local_date
from spokewise.functions.once import evaluate_once
from spokewise.sources.tables import read_table

ARCHIVE_COLUMNS = (
    "user_day_code",
    "start_station",
    "end_station",
    "unplug_time",
    "travel_seconds",
    "user_type",
    "age_range",
)


def read_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid trips from the `trips` table in `data_dir`."""
    return filter_valid_trips(read_table(spark, data_dir, "trips"))


def filter_valid_trips(archive_df: DataFrame) -> DataFrame:
    """Keep archive rows with no null fields and a valid date, which is added as `trip_date`.

    No other cleaning is applied: duplicates, unknown codes and implausible durations are kept.
    """
    not_null_condition = " AND ".join(f"{name} IS NOT NULL" for name in ARCHIVE_COLUMNS)
    trip_date = evaluate_once(parse_local_date(F.col("unplug_time")))
    with_date_df = archive_df.filter(not_null_condition).withColumn(
        "trip_date", trip_date
    )
    return with_date_df.filter(F.col("trip_date").isNotNull())


def union_trips(**sources: DataFrame) -> DataFrame:
    """Union trip DataFrames, keeping duplicates. `source` holds each input's keyword name."""
    tagged_dfs = (
        trips_df.select(F.lit(name).alias("source"), *TRIP_COLUMNS)
        for name, trips_df in sources.items()
    )
    return reduce(DataFrame.unionByName, tagged_dfs)

"""Estimate distinct riders for any district and season from small precomputed sketches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.functions.dates import get_season
from spokewise.operators.counts import roll_up_counts, count_trips
from spokewise.operators.districts import distinct_district_stations
from spokewise.operators.sketches import estimated_riders, rider_sketch
from spokewise.storage.table import StoredTable

ALL_SEASONS = "all"


class RiderSketchTable:
    """A table with a trip count and a mergeable rider sketch (at most 16 kB) per origin and date."""

    def __init__(self, spark: SparkSession, output: str):
        schema = "start_station bigint, trip_date date, trips bigint, riders binary"
        self._table = StoredTable(spark, f"{output}/rider_summaries", schema)

    def store(self, trips: DataFrame) -> None:
        """Overwrite the table with counts and sketches computed from `trips`."""
        self._table.replace(
            count_trips(trips, "start_station", "trip_date", riders=rider_sketch())
        )

    def by_district_and_season(self, district_stations: DataFrame) -> DataFrame:
        """Return exact trip counts and estimated rider-days per district and season, plus 'all'.

        A rider who uses several of a district's stations counts once. Raw trips are not read.
        """
        daily = self._table.read().withColumn("season", get_season(F.col("trip_date")))
        by_station = _merge(daily, "start_station", "season")
        with_district = by_station.join(
            distinct_district_stations(district_stations), "start_station"
        )
        exploded = with_district.withColumn(
            "season", F.explode(F.array("season", F.lit(ALL_SEASONS)))
        )
        return _merge(exploded, "district", "season").select(
            "district",
            "season",
            "trips",
            estimated_riders(F.col("riders")).alias("rider_days"),
        )


def _merge(sketches: DataFrame, *keys: str) -> DataFrame:
    return roll_up_counts(sketches, *keys, riders=F.hll_union_agg("riders"))

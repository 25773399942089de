"""Rider-level aggregations.

Rider codes are matched exactly, so a placeholder shared by many people counts as one rider. Such
codes can be heavily skewed, so each step first reduces a rider-day to its distinct values.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokewise.domains import RIDER_DAY_KEYS, RIDER_GROUP_KEYS, ROUTE_KEYS
from spokewise.functions.codes import explode_dimension_codes, is_round_trip
from spokewise.operators.counts import roll_up_counts, count_trips
from spokewise.operators.partitions import repartition_by_size
from spokewise.operators.usage import with_hour


def riders_by_segment(
    trips: DataFrame, dimensions: Sequence[str] = ("age_range", "user_type", "month")
) -> DataFrame:
    """Compute trip count, distinct rider-days and their ratio per dimension and observed code."""
    # Partition by rider-day so it can be deduplicated in every dimension without another shuffle.
    daily_counts = count_trips(
        repartition_by_size(trips, *RIDER_DAY_KEYS), *RIDER_DAY_KEYS, *RIDER_GROUP_KEYS
    )
    exploded = daily_counts.select(
        explode_dimension_codes(dimensions), *RIDER_DAY_KEYS, "trips"
    )
    rider_counts = roll_up_counts(exploded, "dimension", "code", *RIDER_DAY_KEYS)
    counts = roll_up_counts(rider_counts, "dimension", "code", rider_days=F.count("*"))
    return counts.withColumn("trips_per_rider", F.col("trips") / F.col("rider_days"))


def rider_days(trips: DataFrame) -> DataFrame:
    """Return trip count, total duration, round trips and sorted distinct stations per rider-day."""
    visited_stations = F.array_union(
        F.collect_set("start_station"), F.collect_set("end_station")
    )
    return count_trips(
        trips,
        *RIDER_DAY_KEYS,
        total_seconds=F.sum("travel_seconds"),
        round_trips=F.count_if(is_round_trip()),
        stations=F.sort_array(visited_stations),
    )


def return_trips(trips: DataFrame) -> DataFrame:
    """Count trips per route whose rider returns at a later hour that day, with the mean time gap.

    To avoid a self-join, each rider-day and station pair is aggregated to at most 48 counts, one
    per direction and hour. A single window pass then finds the earliest return for each.
    """
    one_way_trips = with_hour(trips).filter(~is_round_trip())
    station_pair = {
        "low_station": F.least(*ROUTE_KEYS),
        "high_station": F.greatest(*ROUTE_KEYS),
    }
    # The aggregation and window share one shuffle. Use weight=3 because each task holds its groups
    # three times: for the partial aggregation, the final aggregation and the sort.
    repartitioned = repartition_by_size(
        one_way_trips, *RIDER_DAY_KEYS, *station_pair.values(), weight=3
    ).withColumns(station_pair)
    hourly_counts = count_trips(
        repartitioned, *RIDER_DAY_KEYS, *station_pair, *ROUTE_KEYS, "hour"
    )
    pair_window = Window.partitionBy(*RIDER_DAY_KEYS, *station_pair)
    later_hours_window = pair_window.orderBy(F.desc("hour")).rangeBetween(
        Window.unboundedPreceding, -1
    )
    is_forward = F.col("start_station") < F.col("end_station")

    def get_next_hour(direction: Column) -> Column:
        return F.min(F.when(direction, F.col("hour"))).over(later_hours_window)

    hours_away_expr = F.when(is_forward, get_next_hour(~is_forward)).otherwise(
        get_next_hour(is_forward)
    ) - F.col("hour")
    trip_count = F.col("trips")
    hours_away = F.col("hours_away")
    returned_trips = F.sum(F.when(hours_away.isNotNull(), trip_count).otherwise(0))
    return roll_up_counts(
        hourly_counts.withColumn("hours_away", hours_away_expr),
        *ROUTE_KEYS,
        returned_trips=returned_trips,
        mean_hours_away=F.try_divide(F.sum(hours_away * trip_count), returned_trips),
    )

"""Trip duration percentiles, histograms, speeds and outliers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokewise.domains import RIDER_GROUP_KEYS, ROUTE_KEYS, TRIP_COLUMNS
from spokewise.functions.codes import is_round_trip
from spokewise.functions.measures import percent, sum_travel_seconds
from spokewise.operators.counts import roll_up_counts, count_trips, sum_trips_over
from spokewise.operators.stations import with_distance
from spokewise.storage.scratch import materialize


def duration_percentiles(
    trips: DataFrame, keys: Sequence[str], percentiles: Sequence[int] = (25, 50, 75, 99)
) -> DataFrame:
    """Compute exact percentiles per group: `p25` is the duration at rank ceil(25 * n / 100).

    To avoid sorting individual trips, ranks are looked up in a histogram of distinct durations.
    It has at most one row per second of a group's duration range, regardless of the trip count.
    """
    histogram = count_trips(trips, *keys, "travel_seconds")
    running_total = F.sum("trips").over(
        Window.partitionBy(*keys).orderBy("travel_seconds")
    )
    cumulative_histogram = histogram.withColumns(
        {"reached": running_total, "total": sum_trips_over(*keys)}
    )
    cumulative_count = F.col("reached")
    total = F.col("total")
    seconds = F.col("travel_seconds")
    agg_exprs = {
        f"p{p}": F.min(F.when(cumulative_count * 100 >= total * p, seconds))
        for p in percentiles
    }
    return roll_up_counts(cumulative_histogram, *keys, **agg_exprs)


def route_medians(trips: DataFrame, min_trips: int) -> DataFrame:
    """Compute `median_seconds` for each route with at least `min_trips` trips."""
    medians = duration_percentiles(trips, ROUTE_KEYS, [50]).filter(
        F.col("trips") >= min_trips
    )
    return medians.select(*ROUTE_KEYS, F.col("p50").alias("median_seconds"))


def duration_histogram(
    trips: DataFrame, bin_minutes: int = 5, last_bin: int = 120
) -> DataFrame:
    """Count trips per user type and duration bin. The last bin is unbounded; negatives go in -1."""
    seconds = F.col("travel_seconds")
    bin_start = F.least(
        F.floor(seconds / (bin_minutes * 60)) * bin_minutes, F.lit(last_bin)
    )
    from_minute = (
        F.when(seconds < 0, -1).otherwise(bin_start).cast("int").alias("from_minute")
    )
    running_total = F.sum("trips").over(
        Window.partitionBy("user_type").orderBy("from_minute")
    )
    bins = count_trips(trips, "user_type", from_minute)
    return bins.withColumn(
        "cumulative_pct", percent(running_total, sum_trips_over("user_type"))
    )


def speed_by_segment(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Compute straight-line distance and speed per user type and age, where both are measurable."""
    valid_trips = with_distance(_filter_timed_one_way_trips(trips), stations).filter(
        F.col("metres").isNotNull()
    )
    speed_kmh = 3.6 * F.sum("metres") / sum_travel_seconds()
    return count_trips(
        valid_trips, *RIDER_GROUP_KEYS, mean_metres=F.avg("metres"), speed_kmh=speed_kmh
    )


def route_duration_outliers(
    trips: DataFrame, factor: int = 3, min_trips: int = 10
) -> DataFrame:
    """Return trips over `factor` times the route median, on routes with at least `min_trips`."""
    one_way_trips = _filter_timed_one_way_trips(trips)
    joined = one_way_trips.join(
        materialize(route_medians(one_way_trips, min_trips)), list(ROUTE_KEYS)
    )
    outliers = joined.filter(
        F.col("travel_seconds") > F.try_multiply("median_seconds", F.lit(factor))
    )
    return outliers.select(*TRIP_COLUMNS, "median_seconds")


def _filter_timed_one_way_trips(trips: DataFrame) -> DataFrame:
    return trips.filter((F.col("travel_seconds") > 0) & ~is_round_trip())

"""Fleet sizing: peak concurrent trips and station rebalancing requirements."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokewise.functions.clock import (
    extract_date,
    truncate_to_hour,
    interval_seconds,
    seconds_between,
)

WEEK_SECONDS = 7 * 24 * 3600


def peak_bikes_in_use(trips: DataFrame, max_seconds: int = WEEK_SECONDS) -> DataFrame:
    """Return each hour's peak number of concurrent trips and the time it was first reached.

    A trip is active from `departed_at` (inclusive) until `travel_seconds` later (exclusive).
    Trips are split at hour boundaries so the sweep-line algorithm runs independently for each
    hour, avoiding a global sort.
    """
    departed_at = F.col("departed_at")
    duration = F.col("travel_seconds")
    first_hour = truncate_to_hour(departed_at)
    hours_spanned = F.ceil(
        (seconds_between(first_hour, departed_at) + duration) / 3600
    ).cast("int")
    trip_hours = (
        trips.filter(departed_at.isNotNull() & duration.between(1, max_seconds))
        .select(
            departed_at,
            (departed_at + interval_seconds(duration)).alias("ended_at"),
            first_hour.alias("first_hour"),
            F.explode(F.sequence(F.lit(0), hours_spanned - 1)).alias("hours_on"),
        )
        .withColumn(
            "hour_start",
            F.col("first_hour") + interval_seconds(F.col("hours_on") * 3600),
        )
    )

    start_event = F.struct(
        F.greatest(departed_at, "hour_start").alias("at"), F.lit(1).alias("change")
    )
    end_event = F.struct(F.col("ended_at").alias("at"), F.lit(-1).alias("change"))
    deltas = (
        trip_hours.select("hour_start", F.inline(F.array(start_event, end_event)))
        .filter(F.col("at") < F.col("hour_start") + interval_seconds(3600))
        .groupBy("hour_start", "at")
        .agg(F.sum("change").alias("change"))
    )

    cumulative_window = Window.partitionBy("hour_start").orderBy("at")
    running_totals = deltas.withColumn(
        "under_way", F.sum("change").over(cumulative_window)
    )
    return running_totals.groupBy("hour_start").agg(
        F.max("under_way").alias("peak_trips"),
        F.min_by("at", F.struct(-F.col("under_way"), "at")).alias("peak_at"),
    )


def rebalancing_needs(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Compute the bikes and free docks each station needs at the start of a day to meet demand.

    `needs_van` is true if `bikes_needed` plus `free_docks_needed` exceeds `docks`, meaning no
    starting inventory can cover the day without rebalancing. It is null if capacity is unknown.

    Departures and arrivals count only if they have a station and a timestamp. The arrival time is
    unknown if the duration is null or negative, or the trip would end after the year 9999.
    """
    departed_at = F.col("departed_at")
    duration = F.col("travel_seconds")
    max_duration = seconds_between(
        departed_at, F.expr("TIMESTAMP_NTZ '9999-12-31 23:59:59'")
    )
    ended_at = F.when(
        duration.between(0, max_duration), departed_at + interval_seconds(duration)
    )
    events = trips.withColumn("ended_at", ended_at).selectExpr("""stack(2,
            start_station, departed_at, -1,
            end_station, ended_at, 1
        ) AS (station, at, change)""")
    grouped_events = events.dropna().groupBy(
        "station", extract_date(F.col("at")).alias("day"), "at"
    )
    deltas = grouped_events.agg(F.sum("change").alias("change"))
    cumulative_window = Window.partitionBy("station", "day").orderBy("at")
    running_totals = deltas.withColumn(
        "gained", F.sum("change").over(cumulative_window)
    )
    requirements = running_totals.groupBy("station", "day").agg(
        F.greatest(-F.min("gained"), F.lit(0)).alias("bikes_needed"),
        F.greatest(F.max("gained"), F.lit(0)).alias("free_docks_needed"),
    )
    capacities = stations.select(F.col("station_id").alias("station"), "docks").filter(
        "docks > 0"
    )
    exceeds_capacity = F.col("bikes_needed") + F.col("free_docks_needed") > F.col(
        "docks"
    )
    return requirements.join(capacities, "station", "left").withColumn(
        "needs_van", exceeds_capacity
    )

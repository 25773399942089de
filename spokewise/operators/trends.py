"""Station traffic over time. Each station's window holds at most one row per calendar day."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokewise.functions.measures import percent
from spokewise.operators.counts import count_trips, global_aggregate
from spokewise.operators.stations import explode_endpoints, aggregate_station_traffic


def station_daily_balance(trips: DataFrame) -> DataFrame:
    """Compute arrivals minus departures per station and active day, with a running total."""
    daily = aggregate_station_traffic(trips, "trip_date").withColumn(
        "net", F.col("arrivals") - F.col("departures")
    )
    cumulative_window = Window.partitionBy("station").orderBy("trip_date")
    return daily.withColumn("running_net", F.sum("net").over(cumulative_window))


def station_monthly_trend(trips: DataFrame) -> DataFrame:
    """Rank origins by monthly departures and compare counts with a month and a year earlier."""
    monthly = count_trips(
        trips, "start_station", F.trunc("trip_date", "month").alias("month")
    )
    station_window = Window.partitionBy("start_station").orderBy(
        F.year("month") * 12 + F.month("month")
    )

    def get_lagged_trips(months: int) -> Column:
        return F.coalesce(
            F.sum("trips").over(station_window.rangeBetween(-months, -months)), F.lit(0)
        )

    with_lags = monthly.withColumns(
        {
            "position": F.rank().over(
                Window.partitionBy("month").orderBy(F.desc("trips"))
            ),
            "previous_month_trips": get_lagged_trips(1),
            "year_ago_trips": get_lagged_trips(12),
        }
    )
    year_ago_trips = F.col("year_ago_trips")
    return with_lags.withColumn(
        "growth_pct", percent(F.col("trips") - year_ago_trips, year_ago_trips)
    )


def station_idle_spells(trips: DataFrame, min_days: int = 7) -> DataFrame:
    """Find likely closures: gaps of at least `min_days` without a trip between two active days."""
    return idle_spells(
        explode_endpoints(trips).select("station", "trip_date").distinct(), min_days
    )


def idle_spells(active_days: DataFrame, min_days: int) -> DataFrame:
    """Compute `station_idle_spells` from one row per `station` and active `trip_date`."""
    previous_date = F.lag("trip_date").over(
        Window.partitionBy("station").orderBy("trip_date")
    )
    gaps = active_days.select(
        "station",
        F.date_add(previous_date, 1).alias("idle_from"),
        F.date_sub("trip_date", 1).alias("idle_to"),
        (F.datediff("trip_date", previous_date) - 1).alias("idle_days"),
    )
    return gaps.filter(F.col("idle_days") >= min_days)


def unusual_station_days(
    trips: DataFrame, weeks: int = 8, factor: float = 3, min_trips: int = 5
) -> DataFrame:
    """Find days when an origin's departures reach both `factor` times its baseline and `min_trips`.

    The baseline is the origin's mean for the same weekday over the preceding `weeks`, including
    days with no trips. Days too close to the start of the data to have that history are excluded.
    """
    daily = count_trips(trips, "start_station", "trip_date")
    weekday_window = Window.partitionBy("start_station", F.weekday("trip_date"))
    lookback_window = weekday_window.orderBy(F.unix_date("trip_date")).rangeBetween(
        -7 * weeks, -7
    )
    baseline = F.coalesce(F.sum("trips").over(lookback_window), F.lit(0)) / weeks
    return daily.withColumn("baseline", baseline).filter(
        (
            F.datediff("trip_date", global_aggregate(daily, F.min("trip_date")))
            >= 7 * weeks
        )
        & (F.col("trips") >= min_trips)
        & (F.col("trips") >= factor * F.col("baseline"))
    )

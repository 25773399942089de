"""Traffic by district.

The district-station mapping is maintained manually. Names are matched exactly, and a station counts
once in each district it is mapped to, regardless of duplicate entries.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokewise.domains import NO_DISTRICT, ROUTE_KEYS
from spokewise.functions.dates import get_season
from spokewise.functions.measures import percent, sum_travel_seconds
from spokewise.operators.counts import (
    roll_up_counts,
    count_trips,
    top_n_per_group,
    global_aggregate,
    sum_trips_over,
)


def distinct_district_stations(
    district_stations: DataFrame, station_col: str = "start_station"
) -> DataFrame:
    """Return distinct non-null district-station pairs, aliasing the station as `station_col`."""
    pairs = district_stations.select("district", F.col("station_id").alias(station_col))
    return pairs.dropna().distinct()


def with_district(
    df: DataFrame,
    district_stations: DataFrame,
    station_col: str,
    district_col: str = "district",
) -> DataFrame:
    """Left join districts on `station_col`, with one row per match and '(none)' if unmatched."""
    mapping = distinct_district_stations(
        district_stations, station_col
    ).withColumnRenamed("district", district_col)
    return df.join(mapping, station_col, "left").fillna(NO_DISTRICT, district_col)


def top_stations_by_district_season(
    trips: DataFrame, district_stations: DataFrame, n: int = 3
) -> DataFrame:
    """Return the `n` busiest origins per district and season, with their share of departures."""
    group_cols = ["district", "season"]
    origin = F.col("start_station")
    season = get_season(F.col("trip_date"))
    counts = count_trips(trips, origin.alias("station"), season.alias("season"))
    shares = counts.join(
        distinct_district_stations(district_stations, "station"), "station"
    ).withColumn("share_pct", percent(F.col("trips"), sum_trips_over(*group_cols)))
    ranked = top_n_per_group(shares, group_cols, [F.desc("trips"), "station"], n)
    return ranked.select(*group_cols, "position", "station", "trips", "share_pct")


def district_flows(trips: DataFrame, district_stations: DataFrame) -> DataFrame:
    """Compute trip count and mean duration per district pair, including intra-district trips."""
    routes = count_trips(trips, *ROUTE_KEYS, seconds=sum_travel_seconds())
    routes = with_district(routes, district_stations, "start_station", "from_district")
    routes = with_district(routes, district_stations, "end_station", "to_district")
    mean_seconds = F.sum("seconds") / F.sum("trips")
    return roll_up_counts(
        routes, "from_district", "to_district", mean_seconds=mean_seconds
    )


def district_daily_trend(trips: DataFrame, district_stations: DataFrame) -> DataFrame:
    """Compute daily departures and a 7-day mean per active district over the full date range."""
    counts = count_trips(trips, "start_station", "trip_date")
    date_range = global_aggregate(
        counts, F.sequence(F.min("trip_date"), F.max("trip_date"))
    )
    joined = counts.join(distinct_district_stations(district_stations), "start_station")
    daily_counts = roll_up_counts(joined, "district", "trip_date")
    is_first_day = (
        F.row_number().over(Window.partitionBy("district").orderBy("trip_date")) == 1
    )
    # Explode each district's first row over the full date range to zero-fill missing days.
    days = F.when(is_first_day, date_range).otherwise(F.array("trip_date"))
    exploded = daily_counts.withColumn("days", days).withColumn(
        "day", F.explode("days")
    )
    trips_on_day = F.when(F.col("day") == F.col("trip_date"), F.col("trips")).otherwise(
        0
    )
    series = exploded.groupBy("district", "day").agg(F.sum(trips_on_day).alias("trips"))
    rolling_window = Window.partitionBy("district").orderBy("day").rowsBetween(-6, 0)
    trend = series.withColumn("mean_7d", F.avg("trips").over(rolling_window))
    return trend.withColumnRenamed("day", "trip_date")


def district_list_audit(
    trips: DataFrame, district_stations: DataFrame, stations: DataFrame
) -> DataFrame:
    """Return one row per district mapping issue, with the affected station's `departures`.

    An entry is 'incomplete' if it has a null, 'repeated' if it is duplicated, 'shared' if its
    station maps to multiple districts, 'unregistered' if its station is not in `stations`, and
    'respelt' if its district name has case or padding variants. An unmapped origin is 'unlisted'.
    """
    district = F.col("district")
    station = F.col("station")
    departure_counts = count_trips(trips, F.col("start_station").alias("station"))
    registered_stations = stations.select(
        F.col("station_id").alias("station"), "station_id"
    )
    entries = district_stations.groupBy(
        district, F.col("station_id").alias("station")
    ).count()
    name_window = Window.partitionBy(F.lower(F.trim(district)))
    has_name_variants = F.min(district).over(name_window) != F.max(district).over(
        name_window
    )
    joined = (
        entries.withColumn("is_respelt", has_name_variants)
        .join(departure_counts, "station", "full")
        .join(registered_stations, "station", "left")
        .withColumn("lists", F.count(district).over(Window.partitionBy(station)))
    )
    is_complete = district.isNotNull() & station.isNotNull()
    checks = {
        "incomplete": F.col("count").isNotNull() & ~is_complete,
        "repeated": F.col("count") > 1,
        "shared": is_complete & (F.col("lists") > 1),
        "unregistered": is_complete & F.col("station_id").isNull(),
        "respelt": F.col("is_respelt"),
        "unlisted": F.col("trips").isNotNull() & (F.col("lists") == 0),
    }
    issues = F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in checks.items()))
    )
    departures = F.coalesce("trips", F.lit(0)).alias("departures")
    return joined.select(F.explode(issues).alias("flaw"), district, station, departures)

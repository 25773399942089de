"""Queries that run each analysis with default settings on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from spokewise.domains import (
    DEFAULT_ASSUMED_YEAR,
    DEFAULT_DISTRICT,
    DEFAULT_SEASON,
    DEFAULT_STATIONS,
    RIDER_GROUP_KEYS,
    TRIP_COLUMNS,
)
from spokewise.operators import (
    districts,
    durations,
    enrich,
    fleet,
    quality,
    riders,
    routes,
    sampling,
    scope,
    sketches,
    stations,
    trends,
    usage,
)
from spokewise.sources.archive import read_archive
from spokewise.sources.feed import current_versions
from spokewise.sources.tables import read_table

# Riders aged 27-40, annual pass holders, and Mondays.
DEFAULT_SEGMENTS = {"age_range": 4, "user_type": 1, "weekday": 0}


def _trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_archive(spark, data_dir).select(*TRIP_COLUMNS)


def filter_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips that start in the default district, based on the district-station mapping."""
    district_stations = read_table(spark, data_dir, "district_stations")
    return scope.filter_by_district(
        _trips(spark, data_dir), district_stations, DEFAULT_DISTRICT
    )


def filter_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips that start in spring."""
    return scope.scope_trips(_trips(spark, data_dir), season=DEFAULT_SEASON)


def scope_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips that start in spring at one of the default stations."""
    return scope.scope_trips(_trips(spark, data_dir), DEFAULT_STATIONS, DEFAULT_SEASON)


def segment_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trips in each default segment, keyed by origin."""
    return scope.segment_trips(_trips(spark, data_dir), DEFAULT_SEGMENTS, "origin")


def segment_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trips in each default segment, keyed by destination."""
    return scope.segment_trips(_trips(spark, data_dir), DEFAULT_SEGMENTS, "destination")


def trip_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every trip with its weekday, day, month, year and season."""
    return enrich.with_calendar(_trips(spark, data_dir))


def trip_calendar_assumed_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips with calendar columns for the default assumed year, excluding leap days."""
    trips = _trips(spark, data_dir)
    adjusted_trips = enrich.with_assumed_year(
        trips, DEFAULT_ASSUMED_YEAR, drop_leap_days=True
    )
    return enrich.with_calendar(adjusted_trips)


def label_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every trip with its user type and age range labels."""
    return enrich.with_labels(_trips(spark, data_dir))


def station_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each station's departures and arrivals per weekday, user type and age range."""
    return stations.station_counts(_trips(spark, data_dir))


def top_origin_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the station with the most departures for each weekday."""
    return stations.top_station(_trips(spark, data_dir), "weekday", "origin")


def top_destination_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the station with the most arrivals for each weekday."""
    return stations.top_station(_trips(spark, data_dir), "weekday", "destination")


def top_origin_by_user_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the station with the most departures for each user type."""
    return stations.top_station(_trips(spark, data_dir), "user_type", "origin")


def top_destination_by_user_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the station with the most arrivals for each user type."""
    return stations.top_station(_trips(spark, data_dir), "user_type", "destination")


def top_origin_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the station with the most departures for each age range."""
    return stations.top_station(_trips(spark, data_dir), "age_range", "origin")


def top_destination_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the station with the most arrivals for each age range."""
    return stations.top_station(_trips(spark, data_dir), "age_range", "destination")


def top_station_sparse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the busiest origin per day and age range, for groups with at least two stations."""
    trips = _trips(spark, data_dir)
    return stations.top_station(
        trips, "age_range", "origin", min_stations=2, within=["trip_date"]
    )


def station_age_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each age range's preferred origins, measured as lift over their overall usage."""
    return stations.station_age_lift(_trips(spark, data_dir))


def station_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every registered or used station with its traffic and load per dock."""
    registered_stations = read_table(spark, data_dir, "stations")
    return stations.station_overview(_trips(spark, data_dir), registered_stations)


def trips_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips per age range."""
    return usage.trip_counts(_trips(spark, data_dir), "age_range")


def trips_by_user_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips per user type."""
    return usage.trip_counts(_trips(spark, data_dir), "user_type")


def trips_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips per month of the year."""
    return usage.trips_by_month(_trips(spark, data_dir))


def mean_duration_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean trip duration per age range."""
    return usage.mean_duration(_trips(spark, data_dir), "age_range")


def mean_duration_by_user_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean trip duration per user type."""
    return usage.mean_duration(_trips(spark, data_dir), "user_type")


def share_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and percentage of trips per age range."""
    return usage.trip_shares(_trips(spark, data_dir), "age_range")


def share_by_user_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and percentage of trips per user type, excluding undetermined."""
    return usage.trip_shares(_trips(spark, data_dir), "user_type")


def year_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the archive has trips in all twelve months."""
    return usage.year_coverage(_trips(spark, data_dir))


def monthly_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips and near-empty days per calendar month to detect missing or truncated files."""
    return usage.monthly_coverage(_trips(spark, data_dir))


def usage_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of trip count and mean duration by season, weekday, user type and age."""
    return usage.usage_cube(_trips(spark, data_dir))


def weekday_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user type's usage profile by weekday and hour."""
    return usage.weekday_hour_profile(read_archive(spark, data_dir))


def route_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the origin-destination matrix."""
    return routes.route_matrix(_trips(spark, data_dir))


def top_routes_by_user_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten routes by trip count for each user type."""
    return routes.top_routes_by_user_type(_trips(spark, data_dir))


def top_stations_by_district_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three busiest origins per district and season."""
    district_stations = read_table(spark, data_dir, "district_stations")
    return districts.top_stations_by_district_season(
        _trips(spark, data_dir), district_stations
    )


def district_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trips within and between districts."""
    district_stations = read_table(spark, data_dir, "district_stations")
    return districts.district_flows(_trips(spark, data_dir), district_stations)


def district_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute zero-filled daily departures per district, with a 7-day rolling mean."""
    district_stations = read_table(spark, data_dir, "district_stations")
    return districts.district_daily_trend(_trips(spark, data_dir), district_stations)


def district_list_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report district mapping issues and the number of departures each one affects."""
    district_stations = read_table(spark, data_dir, "district_stations")
    registered_stations = read_table(spark, data_dir, "stations")
    return districts.district_list_audit(
        _trips(spark, data_dir), district_stations, registered_stations
    )


def station_daily_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily net flow of bikes at each station."""
    return trends.station_daily_balance(_trips(spark, data_dir))


def station_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each origin's monthly departures, rank and growth."""
    return trends.station_monthly_trend(_trips(spark, data_dir))


def station_idle_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of at least a week in which a station had no trips."""
    return trends.station_idle_spells(_trips(spark, data_dir))


def unusual_station_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days when a station's departures were far above its baseline for that weekday."""
    return trends.unusual_station_days(_trips(spark, data_dir))


def duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact quartiles and the 99th percentile of duration per user type and age range."""
    return durations.duration_percentiles(_trips(spark, data_dir), RIDER_GROUP_KEYS)


def duration_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a trip duration histogram per user type, with five-minute bins."""
    return durations.duration_histogram(_trips(spark, data_dir))


def speed_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute straight-line distance and speed per user type and age range."""
    registered_stations = read_table(spark, data_dir, "stations")
    return durations.speed_by_segment(_trips(spark, data_dir), registered_stations)


def route_duration_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips that took more than three times their route's median duration."""
    return durations.route_duration_outliers(_trips(spark, data_dir))


def riders_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rider-days and trips per age range, user type and month."""
    return riders.riders_by_segment(_trips(spark, data_dir))


def rider_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trips per rider and day."""
    return riders.rider_days(_trips(spark, data_dir))


def return_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips with a same-day return per route to identify commuting routes."""
    return riders.return_trips(read_archive(spark, data_dir))


def repeated_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicated archive rows."""
    return quality.repeated_trips(read_table(spark, data_dir, "trips"))


def field_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, implausible and distinct values in each archive column."""
    registered_stations = read_table(spark, data_dir, "stations")
    return quality.field_quality(
        read_table(spark, data_dir, "trips"), registered_stations
    )


def cleaning_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how cleaning would change trip counts and mean durations per age range."""
    return quality.cleaning_impact(read_archive(spark, data_dir))


def peak_bikes_in_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute peak concurrent trips per hour, using the latest version of each feed record."""
    return fleet.peak_bikes_in_use(
        current_versions(read_table(spark, data_dir, "trip_feed"))
    )


def rebalancing_needs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the bikes and free docks each station needs for each day in the feed."""
    trips = current_versions(read_table(spark, data_dir, "trip_feed"))
    return fleet.rebalancing_needs(trips, read_table(spark, data_dir, "stations"))


def approx_station_riders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct riders per origin and month."""
    return sketches.approx_station_riders(_trips(spark, data_dir))


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail durations per origin."""
    return sketches.approx_duration_quantiles(_trips(spark, data_dir))


def approx_heavy_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return heavy-hitter routes (at least 0.1% of all trips) with approximate counts."""
    return sketches.approx_heavy_routes(_trips(spark, data_dir))


def stratified_trip_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a weighted, stratified sample of 500 trips per user type and age range."""
    return sampling.stratified_sample(_trips(spark, data_dir))

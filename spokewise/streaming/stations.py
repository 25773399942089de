"""Streaming aggregations of departures by station and district."""

from collections.abc import Collection
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokewise.domains import CODES, DEFAULT_STATIONS, ENDPOINT_COLUMNS
from spokewise.functions.clock import extract_date, interval_seconds
from spokewise.functions.codes import get_dimension_code
from spokewise.functions.measures import get_busiest_station
from spokewise.operators.counts import roll_up_counts, count_trips, fill_missing_codes
from spokewise.operators.districts import with_district
from spokewise.operators.scope import scope_trips
from spokewise.operators.stations import explode_endpoints
from spokewise.sources.records import parse_trips
from spokewise.storage.table import StoredTable
from spokewise.streaming.history import filter_history_by_keys
from spokewise.streaming.job import StreamJob, for_each_batch, with_few_state_partitions

_TOP_STATIONS_SCHEMA = "endpoint string, weekday int, station bigint, trips bigint"
_SEEN_SCHEMA = "record_id bigint, start_station bigint, hour int, day date"
_HOURLY_SCHEMA = (
    "start_station bigint, hour_start timestamp_ntz, trips bigint, day date"
)
_STATION_DAYS_SCHEMA = "start_station bigint, trip_date date, trips bigint, month date"
_DISTRICT_DAYS_SCHEMA = (
    "district string, trip_date date, trips bigint, top_station bigint, top_trips bigint, "
    "month date"
)


def top_stations(
    lines: DataFrame, output: str, stations: Collection[int] | None = DEFAULT_STATIONS
) -> StreamJob:
    """Track the busiest origin and destination per weekday for trips starting at `stations`.

    `lines` is a stream of JSON lines, e.g. from `read_lines_stream`. Non-trip lines are dropped.
    """
    spark = lines.sparkSession
    table = StoredTable(spark, f"{output}/top_stations", _TOP_STATIONS_SCHEMA)
    endpoints = explode_endpoints(scope_trips(parse_trips(lines), stations))
    counts = count_trips(
        endpoints, "endpoint", get_dimension_code("weekday").alias("weekday"), "station"
    )

    def process_batch(totals: DataFrame) -> None:
        busiest_stations = totals.groupBy("endpoint", "weekday").agg(
            get_busiest_station(F.col("station")).alias("top")
        )
        table.replace(busiest_stations.select("endpoint", "weekday", "top.*"))

    def read_with_all_weekdays() -> DataFrame:
        busiest_stations = table.read()
        per_endpoint = (
            fill_missing_codes(
                busiest_stations.filter(F.col("endpoint") == endpoint),
                "weekday",
                CODES["weekday"],
            )
            .fillna({"endpoint": endpoint, "trips": 0})
            .select(busiest_stations.columns)
            for endpoint in ENDPOINT_COLUMNS
        )
        return reduce(DataFrame.union, per_endpoint)

    writer = for_each_batch(
        with_few_state_partitions(counts), table.path, process_batch, "complete"
    )
    return StreamJob([writer], read_with_all_weekdays)


def hourly_departures(feed: DataFrame, output: str) -> StreamJob:
    """Count departures per station and hour, deduplicating resent records however late they arrive.

    Each batch recomputes and appends the counts for its affected station-hours. Counts never
    decrease, so the maximum is the latest value.
    """
    spark = feed.sparkSession
    records_table = StoredTable(spark, f"{output}/hourly_records", _SEEN_SCHEMA, "day")
    hourly_table = StoredTable(
        spark, f"{output}/hourly_departures", _HOURLY_SCHEMA, "day"
    )
    hour = F.hour("departed_at").alias("hour")
    day = extract_date(F.col("departed_at")).alias("day")
    departures = feed.select("record_id", "start_station", hour, day).dropna()

    def get_latest_counts(counts: DataFrame) -> DataFrame:
        station_hours = counts.groupBy("day", "start_station", "hour_start")
        return station_hours.agg(F.max("trips").alias("trips"))

    def process_batch(batch: DataFrame) -> None:
        history = filter_history_by_keys(
            records_table, batch, ["hour", "day", "start_station"]
        )
        hour_start = F.col("day").cast("timestamp_ntz") + interval_seconds(
            F.col("hour") * 3600
        )
        keys = "day", "start_station", hour_start.alias("hour_start")
        hourly_table.append(
            count_trips(history.unionByName(batch).distinct(), *keys), get_latest_counts
        )
        records_table.append(batch.distinct())

    writer = for_each_batch(departures, hourly_table.path, process_batch)
    return StreamJob(
        [writer], lambda: get_latest_counts(hourly_table.read()).drop("day")
    )


def district_daily(
    feed: DataFrame, output: str, district_stations: DataFrame
) -> StreamJob:
    """Track daily departures and the busiest origin per district, without deduplicating messages."""
    spark = feed.sparkSession
    station_table = StoredTable(
        spark, f"{output}/station_days", _STATION_DAYS_SCHEMA, "month"
    )
    district_table = StoredTable(
        spark, f"{output}/district_days", _DISTRICT_DAYS_SCHEMA, "month"
    )
    day = extract_date(F.col("departed_at"))
    month = F.trunc(day, "month").alias("month")
    departures = feed.select("start_station", day.alias("trip_date"), month).dropna()
    keys = departures.columns

    def get_latest_counts(versions: DataFrame) -> DataFrame:
        return versions.groupBy(*keys).agg(F.max("trips").alias("trips"))

    def process_batch(updates: DataFrame) -> None:
        months = station_table.merge(updates, get_latest_counts)
        enriched = with_district(
            station_table.read(months), district_stations, "start_station"
        )
        top_station = get_busiest_station(F.col("start_station"))
        aggregations = {
            "top_station": top_station["station"],
            "top_trips": top_station["trips"],
        }
        district_table.replace(
            roll_up_counts(enriched, "month", "district", "trip_date", **aggregations),
            months,
        )

    counts = with_few_state_partitions(count_trips(departures, *keys))
    writer = for_each_batch(counts, district_table.path, process_batch, "update")
    return StreamJob([writer], lambda: district_table.read().drop("month"))

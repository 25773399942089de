"""Schemas and reader for the input tables in a data folder, each stored as `<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from spokewise.storage.files import literal

SCHEMAS = {
    "trips": (
        "user_day_code string, start_station bigint, end_station bigint, unplug_time string, "
        "travel_seconds bigint, user_type int, age_range int"
    ),
    "trip_lines": "file_path string, line_no bigint, raw_line string",
    "reissued_lines": "file_path string, issued_at timestamp_ntz, line_no bigint, raw_line string",
    "trip_feed": (
        "record_id bigint, message_id bigint, received_at timestamp_ntz, user_day_code string, "
        "start_station bigint, end_station bigint, departed_at timestamp_ntz, "
        "travel_seconds bigint, user_type int, age_range int"
    ),
    "stations": "station_id bigint, station_name string, east_m int, north_m int, docks int",
    "district_stations": "district string, station_id bigint",
    "report_requests": "request_id bigint, district string, season string, monthly boolean",
}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table (a single file or a folder of files) with its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        literal(f"{data_dir}/{table_name}.parquet")
    )

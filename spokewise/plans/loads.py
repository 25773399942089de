"""Load input files into trip tables, each stored in its own subfolder of `output`."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.domains import TRIP_SCHEMA
from spokewise.operators.counts import count_trips
from spokewise.sources.audit import invalid_lines, rejected_lines
from spokewise.sources.folder import read_trips, filter_input_lines, read_lines_stream
from spokewise.sources.records import decode_lines, is_trip, parse_trips
from spokewise.storage.scratch import materialize
from spokewise.storage.table import StoredTable
from spokewise.streaming.job import StreamJob, append_to_parquet


def load_folder(
    spark: SparkSession, folders: str | Sequence[str], output: str, strict: bool = False
) -> DataFrame:
    """Load the trips in `folders` into a table partitioned by `month`, and read it back.

    A rerun overwrites the table. With `strict`, an invalid line fails the run and changes nothing.
    """
    table = loaded_trips_table(spark, output)
    table.replace(_with_month(read_trips(spark, folders, strict)))
    return table.read()


def loaded_trips_table(spark: SparkSession, output: str) -> StoredTable:
    """Return the target table of `load_folder`."""
    return StoredTable(spark, f"{output}/trips", f"{TRIP_SCHEMA}, month date", "month")


def load_new_files(
    spark: SparkSession, folder: str, output: str, files_per_batch: int | None = None
) -> DataFrame:
    """Incrementally append trips from files not yet loaded, and return the whole table.

    The streaming checkpoint tracks loaded files, and only committed batches are visible in the
    table, so a run can safely be interrupted at any point and restarted.
    """
    path = f"{output}/appended_trips"
    schema = f"file_path string, {TRIP_SCHEMA}, month date"
    trips = _with_month(
        parse_trips(read_lines_stream(spark, folder, files_per_batch, output))
    )
    writer = append_to_parquet(trips, path).partitionBy("month")
    return StreamJob(
        [writer], lambda: spark.read.schema(schema).parquet(path)
    ).catch_up()


def trips_per_file_and_month(loaded_trips: DataFrame) -> DataFrame:
    """Aggregate `trips` and `total_seconds` by source file and month."""
    return count_trips(
        loaded_trips, "file_path", "month", total_seconds=F.sum("travel_seconds")
    )


def load_valid_files(lines: DataFrame, output: str) -> DataFrame:
    """Publish trips from valid files, skipping any file that contains an invalid line.

    Returns `loaded`, `first_bad_line` and `trips_loaded` (counted in the table) for each file.
    Lines are read and decoded once, then materialized without their raw text, so the published data
    is exactly the data that was validated.
    """
    decoded = materialize(decode_lines(filter_input_lines(lines)).drop("raw_line"))
    first_errors = (
        invalid_lines(decoded)
        .groupBy("file_path")
        .agg(F.min("line_no").alias("line_no"))
    )
    files = (
        decoded.select("file_path").distinct().join(first_errors, "file_path", "left")
    )
    file_status = materialize(
        files.selectExpr(
            "file_path", "line_no IS NULL AS loaded", "line_no AS first_bad_line"
        )
    )
    table = validated_trips_table(lines.sparkSession, output)
    table.replace(
        decoded.filter(is_trip()).join(
            file_status.filter("loaded"), "file_path", "left_semi"
        )
    )
    loaded_counts = (
        table.read().groupBy("file_path").agg(F.count("*").alias("trips_loaded"))
    )
    return file_status.join(loaded_counts, "file_path", "left").fillna(
        0, "trips_loaded"
    )


def validated_trips_table(spark: SparkSession, output: str) -> StoredTable:
    """Return the target table of `load_valid_files`."""
    return StoredTable(
        spark, f"{output}/sound_trips", f"file_path string, {TRIP_SCHEMA}"
    )


def quarantine_lines(lines: DataFrame, output: str) -> DataFrame:
    """Quarantine the lines that would fail a strict run, with file, line number and reason."""
    schema = "file_path string, line_no bigint, raw_line string, reason string"
    table = StoredTable(lines.sparkSession, f"{output}/quarantine", schema)
    table.replace(rejected_lines(lines))
    return table.read()


def _with_month(trips: DataFrame) -> DataFrame:
    return trips.withColumn("month", F.trunc("trip_date", "month"))

"""One-off jobs that read the tables in a data folder and write to a fresh scratch folder."""

from pyspark.sql import DataFrame, SparkSession

from spokewise.plans import loads, reissues
from spokewise.plans.report import build_report, publish_report
from spokewise.plans.requests import run_requested_reports
from spokewise.plans.rollup import RiderSketchTable
from spokewise.sources.archive import read_archive
from spokewise.sources.tables import read_table
from spokewise.storage.scratch import scratch_folder


def archive_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the default district's report for the whole archive as CSV, and read it back."""
    report = build_report(read_archive(spark, data_dir))
    return publish_report(report, scratch_folder(spark, "report"), "csv")


def requested_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a report on the archive for each request, rejecting those with invalid settings."""
    return run_requested_reports(
        read_archive(spark, data_dir),
        read_table(spark, data_dir, "district_stations"),
        read_table(spark, data_dir, "report_requests"),
        scratch_folder(spark, "requests"),
    )


def rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine input lines that are not valid trips, with file, line number and reason."""
    lines = read_table(spark, data_dir, "trip_lines")
    return loads.quarantine_lines(lines, scratch_folder(spark, "quarantine"))


def strict_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each input file in full or not at all, and return its load status."""
    lines = read_table(spark, data_dir, "trip_lines")
    return loads.load_valid_files(lines, scratch_folder(spark, "sound-files"))


def replace_reissued_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the original files, apply their reissued versions, and return the current trips."""
    table = reissues.VersionedTripsTable(spark, scratch_folder(spark, "issues"))
    table.load_originals(read_table(spark, data_dir, "trip_lines"))
    table.apply(read_table(spark, data_dir, "reissued_lines"))
    return table.read()


def reissue_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the trips that each reissued file would keep, remove and add."""
    originals = read_table(spark, data_dir, "trip_lines")
    return reissues.reissue_changes(
        originals, read_table(spark, data_dir, "reissued_lines")
    )


def approx_rider_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store rider sketches per origin and day, then merge them into estimates per district."""
    sketch_table = RiderSketchTable(spark, scratch_folder(spark, "riders"))
    sketch_table.store(read_archive(spark, data_dir))
    return sketch_table.by_district_and_season(
        read_table(spark, data_dir, "district_stations")
    )

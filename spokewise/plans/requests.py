"""Build a batch of reports from a table of requests, using a single scan of the trips."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokewise.domains import CODES, ROUTE_KEYS, SEASON_STARTS
from spokewise.functions.dates import get_season
from spokewise.operators.counts import roll_up_counts
from spokewise.operators.districts import distinct_district_stations
from spokewise.plans.report import REPORT_SCHEMA, summary_to_report
from spokewise.plans.summary import build_summary, aggregate_trips
from spokewise.storage.scratch import materialize
from spokewise.storage.table import StoredTable


def run_requested_reports(
    trips: DataFrame,
    district_stations: DataFrame,
    requests: DataFrame,
    output: str,
    file_format: str = "parquet",
) -> DataFrame:
    """Write the reports to `output`/reports, partitioned by `request_id`, and read them back."""
    schema = f"request_id bigint, {REPORT_SCHEMA}"
    table = StoredTable(
        trips.sparkSession, f"{output}/reports", schema, "request_id", file_format
    )
    table.replace(requested_reports(trips, district_stations, requests))
    return table.read()


def requested_reports(
    trips: DataFrame, district_stations: DataFrame, requests: DataFrame
) -> DataFrame:
    """Build a report for each row of `requests` (request_id, district, season, monthly).

    A null district or season disables that filter, and an unknown district matches no trips. A
    request for an unknown season gets a single row, with the analysis 'refused'.
    """
    is_valid = F.col("season").isNull() | F.col("season").isin(*SEASON_STARTS)
    rejected = requests.filter(~is_valid).select(
        "request_id", F.lit("refused").alias("analysis"), F.lit(0).alias("code")
    )
    # Deduplicate requests: identical settings share one report, keyed by the lowest request_id.
    report_id = F.min("request_id").over(
        Window.partitionBy("district", "season", "monthly")
    )
    accepted = requests.filter(is_valid).withColumn("report", report_id)
    reports = accepted.filter(F.col("report") == F.col("request_id"))

    requested_stations = district_stations.join(
        accepted.select("district"), "district", "left_semi"
    )
    aggregates = materialize(
        _aggregate_by_district_and_season(trips, requested_stations)
    )
    month_count = (
        aggregates.filter(F.col("dimension") == "month")
        .agg(F.count_distinct("code"))
        .scalar()
    )
    settings = reports.withColumn(
        "monthly", F.coalesce("monthly", month_count == len(CODES["month"]))
    )
    report_rows = summary_to_report(
        build_summary(_aggregate_per_report(reports, aggregates), settings, ["report"]),
        "report",
    )

    results = (
        accepted.select("report", "request_id")
        .join(report_rows, "report")
        .drop("report")
    )
    return results.unionByName(rejected, allowMissingColumns=True)


def _aggregate_by_district_and_season(
    trips: DataFrame, district_stations: DataFrame
) -> DataFrame:
    """Aggregate trips under each origin district; flag one `for_city` to avoid double counting."""
    district_rank = F.row_number().over(
        Window.partitionBy("start_station").orderBy("district")
    )
    district_lookup = materialize(
        distinct_district_stations(district_stations).withColumn(
            "for_city", district_rank == 1
        )
    )
    with_district = trips.join(district_lookup, "start_station", "left").fillna(
        True, "for_city"
    )
    with_season = with_district.withColumn("season", get_season(F.col("trip_date")))
    return aggregate_trips(
        with_season, F.lit(True), within=["district", "for_city", "season"]
    )


def _aggregate_per_report(reports: DataFrame, aggregates: DataFrame) -> DataFrame:
    """Roll up the aggregates that match each report's district and season."""
    district = F.col("district")
    city_wide = aggregates.filter("for_city").withColumn("district", F.lit(None))
    by_area = aggregates.filter(district.isNotNull()).unionByName(city_wide)
    report_filters = reports.select(
        "report", district.alias("area"), F.col("season").alias("period")
    )
    in_period = F.col("period").isNull() | (F.col("period") == F.col("season"))
    matched = by_area.join(
        report_filters, district.eqNullSafe(F.col("area")) & in_period
    )
    return roll_up_counts(
        matched, "report", "dimension", "code", *ROUTE_KEYS, seconds=F.sum("seconds")
    )

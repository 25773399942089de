"""The usage report: eleven analyses of the trips in a district and season, as one table.

| analysis                                               | populated columns          |
| ------------------------------------------------------ | -------------------------- |
| top_origin_by_ weekday, user_type and age              | station, trips             |
| top_destination_by_ weekday, user_type and age         | station, trips             |
| trips_by_ user_type, age and, if enabled, month        | trips                      |
| mean_duration_by_ user_type and age                    | mean_seconds, mean_minutes |

Rankings and months have a row for every documented code, the others for every observed code.
"""

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.domains import AGE_LABELS, USER_TYPE_LABELS, WEEKDAY_NAMES
from spokewise.functions.codes import map_code_to_label
from spokewise.plans.summary import ReportSettings, dimension_title, summarise_trips
from spokewise.sources.folder import InputFiles
from spokewise.storage.table import StoredTable

REPORT_SCHEMA = (
    "analysis string, code int, station bigint, trips bigint, "
    "mean_seconds double, mean_minutes double"
)

# Unpivot each summary row into four analysis types; `applies` flags the ones to report.
_REPORT_UNPIVOT_EXPR = """stack(4,
    'top_origin', documented AND dimension <> 'month',
        origin.station, origin.trips, NULL,
    'top_destination', documented AND dimension <> 'month',
        destination.station, destination.trips, NULL,
    'trips', dimension IN ('user_type', 'age_range') AND trips > 0 OR dimension = 'month',
        NULL, trips, NULL,
    'mean_duration', dimension IN ('user_type', 'age_range') AND trips > 0,
        NULL, NULL, mean_seconds
) AS (question, applies, station, trips, mean_seconds)"""


def run_report(
    spark: SparkSession,
    folders: str | Sequence[str],
    output: str,
    settings: ReportSettings = ReportSettings(),
    strict: bool = False,
    file_format: str = "parquet",
) -> DataFrame:
    """Publish a report on one or more folders of JSON Lines files, and read it back.

    Writes two tables to `output`: `report`, and `report_files`, which lists the input files. A rerun
    overwrites both. With `strict`, an invalid line fails the run and leaves them unchanged.
    """
    files = InputFiles.of(spark, folders)
    published = publish_report(
        build_report(files.trips(strict), settings), output, file_format
    )
    files_table(spark, output, file_format).replace(files.table())
    return published


def run_period_report(
    trips: StoredTable,
    months: Collection[date],
    output: str,
    settings: ReportSettings = ReportSettings(),
    file_format: str = "parquet",
) -> DataFrame:
    """Publish a report on `months` of the table written by `load_folder`, and read it back.

    Any date in a month selects that month. Only the matching partitions are read, not the raw logs.
    """
    period_trips = trips.read({month.replace(day=1).isoformat() for month in months})
    return publish_report(build_report(period_trips, settings), output, file_format)


def build_report(
    trips: DataFrame, settings: ReportSettings = ReportSettings()
) -> DataFrame:
    """Build the report from any DataFrame of trips in a single scan."""
    return summary_to_report(summarise_trips(trips, settings))


def publish_report(
    report: DataFrame, output: str, file_format: str = "parquet"
) -> DataFrame:
    """Write a report under `output` as Parquet, CSV or JSON, and read it back."""
    spark = report.sparkSession
    table = StoredTable(
        spark, f"{output}/report", REPORT_SCHEMA, file_format=file_format
    )
    table.replace(report)
    return table.read()


def files_table(
    spark: SparkSession, output: str, file_format: str = "parquet"
) -> StoredTable:
    """Return the table that lists the input files of the report under `output`."""
    return StoredTable(
        spark, f"{output}/report_files", InputFiles.SCHEMA, file_format=file_format
    )


def summary_to_report(summary: DataFrame, *within: str) -> DataFrame:
    """Unpivot a summary into report rows."""
    unpivoted = summary.select(
        *within, "dimension", "code", F.expr(_REPORT_UNPIVOT_EXPR)
    ).filter("applies")
    return unpivoted.select(
        *within,
        F.concat_ws("_by_", "question", dimension_title()).alias("analysis"),
        "code",
        "station",
        "trips",
        "mean_seconds",
        (F.col("mean_seconds") / 60).alias("mean_minutes"),
    )


def with_code_labels(report: DataFrame) -> DataFrame:
    """Add `label`, the display name of each row's weekday, user type or age range code."""
    label_mappings = {
        "weekday": dict(enumerate(WEEKDAY_NAMES)),
        "user_type": USER_TYPE_LABELS,
        "age": AGE_LABELS,
    }
    labels = [
        F.when(
            F.col("analysis").endswith(f"_by_{title}"),
            map_code_to_label(F.col("code"), mapping),
        )
        for title, mapping in label_mappings.items()
    ]
    return report.withColumn("label", F.coalesce(*labels))

"""Data series for the report's five bar charts and two pie charts.

| chart                                   | value                                       |
| --------------------------------------- | ------------------------------------------- |
| age_trips, user_type_trips, month_trips | trip count, including zeros                 |
| age_share, user_type_share              | percentage of the trips in the pie chart    |
| age_duration, user_type_duration        | mean seconds, for codes that have trips     |
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.domains import CHARTED_CODES
from spokewise.functions.codes import is_in_code_range
from spokewise.functions.measures import percent
from spokewise.operators.counts import sum_trips_over
from spokewise.plans.summary import ReportSettings, dimension_title, summarise_trips
from spokewise.sources.folder import read_trips
from spokewise.storage.table import StoredTable

CHART_SCHEMA = "chart string, code int, value double"

# Unpivot each summary row into three measures; `applies` flags the ones to chart.
_CHART_UNPIVOT_EXPR = """stack(3,
    'trips', true, double(trips),
    'share', dimension <> 'month', share,
    'duration', dimension <> 'month' AND trips > 0, mean_seconds
) AS (measure, applies, value)"""


def run_charts(
    spark: SparkSession,
    folders: str | Sequence[str],
    output: str,
    settings: ReportSettings = ReportSettings(),
    strict: bool = False,
    file_format: str = "parquet",
) -> DataFrame:
    """Write the chart series to `output`/charts, partitioned by chart, and read them back."""
    table = StoredTable(spark, f"{output}/charts", CHART_SCHEMA, "chart", file_format)
    table.replace(chart_series(read_trips(spark, folders, strict), settings))
    return table.read()


def chart_series(
    trips: DataFrame, settings: ReportSettings = ReportSettings()
) -> DataFrame:
    """Return one row per chart and code, using a single scan of `trips`."""
    dimension = F.col("dimension")
    chart_filters = [
        (dimension == name) & is_in_code_range(F.col("code"), codes)
        for name, codes in CHARTED_CODES.items()
    ]
    summary = summarise_trips(trips, settings).filter(reduce(or_, chart_filters))
    shares = summary.withColumn(
        "share", percent(F.col("trips"), sum_trips_over("dimension"))
    )
    unpivoted = shares.select(dimension, "code", F.expr(_CHART_UNPIVOT_EXPR)).filter(
        "applies"
    )
    chart_name = F.concat_ws("_", dimension_title(), "measure")
    return unpivoted.select(chart_name.alias("chart"), "code", "value")

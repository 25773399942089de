"""Single-pass trip aggregation that feeds every report and chart.

`aggregate_trips` counts the trips in seven grouping sets. `build_summary` reduces those counts to
one row per dimension and code. The plan never branches, so nothing is cached and the input is
scanned once.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import MAXYEAR, MINYEAR

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokewise.domains import (
    CODES,
    DEFAULT_STATIONS,
    ENDPOINT_COLUMNS,
    ROUTE_KEYS,
    SEGMENT_DIMENSIONS,
)
from spokewise.functions.codes import get_dimension_code, get_endpoint_station
from spokewise.functions.dates import validate_season
from spokewise.functions.measures import get_busiest_station, sum_travel_seconds
from spokewise.operators.enrich import with_assumed_year
from spokewise.operators.scope import in_scope


@dataclass(frozen=True)
class ReportSettings:
    """Filters and options for a report.

    stations: keep trips that start at one of these stations; None for the whole city.
    season: keep trips that start in this season; None for the whole year.
    monthly: whether to add monthly totals. None adds them if the unfiltered input has trips in all
        twelve months.
    assumed_year: derive weekdays from this year's calendar instead of each trip's own year. If it
        is not a leap year, trips on 29 February are dropped.
    min_stations: minimum number of stations a user type or age range must use for its busiest
        station to be reported.
    """

    stations: Collection[int] | None = DEFAULT_STATIONS
    season: str | None = None
    monthly: bool | None = None
    assumed_year: int | None = None
    min_stations: int = 1

    def __post_init__(self) -> None:
        if self.season is not None:
            validate_season(self.season)
        if (
            self.assumed_year is not None
            and not MINYEAR <= self.assumed_year <= MAXYEAR
        ):
            raise ValueError(f"The assumed year must be from {MINYEAR} to {MAXYEAR}")
        if self.min_stations < 1:
            raise ValueError("The station minimum must be at least 1")


def summarise_trips(trips_df: DataFrame, settings: ReportSettings) -> DataFrame:
    """Build the trip summary for a single report with the given settings."""
    if settings.assumed_year is not None:
        trips_df = with_assumed_year(
            trips_df, settings.assumed_year, drop_leap_days=True
        )
    aggregates_df = aggregate_trips(
        trips_df, in_scope(settings.stations, settings.season)
    )
    single_row_df = trips_df.sparkSession.range(1, numPartitions=1)
    report_df = single_row_df.select(
        F.lit(settings.monthly).cast("boolean").alias("monthly")
    )
    return build_summary(aggregates_df, report_df, min_stations=settings.min_stations)


def aggregate_trips(
    trips_df: DataFrame, condition: Column, within: Sequence[str] = ()
) -> DataFrame:
    """Aggregate `trips` and `seconds` per dimension and code, by origin, destination or month.

    Trips that fail `condition` are not counted but still produce a row for their month, so the
    same pass shows which months the unfiltered input covers.
    """
    column_exprs = {name: get_dimension_code(name) for name in SEGMENT_DIMENSIONS}
    column_exprs |= {name: F.col(name) for name in (*ROUTE_KEYS, "travel_seconds")}
    masked_df = trips_df.withColumn("counted", condition).select(
        *within,
        get_dimension_code("month").alias("month"),
        *(
            F.when(F.col("counted"), expr).alias(name)
            for name, expr in column_exprs.items()
        ),
    )
    grouping_sets = [
        [*within, dimension, station]
        for dimension in SEGMENT_DIMENSIONS
        for station in ROUTE_KEYS
    ]
    counts_df = masked_df.groupingSets(
        [*grouping_sets, [*within, "month"]], *within, *CODES, *ROUTE_KEYS
    ).agg(
        F.count("travel_seconds").alias("trips"), sum_travel_seconds().alias("seconds")
    )
    dimension = F.coalesce(*(F.when(F.col(name).isNotNull(), name) for name in CODES))
    labelled_df = counts_df.withColumns(
        {"dimension": dimension, "code": F.coalesce(*CODES)}
    )
    return labelled_df.filter(F.col("code").isNotNull()).drop(*CODES)


def build_summary(
    aggregates_df: DataFrame,
    reports_df: DataFrame,
    within: Sequence[str] = (),
    min_stations: int = 1,
) -> DataFrame:
    """Return one row per report, dimension and observed or documented code.

    `reports_df` has one row per report, with its `within` columns and `monthly` flag. The result
    has `documented`, `trips`, `mean_seconds`, and the busiest `origin` and `destination`.
    """
    codes_by_dimension = F.map_from_arrays(
        F.lit(list(CODES)), F.lit([list(codes) for codes in CODES.values()])
    )
    documented_df = reports_df.select(
        "*", F.explode(codes_by_dimension).alias("dimension", "codes")
    ).select(*within, "monthly", "dimension", F.explode("codes").alias("code"))
    combined_df = aggregates_df.unionByName(documented_df, allowMissingColumns=True)

    def sum_measure(name: str) -> Column:
        # Exclude the destination aggregates, which count the same trips as the origin aggregates.
        return F.sum(F.when(F.col("end_station").isNull(), F.col(name)))

    station_threshold = F.when(F.col("dimension") == "weekday", 1).otherwise(
        min_stations
    )
    summary_df = combined_df.groupBy(*within, "dimension", "code").agg(
        F.bool_or(F.col("trips").isNull()).alias("documented"),
        F.bool_or(F.col("trips").isNotNull()).alias("observed"),
        F.bool_or("monthly").alias("monthly"),
        F.coalesce(sum_measure("trips"), F.lit(0)).alias("trips"),
        F.try_divide(sum_measure("seconds"), sum_measure("trips")).alias(
            "mean_seconds"
        ),
        *(
            get_busiest_station(
                get_endpoint_station(endpoint), station_threshold
            ).alias(endpoint)
            for endpoint in ENDPOINT_COLUMNS
        ),
    )
    all_observed = F.bool_and("observed").over(Window.partitionBy(*within, "dimension"))
    flagged_df = summary_df.withColumn("monthly", F.coalesce("monthly", all_observed))
    filtered_df = flagged_df.filter((F.col("dimension") != "month") | F.col("monthly"))
    return filtered_df.drop("observed", "monthly")


def dimension_title() -> Column:
    """Return the dimension label used in analysis and chart names."""
    return F.when(F.col("dimension") == "age_range", "age").otherwise(
        F.col("dimension")
    )

"""Filter trips by district, season or segment. All filters are based on the trip's departure."""

from collections.abc import Collection, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokewise.functions.codes import (
    get_dimension_code,
    explode_dimension_codes,
    get_endpoint_station,
)
from spokewise.functions.dates import validate_season, get_season


def in_scope(
    stations: Collection[int] | None = None, season: str | None = None
) -> Column:
    """Build a predicate for trips starting at `stations` in `season`. None disables a filter."""
    condition = F.lit(True)
    if stations is not None:
        condition &= F.col("start_station").isin(list(stations))
    if season is not None:
        condition &= get_season(F.col("trip_date")) == validate_season(season)
    return condition


def scope_trips(
    trips: DataFrame, stations: Collection[int] | None = None, season: str | None = None
) -> DataFrame:
    """Keep the trips that match `in_scope`, regardless of destination."""
    return trips.filter(in_scope(stations, season))


def filter_by_district(
    trips: DataFrame, district_stations: DataFrame, district: str
) -> DataFrame:
    """Keep the trips that start at a station in `district`, matching the name exactly."""
    stations = district_stations.filter(F.col("district") == district)
    return trips.join(
        stations, trips["start_station"] == stations["station_id"], "left_semi"
    )


def segment_trips(
    trips: DataFrame, segments: Mapping[str, int], endpoint: str
) -> DataFrame:
    """Return one row per trip and matching segment, keyed by the station at `endpoint`.

    `segments` maps each dimension to the code to match, such as `{"age_range": 4, "weekday": 0}`.
    """
    other_endpoint = "origin" if endpoint == "destination" else "destination"
    segment_codes = F.map_from_arrays(
        F.lit(list(segments)), F.lit(list(segments.values()))
    )
    # Filter before exploding so that predicates on stored columns can be pushed down to the scan.
    in_any_segment = reduce(
        or_,
        (get_dimension_code(dimension) == code for dimension, code in segments.items()),
    )
    exploded = trips.filter(in_any_segment).select(
        explode_dimension_codes(segments),
        get_endpoint_station(endpoint).alias("station"),
        "user_day_code",
        get_endpoint_station(other_endpoint).alias("other_station"),
        "trip_date",
    )
    return exploded.filter(F.col("code") == segment_codes[F.col("dimension")])

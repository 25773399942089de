"""Station traffic metrics and rankings by rider segment."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokewise.domains import CODES, ENDPOINT_COLUMNS, KNOWN_AGES, SEGMENT_DIMENSIONS
from spokewise.functions.codes import (
    get_dimension_code,
    explode_dimension_codes,
    is_in_code_range,
    get_endpoint_station,
)
from spokewise.functions.measures import get_busiest_station
from spokewise.operators.counts import (
    count_trips,
    fill_missing_codes,
    global_aggregate,
    sum_trips_over,
)


def explode_endpoints(trips: DataFrame) -> DataFrame:
    """Explode each trip into an origin and a destination row, adding `endpoint` and `station`."""
    endpoints = [
        F.struct(
            F.lit(endpoint).alias("endpoint"),
            get_endpoint_station(endpoint).alias("station"),
        )
        for endpoint in ENDPOINT_COLUMNS
    ]
    return trips.select("*", F.inline(F.array(*endpoints)))


def aggregate_station_traffic(
    trips: DataFrame, *keys: str, **measures: Column
) -> DataFrame:
    """Aggregate `departures`, `arrivals` and any extra `measures` by station and `keys`."""
    endpoints = explode_endpoints(trips).filter(F.col("station").isNotNull())
    return endpoints.groupBy("station", *keys).agg(
        F.count_if(F.col("endpoint") == "origin").alias("departures"),
        F.count_if(F.col("endpoint") == "destination").alias("arrivals"),
        *(measure.alias(name) for name, measure in measures.items()),
    )


def station_counts(
    trips: DataFrame, dimensions: Sequence[str] = SEGMENT_DIMENSIONS
) -> DataFrame:
    """Count trips per dimension, code, endpoint and station, including undocumented codes."""
    exploded = explode_endpoints(trips).select(
        explode_dimension_codes(dimensions), "endpoint", "station"
    )
    return count_trips(exploded, *exploded.columns)


def top_station(
    trips: DataFrame,
    dimension: str,
    endpoint: str,
    min_stations: int = 1,
    within: Sequence[str] = (),
) -> DataFrame:
    """Return the busiest station at `endpoint` for every documented code of `dimension`.

    Ties are broken by lowest id. A code whose trips use fewer than `min_stations` stations has a
    null station and 0 trips. Stations are ranked separately for each group of the `within` columns.
    """
    code = get_dimension_code(dimension).alias(dimension)
    station = get_endpoint_station(endpoint).alias("station")
    grouped = count_trips(trips, *within, code, station).groupBy(*within, dimension)
    top_stations = grouped.agg(
        get_busiest_station(F.col("station"), min_stations).alias("top")
    )
    flattened = top_stations.select(*within, dimension, "top.*")
    return fill_missing_codes(flattened, dimension, CODES[dimension], within).fillna(
        0, "trips"
    )


def station_age_lift(trips: DataFrame) -> DataFrame:
    """Compute lift per origin and known age: departures over those expected under independence."""
    known_age_trips = trips.filter(is_in_code_range(F.col("age_range"), KNOWN_AGES))
    counts = count_trips(known_age_trips, "start_station", "age_range")
    marginal_product = sum_trips_over("start_station").cast("double") * sum_trips_over(
        "age_range"
    )
    expected = counts.withColumn(
        "expected_trips", marginal_product / global_aggregate(counts, F.sum("trips"))
    )
    return expected.withColumn("lift", F.col("trips") / F.col("expected_trips"))


def station_overview(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Return station traffic and departures per dock, including unused and unregistered stations."""
    traffic = aggregate_station_traffic(
        trips, first_date=F.min("trip_date"), last_date=F.max("trip_date")
    )
    registry = stations.withColumn("station", F.col("station_id"))
    joined = traffic.join(registry, "station", "full").fillna(
        0, ["departures", "arrivals"]
    )
    departures_per_dock = F.when(
        F.col("docks") > 0, F.col("departures") / F.col("docks")
    )
    return joined.select(
        "station",
        F.col("station_id").isNotNull().alias("registered"),
        "station_name",
        "departures",
        "arrivals",
        departures_per_dock.alias("departures_per_dock"),
        "first_date",
        "last_date",
    )


def station_coordinates(stations: DataFrame) -> DataFrame:
    """Return `station`, `east` and `north` (in metres) for registered stations with coordinates."""
    coordinates = [
        F.col(f"{axis}_m").cast("double").alias(axis) for axis in ("east", "north")
    ]
    return stations.select(F.col("station_id").alias("station"), *coordinates).dropna()


def with_distance(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Add `metres`, the Euclidean distance between stations; null if either lacks coordinates."""
    joined = trips
    for endpoint, column in ENDPOINT_COLUMNS.items():
        coordinates = station_coordinates(stations).toDF(
            column, f"{endpoint}_east", f"{endpoint}_north"
        )
        joined = joined.join(coordinates, column, "left")
    dx = F.col("destination_east") - F.col("origin_east")
    dy = F.col("destination_north") - F.col("origin_north")
    return joined.select(*trips.columns, F.sqrt(dx * dx + dy * dy).alias("metres"))

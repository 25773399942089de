"""Traffic by route. A route is an ordered origin-destination pair, including round trips."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokewise.domains import CODES, ROUTE_KEYS
from spokewise.functions.codes import is_in_code_range, is_round_trip
from spokewise.functions.measures import percent
from spokewise.operators.counts import count_trips, top_n_per_group, sum_trips_over


def route_matrix(trips: DataFrame) -> DataFrame:
    """Compute trip count, mean duration, share of origin and reverse trips per observed route."""
    routes = count_trips(trips, *ROUTE_KEYS, mean_seconds=F.avg("travel_seconds"))
    trip_count = F.col("trips")
    bidirectional_count = sum_trips_over(F.least(*ROUTE_KEYS), F.greatest(*ROUTE_KEYS))
    return routes.withColumns(
        {
            "share_pct": percent(trip_count, sum_trips_over("start_station")),
            "reverse_trips": F.when(is_round_trip(), trip_count).otherwise(
                bidirectional_count - trip_count
            ),
        }
    )


def top_routes_by_user_type(trips: DataFrame, n: int = 10) -> DataFrame:
    """Return the `n` busiest routes per documented user type, breaking ties by lower station ID."""
    valid_trips = trips.filter(is_in_code_range(F.col("user_type"), CODES["user_type"]))
    counts = count_trips(valid_trips, "user_type", *ROUTE_KEYS)
    ranked = top_n_per_group(counts, ["user_type"], [F.desc("trips"), *ROUTE_KEYS], n)
    return ranked.select("user_type", "position", *ROUTE_KEYS, "trips")

"""Predict trip destinations from the origin station and user type."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokewise.domains import ROUTE_KEYS
from spokewise.operators.counts import (
    roll_up_counts,
    count_trips,
    top_n_per_group,
    global_aggregate,
    sum_trips_over,
)
from spokewise.storage.scratch import materialize

_CONTEXT_KEYS = ["start_station", "user_type"]

# Pseudo-counts that weight the station-level (all user types) and city-wide destination
# distributions as priors for the next finer level.
_STATION_PRIOR_TRIPS = 100
_CITY_PRIOR_TRIPS = 10


def predict_destination(
    training: DataFrame, trips: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return the `top_n` destinations, ranked by `position`, per origin and user type in `trips`.

    Counts for each user type are smoothed towards the station's overall distribution, which is in
    turn smoothed towards the city-wide one. Destinations never seen from an origin rank by
    city-wide popularity alone, so only the `top_n` most popular are needed as fallback candidates.
    """
    counts = materialize(count_trips(training, *_CONTEXT_KEYS, "end_station"))
    contexts = materialize(trips.select(*_CONTEXT_KEYS).distinct())
    routes = roll_up_counts(counts, *ROUTE_KEYS)
    arrivals = roll_up_counts(counts, "end_station")
    popularity = (F.col("trips") / global_aggregate(arrivals, F.sum("trips"))).alias(
        "popularity"
    )
    city_popularity = arrivals.select("end_station", popularity)
    most_popular = arrivals.orderBy(F.desc("trips"), "end_station").limit(top_n)
    fallbacks = most_popular.agg(F.collect_list("end_station")).scalar()

    # Every trip from the origin counts as one vote. Trips of the same user type get an additional
    # weight that grows with the origin's total trip count.
    type_weight = (
        sum_trips_over("start_station") + _CITY_PRIOR_TRIPS
    ) / _STATION_PRIOR_TRIPS
    type_votes = counts.withColumn("votes", F.col("trips") * type_weight).join(
        contexts, _CONTEXT_KEYS
    )
    station_votes = contexts.join(routes, "start_station").withColumn(
        "votes", F.col("trips")
    )
    fallback_votes = contexts.withColumn("fallbacks", fallbacks).select(
        *_CONTEXT_KEYS,
        F.explode("fallbacks").alias("end_station"),
        F.lit(0).alias("votes")
    )
    all_votes = (
        type_votes.drop("trips")
        .unionByName(station_votes.drop("trips"))
        .unionByName(fallback_votes)
    )
    candidates = all_votes.groupBy(*_CONTEXT_KEYS, "end_station").agg(
        F.sum("votes").alias("votes")
    )
    score = F.col("votes") + _CITY_PRIOR_TRIPS * F.col("popularity")
    scored = candidates.join(city_popularity, "end_station")
    ranked = top_n_per_group(
        scored, _CONTEXT_KEYS, [score.desc(), "end_station"], top_n
    )
    return ranked.select(*_CONTEXT_KEYS, "position", "end_station")

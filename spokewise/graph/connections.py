"""All-pairs shortest paths between stations, weighted by travel time on observed routes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokewise.domains import ROUTE_KEYS
from spokewise.functions.codes import is_round_trip
from spokewise.functions.measures import integer_divide
from spokewise.operators.durations import route_medians
from spokewise.storage.scratch import materialize


def fastest_connections(
    trips: DataFrame, min_seconds: int = 60, min_trips: int = 3
) -> DataFrame:
    """Return `best_seconds` for each reachable station pair and the fewest `legs` that achieve it.

    An edge (leg) is a route with at least `min_trips` trips lasting `min_seconds` or more, weighted
    by their median duration. Runs Bellman-Ford from all origins at once, adding one edge per
    iteration. Only paths that improved in the previous iteration are extended, and only by edges
    that are still the shortest known path between their endpoints.
    """
    if min_seconds < 0:
        raise ValueError("A leg cannot take negative time")
    eligible_trips = trips.filter(
        (F.col("travel_seconds") >= min_seconds) & ~is_round_trip()
    )
    medians = materialize(route_medians(eligible_trips, min_trips))
    edge_count, max_seconds = medians.agg(F.count("*"), F.max("median_seconds")).first()
    # Pack duration and leg count into one number so a plain hash aggregate can pick the best path.
    base, cost = edge_count + 1, F.col("cost")
    cost_type = (
        "bigint" if ((max_seconds or 0) + 1) * base**2 < 2**63 else "decimal(38, 0)"
    )
    packed = F.col("median_seconds").cast(cost_type) * base + 1
    best_paths = medians.select(
        *ROUTE_KEYS, packed.alias("cost"), F.lit(True).alias("improved")
    )
    is_improved = ~F.min(cost).eqNullSafe(F.min("held"))
    agg_exprs = [F.min(cost).alias("cost"), is_improved.alias("improved")]
    while not (frontier := best_paths.filter("improved")).isEmpty():
        extended_paths = _extend_paths(frontier, best_paths.filter(cost % base == 1))
        current_paths = best_paths.select(*ROUTE_KEYS, cost, cost.alias("held"))
        candidates = current_paths.unionByName(
            extended_paths, allowMissingColumns=True
        ).groupBy(*ROUTE_KEYS)
        best_paths = materialize(candidates.agg(*agg_exprs))
    unpacked = integer_divide(cost, base).alias("best_seconds"), (cost % base).cast(
        "int"
    ).alias("legs")
    return best_paths.select(*ROUTE_KEYS, *unpacked)


def _extend_paths(paths: DataFrame, edges: DataFrame) -> DataFrame:
    # The join fans out far more than its input size suggests. Repartitioning by origin across all
    # cores also lets partial aggregation discard suboptimal paths before the shuffle.
    num_partitions = paths.sparkSession.sparkContext.defaultParallelism
    prefixes = paths.repartition(num_partitions, "start_station").withColumnRenamed(
        "end_station", "via"
    )
    next_edges = edges.withColumnsRenamed({"start_station": "via", "cost": "leg_cost"})
    extended_paths = prefixes.join(next_edges, "via").filter(~is_round_trip())
    return extended_paths.select(
        *ROUTE_KEYS, (F.col("cost") + F.col("leg_cost")).alias("cost")
    )

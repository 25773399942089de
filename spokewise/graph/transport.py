"""Plan nightly van moves from stations with a surplus of bikes to stations with a deficit.

Spark aggregates the trips to one balance per station and date. Each date is then a transportation
problem no larger than the stations table, and the dates are solved in parallel.
"""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokewise.operators.stations import (
    aggregate_station_traffic,
    station_coordinates,
    with_distance,
)

_MOVES_SCHEMA = "trip_date date, from_station bigint, to_station bigint, bikes bigint, metres double"

# Pickle the solver by value so the package need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def overnight_van_moves(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Return the moves that rebalance each date's trips, minimising straight-line bike-metres.

    Only trips with coordinates for both stations count. Both ends are dated by the departure.
    """
    located_trips = with_distance(trips, stations).filter(F.col("metres").isNotNull())
    net = (F.col("arrivals") - F.col("departures")).alias("net")
    balances = (
        aggregate_station_traffic(located_trips, "trip_date")
        .select("trip_date", "station", net)
        .filter("net <> 0")
    )
    # Each date has few rows but is expensive to solve, so Spark must not coalesce these partitions.
    num_partitions = int(trips.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitioned_balances = balances.join(
        station_coordinates(stations), "station"
    ).repartition(num_partitions, "trip_date")
    return partitioned_balances.groupBy("trip_date").applyInArrow(
        _plan_nightly_rebalancing, _MOVES_SCHEMA
    )


def solve_min_cost_flow(
    supply: np.ndarray, demand: np.ndarray, cost: np.ndarray
) -> np.ndarray:
    """Return the minimum-cost flow from each source to each sink. Costs must be integer-valued.

    Uses successive shortest paths: flow is only augmented along a cheapest path, which may cancel
    earlier flow. This keeps the solution optimal for the amount moved so far.
    """
    flow = np.zeros(cost.shape, np.int64)
    supply = supply.tolist()
    demand = demand.tolist()
    while any(demand):
        distance, prev_source, prev_sink = _find_shortest_paths(
            np.flatnonzero(supply), flow, cost
        )
        for sink in sorted(np.flatnonzero(demand).tolist(), key=distance.__getitem__):
            source = prev_source[sink]
            forward_edges = [(source, sink)]
            reverse_edges = []
            while not supply[source] and (via_sink := prev_sink[source]) >= 0:
                reverse_edges.append((source, via_sink))
                forward_edges.append((source := prev_source[via_sink], via_sink))
            if bottleneck := min(
                supply[source], demand[sink], *map(flow.item, reverse_edges)
            ):
                for edges, delta in (
                    (forward_edges, bottleneck),
                    (reverse_edges, -bottleneck),
                ):
                    for edge in edges:
                        flow[edge] += delta
                supply[source] -= bottleneck
                demand[sink] -= bottleneck
    return flow


def _find_shortest_paths(
    sources: np.ndarray, flow: np.ndarray, cost: np.ndarray
) -> tuple[list, ...]:
    """Return each sink's distance and predecessor, and each source's predecessor (-1 if none)."""
    source_dist = np.full(len(cost), np.inf)
    sink_dist = np.full(cost.shape[1], np.inf)
    prev_sink = np.full(len(source_dist), -1)
    prev_source = np.full(len(sink_dist), -1)
    flow_sources, flow_sinks = np.nonzero(flow)
    flow_costs = cost[flow_sources, flow_sinks]
    source_dist[sources], frontier = 0, sources
    while len(frontier):
        candidate_dist = source_dist[frontier, None] + cost[frontier]
        min_dist = candidate_dist.min(axis=0)
        relaxed_sinks = np.flatnonzero(min_dist < sink_dist)
        sink_dist[relaxed_sinks] = min_dist[relaxed_sinks]
        prev_source[relaxed_sinks] = frontier[
            candidate_dist[:, relaxed_sinks].argmin(axis=0)
        ]
        reverse_dist = sink_dist[flow_sinks] - flow_costs
        old_dist = source_dist.copy()
        np.minimum.at(source_dist, flow_sources, reverse_dist)
        is_relaxed = (reverse_dist < old_dist[flow_sources]) & (
            reverse_dist == source_dist[flow_sources]
        )
        prev_sink[flow_sources[is_relaxed]] = flow_sinks[is_relaxed]
        frontier = np.flatnonzero(source_dist < old_dist)
    return sink_dist.tolist(), prev_source.tolist(), prev_sink.tolist()


def _plan_nightly_rebalancing(balances: pa.Table) -> pa.Table:
    columns = (
        balances.sort_by("station").select(["station", "net", "east", "north"]).columns
    )
    station, net, east, north = (column.to_numpy() for column in columns)
    surplus = np.flatnonzero(net > 0)
    deficit = np.flatnonzero(net < 0)
    metres = np.sqrt(
        sum((axis[surplus, None] - axis[deficit]) ** 2 for axis in (east, north))
    )
    flow = solve_min_cost_flow(net[surplus], -net[deficit], np.rint(1000 * metres))
    source, sink = np.nonzero(flow)
    return pa.table(
        {
            "trip_date": pa.repeat(balances["trip_date"][0], len(source)),
            "from_station": station[surplus[source]],
            "to_station": station[deficit[sink]],
            "bikes": flow[source, sink],
            "metres": metres[source, sink],
        }
    )

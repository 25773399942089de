"""Edges and vertices of the directed station graph."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokewise.domains import ROUTE_KEYS
from spokewise.operators.counts import roll_up_counts, count_trips


def build_station_edges(trips: DataFrame) -> DataFrame:
    """Build directed edges from `station` to `target`, weighted by `trips`.

    Every station has a self-loop, with weight 0 if it has no round trips. Iterative algorithms use
    it to carry a station's state forward without a second join.
    """
    start, end = (F.col(name) for name in ROUTE_KEYS)
    edge_structs = [
        F.struct(station.alias("station"), target.alias("target"), count.alias("trips"))
        for station, target, count in (
            (start, end, F.col("trips")),
            (start, start, F.lit(0)),
            (end, end, F.lit(0)),
        )
    ]
    edges = count_trips(trips, *ROUTE_KEYS).select(F.inline(F.array(*edge_structs)))
    return roll_up_counts(edges, "station", "target")


def get_self_loop_value(column: str) -> Column:
    """Return the value of `column` on the self-loop edge, for use in an aggregation by `target`."""
    return F.expr(f"max({column}) FILTER (WHERE station = target)")


def get_vertices(edges: DataFrame) -> DataFrame:
    """Return one row per `station`, taken from the self-loops."""
    return edges.filter(F.col("station") == F.col("target")).select("station")

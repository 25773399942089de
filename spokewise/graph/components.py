"""Strongly connected components of the station graph."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokewise.graph.links import get_self_loop_value, build_station_edges, get_vertices
from spokewise.storage.scratch import materialize

_STEPS_PER_CHECK = 4
_LABEL_COLUMNS = ("upstream", "downstream")


def station_components(trips: DataFrame) -> DataFrame:
    """Return each station's `component` (its lowest member id) and `component_size`.

    Label propagation finds each station's minimum upstream and downstream ids. If they match, the
    station is assigned to that id's component. All stations in a component share both labels, so
    edges between differently labelled stations are removed and unresolved stations are relabelled.
    """
    edges = materialize(build_station_edges(trips).drop("trips"))
    is_resolved = F.col("upstream") == F.col("downstream")
    resolved_dfs = []
    while True:
        labels = _propagate_min_labels(edges)
        resolved_dfs.append(labels.filter(is_resolved))
        unresolved = labels.filter(~is_resolved)
        if unresolved.isEmpty():
            break
        target_labels = unresolved.withColumnRenamed("station", "target")
        same_label_edges = edges.join(unresolved, "station").join(
            target_labels, ["target", *_LABEL_COLUMNS]
        )
        edges = materialize(same_label_edges.select("station", "target"))
    members = reduce(DataFrame.union, resolved_dfs).withColumnRenamed(
        "upstream", "component"
    )
    sizes = members.groupBy("component").agg(F.count("*").alias("component_size"))
    return members.join(sizes, "component").select(
        "station", "component", "component_size"
    )


def _propagate_min_labels(edges: DataFrame) -> DataFrame:
    """Label each station with the minimum id that can reach it and the minimum id it can reach."""
    bidirectional_edges = edges.selectExpr(
        "stack(2, station, target, true, target, station, false) AS (station, target, along)"
    )
    upstream = F.min(F.when(F.col("along"), F.col("upstream")))
    downstream = F.min(F.when(~F.col("along"), F.col("downstream")))
    agg_exprs = [
        upstream.alias("upstream"),
        downstream.alias("downstream"),
        (
            (upstream < get_self_loop_value("upstream"))
            | (downstream < get_self_loop_value("downstream"))
        ).alias("changed"),
    ]
    labels = get_vertices(edges).withColumns(
        dict.fromkeys(_LABEL_COLUMNS, F.col("station"))
    )
    while True:
        for _ in range(_STEPS_PER_CHECK):
            messages = labels.join(bidirectional_edges, "station").groupBy("target")
            labels = messages.agg(*agg_exprs).withColumnRenamed("target", "station")
        labels = materialize(labels)
        if labels.filter("changed").isEmpty():
            return labels.drop("changed")

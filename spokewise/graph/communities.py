"""Modularity-based community detection: find groups of stations with heavy internal traffic."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokewise.domains import ROUTE_KEYS
from spokewise.functions.codes import is_round_trip
from spokewise.operators.counts import (
    roll_up_counts,
    count_trips,
    top_n_per_group,
    sum_trips_over,
)
from spokewise.storage.scratch import materialize


def station_communities(trips: DataFrame) -> DataFrame:
    """Return each non-isolated station's `community` and weighted degree (`link_trips`).

    Each station starts in its own community. Adjacent communities are merged in parallel, only when
    that increases modularity, until no such merge remains. The result is deterministic, modularity
    is non-negative, and each community is connected and labelled with its lowest station id.
    Trip direction and round trips are ignored.
    """
    edges = materialize(_build_undirected_edges(trips))
    stations = edges.groupBy("community").agg(F.sum("trips").alias("link_trips"))
    stations = stations.withColumn("station", F.col("community"))
    total_volume = float(edges.agg(F.sum("trips")).first()[0] or 1)
    while not (
        best_neighbours := materialize(_find_best_neighbours(edges, total_volume))
    ).isEmpty():
        merges = materialize(_select_merges(best_neighbours, total_volume))
        stations = _apply_merges(stations, "community", merges)
        merged_edges = _apply_merges(
            _apply_merges(edges, "community", merges), "neighbour", merges
        )
        edges = materialize(roll_up_counts(merged_edges, "community", "neighbour"))
    lowest_id = F.min("station").over(Window.partitionBy("community"))
    return stations.select("station", lowest_id.alias("community"), "link_trips")


def _build_undirected_edges(trips: DataFrame) -> DataFrame:
    """Build a symmetric edge list weighted by the combined `trips` in both directions."""
    low = F.least(*ROUTE_KEYS).alias("low")
    high = F.greatest(*ROUTE_KEYS).alias("high")
    pairs = count_trips(trips.filter(~is_round_trip()), low, high)
    endpoints = F.stack(F.lit(2), "low", "high", "high", "low").alias(
        "community", "neighbour"
    )
    return pairs.select(endpoints, "trips")


def _find_best_neighbours(edges: DataFrame, total_volume: float) -> DataFrame:
    """Return each community's edge with the highest positive normalized modularity gain.

    The gain is normalized by the community volumes; otherwise every station would select the
    busiest hub. The ranking is symmetric, so both endpoints always select the best edge overall.
    """
    with_volumes = edges.withColumns(
        {
            "volume": sum_trips_over("community").cast("double"),
            "other": sum_trips_over("neighbour"),
        }
    )
    volume_product = F.col("volume") * F.col("other")
    scored = with_volumes.withColumn(
        "affinity",
        (F.col("trips") - volume_product / total_volume) / F.sqrt(volume_product),
    )
    candidates = scored.filter(
        (F.col("community") != F.col("neighbour")) & (F.col("affinity") > 0)
    )
    # Breaking ties by id alone would turn equally scored edges into one long chain of selections.
    tiebreaker = F.xxhash64(
        F.least("community", "neighbour"), F.greatest("community", "neighbour")
    )
    best_edges = top_n_per_group(
        candidates, ["community"], [F.desc("affinity"), tiebreaker, "neighbour"], 1
    )
    return best_edges.select("community", "neighbour", "trips", "volume", "affinity")


def _select_merges(best_neighbours: DataFrame, total_volume: float) -> DataFrame:
    """Map each merging `community` to its target community, `into`.

    Mutual best neighbours always merge. Other communities that selected either member of the pair
    are ranked by descending affinity. Each merges only if its selected edge alone gives a positive
    modularity gain against the cumulative volume of the communities ranked before it.
    """
    selections = best_neighbours.selectExpr(
        "community AS neighbour", "neighbour AS mate"
    )
    mutual_pairs = selections.intersect(selections.select("mate", "neighbour"))
    candidates = best_neighbours.join(mutual_pairs, "neighbour").withColumn(
        "into", F.least("neighbour", "mate")
    )
    is_mutual = F.col("community") == F.col("mate")
    window = Window.partitionBy("into").orderBy(
        is_mutual.desc(), F.desc("affinity"), "community"
    )
    ranked = candidates.withColumn(
        "ahead", F.sum("volume").over(window) - F.col("volume")
    )
    improves_modularity = F.col("trips") * total_volume > F.col("volume") * F.col(
        "ahead"
    )
    return ranked.filter(is_mutual | improves_modularity).select("community", "into")


def _apply_merges(df: DataFrame, column: str, merges: DataFrame) -> DataFrame:
    joined = df.join(merges.withColumnRenamed("community", column), column, "left")
    return joined.withColumn(column, F.coalesce("into", column)).drop("into")

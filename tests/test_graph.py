"""Check the graph algorithms against brute-force implementations on small matrices."""

import random

import numpy as np
import pytest

from spokewise.graph import pagerank, queries
from spokewise.graph.communities import station_communities
from spokewise.graph.components import station_components
from spokewise.graph.connections import fastest_connections
from spokewise.graph.pagerank import station_pagerank
from tests.builders import make_trip, trips
from tests.compare import collect_sorted, sql_to_pandas

GRAPH_TOPOLOGIES = {
    "one round trip": [(5, 5)],
    "ring": [(n, (n + 1) % 11) for n in range(11)],
    "loops in a row": [
        (3, 9),
        (9, 3),
        (9, 1),
        (1, 8),
        (8, 1),
        (8, 2),
        (2, 7),
        (7, 2),
        (7, -4),
    ],
    "sparse": [tuple(random.Random(seed).sample(range(30), 2)) for seed in range(45)],
}


def trips_from_routes(spark, routes):
    return trips(spark, [make_trip(start, end) for start, end in routes])


def read_routes(data_dir):
    return sql_to_pandas(
        "SELECT start_station, end_station FROM valid_trips", data_dir
    ).to_numpy()


def adjacency_matrix(routes):
    ids, indices = np.unique(np.array(routes, dtype=np.int64), return_inverse=True)
    matrix = np.zeros((len(ids), len(ids)))
    np.add.at(matrix, tuple(indices.reshape(-1, 2).T), 1)
    return ids, matrix


def reachability_matrix(matrix):
    reachable = (matrix > 0) | np.eye(len(matrix), dtype=bool)
    for via in range(len(matrix)):
        reachable |= np.outer(reachable[:, via], reachable[via])
    return reachable


def assert_pagerank(result, routes):
    ids, matrix = adjacency_matrix(routes)
    matrix[matrix.sum(1) == 0] = 1
    transition_matrix = matrix / matrix.sum(1, keepdims=True)
    scores = np.linalg.solve(
        np.eye(len(ids)) - 0.85 * transition_matrix.T, np.ones(len(ids))
    )
    expected = dict(zip(ids.tolist(), scores / scores.sum()))
    assert dict(result.collect()) == pytest.approx(expected, abs=1e-9)


def validate_and_compute_modularity(result, routes):
    """Assert the invariants of a community assignment and return its modularity."""
    ids, matrix = adjacency_matrix([route for route in routes if route[0] != route[1]])
    weights = matrix + matrix.T
    rows = collect_sorted(result)
    assert [(row[0], row[2]) for row in rows] == list(zip(ids, weights.sum(1)))
    labels = np.array([row[1] for row in rows])
    modularity = 0
    for label in set(labels):
        internal_weights = weights[np.ix_(labels == label, labels == label)]
        assert (
            label == ids[labels == label].min()
            and reachability_matrix(internal_weights).all()
        )
        degree_fraction = weights[labels == label].sum() / weights.sum()
        modularity += internal_weights.sum() / weights.sum() - degree_fraction**2
    assert modularity >= 0
    return modularity


def test_pagerank_matches_linear_system_solution(spark, data_dir):
    assert_pagerank(queries.station_pagerank(spark, data_dir), read_routes(data_dir))


@pytest.mark.parametrize("shape", GRAPH_TOPOLOGIES)
def test_pagerank_on_edge_case_topologies(spark, shape):
    assert_pagerank(
        station_pagerank(trips_from_routes(spark, GRAPH_TOPOLOGIES[shape])),
        GRAPH_TOPOLOGIES[shape],
    )


@pytest.mark.parametrize("shape", GRAPH_TOPOLOGIES)
def test_finds_strongly_connected_components(spark, shape):
    ids, matrix = adjacency_matrix(GRAPH_TOPOLOGIES[shape])
    same_component = reachability_matrix(matrix) & reachability_matrix(matrix).T
    expected = [
        (station, ids[row].min(), row.sum())
        for station, row in zip(ids, same_component)
    ]
    assert (
        collect_sorted(
            station_components(trips_from_routes(spark, GRAPH_TOPOLOGIES[shape]))
        )
        == expected
    )


def test_communities_are_connected_and_modular(spark, data_dir, sample_dir):
    result = queries.station_communities(spark, data_dir)
    modularity = validate_and_compute_modularity(result, read_routes(data_dir))
    assert data_dir != sample_dir or modularity >= 0.45


def test_clusters_joined_by_one_bridge_are_separate_communities(spark):
    routes = [(1, 2), (2, 3), (3, 1), (4, 5), (5, 6), (6, 4), (3, 4), (7, 7)]
    communities_df = station_communities(trips_from_routes(spark, routes)).select(
        "station", "community"
    )
    assert dict(communities_df.collect()) == {1: 1, 2: 1, 3: 1, 4: 4, 5: 4, 6: 4}


def test_communities_with_equal_edge_weights_are_independent_of_partitioning(spark):
    ring = GRAPH_TOPOLOGIES["ring"]
    communities_df = station_communities(trips_from_routes(spark, ring))
    assert validate_and_compute_modularity(communities_df, ring) > 0.25
    assert collect_sorted(
        station_communities(trips_from_routes(spark, ring[::-1]).repartition(5))
    ) == collect_sorted(communities_df)


def test_fastest_connections_match_floyd_warshall(spark, data_dir):
    legs = sql_to_pandas(
        """SELECT start_station, end_station, list_sort(list(travel_seconds))[(count(*) + 1) // 2]
           FROM valid_trips WHERE travel_seconds >= 60 AND start_station <> end_station
           GROUP BY start_station, end_station HAVING count(*) >= 3""",
        data_dir,
    ).to_numpy()
    ids, unreachable = np.unique(legs[:, :2]), 2**60
    seconds = np.full((len(ids), len(ids)), unreachable)
    seconds[tuple(np.searchsorted(ids, legs[:, :2]).T)] = legs[:, 2]
    hops = np.ones_like(seconds)
    for via in range(len(ids)):
        via_seconds = seconds[:, [via]] + seconds[via]
        via_hops = hops[:, [via]] + hops[via]
        improved = (via_seconds < seconds) | (
            (via_seconds == seconds) & (via_hops < hops)
        )
        seconds, hops = np.where(improved, via_seconds, seconds), np.where(
            improved, via_hops, hops
        )
    pairs = [(a, b) for a, b in np.argwhere(seconds < unreachable) if a != b]
    expected = [(ids[a], ids[b], seconds[a, b], hops[a, b]) for a, b in pairs]
    assert np.array_equal(
        collect_sorted(queries.fastest_connections(spark, data_dir)), expected
    )


def test_fastest_connections_break_ties_by_fewest_legs(spark):
    legs = [(1, 2, 100), (2, 3, 100), (1, 3, 200), (3, 4, 100), (2, 4, 201)]
    rows = [make_trip(start, end, seconds=seconds) for start, end, seconds in legs] * 3
    below_min_trips = [make_trip(1, 4, seconds=60)] * 2 + [make_trip(1, 4, seconds=59)]
    assert collect_sorted(
        fastest_connections(trips(spark, rows + below_min_trips))
    ) == [
        (1, 2, 100, 1),
        (1, 3, 200, 1),
        (1, 4, 300, 2),
        (2, 3, 100, 1),
        (2, 4, 200, 2),
        (3, 4, 100, 1),
    ]


def test_large_durations_sum_without_precision_loss(spark):
    rows = [make_trip(1, 2, seconds=2**61 + 1), make_trip(2, 3, seconds=2**61)] * 3
    assert (1, 3, 2**62 + 1, 2) in collect_sorted(
        fastest_connections(trips(spark, rows))
    )


def test_pagerank_raises_on_non_convergence(spark, monkeypatch):
    original_estimate = pagerank._best_estimate
    monkeypatch.setattr(
        pagerank,
        "_best_estimate",
        lambda history: (original_estimate(history)[0], 0.1, 1),
    )
    with pytest.raises(RuntimeError, match="did not converge"):
        station_pagerank(trips(spark, [make_trip(1, 2)]))

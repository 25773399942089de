"""Tests that van moves rebalance every station at minimum total distance."""

from collections import Counter
from itertools import permutations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from spokewise.graph import queries
from spokewise.graph.transport import solve_min_cost_flow
from tests.compare import sql_to_pandas


@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.tuples(st.integers(0, 3), st.integers(0, 3)), min_size=1, max_size=6),
    st.lists(st.integers(0, 9), min_size=16, max_size=16),
)
def test_min_cost_flow_matches_brute_force_optimum(source_sink_pairs, costs):
    (sources, sinks), cost_matrix = zip(*source_sink_pairs), np.reshape(costs, (4, 4))
    supply = np.bincount(sources, minlength=4)
    demand = np.bincount(sinks, minlength=4)
    flow = solve_min_cost_flow(supply, demand, cost_matrix)
    assert (
        (flow >= 0).all()
        and (flow.sum(1) == supply).all()
        and (flow.sum(0) == demand).all()
    )
    min_cost = min(
        cost_matrix[sources, assignment].sum()
        for assignment in set(permutations(sinks))
    )
    assert (flow * cost_matrix).sum() == min_cost


def test_van_moves_rebalance_every_station(spark, data_dir):
    net_flows = sql_to_pandas(
        """WITH placed AS (SELECT station_id FROM stations WHERE east_m + 0.0 + north_m IS NOT NULL)
           SELECT CAST(trip_date AS TEXT), station, sum(change) FROM (
               SELECT trip_date, unnest([start_station, end_station]) AS station,
                      unnest([-1, 1]) AS change
               FROM valid_trips
               WHERE start_station IN (FROM placed) AND end_station IN (FROM placed)
           ) GROUP BY ALL HAVING sum(change) <> 0""",
        data_dir,
    )
    expected = {(day, station): net for day, station, net in net_flows.to_numpy()}
    net_moved = Counter()
    for day, source, sink, bikes, _ in queries.overnight_van_moves(
        spark, data_dir
    ).collect():
        assert bikes > 0 and expected[str(day), source] > 0 > expected[str(day), sink]
        net_moved.update({(str(day), source): bikes, (str(day), sink): -bikes})
    assert net_moved == expected

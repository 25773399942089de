"""Tests for sketch accuracy against exact results, and for stratified sampling."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from spokewise.domains import TRIP_COLUMNS
from spokewise.operators import queries
from spokewise.operators.sampling import sample_candidates, stratified_sample
from spokewise.operators.sketches import approx_heavy_routes, approx_station_riders
from spokewise.plans.queries import approx_rider_rollup
from spokewise.sources.archive import read_archive
from tests.builders import make_trip, trips
from tests.compare import collect_sorted, sql_to_pandas

EXACT_COUNTS_SQL = (
    "count(*) AS trips, count(DISTINCT (trip_date, user_day_code)) AS riders"
)


def assert_riders_are_close(result, exact):
    estimated = collect_sorted(result)
    assert [row[:3] for row in estimated] == [
        row[:3] for row in exact.itertuples(False, None)
    ]
    errors = abs(np.array([row[3] for row in estimated]) - exact.riders)
    assert (errors <= np.maximum(0.05 * exact.riders, 2)).all()


def assert_heavy_routes(result, exact):
    total = sum(exact.values())
    reported = result.collect()
    assert {route for route, n in exact.items() if n >= total / 1000} <= {
        r[:2] for r in reported
    }
    for start, end, estimate, total_trips in reported:
        assert total_trips == total and exact[start, end] >= total / 2000
        assert 0 <= estimate - exact[start, end] <= total / 2000


def test_approx_riders_per_station_and_month(spark, data_dir):
    exact = sql_to_pandas(
        f"""SELECT start_station, strftime(trip_date, '%Y-%m-01'), {EXACT_COUNTS_SQL}
            FROM valid_trips GROUP BY ALL ORDER BY ALL""",
        data_dir,
    )
    result = queries.approx_station_riders(spark, data_dir)
    assert_riders_are_close(
        result.withColumn("month", F.col("month").cast("string")), exact
    )


def test_duplicate_rows_do_not_change_rider_estimate(spark):
    riders_df = spark.range(60_000, numPartitions=1).selectExpr(
        "floor(log2(id + 1)) AS start_station",
        "DATE'2019-03-04' AS trip_date",
        "string(id) AS user_day_code",
    )
    baseline, with_duplicates = (
        collect_sorted(approx_station_riders(df).select("start_station", "rider_days"))
        for df in (riders_df, riders_df.union(riders_df).repartition(7))
    )
    assert baseline == with_duplicates


def test_approx_riders_per_district_from_stored_sketches(spark, data_dir):
    exact = sql_to_pandas(
        f"""SELECT district, coalesce(season, 'all') AS period, {EXACT_COUNTS_SQL}
            FROM valid_trips JOIN district_members ON station_id = start_station
            GROUP BY district, ROLLUP (season) ORDER BY ALL""",
        data_dir,
    )
    assert_riders_are_close(approx_rider_rollup(spark, data_dir), exact)


def test_duration_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    exact = sql_to_pandas(
        """SELECT start_station, list_sort(list(travel_seconds))
           FROM valid_trips GROUP BY start_station ORDER BY start_station""",
        data_dir,
    )
    estimated = collect_sorted(queries.approx_duration_quantiles(spark, data_dir))
    for (station, seconds), row in zip(exact.to_numpy(), estimated, strict=True):
        n = len(seconds)
        assert row[:2] == (station, n)
        for p, estimate in zip((50, 90, 99), row[2:]):
            low = math.floor((p - 0.5) * n / 100)
            high = math.ceil((p + 0.5) * n / 100) + 1
            assert seconds[max(low, 1) - 1] <= estimate <= seconds[min(high, n) - 1]


def test_heavy_routes_are_within_error_bounds(spark, data_dir):
    routes = sql_to_pandas(
        "SELECT start_station, end_station FROM valid_trips", data_dir
    )
    exact = Counter(routes.itertuples(False, None))
    assert_heavy_routes(queries.approx_heavy_routes(spark, data_dir), exact)


def test_heavy_route_at_threshold_is_detected_among_many_rare_routes(spark):
    routes_df = spark.range(200_000, numPartitions=7).selectExpr(
        "if(id % 1000 = 0, -1, id) AS start_station", "5L AS end_station"
    )
    exact = Counter((-1 if n % 1000 == 0 else n, 5) for n in range(200_000))
    assert_heavy_routes(approx_heavy_routes(routes_df), exact)


def test_sample_is_population_subset_with_weights_summing_to_stratum_size(
    spark, data_dir
):
    population = Counter(
        collect_sorted(read_archive(spark, data_dir).select(*TRIP_COLUMNS))
    )
    stratum_sizes = Counter((row[6], row[0]) for row in population.elements())
    sample = queries.stratified_trip_sample(spark, data_dir).collect()
    assert Counter(row[:7] for row in sample) <= population
    sample_sizes = Counter((row.user_type, row.age_range) for row in sample)
    assert sample_sizes == {
        stratum: min(size, 500) for stratum, size in stratum_sizes.items()
    }
    for row in sample:
        size = stratum_sizes[row.user_type, row.age_range]
        assert (row.stratum_trips, row.weight) == (size, size / min(size, 500))


def test_sample_is_unbiased_for_duplicates_and_independent_of_partitioning(spark):
    rows = [make_trip(seconds=-1)] * 2000 + [
        make_trip(seconds=seconds) for seconds in range(4000)
    ]
    sample = collect_sorted(stratified_sample(trips(spark, rows)))
    bucket_counts = Counter(row[5] // 1000 for row in sample)
    assert bucket_counts.pop(-1) in (166, 167)
    assert bucket_counts == pytest.approx(dict.fromkeys(range(4), 83), abs=25)
    assert (
        collect_sorted(stratified_sample(trips(spark, rows[::-1]).repartition(7)))
        == sample
    )
    assert collect_sorted(stratified_sample(trips(spark, rows), seed=1)) != sample


def test_sample_candidate_count_stays_bounded_as_table_grows(spark, monkeypatch):
    def make_archive(count):
        template_df = trips(spark, [make_trip()]).drop("travel_seconds")
        return template_df.selectExpr(
            "*", f"explode(sequence(1L, {count})) AS travel_seconds"
        )

    for count in (20_000, 200_000):
        assert (
            16
            <= sample_candidates(make_archive(count), ["user_type"], 16, 0).count()
            < 16 * 20
        )
    sample = collect_sorted(stratified_sample(make_archive(20_000), size=16))
    monkeypatch.setattr("spokewise.operators.sampling._TRIPS_PER_CELL", 10**6)
    assert (
        len(sample) == 16
        and collect_sorted(stratified_sample(make_archive(20_000), size=16)) == sample
    )

"""Tests that high-cardinality aggregations distribute their groups across tasks."""

import pytest
from pyspark.sql import functions as F

from spokewise.operators.partitions import repartition_by_size
from spokewise.operators.quality import cleaning_impact, repeated_trips
from spokewise.operators.riders import return_trips, riders_by_segment
from spokewise.sources.archive import filter_valid_trips
from spokewise.storage.scratch import materialize
from tests.compare import (
    buffered_shuffle_columns,
    executed_operators,
    groups_per_task,
    collect_sorted,
)

RIDERS = 150_000
REPEATS = 10


@pytest.fixture(scope="module")
def archive(spark):
    """Build a single file with one trip per synthetic rider, plus duplicates of the first few."""
    df = spark.range(RIDERS + REPEATS, numPartitions=1).selectExpr(
        f"sha2(string(id % {RIDERS}), 256) AS user_day_code",
        "1L AS start_station",
        "2L AS end_station",
        "'2019-03-04T08' AS unplug_time",
        "600L AS travel_seconds",
        "1 AS user_type",
        "4 AS age_range",
    )
    return materialize(df)


@pytest.fixture(autouse=True)
def full_tasks(configure):
    """Make Spark use full-size partitions, as on a large archive where no core is idle."""
    configure(
        {
            "spark.sql.files.minPartitionNum": "1",
            "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
        }
    )


def count_nonempty_partitions(df):
    return df.select(F.spark_partition_id()).distinct().count()


@pytest.mark.parametrize(("mebibytes", "tasks"), [(1, 1), (8, 2), (40, 3)])
def test_partition_count_scales_with_input_size(spark, configure, mebibytes, tasks):
    configure({"spark.sql.shuffle.partitions": "2"})
    assert (
        count_nonempty_partitions(
            repartition_by_size(spark.range(mebibytes * 2**20 // 8), "id")
        )
        == tasks
    )


@pytest.mark.parametrize(("mebibytes", "tasks"), [(1, 1), (8, 6), (48, 9), (4000, 750)])
def test_partition_count_scales_with_weight(spark, configure, mebibytes, tasks):
    configure(
        {"spark.sql.shuffle.partitions": "2", "spark.sql.adaptive.enabled": "false"}
    )
    repartitioned_df = repartition_by_size(
        spark.range(mebibytes * 2**20 // 8), "id", weight=3
    )
    assert repartitioned_df.rdd.getNumPartitions() == tasks


@pytest.mark.parametrize(
    ("mebibytes", "split", "tasks"),
    [(4000, "128m", 200), (8000, "128m", 500), (4000, "16m", 250)],
)
def test_shuffle_buffers_splits_only_when_aggregation_would_cost_as_much(
    spark, configure, mebibytes, split, tasks
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": split,
            "spark.sql.adaptive.enabled": "false",
        }
    )
    assert (
        repartition_by_size(
            spark.range(mebibytes * 2**20 // 8), "id"
        ).rdd.getNumPartitions()
        == tasks
    )


def test_unknown_input_size_falls_back_to_session_shuffle_partitions(spark, configure):
    configure({"spark.sql.shuffle.partitions": "3"})
    rdd = spark.sparkContext.parallelize([(number,) for number in range(100)], 1)
    df = spark.createDataFrame(rdd, "id long")
    assert count_nonempty_partitions(repartition_by_size(df, "id")) == 3


def test_riders_by_segment_distributes_groups_across_tasks(archive):
    result = riders_by_segment(filter_valid_trips(archive))
    expected_metrics = (RIDERS + REPEATS, RIDERS, (RIDERS + REPEATS) / RIDERS)
    assert groups_per_task(result) < RIDERS / 2
    assert collect_sorted(result) == [
        ("age_range", 4, *expected_metrics),
        ("month", 3, *expected_metrics),
        ("user_type", 1, *expected_metrics),
    ]


def test_return_trips_shuffles_by_rider_once(archive):
    result = return_trips(filter_valid_trips(archive))
    shuffles = [op for op in executed_operators(result) if op.startswith("Exchange")]
    assert sum("user_day_code" in shuffle for shuffle in shuffles) == 1
    assert groups_per_task(result) < RIDERS / 4
    assert collect_sorted(result) == [(1, 2, RIDERS + REPEATS, 0, None)]


def test_repeated_trips_distributes_groups_across_tasks(archive):
    result = repeated_trips(archive)
    assert groups_per_task(result) < RIDERS / 4
    assert [row.copies for row in result.collect()] == [2] * REPEATS


def test_cleaning_impact_distributes_groups_across_tasks(archive):
    result = cleaning_impact(filter_valid_trips(archive))
    expected_cleaned = [(stage, 4, RIDERS, 600.0) for stage in range(1, 5)]
    assert groups_per_task(result) < RIDERS / 4
    assert collect_sorted(result) == [
        (0, 4, RIDERS + REPEATS, 600.0),
        *expected_cleaned,
    ]


def test_cleaning_impact_does_not_buffer_splits_with_many_shuffle_partitions(
    spark, configure
):
    configure({"spark.sql.shuffle.partitions": "1000"})
    # Synthetic trips, two copies each, sampled from a source that Spark estimates at 320 MB. Avoid
    # constant columns, which Spark would drop from the grouping keys.
    sampled_df = spark.range(40_000_000, numPartitions=2).filter("id % 40000 = 0")
    trips_df = sampled_df.selectExpr("int(id / 40000) % 500 AS trip").selectExpr(
        "string(trip) AS user_day_code",
        "trip + 1L AS start_station",
        "trip + 2L AS end_station",
        "concat('2019-03-04T0', trip % 10) AS unplug_time",
        "trip + 600L AS travel_seconds",
        "trip % 3 AS user_type",
        "trip % 2 AS age_range",
    )
    result = cleaning_impact(filter_valid_trips(trips_df))
    assert "user_day_code" not in buffered_shuffle_columns(result)
    assert collect_sorted(result) == [
        (stage, age, 250 if stage else 500, 849.0 + age)
        for stage in range(5)
        for age in (0, 1)
    ]

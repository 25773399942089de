"""Tests for the executed physical plans, which determine how jobs scale to a large archive."""

import pytest
from pyspark.sql import functions as F

from spokewise.catalogue import QUERIES
from spokewise.models.anomalies import score_anomalies
from spokewise.operators import queries
from spokewise.plans.charts import chart_series
from spokewise.plans.report import build_report
from spokewise.plans.summary import ReportSettings
from spokewise.sources.archive import filter_valid_trips
from spokewise.sources.folder import read_trips
from spokewise.storage.scratch import materialize
from tests.builders import line, table, write_files
from tests.compare import executed_operators

ANALYSES = [
    name for name, query in QUERIES.items() if query.__module__ == queries.__name__
]

# These queries run an extra scan at build time to populate a lookup table. The rest are fully lazy.
MULTI_PASS_QUERIES = ("route_duration_outliers", "stratified_trip_sample")

FORBIDDEN_OPERATORS = ("Python", "CartesianProduct", "BroadcastNestedLoopJoin")


@pytest.mark.parametrize("name", ANALYSES)
def test_analysis_scans_once_and_runs_in_jvm(spark, sample_dir, name):
    spark.sparkContext.setJobGroup(f"building {name}", "")
    result_df = QUERIES[name](spark, sample_dir)
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    eager_job_ids = spark.sparkContext.statusTracker().getJobIdsForGroup(
        f"building {name}"
    )
    assert bool(eager_job_ids) == (name in MULTI_PASS_QUERIES)

    operators = executed_operators(result_df)
    scans = [
        op for op in operators if op.startswith("FileScan") and "travel_seconds#" in op
    ]
    assert len(scans) == 1
    assert not [
        op
        for op in operators
        if any(forbidden in op.split()[0] for forbidden in FORBIDDEN_OPERATORS)
    ]
    # A final aggregate repeats the partial aggregate's expressions, but only merges their results.
    evaluating_operators = [
        op for op in operators if "Aggregate(" not in op or "partial_" in op
    ]
    assert "".join(evaluating_operators).count("RLIKE(") <= 1


@pytest.mark.parametrize("lay_out", [build_report, chart_series])
def test_full_report_reads_and_parses_each_line_once(spark, tmp_path, lay_out):
    trips_df = read_trips(
        spark, write_files(tmp_path, {"a.json": [line()]}), strict=True
    )
    plan = "".join(
        executed_operators(
            lay_out(trips_df, ReportSettings([64], "Invierno", None, 2017))
        )
    )
    assert (plan.count("FileScan"), plan.count("from_json(")) == (1, 1)


def test_station_filter_is_pushed_down_to_parquet_scan(spark, sample_dir, configure):
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    scan = executed_operators(queries.scope_trips(spark, sample_dir))[-1]
    assert "In(start_station, [64,65," in scan


def test_resent_messages_are_partially_deduplicated_before_shuffle(spark, sample_dir):
    operators = executed_operators(queries.peak_bikes_in_use(spark, sample_dir))
    assert any(
        op.startswith("WindowGroupLimit") and "Partial" in op for op in operators
    )


def test_placeholder_rider_key_does_not_skew_shuffle_join(spark, configure):
    skewed_df = spark.range(60_000, numPartitions=24).selectExpr(
        "if(id % 2 = 0, 'placeholder', string(id div 4)) AS user_day_code",
        "1L AS start_station",
        "2L AS end_station",
        "'2019-03-04T08' AS unplug_time",
        "600L AS travel_seconds",
        "1 AS user_type",
        "4 AS age_range",
    )
    trips_df = filter_valid_trips(materialize(skewed_df))
    configure(
        {
            "spark.sql.files.minPartitionNum": "24",
            "spark.sql.autoBroadcastJoinThreshold": "20k",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    scored_df = score_anomalies(trips_df, table(spark, "stations", []))
    partition_counts_df = scored_df.groupBy(F.spark_partition_id()).agg(
        F.count("anomaly_score")
    )
    assert any(
        "SortMergeJoin [trip_date" in op
        for op in executed_operators(partition_counts_df)
    )
    assert max(count for _, count in partition_counts_df.collect()) < 20_000


def test_train_holdout_split_is_pushed_down_to_scan(spark, odd_dir, configure):
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    plan = "".join(executed_operators(QUERIES["predict_duration"](spark, odd_dir)))
    assert "GreaterThanOrEqual(unplug_time,2020-07-01)" in plan

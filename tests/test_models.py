"""Tests for model output rows, holdout accuracy and target leakage."""

from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from spokewise.models import anomalies, queries
from spokewise.models.age_shares import estimated_age_shares
from spokewise.models.anomalies import score_anomalies
from spokewise.models.calibration import calibrate_probability
from spokewise.models.clusters import station_usage_clusters
from spokewise.models.destinations import predict_destination
from spokewise.models.forecast import forecast_departures
from spokewise.models.riders import classify_user_type
from spokewise.sources.archive import ARCHIVE_COLUMNS, read_archive, filter_valid_trips
from tests.builders import table, make_trip, trips, write_tables
from tests.compare import collect_sorted, sql_to_pandas
from tests.odd_tables import generate_edge_case_tables

HOLDOUT_FILTER = "trip_date >= '2020-07-01'"
PLAUSIBLE_DURATION_FILTER = "travel_seconds BETWEEN 60 AND 7200"


def query_archive(data_dir, condition):
    return sql_to_pandas(f"SELECT * FROM valid_trips WHERE {condition}", data_dir)


def collect_scored_trips(result_df, data_dir, condition):
    """Assert the result holds exactly the trips matching `condition`; return it as a pandas DataFrame."""
    scored_pdf = result_df.toArrow().to_pandas()
    columns = list(ARCHIVE_COLUMNS)
    assert result_df.columns[: len(columns)] == columns
    expected_rows = query_archive(data_dir, condition)[columns].to_numpy().tolist()
    assert sorted(scored_pdf[columns].to_numpy().tolist()) == sorted(expected_rows)
    return scored_pdf


def test_duration_model_outperforms_median_baseline(spark, data_dir, sample_dir):
    result_df = queries.predict_duration(spark, data_dir)
    scored_pdf = collect_scored_trips(
        result_df, data_dir, f"{PLAUSIBLE_DURATION_FILTER} AND {HOLDOUT_FILTER}"
    )
    assert scored_pdf.predicted_seconds.between(60, 7200).all()
    if data_dir == sample_dir:
        median = query_archive(
            data_dir, f"{PLAUSIBLE_DURATION_FILTER} AND NOT {HOLDOUT_FILTER}"
        ).travel_seconds.median()
        mae = (scored_pdf.travel_seconds - scored_pdf.predicted_seconds).abs().mean()
        assert mae <= 0.5 * (scored_pdf.travel_seconds - median).abs().mean()


def test_user_type_classifier_meets_auc_and_calibration_thresholds(
    spark, data_dir, sample_dir
):
    condition = f"user_type = 0 OR user_type IN (1, 2) AND {HOLDOUT_FILTER}"
    scored_pdf = collect_scored_trips(
        queries.classify_user_type(spark, data_dir), data_dir, condition
    )
    assert scored_pdf.occasional_score.between(0, 1).all()
    if data_dir == sample_dir:
        labeled_pdf = scored_pdf[scored_pdf.user_type != 0]
        is_occasional = labeled_pdf.user_type == 2
        ranks = labeled_pdf.occasional_score.rank()
        auc = (ranks[is_occasional].mean() - (is_occasional.sum() + 1) / 2) / (
            ~is_occasional
        ).sum()
        assert auc >= 0.85
        assert labeled_pdf.occasional_score.mean() == pytest.approx(
            is_occasional.mean(), abs=0.03
        )
        predicted_positive = labeled_pdf.occasional_score > 0.5
        mean_score = labeled_pdf.occasional_score[predicted_positive].mean()
        precision = is_occasional[predicted_positive].mean()
        assert mean_score == pytest.approx(precision, abs=0.06)


def test_age_model_outperforms_majority_class_baseline(spark, data_dir, sample_dir):
    condition = f"age_range = 0 OR age_range BETWEEN 1 AND 6 AND {HOLDOUT_FILTER}"
    scored_pdf = collect_scored_trips(
        queries.infer_age_range(spark, data_dir), data_dir, condition
    )
    assert scored_pdf.predicted_age_range.between(1, 6).all()
    if data_dir == sample_dir:
        labeled_pdf = scored_pdf[scored_pdf.age_range != 0]
        train_pdf = query_archive(
            data_dir, f"age_range BETWEEN 1 AND 6 AND NOT {HOLDOUT_FILTER}"
        )
        baseline_accuracy = (
            labeled_pdf.age_range == train_pdf.age_range.mode()[0]
        ).mean()
        assert (
            labeled_pdf.age_range == labeled_pdf.predicted_age_range
        ).mean() >= baseline_accuracy + 0.08


def test_estimated_age_shares_cover_all_trips_with_unknown_age(spark, data_dir):
    age_counts = (
        query_archive(data_dir, "age_range BETWEEN 0 AND 6")
        .age_range.value_counts()
        .to_dict()
    )
    total = sum(age_counts.values())
    unknown_count = age_counts.pop(0, 0)
    rows = queries.estimated_age_shares(spark, data_dir).collect()
    assert {row.age_range: row.known_trips for row in rows} == age_counts
    assert sum(row.estimated_trips for row in rows) == pytest.approx(unknown_count)
    for _, known, estimated, share in rows:
        assert share == pytest.approx(100 * (known + estimated) / total)


def test_masked_age_estimates_outperform_proportional_baseline(spark, sample_dir):
    labeled_df = read_archive(spark, sample_dir).where("age_range BETWEEN 1 AND 6")
    is_masked = F.expr("user_type = 2 AND day(trip_date) > 10")
    masked_df = labeled_df.withColumn(
        "age_range", F.when(is_masked, 0).otherwise(F.col("age_range"))
    )
    _, known, estimated, _ = np.array(collect_sorted(estimated_age_shares(masked_df))).T
    _, actual = np.array(
        collect_sorted(labeled_df.groupBy("age_range").agg(F.count_if(is_masked)))
    ).T
    baseline = known * actual.sum() / known.sum()
    assert abs(estimated - actual).sum() < abs(baseline - actual).sum()


def test_destination_model_outperforms_top_five_popularity_baseline(
    spark, data_dir, sample_dir
):
    group_keys = ["start_station", "user_type"]
    predictions_pdf = queries.predict_destination(spark, data_dir).toArrow().to_pandas()
    train_pdf = query_archive(data_dir, f"NOT {HOLDOUT_FILTER}")
    holdout_pdf = query_archive(data_dir, HOLDOUT_FILTER)
    predictions_by_group = dict(iter(predictions_pdf.groupby(group_keys)))
    assert set(predictions_by_group) == set(
        holdout_pdf[group_keys].itertuples(False, None)
    )
    for group_pdf in predictions_by_group.values():
        assert (
            sorted(group_pdf.position) == [1, 2, 3, 4, 5]
            and group_pdf.end_station.is_unique
        )
    assert predictions_pdf.end_station.isin(train_pdf.end_station).all()
    if data_dir == sample_dir:
        top_destinations = train_pdf.end_station.value_counts().index[:5]
        assert (
            len(holdout_pdf.merge(predictions_pdf))
            >= 2.4 * holdout_pdf.end_station.isin(top_destinations).sum()
        )


def test_unseen_origin_falls_back_to_destination_popularity(spark):
    train_df = trips(spark, [make_trip(1, 7), make_trip(1, 7), make_trip(2, 3)])
    predictions_df = predict_destination(
        train_df, trips(spark, [make_trip(9, 5, user_type=2)])
    )
    assert collect_sorted(predictions_df) == [(9, 2, 1, 7), (9, 2, 2, 3)]


def test_forecast_outperforms_station_mean_baseline(spark, data_dir, sample_dir):
    expected_pdf = sql_to_pandas(
        """WITH past AS (SELECT * FROM valid_trips WHERE trip_date < '2020-12-01'),
           days AS (
               SELECT start_station,
                      DATE '2020-12-01' + CAST(unnest(range(31)) AS INT) AS trip_date,
                      count(*) / (SELECT DATE '2020-12-01' - min(trip_date) FROM past) AS baseline
               FROM past GROUP BY start_station)
           SELECT start_station, trip_date, count(user_type) AS actual_trips, baseline
           FROM days LEFT JOIN valid_trips USING (start_station, trip_date)
           GROUP BY ALL ORDER BY ALL""",
        data_dir,
    )
    rows = collect_sorted(queries.forecast_departures(spark, data_dir))
    assert [row[:3] for row in rows] == [
        row[:3] for row in expected_pdf.itertuples(False, None)
    ]
    forecast = np.array([row[3] for row in rows])
    assert np.isfinite(forecast).all() and (forecast >= 0).all()
    if data_dir == sample_dir:
        squared_error = ((expected_pdf.actual_trips - forecast) ** 2).sum()
        assert (
            squared_error
            <= 0.9 * ((expected_pdf.actual_trips - expected_pdf.baseline) ** 2).sum()
        )


def test_forecast_extends_weekly_seasonality_to_unseen_month(spark):
    january_days = [date(2020, 1, 4) + timedelta(offset) for offset in range(28)]
    rows = [
        make_trip(day=day)
        for day in january_days
        for _ in range(1 if day.weekday() >= 5 else 3)
    ]
    weekend_and_monday = collect_sorted(
        forecast_departures(trips(spark, rows), date(2020, 2, 1), 3)
    )
    assert [row[3] for row in weekend_and_monday] == pytest.approx([1, 1, 3])


@pytest.mark.parametrize(
    ("query", "column", "swaps", "hidden_from"),
    [
        (
            queries.predict_duration,
            "travel_seconds",
            {300: 3600, 600: 60},
            "2020-07-01",
        ),
        (queries.classify_user_type, "user_type", {1: 2, 2: 1}, "2020-07-01"),
        (queries.infer_age_range, "age_range", {4: 1, 5: 1}, "2020-07-01"),
        (
            queries.predict_destination,
            "end_station",
            {43: 1234, 64: 1234},
            "2020-07-01",
        ),
        (
            queries.forecast_departures,
            "start_station",
            {43: 64, 65: 1234},
            "2020-12-01",
        ),
    ],
)
def test_holdout_labels_do_not_leak_into_predictions(
    spark, odd_dir, tmp_path, query, column, swaps, hidden_from
):
    tables = generate_edge_case_tables()
    tables["trips"] = [
        (
            row | {column: swaps.get(row[column], row[column])}
            if (row["unplug_time"] or "") >= hidden_from
            else row
        )
        for row in tables["trips"]
    ]
    before, after = (
        collect_sorted(
            result_df.drop(
                "actual_trips", *([] if len(result_df.columns) == 4 else [column])
            )
        )
        for result_df in (
            query(spark, odd_dir),
            query(spark, write_tables(tmp_path, **tables)),
        )
    )
    assert before and [row[:-1] for row in after] == [row[:-1] for row in before]
    assert [row[-1] for row in after] == pytest.approx([row[-1] for row in before])


def test_user_type_classifier_returns_no_rows_unless_trained_on_both_classes(spark):
    single_class_df = trips(spark, [make_trip(user_type=1), make_trip(user_type=3)])
    assert classify_user_type(single_class_df, single_class_df).collect() == []


def test_stations_are_assigned_to_nearest_centroid(spark, data_dir, sample_dir):
    hourly_counts = (
        query_archive(data_dir, "hour IS NOT NULL")
        .groupby(["start_station", "hour"])
        .size()
    )
    counts_pdf = hourly_counts.unstack(fill_value=0).loc[
        lambda pdf: pdf.sum(axis=1) >= 20
    ]
    rows = collect_sorted(queries.station_usage_clusters(spark, data_dir))
    assert [row[:2] for row in rows] == list(counts_pdf.sum(axis=1).items())
    if not rows:
        return
    profiles = counts_pdf.div(counts_pdf.sum(axis=1), axis=0).to_numpy()
    assignments, distances = (
        np.array([row[index] for row in rows]) for index in (2, 3)
    )
    cluster_ids = np.unique(assignments)
    assert list(cluster_ids) == [
        counts_pdf.index[assignments == cluster_id].min() for cluster_id in cluster_ids
    ]
    centroids = np.array(
        [profiles[assignments == cluster_id].mean(0) for cluster_id in cluster_ids]
    )
    centroid_distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assert len(cluster_ids) == 4 and distances == pytest.approx(
        centroid_distances.min(1)
    )
    if data_dir == sample_dir:
        assert (distances**2).sum() <= 0.62 * ((profiles - profiles.mean(0)) ** 2).sum()


def test_cluster_count_is_capped_by_distinct_profiles(spark):
    rows = (
        [make_trip(1)] * 20
        + [make_trip(2)] * 40
        + [make_trip(3, hour=18)] * 20
        + [make_trip(4)] * 19
    )
    clustered_df = station_usage_clusters(trips(spark, rows))
    assert collect_sorted(clustered_df) == [
        (1, 20, 1, 0.0),
        (2, 40, 1, 0.0),
        (3, 20, 3, 0.0),
    ]


def test_every_trip_gets_an_anomaly_score(spark, data_dir, sample_dir):
    scored_pdf = collect_scored_trips(
        queries.trip_anomaly_scores(spark, data_dir), data_dir, "true"
    )
    assert (
        np.isfinite(scored_pdf.anomaly_score).all()
        and (scored_pdf.anomaly_score >= 0).all()
    )
    if data_dir == sample_dir:
        is_out_of_range = ~scored_pdf.travel_seconds.between(1, 86_400)
        assert (
            scored_pdf.reason[is_out_of_range].notna().all()
            and scored_pdf.reason.notna().mean() < 0.1
        )


def test_injected_anomalies_are_flagged_with_expected_reasons(spark):
    normal_rows = [
        make_trip(seconds=500 + n % 200, rider=f"rider {n}") for n in range(30_000)
    ]
    anomalous_rows = [
        make_trip(seconds=20, rider="too_short"),
        make_trip(seconds=5000, rider="too_long"),
        make_trip(age=99, rider="odd_record"),
        *[make_trip(rider="heavy_use")] * 40,
        *[make_trip(rider="heavy_use", day="2019-03-05")] * 2,
    ]
    station_rows = [
        {"station_id": id_, "east_m": 30 * id_, "north_m": 0} for id_ in (10, 64)
    ]
    scored_df = score_anomalies(
        trips(spark, normal_rows + anomalous_rows),
        table(spark, "stations", station_rows),
    )
    flagged_rows = collect_sorted(
        scored_df.where("reason IS NOT NULL").select("user_day_code", "reason")
    )
    assert flagged_rows == sorted((row["user_day_code"],) * 2 for row in anomalous_rows)


def test_anomaly_scoring_scans_four_times_and_does_not_materialize_single_trip_days(
    spark, monkeypatch
):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    materialized_dfs = []
    original_materialize = anomalies.materialize
    monkeypatch.setattr(
        anomalies,
        "materialize",
        lambda df: materialized_dfs.append(df) or original_materialize(df),
    )
    rows = [make_trip(rider=f"rider {n}") for n in range(500)] + [
        make_trip(rider="busy")
    ] * 3
    trips_df = trips(spark, rows).coalesce(1)
    stations_df = table(spark, "stations", [])
    scored_df = score_anomalies(
        trips_df.mapInArrow(count_rows, trips_df.schema), stations_df
    )
    assert (len(scored_df.collect()), rows_read.value) == (len(rows), 4 * len(rows))
    assert max(df.count() for df in materialized_dfs) <= 3


def test_calibration_raises_on_non_convergence(spark, monkeypatch):
    columns = "id % 2 * 8.0D - 4 AS margin", "id % 8 IN (0, 1, 3, 5) AS yes"
    df = spark.range(1000).selectExpr(*columns)
    probability = calibrate_probability(df, F.col("margin"), F.col("yes"))
    assert collect_sorted(df.select(F.round(probability, 2)).distinct()) == [
        (0.25,),
        (0.75,),
    ]
    monkeypatch.setattr("spokewise.models.logistic.MAX_STEPS", 1)
    with pytest.raises(RuntimeError, match="did not converge"):
        calibrate_probability(df, F.col("margin"), F.col("yes"))


def test_clustering_raises_on_non_convergence(spark, sample_dir, monkeypatch):
    monkeypatch.setattr("spokewise.models.clusters._MAX_ITERATIONS", 1)
    with pytest.raises(RuntimeError, match="did not converge"):
        queries.station_usage_clusters(spark, sample_dir)


def test_top_anomaly_scores_meet_precision_threshold_on_inspected_trips(
    spark, sample_dir
):
    archived_df, inspected_df, stations_df = (
        spark.read.parquet(f"{sample_dir}/{name}.parquet")
        for name in ("trips", "inspected_trips", "stations")
    )
    combined_df = filter_valid_trips(
        inspected_df.unionByName(archived_df, allowMissingColumns=True)
    )
    scored_df = score_anomalies(combined_df, stations_df).where("finding IS NOT NULL")
    ranked_rows = collect_sorted(
        scored_df.select(-F.col("anomaly_score"), F.col("finding") != "sound")
    )
    fault_count = sum(is_fault for _, is_fault in ranked_rows)
    assert (
        sum(is_fault for _, is_fault in ranked_rows[:fault_count]) > 0.65 * fault_count
    )

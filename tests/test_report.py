"""Tests for the report and its charts against manually calculated results."""

from collections import defaultdict

import pytest

from spokewise.domains import DEFAULT_STATIONS
from spokewise.operators.scope import scope_trips
from spokewise.operators.stations import top_station
from spokewise.operators.usage import trip_shares
from spokewise.plans.charts import run_charts
from spokewise.plans.report import build_report, files_table, run_report
from spokewise.plans.requests import run_requested_reports
from spokewise.plans.summary import ReportSettings
from spokewise.storage.table import StoredTable
from tests.builders import (
    MALFORMED_LINE,
    EDGE_TRIPS,
    line,
    table,
    make_trip,
    trips,
    write_files,
)
from tests.compare import collect_sorted

NO_TOP_STATION = (None, 0)
EXPECTED_MONTHLY_TRIPS = dict.fromkeys(range(1, 13), 0) | {3: 6, 6: 2, 9: 2}
EXPECTED_TOP_STATIONS = {
    "top_origin_by_weekday": [
        (64, 2),
        (65, 1),
        (80, 1),
        (91, 1),
        (91, 1),
        (70, 1),
        (65, 1),
    ],
    "top_destination_by_weekday": [
        (20, 2),
        (30, 2),
        (80, 1),
        (10, 1),
        (40, 1),
        (40, 1),
        (50, 1),
    ],
    "top_origin_by_user_type": [(80, 1), (91, 3), (65, 1), (70, 1)],
    "top_destination_by_user_type": [(80, 1), (10, 2), (30, 2), (40, 1)],
    "top_origin_by_age": [
        (65, 1),
        NO_TOP_STATION,
        NO_TOP_STATION,
        (80, 1),
        (64, 2),
        (91, 2),
        (65, 1),
    ],
    "top_destination_by_age": [
        (30, 2),
        NO_TOP_STATION,
        NO_TOP_STATION,
        (80, 1),
        (10, 2),
        (40, 2),
        (50, 1),
    ],
}
EXPECTED = {
    name: dict(enumerate(top_stations))
    for name, top_stations in EXPECTED_TOP_STATIONS.items()
} | {
    "trips_by_age": {0: 2, 3: 1, 4: 3, 5: 3, 6: 1},
    "trips_by_user_type": {0: 1, 1: 6, 2: 2, 3: 1},
    "trips_by_month": EXPECTED_MONTHLY_TRIPS,
    "mean_duration_by_age": {0: 1500, 3: 60, 4: 440, 5: 1660, 6: 720},
    "mean_duration_by_user_type": {0: 60, 1: 570, 2: 1500, 3: 3600},
}


def collect_by_analysis(report_df):
    results = defaultdict(dict)
    for row in report_df.collect():
        values_by_prefix = {
            "top": (row.station, row.trips),
            "trips": row.trips,
            "mean": row.mean_seconds,
        }
        assert row.code not in results[row.analysis]
        results[row.analysis][row.code] = values_by_prefix[
            row.analysis.partition("_")[0]
        ]
    return dict(results)


@pytest.fixture
def folder(tmp_path):
    lines = [line(row) for row in EDGE_TRIPS]
    return write_files(
        tmp_path / "in", {"a.json": lines[:5], "b.json": lines[5:], "c.txt": lines}
    )


@pytest.mark.parametrize("file_format", ["parquet", "csv", "json"])
def test_all_analyses_round_trip_through_each_format(
    spark, folder, tmp_path, file_format
):
    output = str(tmp_path / "out")
    settings = ReportSettings(monthly=True)
    assert (
        collect_by_analysis(
            run_report(spark, folder, output, settings, True, file_format)
        )
        == EXPECTED
    )
    files_df = files_table(spark, output, file_format).read().select("file_path")
    assert collect_sorted(files_df) == [("a.json",), ("b.json",)]


def test_rerun_overwrites_report_only_on_success(spark, folder, tmp_path):
    output = str(tmp_path / "out")
    initial_report = collect_by_analysis(run_report(spark, folder, output))
    write_files(
        tmp_path / "in", {"d.json": [line(make_trip(user_type=7)), MALFORMED_LINE]}
    )
    with pytest.raises(Exception, match="Invalid trip line"):
        run_report(spark, folder, output, strict=True)
    assert (
        collect_by_analysis(StoredTable.open(spark, f"{output}/report").read())
        == initial_report
    )
    assert files_table(spark, output).read().count() == 2
    updated_report = collect_by_analysis(run_report(spark, folder, output))
    assert updated_report["trips_by_user_type"] == EXPECTED["trips_by_user_type"] | {
        7: 1
    }


def test_min_stations_does_not_apply_to_weekday_analyses(spark):
    trips_df = trips(spark, EDGE_TRIPS)
    actual = collect_by_analysis(build_report(trips_df, ReportSettings(min_stations=2)))
    expected_by_age = [
        (65, 1),
        NO_TOP_STATION,
        NO_TOP_STATION,
        NO_TOP_STATION,
        (64, 2),
        (91, 2),
        NO_TOP_STATION,
    ]
    assert actual["top_origin_by_age"] == dict(enumerate(expected_by_age))
    assert actual["top_origin_by_weekday"] == EXPECTED["top_origin_by_weekday"]
    top_station_df = top_station(
        scope_trips(trips_df, DEFAULT_STATIONS), "age_range", "origin", 2
    )
    assert [row[1:] for row in collect_sorted(top_station_df)] == expected_by_age


def test_assumed_year_shifts_weekdays_and_drops_leap_days(spark):
    friday_and_leap_day_df = trips(
        spark, [make_trip(day="2019-03-01"), make_trip(day="2020-02-29")]
    )
    actual = collect_by_analysis(
        build_report(friday_and_leap_day_df, ReportSettings(assumed_year=2017))
    )
    assert actual["top_origin_by_weekday"] == dict.fromkeys(
        range(7), NO_TOP_STATION
    ) | {2: (64, 1)}


@pytest.mark.parametrize(
    ("months", "monthly", "shown"),
    [(12, None, True), (11, None, False), (12, False, False)],
)
def test_monthly_totals_are_included_based_on_unfiltered_input(
    spark, months, monthly, shown
):
    out_of_scope_rows = [
        make_trip(start=1, day=f"{2019 + m % 2}-{m:02d}-01")
        for m in range(1, months + 1)
    ]
    settings = ReportSettings(season="Invierno", monthly=monthly)
    actual = collect_by_analysis(
        build_report(trips(spark, [*out_of_scope_rows, make_trip()]), settings)
    )
    assert actual.get("trips_by_month") == (
        dict.fromkeys(EXPECTED_MONTHLY_TRIPS, 0) | {3: 1} if shown else None
    )


def test_report_on_empty_input_lists_every_code(spark, tmp_path):
    actual = collect_by_analysis(
        run_report(spark, write_files(tmp_path / "in", {}), str(tmp_path / "out"))
    )
    assert actual == {
        name: dict.fromkeys(EXPECTED[name], NO_TOP_STATION)
        for name in EXPECTED_TOP_STATIONS
    }


@pytest.mark.parametrize(
    "bad", [{"season": ""}, {"min_stations": 0}, {"assumed_year": 0}]
)
def test_invalid_settings_are_rejected(bad):
    with pytest.raises(ValueError):
        ReportSettings(**bad)


def test_chart_series_are_computed_and_partitioned_by_chart(spark, folder, tmp_path):
    series = defaultdict(dict)
    charts_df = run_charts(
        spark, folder, str(tmp_path), ReportSettings(monthly=True), True, "csv"
    )
    for chart, code, value in charts_df.collect():
        series[chart][code] = value
    assert series == {
        "age_trips": {0: 2, 1: 0, 2: 0, 3: 1, 4: 3, 5: 3, 6: 1},
        "age_share": {0: 20, 1: 0, 2: 0, 3: 10, 4: 30, 5: 30, 6: 10},
        "age_duration": EXPECTED["mean_duration_by_age"],
        "user_type_trips": {1: 6, 2: 2, 3: 1},
        "user_type_share": pytest.approx({1: 600 / 9, 2: 200 / 9, 3: 100 / 9}),
        "user_type_duration": {1: 570, 2: 1500, 3: 3600},
        "month_trips": EXPECTED_MONTHLY_TRIPS,
    }
    assert len(list(tmp_path.glob("charts/version=*/chart=*"))) == 7


def test_trip_shares_support_custom_codes(spark):
    shares_df = trip_shares(trips(spark, EDGE_TRIPS), "user_type", codes=[0, 2, 9])
    assert collect_sorted(shares_df) == [(0, 1, 25.0), (2, 3, 75.0), (9, 0, 0.0)]


def test_valid_request_matches_standalone_report_and_invalid_request_is_rejected(
    spark, tmp_path
):
    district_stations = [
        {"district": name, "station_id": id_}
        for id_ in DEFAULT_STATIONS
        for name in "AAB"
    ]
    requests = [
        {"request_id": 1, "district": "A", "monthly": True},
        {"request_id": 2, "district": "B", "season": "Spring"},
    ]
    reports_df = run_requested_reports(
        trips(spark, EDGE_TRIPS),
        table(spark, "district_stations", district_stations),
        table(spark, "report_requests", requests),
        str(tmp_path),
    )
    assert collect_by_analysis(reports_df.filter("request_id = 1")) == EXPECTED
    assert collect_sorted(reports_df.filter("request_id = 2")) == [
        (2, "refused", 0, None, None, None, None)
    ]
    assert len(list(tmp_path.glob("reports/version=*/request_id=*"))) == 2

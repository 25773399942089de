"""Boundary tests for each analysis, using small inputs and hand-computed expected results."""

import random
from datetime import date, datetime, timedelta

import pytest

from spokewise.catalogue import QUERIES
from tests.builders import (
    MALFORMED_LINE,
    make_file_rows,
    line,
    make_message,
    make_trip,
    write_tables,
)
from tests.compare import collect_sorted

parse_ts = datetime.fromisoformat


@pytest.fixture
def answer(spark, tmp_path):
    """Run a catalogue query on the given tables and collect the selected columns (default: all)."""

    def run_query(query_name, *columns, **tables):
        result = QUERIES[query_name](spark, write_tables(tmp_path, **tables))
        return collect_sorted(result.select(*columns or "*"))

    return run_query


def day(offset):
    """Return the date `offset` days after Monday, 4 March 2019."""
    return date(2019, 3, 4) + timedelta(offset)


def test_labels_are_null_for_undocumented_codes(answer):
    rows = [
        make_trip(user_type=user_type, age=age)
        for user_type, age in [(-1, 0), (0, -1), (3, 7), (4, 6)]
    ]
    assert answer(
        "label_trips", "user_type", "user_type_label", "age_label", trips=rows
    ) == [
        (-1, None, "undetermined"),
        (0, "undetermined", None),
        (3, "company staff", None),
        (4, None, "66 and over"),
    ]


def test_station_counts_include_duplicates_and_unknown_codes(answer):
    rows = [
        *[make_trip(1, 2, day(6), user_type=9)] * 2,
        make_trip(1, 1, day(7), user_type=9),
        make_trip(age=None),
    ]
    assert answer("station_counts", trips=rows) == [
        ("age_range", 4, "destination", 1, 1),
        ("age_range", 4, "destination", 2, 2),
        ("age_range", 4, "origin", 1, 3),
        ("user_type", 9, "destination", 1, 1),
        ("user_type", 9, "destination", 2, 2),
        ("user_type", 9, "origin", 1, 3),
        ("weekday", 0, "destination", 1, 1),
        ("weekday", 0, "origin", 1, 1),
        ("weekday", 6, "destination", 2, 2),
        ("weekday", 6, "origin", 1, 2),
    ]


def test_source_files_account_for_every_line(answer):
    lines = [line(make_trip(day=day(9))), line(), " \t", MALFORMED_LINE]
    lines.append(line(make_trip(day=day(99)), ageRange=None))
    files = {"_a.json": lines, "b.json": [""], "c.JSON": lines, "old/a.json": lines}
    rows = [
        row
        for name, file_lines in files.items()
        for row in make_file_rows(name, file_lines)
    ]
    assert answer("source_files", trip_lines=rows) == [
        ("_a.json", True, 2, 1, 2, day(0), day(9)),
        ("b.json", True, 0, 1, 0, None, None),
        ("c.JSON", False, *[None] * 5),
        ("old/a.json", False, *[None] * 5),
    ]


def test_return_trip_requires_same_rider_same_day_and_later_hour(answer):
    rows = [make_trip(1, 2, hour=hour) for hour in (0, 8, 9, 24)]
    rows += [make_trip(2, 1, hour=hour) for hour in (9, 23)]
    rows += [
        make_trip(3, 4),
        make_trip(4, 3),
        make_trip(4, 3, hour=9, rider="A"),
        make_trip(4, 3, day(1), hour=9),
    ]
    assert answer(
        "return_trips", trips=[*rows, make_trip(5, 5), make_trip(5, 5, hour=9)]
    ) == [
        (1, 2, 3, 3, (9 + 1 + 14) / 3),
        (2, 1, 2, 0, None),
        (3, 4, 1, 0, None),
        (4, 3, 3, 0, None),
    ]


def test_return_trips_count_duplicates_and_empty_codes_but_skip_incomplete_trips(
    answer,
):
    outbound = make_trip(-1, 2**62, rider="")
    inbound = make_trip(2**62, -1, rider="", hour=12)
    earlier_inbound = make_trip(2**62, -1, rider="", hour=9)
    rows = [
        outbound,
        outbound,
        make_trip(-1, 2**62, rider="", hour=11),
        inbound,
        inbound,
    ]
    rows += [
        row | {column: None} for row in (outbound, earlier_inbound) for column in row
    ]
    rows += [
        earlier_inbound | {"unplug_time": time}
        for time in ("", "2019-03-04", "2019-02-30T09")
    ]
    assert answer("return_trips", trips=rows) == [
        (-1, 2**62, 3, 3, (4 + 4 + 1) / 3),
        (2**62, -1, 2, 0, None),
    ]


def test_bike_in_use_interval_excludes_return_time(answer):
    rides = [
        ("08:10", 600),
        ("08:20", 1),
        ("08:50", 601),
        ("08:59:59", 1),
        ("11:59", 60),
    ]
    rides += [("08:10", seconds) for seconds in (0, None, 604_801)]
    rows = [
        make_message(n, n, f"2020-12-14 {time}", seconds=s)
        for n, (time, s) in enumerate(rides)
    ]
    rows.append(make_message(99, 99, "2021-01-01", seconds=604_800))
    peaks = answer("peak_bikes_in_use", trip_feed=rows)
    assert len(peaks) == 3 + 7 * 24
    assert peaks[:3] == [
        (parse_ts("2020-12-14 08:00"), 2, parse_ts("2020-12-14 08:59:59")),
        (parse_ts("2020-12-14 09:00"), 1, parse_ts("2020-12-14 09:00")),
        (parse_ts("2020-12-14 11:00"), 1, parse_ts("2020-12-14 11:59")),
    ]


def test_rebalancing_counts_departures_regardless_of_duration(answer):
    durations = [600, 0, None, -5, 8 * 86_400, 2**62]
    rows = [
        make_message(n, n, "2020-12-14 08:00", seconds=s)
        for n, s in enumerate(durations)
    ]
    stations = [{"station_id": 64, "docks": 5}, {"station_id": 10, "docks": 2}]
    rows.append(make_message(9, 9, None))
    assert answer("rebalancing_needs", trip_feed=rows, stations=stations) == [
        (10, date(2020, 12, 14), 0, 2, 2, False),
        (10, date(2020, 12, 22), 0, 1, 2, False),
        (64, date(2020, 12, 14), 6, 0, 5, True),
    ]


def test_unusual_day_requires_history_five_trips_and_three_times_baseline(answer):
    counts = {
        (1, 0): 16,
        (1, 56): 6,
        (2, 49): 17,
        (2, 56): 6,
        (3, 55): 9,
        (4, 56): 4,
        (5, 0): 99,
    }
    counts |= {(5, 63): 5}
    rows = [
        make_trip(station, day=day(offset))
        for (station, offset), n in counts.items()
        for _ in range(n)
    ]
    unusual_days = answer("unusual_station_days", trips=rows)
    assert unusual_days == [(1, day(56), 6, 2.0), (5, day(63), 5, 0.0)]


def test_idle_period_requires_seven_days_without_departures_or_arrivals(answer):
    rows = [make_trip(1, 2, day(0)), make_trip(3, 2, day(7)), make_trip(1, 2, day(8))]
    assert answer("station_idle_spells", trips=rows) == [(1, day(1), day(7), 7)]


def test_percentiles_use_nearest_rank(answer):
    rows = [make_trip(seconds=seconds, age=1) for seconds in (-5, 0, 30, 10**9)]
    rows += [make_trip(seconds=seconds, age=9) for seconds in range(1, 102)]
    assert answer("duration_percentiles", trips=rows) == [
        (1, 1, 4, -5, 0, 30, 10**9),
        (1, 9, 101, 26, 51, 76, 100),
    ]


def test_cleaning_stages_filter_cumulatively(answer):
    rows = [make_trip(seconds=seconds) for seconds in (59, 60, 60, 7200, 7201)]
    rows += [
        make_trip(seconds=60, rider="A"),
        make_trip(5, 5, seconds=100),
        make_trip(user_type=3, seconds=300),
    ]
    assert answer("cleaning_impact", "stage", "trips", "mean_seconds", trips=rows) == [
        (0, 8, 15_040 / 8),
        (1, 7, 14_980 / 7),
        (2, 6, 14_880 / 6),
        (3, 5, 14_580 / 5),
        (4, 3, 7320 / 3),
    ]


def test_reissue_changes_compare_parsed_trips_including_duplicates(answer):
    equivalent = line(make_trip(hour=20), idunplug_station="64", note=1)
    changed = line(travel_time=601)
    originals = make_file_rows("a.json", [line()] * 3 + [changed]) + make_file_rows(
        "b.json", [line()]
    )
    reissues = make_file_rows("a.json", [changed] * 9, "2021-01-01")
    reissues += make_file_rows(
        "a.json", [equivalent, changed, changed, MALFORMED_LINE], "2021-01-02"
    )
    reissues += make_file_rows("b.json", [""], "2021-01-01") + make_file_rows(
        "c.json", [changed], "2021-01-01"
    )
    reissues += make_file_rows("d.json.tmp", [changed], "2021-01-01")
    assert answer("reissue_changes", trip_lines=originals, reissued_lines=reissues) == [
        ("a.json", 2, 2, 1),
        ("b.json", 0, 1, 0),
        ("c.json", 0, 0, 1),
    ]


def test_district_list_audit_reports_each_issue_type(answer):
    entries = [("A", 1), ("A", 2), ("A", 2), ("A", 3), ("B", 3), ("B", 9), ("B", None)]
    entries += [("C", 4), ("c ", 5)]
    district_rows = [
        {"district": district, "station_id": station} for district, station in entries
    ]
    tables = {
        "district_stations": district_rows,
        "stations": [{"station_id": n} for n in range(1, 7)],
    }
    assert answer(
        "district_list_audit",
        trips=[make_trip(1), make_trip(3), make_trip(6), make_trip(6)],
        **tables,
    ) == [
        ("incomplete", "B", None, 0),
        ("repeated", "A", 2, 0),
        ("respelt", "C", 4, 0),
        ("respelt", "c ", 5, 0),
        ("shared", "A", 3, 1),
        ("shared", "B", 3, 1),
        ("unlisted", None, 6, 2),
        ("unregistered", "B", 9, 0),
    ]


@pytest.mark.parametrize("per_day", [30, 300])
def test_monthly_coverage_distinguishes_missing_data_from_low_volume(answer, per_day):
    def logged_fraction(trip_date):
        is_missing = trip_date.month == 5 or (
            trip_date.month == 10 and trip_date.day > 15
        )
        return 0.01 if is_missing else 0.35 if trip_date.month == 8 else 1

    rng = random.Random(0)
    days = [date(2019, 1, 1) + timedelta(n) for n in range(365)]
    rows = [
        make_trip(day=d)
        for d in days
        for _ in range(per_day)
        if rng.random() < logged_fraction(d)
    ]
    months = answer("monthly_coverage", "month", "incomplete", trips=rows)
    assert len(months) == 12
    assert [month.month for month, incomplete in months if incomplete] == [5, 10]


def test_closure_diversion_uses_28_day_baseline_and_500_metre_radius(answer):
    coordinates = {1: (0, 0), 2: (-300, 400), 3: (0, 501), 4: (0, None), 5: (0, 0)}
    stations = [
        {"station_id": n, "east_m": x, "north_m": y}
        for n, (x, y) in coordinates.items()
    ]
    rows = [make_trip(1, 1, day(d)) for d in (-1, 7)] + [
        make_trip(2, 2, day(d)) for d in range(-29, 8)
    ]
    rows += [make_trip(2, 2, day(6))] * 3 + [make_trip(3, 3, day(0))] * 48
    assert answer("closure_diversion", trips=rows, stations=stations) == [
        (1, day(0), day(6), 2, 500.0, 28, 10, 28 * 58 / 29, 10 / 56),
        (1, day(0), day(6), 5, 0.0, 0, 0, 0.0, None),
    ]


def test_van_moves_do_not_greedily_match_nearest_pair(answer):
    stations = [{"station_id": x, "east_m": x, "north_m": 0} for x in (0, 20, 30, 50)]
    rows = [*[make_trip(50, 0)] * 2, *[make_trip(20, 30)] * 2, make_trip(0, 99)]
    rows += [make_trip(0, 20, day(1)), make_trip(20, 0, day(1))]
    assert answer("overnight_van_moves", trips=rows, stations=stations) == [
        (day(0), 0, 20, 2, 20.0),
        (day(0), 30, 50, 2, 20.0),
    ]

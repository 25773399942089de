"""Tests for streaming jobs with restarts between batches and out-of-order messages."""

import random
from datetime import date, datetime, timedelta
from itertools import count, product

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from spokewise.sources.feed import read_feed_stream
from spokewise.sources.folder import read_lines_stream
from spokewise.storage.table import StoredTable
from spokewise.streaming import delays, onward, records, sessions, stations, usage
from spokewise.streaming.history import filter_history_by_keys
from tests.builders import (
    MALFORMED_LINE,
    make_arrow_table,
    line,
    make_message,
    table,
    make_trip,
    write_files,
)
from tests.compare import executed_operators, collect_sorted

parse_ts = datetime.fromisoformat


@pytest.fixture
def run(spark, tmp_path):
    """Write messages to the feed, restart the job from its checkpoint, and process the backlog."""
    feed_dir, file_ids = tmp_path / "feed", count()
    feed_dir.mkdir()

    def write_and_run(build_job, messages, *args):
        if messages:
            pq.write_table(
                make_arrow_table("trip_feed", messages),
                feed_dir / f"{next(file_ids)}.parquet",
            )
        return collect_sorted(
            build_job(
                read_feed_stream(spark, str(feed_dir)), str(tmp_path), *args
            ).catch_up()
        )

    return write_and_run


def test_usage_totals_count_failed_batch_exactly_once(run, stop_before_publishing):
    assert run(usage.usage_totals, []) == []
    run(
        usage.usage_totals,
        [make_message(1, 1, None, seconds=60), make_message(2, 2, None, age=None)],
    )
    stop_before_publishing("usage_totals")
    with pytest.raises(StreamingQueryException):
        run(usage.usage_totals, [make_message(3, 1, None, seconds=180, age=99)])
    assert run(usage.usage_totals, []) == [
        ("age_range", 4, 1, 60.0, 1.0),
        ("age_range", 99, 1, 180.0, 3.0),
        ("user_type", 1, 2, 120.0, 2.0),
    ]


def test_late_message_updates_all_four_sliding_windows(run):
    run(usage.sliding_duration, [make_message(1, 1, "2021-01-01 00:15", seconds=100)])
    assert run(
        usage.sliding_duration, [make_message(2, 2, "2021-01-01 00:14:59", seconds=300)]
    ) == [
        (parse_ts("2020-12-31 23:15"), 1, 1, 300.0),
        (parse_ts("2020-12-31 23:30"), 1, 2, 200.0),
        (parse_ts("2020-12-31 23:45"), 1, 2, 200.0),
        (parse_ts("2021-01-01 00:00"), 1, 2, 200.0),
        (parse_ts("2021-01-01 00:15"), 1, 1, 100.0),
    ]


def test_resent_record_is_deduplicated_per_station_and_hour(
    run, stop_before_publishing
):
    run(stations.hourly_departures, [make_message(1, 1, "2020-12-14 08:10")])
    resent = [
        make_message(2, 1, "2020-12-14 08:50"),
        make_message(3, 1, "2020-12-14 09:00"),
    ]
    stop_before_publishing("hourly_departures")
    with pytest.raises(StreamingQueryException):
        run(
            stations.hourly_departures,
            [*resent, make_message(4, 2, "2020-12-14 08:00")],
        )
    assert run(stations.hourly_departures, []) == [
        (64, parse_ts("2020-12-14 08:00"), 2),
        (64, parse_ts("2020-12-14 09:00"), 1),
    ]


def test_batch_rewrites_only_affected_day_partitions(run, tmp_path):
    first_batch = [
        make_message(1, 1, "2020-12-14 08:00"),
        make_message(2, 2, "2020-12-15 08:00"),
    ]
    run(stations.hourly_departures, first_batch)
    assert (
        len(run(stations.hourly_departures, [make_message(3, 3, "2020-12-15 09:00")]))
        == 3
    )
    assert {path.name for path in tmp_path.glob("*/version=00000002-*/day=*")} == {
        "day=2020-12-15"
    }


@pytest.mark.parametrize(
    ("build", "id_range"),
    [
        (records.upsert_trips, 2000),
        (records.upsert_trips, 2**27),
        (records.station_balance, 2000),
        (records.station_balance, 2**27),
        (stations.hourly_departures, 2000),
        (sessions.rider_sessions, 2000),
        (onward.onward_trips, 2000),
    ],
)
def test_single_message_writes_few_rows_regardless_of_history_size(
    run, tmp_path, build, id_range
):
    def count_stored_rows():
        files = tmp_path.glob("*/version=*/**/*.parquet")
        return sum(pq.read_metadata(path).num_rows for path in files)

    def make_indexed_message(index, record_id):
        departed = f"2020-12-14 {index // 2 % 24:02d}:{index % 2 * 15:02d}"
        return make_message(
            index, record_id, departed, start=10, rider=f"rider {index // 2}"
        )

    record_ids = random.Random(0).sample(range(id_range), 2000)
    initial_result = run(
        build, [make_indexed_message(*args) for args in enumerate(record_ids)]
    )
    initial_row_count = count_stored_rows()
    assert len(
        run(build, [make_indexed_message(0, record_ids[0]) | {"message_id": 9999}])
    ) == len(initial_result)
    assert count_stored_rows() - initial_row_count <= 4


def test_history_is_filtered_by_batch_keys_without_shuffle(spark, tmp_path):
    history = StoredTable(
        spark, str(tmp_path), "slot bigint, rider bigint, day bigint", "day"
    )
    df = spark.range(5000).selectExpr(
        "id % 10 AS slot", "id % 500 AS rider", "id % 2 AS day"
    )
    history.append(df)
    filtered_df = filter_history_by_keys(
        history, df.filter("id = 7"), ["slot", "rider"]
    )
    operators = executed_operators(filtered_df)
    assert collect_sorted(filtered_df) == [(7, 7, 1)] * 10
    assert not [op for op in operators if op.startswith("Exchange")]
    assert all("day=1" in file for file in filtered_df.inputFiles())


def test_correction_is_not_reapplied_after_failure_between_table_writes(
    run, stop_before_publishing
):
    run(records.station_balance, [make_message(1, 1, None, start=1, end=2)])
    stop_before_publishing("balance_records")
    with pytest.raises(StreamingQueryException):
        run(records.station_balance, [make_message(2, 1, None, start=1, end=3)])
    assert run(records.station_balance, []) == [(1, 1, 0, -1), (3, 0, 1, 1)]
    assert (
        run(records.station_balance, [make_message(3, 1, None, start=None, end=None)])
        == []
    )


def test_district_daily_retains_stations_absent_from_batch(spark, run):
    district_rows = [{"district": "A", "station_id": station} for station in (1, 2, 2)]
    districts_df = table(spark, "district_stations", district_rows)
    day = "2020-12-14"
    run(
        stations.district_daily,
        [make_message(n, n, day, start=2) for n in (1, 2)],
        districts_df,
    )
    second_batch = [make_message(3, 3, day, start=1), make_message(4, 4, day, start=9)]
    assert run(stations.district_daily, second_batch, districts_df) == [
        ("(none)", date(2020, 12, 14), 1, 9, 1),
        ("A", date(2020, 12, 14), 3, 2, 2),
    ]


def test_upsert_replaces_record_only_with_newer_message(run):
    run(
        records.upsert_trips,
        [make_message(5, 1, "2020-12-14"), make_message(6, 2**40, "2020-12-14")],
    )
    second_batch = [
        make_message(7, 1, None, end=None),
        make_message(8, 2**40, None, received="2020-12-19"),
        make_message(9, None, None),
    ]
    received = parse_ts("2020-12-20 12:00")
    assert run(records.upsert_trips, second_batch) == [
        (1, 7, received, "a", 64, None, None, 600, 1, 4),
        (2**40, 6, received, "a", 64, 10, parse_ts("2020-12-14"), 600, 1, 4),
    ]


def test_corrected_record_is_retracted_once_after_failure(run, stop_before_publishing):
    first_batch = [
        make_message(1, 1, None, start=1, end=2),
        make_message(2, 2**30 - 1, None, start=1, end=None),
    ]
    assert run(records.station_balance, first_batch) == [(1, 2, 0, -2), (2, 0, 1, 1)]
    stop_before_publishing("balances")
    with pytest.raises(StreamingQueryException):
        run(records.station_balance, [make_message(3, 1, None, start=1, end=3)])
    assert run(records.station_balance, []) == [(1, 2, 0, -2), (3, 0, 1, 1)]


def test_late_trip_merges_two_sessions_across_midnight(run):
    times = ["2020-12-14 23:20", "2020-12-15 00:20", "2020-12-15 00:50:00.000001"]
    first_batch = [make_message(index, index, time) for index, time in enumerate(times)]
    assert len(run(sessions.rider_sessions, first_batch)) == 3
    late_batch = [make_message(7, 7, "2020-12-14 23:50"), make_message(8, 0, times[0])]
    assert run(sessions.rider_sessions, late_batch) == [
        ("a", parse_ts(times[0]), parse_ts(times[1]), 3),
        ("a", parse_ts(times[2]), parse_ts(times[2]), 1),
    ]


def test_onward_trips_match_across_batches_and_days(run):
    onward_candidates = [
        make_message(1, 2, "2020-12-15 00:05", start=10),
        make_message(2, 3, "2020-12-15 00:05:00.000001", start=10),
        make_message(3, 4, "2020-12-14 23:55", start=10, rider="A"),
        make_message(4, 5, "2020-12-14 23:55", start=10, end=11),
    ]
    assert run(onward.onward_trips, onward_candidates) == []
    assert run(onward.onward_trips, [make_message(5, 1, "2020-12-14 23:45")]) == [
        (1, 2, 600),
        (1, 5, 0),
    ]
    corrected = [
        make_message(6, 2, "2020-12-14 23:56:30.9", start=10),
        make_message(7, 6, "2020-12-14 23:45", seconds=2**62),
    ]
    assert run(onward.onward_trips, corrected) == [(1, 2, 90), (1, 5, 0)]


def test_many_identical_round_trips_avoid_quadratic_join(run):
    record_ids = range(100_000)
    round_trips = [
        make_message(n, n, "2020-12-14 08:00", start=10, seconds=60) for n in record_ids
    ]
    onward_trip = make_message(-1, -1, "2020-12-14 08:02", start=10)
    assert run(onward.onward_trips, [*round_trips, onward_trip]) == [
        (n, -1, 60) for n in record_ids
    ]


def test_only_candidate_visits_are_scanned_and_joined(run, monkeypatch):
    original_append = StoredTable.append
    scanned_row_counts = []
    operators = []

    def spy_append(stored_table, df):
        if stored_table.path.endswith("onward_pairs"):
            scanned_row_counts.extend(
                pq.read_metadata(file).num_rows for file in df.inputFiles()
            )
            operators.extend(op.split()[0] for op in executed_operators(df))
        return original_append(stored_table, df)

    monkeypatch.setattr(StoredTable, "append", spy_append)
    single_trips = [
        make_message(n, n, "2020-12-14 08:00", rider=f"rider {n}") for n in range(500)
    ]
    onward_trip = make_message(500, 500, "2020-12-14 08:12", start=10, rider="rider 7")
    assert run(onward.onward_trips, [*single_trips, onward_trip]) == [(7, 500, 120)]
    assert sum(scanned_row_counts) == 2
    assert operators.count("FileScan") == 2
    assert [op for op in operators if "Join" in op] == ["SortMergeJoin"]


@pytest.mark.parametrize("since", ["2020-12-14 23:40", "1969-12-31 23:40"])
def test_onward_trips_match_brute_force_on_edge_cases(run, since):
    rng = random.Random(since)
    microsecond = timedelta(microseconds=1)

    def make_random_message(message_id):
        departed = (
            parse_ts(since)
            + timedelta(minutes=rng.randrange(40))
            + rng.choice([0, 0, 1]) * microsecond
        )
        message = make_message(
            message_id,
            rng.randrange(200),
            departed.isoformat(),
            start=rng.choice([1, 2]),
            end=rng.choice([1, 2]),
            seconds=rng.choice([-60, 0, 60, 60, 600]),
            rider=rng.choice(["a", "A", ""]),
        )
        join_columns = "record_id user_day_code start_station end_station departed_at travel_seconds"
        return message | {
            name: None for name in join_columns.split() if rng.random() < 0.05
        }

    messages = [make_random_message(message_id) for message_id in range(300)]
    # This trip ends within the last second representable as a 64-bit microsecond timestamp.
    messages.append(make_message(300, 300, "1970-01-01", end=1, seconds=2**63 // 10**6))
    min_gaps = {}
    for first, second in product(messages, repeat=2):
        pair = first["record_id"], second["record_id"]
        join_key = first["user_day_code"], first["end_station"]
        times = first["departed_at"], first["travel_seconds"], second["departed_at"]
        if (
            None in (*pair, *join_key, *times)
            or pair[0] == pair[1]
            or first["travel_seconds"] <= 0
        ):
            continue
        gap_micros = (times[2] - times[0]) // microsecond - times[1] * 10**6
        if (
            join_key == (second["user_day_code"], second["start_station"])
            and 0 <= gap_micros <= 600 * 10**6
        ):
            min_gaps[pair] = min(min_gaps.get(pair, 600), gap_micros // 10**6)
    run(onward.onward_trips, messages[:200] * 2)
    expected = sorted((*pair, gap) for pair, gap in min_gaps.items())
    assert run(onward.onward_trips, messages[150:]) == expected
    assert run(onward.onward_trips, [make_message(301, None, None)]) == expected


def test_onward_trips_recover_from_failure_between_table_writes(
    run, stop_before_publishing
):
    run(onward.onward_trips, [make_message(1, 1, "2020-12-14 08:00")])
    stop_before_publishing("onward_visits")
    with pytest.raises(StreamingQueryException):
        run(onward.onward_trips, [make_message(2, 2, "2020-12-14 08:11", start=10)])
    last_trip = make_message(3, 3, "2020-12-14 08:23", start=10)
    assert run(onward.onward_trips, [last_trip]) == [(1, 2, 60), (2, 3, 120)]


def test_late_and_unusable_messages_are_quarantined_once(spark, run, tmp_path):
    departures = ["11:50:00.5", "11:50", "10:50", "10:49:59.5"]
    messages = [
        make_message(n, n, f"2020-12-20 {time}") for n, time in enumerate(departures)
    ]
    run(delays.late_messages, messages)
    day = date(2020, 12, 20)
    assert run(delays.late_messages, [make_message(9, 9, None)]) == [
        (day, "early", 1, -1),
        (day, "late", 1, 3600),
        (day, "on_time", 2, 3600),
        (day, "unusable", 1, None),
    ]
    quarantined_df = delays.read_quarantined_messages(spark, str(tmp_path)).select(
        "message_id", "status"
    )
    assert collect_sorted(quarantined_df) == [(3, "late"), (9, "unusable")]


def test_running_job_refreshes_top_stations_as_files_arrive(spark, tmp_path):
    lines = [line(make_trip(70, 5)), line(make_trip(1, 2)), MALFORMED_LINE]
    input_dir = write_files(tmp_path / "in", {"a.json": lines})
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    job = stations.top_stations(read_lines_stream(spark, input_dir), str(tmp_path))
    assert {row[2:] for row in collect_sorted(job.result())} == {(None, 0)}
    (query,) = job.start("1 second")
    try:
        query.processAllAvailable()
        monday_rows = collect_sorted(job.result().filter("trips > 0"))
        assert monday_rows == [("destination", 0, 5, 1), ("origin", 0, 70, 1)]
        write_files(tmp_path / "in", {"b.json.tmp": [line(make_trip(80, 5))] * 2})
        (tmp_path / "in" / "b.json.tmp").rename(tmp_path / "in" / "b.json")
        query.processAllAvailable()
    finally:
        query.stop()
    monday_rows = collect_sorted(job.catch_up().filter("trips > 0"))
    assert monday_rows == [("destination", 0, 5, 3), ("origin", 0, 80, 2)]
    assert job.result().count() == 14
    assert spark.conf.get("spark.sql.shuffle.partitions") == original_partitions

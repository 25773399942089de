"""Tests for load idempotency, failure recovery and out-of-order input."""

import os
from datetime import date

import pyarrow.parquet as pq
import pytest

from spokewise.plans import report
from spokewise.plans.charts import run_charts
from spokewise.plans.loads import (
    load_folder,
    load_new_files,
    load_valid_files,
    loaded_trips_table,
    quarantine_lines,
    validated_trips_table,
)
from spokewise.plans.reissues import VersionedTripsTable
from spokewise.plans.totals import MonthlyTotals
from spokewise.sources.folder import InputFiles, read_lines_stream
from spokewise.streaming.stations import top_stations
from tests.builders import (
    MALFORMED_LINE,
    make_file_rows,
    line,
    table,
    make_trip,
    write_files,
)
from tests.compare import collect_sorted

MARCH = line(make_trip(day="2019-03-31"))
APRIL = line(make_trip(day="2019-04-01", seconds=300))


def test_full_load_is_partitioned_by_month_and_idempotent(spark, tmp_path):
    folder = write_files(
        tmp_path / "in", {"201904.json": [MARCH, APRIL, APRIL, MALFORMED_LINE]}
    )
    for _ in range(2):
        loaded_df = load_folder(spark, folder, str(tmp_path))
    monthly_counts_df = loaded_df.groupBy("month").count()
    assert collect_sorted(monthly_counts_df) == [
        (date(2019, 3, 1), 1),
        (date(2019, 4, 1), 2),
    ]
    assert len(list(tmp_path.glob("trips/version=00000002-*/month=*"))) == 2
    with pytest.raises(Exception, match="Invalid trip line"):
        load_folder(spark, folder, str(tmp_path), strict=True)


def test_each_new_file_is_loaded_exactly_once(spark, tmp_path):
    def load():
        loaded_df = load_new_files(
            spark, str(tmp_path / "in"), str(tmp_path), files_per_batch=1
        )
        return collect_sorted(loaded_df.groupBy("file_path").count())

    write_files(tmp_path / "in", {})
    assert load() == []
    write_files(tmp_path / "in", {"a 1.json": [MARCH, MARCH], "old/a.json": [MARCH]})
    assert load() == [("a 1.json", 2)]
    write_files(tmp_path / "in", {"b.json": [APRIL, MALFORMED_LINE], "b.JSON": [APRIL]})
    # A newly copied file can retain a modification time from years ago.
    os.utime(tmp_path / "in" / "b.json", (10**9, 10**9))
    assert load() == load() == [("a 1.json", 2), ("b.json", 1)]


def test_invalid_file_is_not_partially_loaded(spark, tmp_path):
    rows = make_file_rows("good.json", [MARCH, "", MARCH])
    rows += make_file_rows("bad.json", [APRIL, "{}", MALFORMED_LINE])
    validation_df = load_valid_files(table(spark, "trip_lines", rows), str(tmp_path))
    assert collect_sorted(validation_df) == [
        ("bad.json", False, 2, 0),
        ("good.json", True, None, 2),
    ]
    published_df = validated_trips_table(spark, str(tmp_path)).read()
    assert collect_sorted(published_df.select("file_path")) == [("good.json",)] * 2


def test_latest_reissue_is_kept_despite_duplicate_and_out_of_order_delivery(
    spark, tmp_path
):
    trips_table = VersionedTripsTable(spark, str(tmp_path))
    latest = make_file_rows("a.json", [APRIL], "2021-02-01") + make_file_rows(
        "b.json", [""], "2021-02-01"
    )
    older = make_file_rows("a.json", [MARCH], "2021-01-01") + make_file_rows(
        "b.json", [MARCH], "2021-01-01"
    )
    originals = [
        row for name in "abc" for row in make_file_rows(f"{name}.json", [MARCH])
    ]
    for batch in (latest, older, latest):
        trips_table.apply(table(spark, "reissued_lines", batch))
    trips_table.load_originals(table(spark, "trip_lines", originals))
    current_df = trips_table.read().select("file_path", "travel_seconds")
    assert collect_sorted(current_df) == [("a.json", 300), ("c.json", 600)]


@pytest.mark.parametrize("stopped_table", ["issued_trips", "issue_times"])
def test_interrupted_reissue_completes_on_retry(
    spark, tmp_path, stop_before_publishing, stopped_table
):
    trips_table = VersionedTripsTable(spark, str(tmp_path))
    trips_table.load_originals(
        table(spark, "trip_lines", make_file_rows("a.json", [MARCH]))
    )
    reissue_df = table(
        spark, "reissued_lines", make_file_rows("a.json", [APRIL], "2021-01-01")
    )
    stop_before_publishing(stopped_table)
    with pytest.raises(InterruptedError):
        trips_table.apply(reissue_df)
    trips_table.apply(reissue_df)
    assert collect_sorted(trips_table.read().select("travel_seconds")) == [(300,)]


@pytest.mark.parametrize("stopped_table", ["counted_files", "totals"])
def test_totals_count_each_file_once(
    spark, tmp_path, stop_before_publishing, stopped_table
):
    totals = MonthlyTotals(spark, str(tmp_path))
    initial_rows = make_file_rows("a.json", [MARCH])
    late_line = line(make_trip(day="2020-03-01", seconds=100))
    overlapping_df = table(
        spark, "trip_lines", initial_rows + make_file_rows("b.json", [late_line, APRIL])
    )
    totals.merge(table(spark, "trip_lines", initial_rows))
    stop_before_publishing(stopped_table)
    with pytest.raises(InterruptedError):
        totals.merge(overlapping_df)
    totals.merge(overlapping_df)
    totals.merge(overlapping_df)
    assert collect_sorted(totals.read()) == [
        (3, 64, 1, 4, 2, 700, 350.0),
        (4, 64, 1, 4, 1, 300, 300.0),
    ]


def test_totals_do_not_reread_processed_files(spark, tmp_path):
    totals = MonthlyTotals(spark, str(tmp_path))
    folder = tmp_path / "in"
    totals.merge_files(InputFiles.of(spark, write_files(folder, {"a.json": [MARCH]})))
    all_files = InputFiles.of(spark, write_files(folder, {"_b.json": [APRIL]}))
    (folder / "a.json").unlink()
    for _ in range(2):
        totals.merge_files(all_files)
    assert collect_sorted(totals.read().select("month", "trips")) == [(3, 1), (4, 1)]


def test_validation_does_not_materialize_raw_text_of_valid_lines(
    spark, tmp_path, monkeypatch
):
    def read_scratch_rows():
        tables = map(pq.read_table, tmp_path.glob("shared/**/*.parquet"))
        return [row for scratch_table in tables for row in scratch_table.to_pylist()]

    monkeypatch.setattr(
        "spokewise.storage.scratch._shared_root", lambda _: f"{tmp_path}/shared"
    )
    files = {
        "a.json": [MARCH] * 500,
        "b.json": [*[APRIL] * 300, "", MALFORMED_LINE, APRIL],
    }
    lines = InputFiles.of(spark, write_files(tmp_path / "in", files)).placed_lines()
    rejected_df = quarantine_lines(lines, str(tmp_path))
    assert collect_sorted(rejected_df) == [("b.json", 302, MALFORMED_LINE, "not_json")]
    assert len(read_scratch_rows()) < 10
    validation_df = load_valid_files(lines, str(tmp_path))
    assert collect_sorted(validation_df) == [
        ("a.json", True, None, 500),
        ("b.json", False, 302, 0),
    ]
    assert "ageRange" not in str(read_scratch_rows())


def test_period_report_prunes_month_partitions(spark, tmp_path, monkeypatch):
    files = {
        "a.json": [MARCH, APRIL, line(make_trip(day="2020-03-01"))],
        "b.json": [MARCH],
    }
    load_folder(spark, write_files(tmp_path / "in", files), str(tmp_path))
    trips_table = loaded_trips_table(spark, str(tmp_path))
    original_build = report.build_report
    input_dfs = []
    monkeypatch.setattr(
        report,
        "build_report",
        lambda *args: input_dfs.append(args[0]) or original_build(*args),
    )
    months = [date(2019, 3, 9), date(1999, 1, 1)]
    march_df = report.run_period_report(trips_table, months, f"{tmp_path}/march")
    assert [file.split("/")[-2] for file in input_dfs[0].inputFiles()] == [
        "month=2019-03-01"
    ]
    march_folder = write_files(tmp_path / "alone", {"a.json": [MARCH, MARCH]})
    assert collect_sorted(march_df) == collect_sorted(
        report.run_report(spark, march_folder, f"{tmp_path}/other")
    )


def test_output_path_is_not_treated_as_glob(spark, tmp_path):
    folder = write_files(tmp_path / "in", {"a.json": [MARCH], "_b.json": [APRIL]})
    output = str(tmp_path / "out[1]{a}*")
    assert report.run_report(spark, folder, output).count() == 40
    assert run_charts(spark, folder, output).count() == 22
    assert load_folder(spark, folder, output).count() == 2
    assert load_new_files(spark, folder, output).count() == 2
    top_stations_df = top_stations(
        read_lines_stream(spark, folder, output=output), output
    ).catch_up()
    assert top_stations_df.filter("trips = 1").count() == 4

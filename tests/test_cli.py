"""End-to-end CLI tests, from argument parsing to printed output."""

import pyarrow.parquet as pq
import pytest

from spokewise.cli import main, month_list, station_list
from tests.builders import (
    MALFORMED_LINE,
    EDGE_TRIPS,
    make_arrow_table,
    line,
    make_message,
    write_files,
)


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Run a command with IN and OUT as folder placeholders; return stdout with spaces removed."""
    files = {
        "a.json": [line(row) for row in EDGE_TRIPS],
        "b.json": ["", MALFORMED_LINE],
    }
    folders = {"IN": write_files(tmp_path / "in", files), "OUT": str(tmp_path / "out")}

    def run_command(command):
        main([folders.get(arg, arg) for arg in command.split()])
        return capsys.readouterr().out.replace(" ", "")

    return run_command


@pytest.mark.parametrize(
    ("command", "printed"),
    [
        ("report IN OUT", "Takenin:a.json\nTakenin:b.json\n"),
        (
            "report IN OUT --stations 91-92",
            "|top_origin_by_weekday|5|92|1|NULL|NULL|Sábado|",
        ),
        ("charts IN OUT --whole-city --season Otoño --monthly", "|month_trips|12|1.0|"),
        ("load IN OUT", "|2|a|92|91|2019-12-21|360|2|2019-12-01|"),
        ("load-new IN OUT", "|a.json|2|a|92|91|2019-12-21|360|2|2019-12-01|"),
        ("load-sound IN OUT", "|b.json|false|2|0|\n|a.json|true|NULL|12|"),
        (
            "reissue IN OUT --issued-at 2021-01-11T09:30",
            "|a.json|2|a|92|91|2019-12-21|360|2|",
        ),
        ("quarantine IN OUT", "|b.json|2|cutoff|not_json|"),
        ("totals IN OUT", "|3|64|1|4|2|900|450.0|"),
        ("stream top_stations IN OUT", "|origin|0|64|2|"),
        ("stream top_stations IN OUT --stations 91", "|origin|0|91|1|"),
        ("queries", "trips_by_ageTripsperagerange."),
    ],
)
def test_commands(run, command, printed):
    assert printed in run(command)


def test_feed_job_updates_totals_and_superseded_versions_are_listed(run, tmp_path):
    (tmp_path / "feed").mkdir()
    for batch_id in (1, 2):
        messages = make_arrow_table(
            "trip_feed", [make_message(batch_id, batch_id, None)]
        )
        pq.write_table(messages, tmp_path / "feed" / f"{batch_id}.parquet")
        assert f"|user_type|1|{batch_id}|600.0|" in run(
            f"stream usage_totals {tmp_path}/feed OUT"
        )
    assert "version=00000001-" in run(f"superseded {tmp_path}/out/usage_totals")


def test_district_stream_requires_district_lists(run, odd_dir, tmp_path):
    (tmp_path / "feed").mkdir()
    messages = make_arrow_table("trip_feed", [make_message(1, 1, "2020-12-14")])
    pq.write_table(messages, tmp_path / "feed" / "1.parquet")
    command = f"stream district_daily {tmp_path}/feed OUT"
    with pytest.raises(SystemExit, match="2"):
        run(command)
    assert "|Cañavela|2020-12-14|1|64|1|" in run(f"{command} --data-dir {odd_dir}")


def test_show_detects_stored_table_layout(run, tmp_path):
    run("charts IN OUT --format json")
    assert "|user_type_duration|1|570.0|" in run(f"show {tmp_path}/out/charts")


def test_requested_reports_are_written_to_output(run, odd_dir, tmp_path):
    assert "|1|refused|0|" in run(f"--rows 500 requests {odd_dir} OUT --format csv")
    assert len(list(tmp_path.glob("out/reports/*/request_id=*/*.csv"))) == 28


def test_query_result_can_be_saved(run, sample_dir, tmp_path):
    assert "|12|true|" in run(f"query year_coverage {sample_dir} --save OUT")
    assert pq.read_table(tmp_path / "out").to_pylist() == [
        {"months": 12, "is_full_year": True}
    ]


@pytest.mark.parametrize(
    "options", ["--season Spring", "--stations 9-1", "--min-stations 0"]
)
def test_invalid_options_exit_with_usage_error(run, tmp_path, options):
    with pytest.raises(SystemExit, match="2"):
        run(f"report IN OUT {options}")
    assert not (tmp_path / "out").exists()


@pytest.mark.parametrize(
    ("command", "complaint"),
    [
        ("report IN OUT --strict", "b.json"),
        ("load /no/such/folder OUT", "does not exist"),
        ("show OUT", "No table has been written"),
    ],
)
def test_invalid_input_exits_with_error_message(run, capsys, command, complaint):
    with pytest.raises(SystemExit, match="1"):
        run(command)
    assert complaint in capsys.readouterr().err


def test_reports_on_multiple_folders_and_on_loaded_period(run, tmp_path):
    other_folder = write_files(tmp_path / "other", {"a.json": [line()]})
    assert f"Takenin:file:{other_folder}/a.json" in run(f"report IN {other_folder} OUT")
    run(f"load IN {other_folder} OUT")
    assert "|top_origin_by_weekday|0|64|3|" in run(
        "report-period OUT 2019-01..2019-03 OUT"
    )


def test_month_list_expands_ranges_and_rejects_invalid_values():
    months = month_list("2019-03,2019-12..2020-01")
    assert list(map(str, months)) == ["2019-03-01", "2019-12-01", "2020-01-01"]
    for invalid_value in ("2019-13", "2020-01..2019-12", "March"):
        with pytest.raises(ValueError):
            month_list(invalid_value)


def test_station_list_expands_ranges():
    assert station_list("64-66,120") == [64, 65, 66, 120]

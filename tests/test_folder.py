"""Tests for reading folders of JSON Lines files from disk."""

import pytest
from pyspark.sql import functions as F

from spokewise.domains import TRIP_COLUMNS
from spokewise.plans.loads import load_new_files
from spokewise.sources.folder import (
    InputFiles,
    assign_line_numbers,
    read_trips,
    read_lines_stream,
)
from tests.builders import MALFORMED_LINE, line, write_files
from tests.compare import collect_sorted

ACCEPTED_FILES = [".c.json", "_b.json", "a b+%20ñ.json", "a.json", "a[1]{*}.json"]
IGNORED_FILES = [
    "B.JSON",
    "a.json.bak",
    "n.txt",
    "old/a.json",
    "year=2019/a.json",
    "d.json/a.json",
]


def test_reads_only_top_level_json_files(spark, tmp_path):
    folder = write_files(
        tmp_path / "año [2019]", dict.fromkeys(ACCEPTED_FILES + IGNORED_FILES, [line()])
    )
    files = InputFiles.of(spark, folder)
    assert collect_sorted(files.lines()) == [(name, line()) for name in ACCEPTED_FILES]
    assert collect_sorted(files.table()) == [
        (f"file:{folder}", name, len(line()) + 1) for name in ACCEPTED_FILES
    ]
    assert read_trips(spark, f"file://{folder}/").count() == len(ACCEPTED_FILES)
    for _ in range(2):
        streamed_df = load_new_files(spark, folder, str(tmp_path / "out")).select(
            "file_path"
        )
        assert collect_sorted(streamed_df) == [(name,) for name in ACCEPTED_FILES]


def test_strict_read_error_names_malformed_hidden_file(spark, tmp_path):
    folder = write_files(tmp_path, {"a.json": [line()], "_bad.json": [MALFORMED_LINE]})
    with pytest.raises(Exception, match='"_bad.json"'):
        read_trips(spark, folder, strict=True).count()


def test_error_names_hidden_file_that_cannot_be_copied(spark, tmp_path, monkeypatch):
    folder = write_files(tmp_path, {"_b.json": [line()]})
    with pytest.raises(OSError, match="_b.json"):
        read_lines_stream(spark, folder)
    monkeypatch.setattr("spokewise.sources.folder.MAX_COPIED_BYTES", 10)
    with pytest.raises(OSError, match="_b.json"):
        read_trips(spark, folder)


def test_deduplicates_folder_paths_but_not_identical_files(spark, tmp_path):
    files = dict.fromkeys(["a.json", "_b.json"], [line()])
    folder_a = write_files(tmp_path / "one", files)
    folder_b = write_files(tmp_path / "x" / "other", files)
    folders = [
        folder_a,
        folder_b,
        f"file://{folder_a}/",
        f"{folder_b}/../other",
        str(tmp_path),
    ]
    assert read_trips(spark, folders).count() == 4


def test_ignores_files_added_after_listing(spark, tmp_path):
    files = InputFiles.of(spark, write_files(tmp_path, {"a.json": [line()]}))
    write_files(tmp_path, {"b.json": [line()]})
    assert (files.table().count(), files.trips().count()) == (1, 1)


def test_malformed_ignored_file_does_not_fail_strict_read(spark, tmp_path):
    folder = write_files(
        tmp_path, {"a.json": [line()]} | dict.fromkeys(IGNORED_FILES, [MALFORMED_LINE])
    )
    assert read_trips(spark, folder, strict=True).count() == 1


def test_empty_folder_returns_no_trips(spark, tmp_path):
    trips_df = read_trips(spark, str(tmp_path), strict=True)
    assert (tuple(trips_df.columns), trips_df.count()) == (TRIP_COLUMNS, 0)


def test_file_path_or_glob_raises_not_a_directory(spark, tmp_path):
    folder = write_files(tmp_path, {"a.json": [line()]})
    for path in (f"{folder}/a.json", f"{folder}/*"):
        with pytest.raises(NotADirectoryError):
            read_trips(spark, path)


def test_accepts_crlf_line_endings_and_byte_order_mark(spark, tmp_path):
    (tmp_path / "a.json").write_bytes(f"{line()}\r\n\r\n{line()}".encode("utf-8-sig"))
    assert read_trips(spark, str(tmp_path), strict=True).count() == 2


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path, configure):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "1000",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    lines = ["x" * (number % 40) for number in range(500)] + ["long" * 900, "last"]
    folder = write_files(tmp_path, {"a.json": lines, "b.json": lines[:7]})
    lines_df = InputFiles.of(spark, folder).placed_lines()
    assert lines_df.rdd.getNumPartitions() > 10
    assert collect_sorted(
        assign_line_numbers(lines_df, F.col("raw_line") == "last")
    ) == [("a.json", 502)]
    assert collect_sorted(assign_line_numbers(lines_df, F.lit(True), "raw_line")) == [
        *(("a.json", number, text) for number, text in enumerate(lines, 1)),
        *(("b.json", number, text) for number, text in enumerate(lines[:7], 1)),
    ]

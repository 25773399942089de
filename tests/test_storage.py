"""Tests for stored tables and the scratch folder."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from spokewise.storage.files import Folder
from spokewise.storage.scratch import materialize, scratch_folder, temporary_scratch
from spokewise.storage.table import StoredTable, superseded_folders
from tests.compare import collect_sorted

SCHEMA = "part string, value int"


@pytest.fixture
def stored(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path / "my table"), SCHEMA, "part")
    table.replace(values(spark, "('a', 1), ('b=/ ñ', 2), ('c', 3)"))
    return table


def values(spark, rows_sql):
    return spark.sql(f"SELECT * FROM VALUES {rows_sql} AS rows(part, value)")


def test_unwritten_table_is_empty(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path / "new"), SCHEMA)
    assert table.read().dtypes == [("part", "string"), ("value", "int")]
    assert (table.version, table.read().count()) == (0, 0)


def test_replace_overwrites_or_clears_only_target_partitions(spark, stored):
    untouched_files = stored.read(["c"]).inputFiles()
    stored.replace(values(spark, "('a', 7)"), ["a", "b=/ ñ"])
    assert collect_sorted(stored.read()) == [("a", 7), ("c", 3)]
    assert stored.read(["c"]).inputFiles() == untouched_files


def test_merge_processes_only_affected_partitions(spark, stored):
    def multiply_by_ten(df):
        return df.selectExpr("part", "value * 10 AS value")

    assert sorted(
        stored.merge(values(spark, "('a', 5), ('d', 6)"), multiply_by_ten)
    ) == ["a", "d"]
    assert collect_sorted(stored.read()) == [
        ("a", 10),
        ("a", 50),
        ("b=/ ñ", 2),
        ("c", 3),
        ("d", 60),
    ]


def test_append_compacts_files_only_when_max_appends_is_exceeded(spark, stored):
    stored.max_appends = 2
    (first_file,) = stored.read(["a"]).inputFiles()
    assert stored.append(values(spark, "('a', 1)")) == ["a"]
    assert first_file in stored.read(["a"]).inputFiles()
    assert sorted(stored.append(values(spark, "('a', 5), ('d', 6)"))) == ["a", "d"]
    assert len(stored.read(["a"]).inputFiles()) == 1
    assert collect_sorted(stored.read(["a", "c"])) == [
        ("a", 1),
        ("a", 1),
        ("a", 5),
        ("c", 3),
    ]


def test_compaction_does_not_rewrite_large_older_file(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), SCHEMA, "part")
    table.max_appends = 2
    table.append(spark.range(5000).selectExpr("'a' AS part", "int(id) AS value"))
    (large_file,) = table.read().inputFiles()
    for _ in range(3):
        table.append(values(spark, "('a', -1)"), condense=lambda df: df.distinct())
    assert large_file in table.read().inputFiles()
    assert (len(table.read().inputFiles()), table.read().count()) == (2, 5001)


def test_reader_sees_later_commits_from_another_writer(spark, stored):
    reader = StoredTable.open(spark, stored.path)
    assert reader.version == 1
    for value in (7, 8):
        stored.replace(values(spark, f"('a', {value})"))
    assert collect_sorted(reader.read()) == [("a", 8)]


def test_replace_rejects_rows_outside_target_partitions(spark, stored):
    with pytest.raises(ValueError, match="outside the partitions"):
        stored.replace(values(spark, "('c', 9)"), ["a"])
    assert stored.version == 1


def test_uncommitted_write_is_not_visible_to_readers(
    spark, tmp_path, stop_before_publishing
):
    table = StoredTable(spark, str(tmp_path / "plain"), SCHEMA)
    table.replace(values(spark, "('a', 1)"))
    stop_before_publishing("plain")
    with pytest.raises(InterruptedError):
        table.replace(values(spark, "('a', 2)"))
    assert collect_sorted(table.read()) == [("a", 1)]
    assert superseded_folders(spark, table.path) == []
    table.replace(values(spark, "('a', 3)"))
    assert collect_sorted(table.read()) == [("a", 3)]
    assert len(superseded_folders(spark, table.path)) == 2


def test_superseded_folders_are_listed_but_not_deleted(spark, stored):
    stored.replace(values(spark, "('a', 7)"), ["a"])
    stored.replace(values(spark, "('a', 8)"), ["a"])
    v1_path, v2_path = map(Path, superseded_folders(spark, stored.path))
    assert v1_path.match("version=00000001-*/part=a") and v2_path.match(
        "version=00000002-*"
    )
    assert v1_path.exists() and v2_path.exists()


def test_writer_deletes_only_its_own_superseded_data(spark, stored):
    second_writer = StoredTable(spark, stored.path, SCHEMA, "part")
    second_writer.grace_seconds = 0
    second_writer.replace(values(spark, "('a', 7), ('c', 7)"), ["a", "c"])
    for value in (8, 9):
        second_writer.replace(values(spark, f"('a', {value})"), ["a"])
    assert collect_sorted(second_writer.read()) == [("a", 9), ("b=/ ñ", 2), ("c", 7)]
    partition_a_versions = [
        path.parent.name[:16] for path in sorted(Path(stored.path).glob("*/part=a"))
    ]
    assert partition_a_versions == ["version=00000001", "version=00000004"]
    assert len(list(Path(stored.path).glob("version=*"))) == 3


def test_two_writers_cannot_publish_the_same_version(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.publish_text("1.json", "first")
    with pytest.raises(FileExistsError):
        folder.publish_text("1.json", "second")
    assert folder.read_text("1.json") == "first"


def test_scratch_tables_are_written_to_configured_checkpoint_dir(spark):
    df = materialize(spark.range(5))
    assert df.count() == 5
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file for file in df.inputFiles()
    )


def test_temporary_scratch_deletes_only_tables_created_in_its_context(spark):
    def create_scratch_table():
        return Path(urlparse(materialize(spark.range(1)).inputFiles()[0]).path).parent

    before = create_scratch_table()
    with temporary_scratch():
        inside = create_scratch_table()
        assert inside.exists()
    after = create_scratch_table()
    assert [path.exists() for path in (before, inside, after)] == [True, False, True]


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(
        master="yarn", applicationId="1", getCheckpointDir=lambda: None
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(SimpleNamespace(conf={}, sparkContext=context), "step")

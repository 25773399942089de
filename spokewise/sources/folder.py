"""Input folders of monthly JSON Lines files.

A file is ingested if it is directly in the folder and its name ends in `.json` (case-sensitive).
Spark's readers skip hidden files, whose names start with `_` or `.`, so these are read from copies
in a shared staging folder. If they exceed the copy size limit, the job fails and lists the files
rather than skipping them.
"""

import json
from collections.abc import Collection, Sequence
from dataclasses import dataclass, replace
from hashlib import sha256
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spokewise.sources.feed import stream_options
from spokewise.sources.records import parse_trips
from spokewise.storage.files import Folder, literal
from spokewise.storage.scratch import materialize, scratch_folder

MAX_COPIED_BYTES = 1 << 30

_SUFFIX = ".json"


class InputFile(NamedTuple):
    """A file to ingest: its folder's fully qualified path, its name and its size in bytes."""

    folder: str
    file_path: str
    bytes: int

    @property
    def location(self) -> str:
        """The file's fully qualified path."""
        return f"{self.folder}/{self.file_path}"

    @property
    def is_hidden(self) -> bool:
        """Whether Spark's readers would skip this file as hidden."""
        return self.file_path.startswith(("_", "."))


@dataclass(frozen=True)
class InputFiles:
    """A snapshot of the input files in one or more folders. Files that land later are excluded."""

    spark: SparkSession
    files: Sequence[InputFile]

    SCHEMA = "folder string, file_path string, bytes bigint"

    @classmethod
    def of(cls, spark: SparkSession, input_dirs: str | Sequence[str]) -> "InputFiles":
        """List the input files without opening them. Duplicate folders are listed once."""
        paths = [input_dirs] if isinstance(input_dirs, str) else input_dirs
        folders = [Folder(spark, path) for path in paths]
        files = []
        for location, folder in {folder.location: folder for folder in folders}.items():
            if not folder.exists():
                raise NotADirectoryError(
                    f"{location} does not exist or is not a folder"
                )
            files += [
                InputFile(location, *entry) for entry in folder.files(_SUFFIX).items()
            ]
        return cls(spark, sorted(files))

    def table(self) -> DataFrame:
        """Return the listing as a DataFrame with one row per file."""
        files_json = F.lit(json.dumps([file._asdict() for file in self.files]))
        entries = F.from_json(files_json, f"array<struct<{self.SCHEMA}>>")
        return self.spark.range(1, numPartitions=1).select(F.inline(entries))

    def only(self, names: Collection[str]) -> "InputFiles":
        """Return the listing filtered to the given file names."""
        return replace(
            self, files=[file for file in self.files if file.file_path in names]
        )

    def trips(self, strict: bool = False) -> DataFrame:
        """Parse the files into trips. Invalid lines are dropped or, with `strict`, fail the job."""
        return parse_trips(self.lines(), strict).drop("file_path")

    def lines(self) -> DataFrame:
        """Return `file_path` and `raw_line` for every line."""
        return self.placed_lines().drop("split", "place")

    def placed_lines(self) -> DataFrame:
        """Return `lines` with the position columns that `assign_line_numbers` needs.

        `split` is the start offset of the file split, and `place` orders the rows within it.
        """
        paths = [file.location for file in self.files if not file.is_hidden]
        if len(paths) < len(self.files) or not paths:
            paths.append(staging_dir := scratch_folder(self.spark, "hidden-files"))
            self.copy_hidden(staging_dir)
        split_offset = F.col("_metadata.file_block_start").alias("split")
        row_id = F.monotonically_increasing_id().alias("place")
        return _select_lines(
            self.spark.read.text(list(map(literal, paths))), split_offset, row_id
        )

    def copy_hidden(self, staging_dir: str) -> None:
        """Create `staging_dir` and copy in any hidden files that are not yet staged."""
        staging_folder = Folder(self.spark, staging_dir)
        staging_folder.create()
        hidden_files = (file for file in self.files if file.is_hidden)
        unstaged_files = [
            file
            for file in hidden_files
            if not staging_folder.has(_staged_file_name(file))
        ]
        if sum(file.bytes for file in unstaged_files) > MAX_COPIED_BYTES:
            _reject_hidden_files(unstaged_files)
        for file in unstaged_files:
            staging_folder.publish_copy(_staged_file_name(file), file.location)


def is_input_file(file_path: Column) -> Column:
    """Check whether a path, relative to the input folder, is a file to ingest."""
    return file_path.endswith(_SUFFIX) & ~file_path.contains("/")


def filter_input_lines(lines_df: DataFrame) -> DataFrame:
    """Keep the lines whose `file_path` is a file to ingest."""
    return lines_df.filter(is_input_file(F.col("file_path")))


def read_trips(
    spark: SparkSession, input_dirs: str | Sequence[str], strict: bool = False
) -> DataFrame:
    """Read trips from `input_dirs`. Invalid lines are dropped or, with `strict`, fail the job."""
    return InputFiles.of(spark, input_dirs).trips(strict)


def read_lines_stream(
    spark: SparkSession,
    input_dir: str,
    files_per_batch: int | None = None,
    output: str | None = None,
) -> DataFrame:
    """Stream `file_path` and `raw_line`, processing each file once as it lands.

    Hidden files are discovered at call time and read from persistent copies in the job's `output`
    folder. Without `output`, hidden files raise an error.
    """
    input_files = InputFiles.of(spark, input_dir)
    options = stream_options(files_per_batch)
    # Without recursive lookup, a subfolder like `year=2019` would be inferred as a partition and
    # hide the top-level files. Files in subfolders are filtered out by path before being opened.
    listing_options = {"pathGlobFilter": f"*{_SUFFIX}", "recursiveFileLookup": "true"}
    text_df = spark.readStream.options(**options, **listing_options).text(
        literal(input_dir)
    )
    top_level_path = F.concat(
        F.lit(f"{Folder(spark, input_dir).location}/"), _decode_file_metadata("name")
    )
    lines_df = _select_lines(
        text_df.filter(
            _strip_scheme_and_host(_decode_file_metadata("path"))
            == _strip_scheme_and_host(top_level_path)
        )
    )
    if output is None:
        _reject_hidden_files([file for file in input_files.files if file.is_hidden])
        return lines_df
    input_files.copy_hidden(staging_dir := f"{output}/hidden_files")
    return lines_df.union(
        _select_lines(spark.readStream.options(**options).text(literal(staging_dir)))
    )


def assign_line_numbers(
    lines_df: DataFrame, condition: Column, *passthrough_cols: str
) -> DataFrame:
    """Return `file_path`, 1-based `line_no` and `passthrough_cols` for lines matching `condition`.

    The lines must come from `InputFiles.placed_lines`. A large file is read in many splits. Rows
    are numbered within their split and then offset by the line count of the preceding splits, so
    no file has to go through a single task. One scan materializes the matching lines and only a
    count of the others, because a second scan might split the files differently.
    """
    matched_line = F.when(condition, F.struct("place", *passthrough_cols)).alias("line")
    grouped_lines = lines_df.groupBy("file_path", "split", matched_line)
    line_stats_df = materialize(
        grouped_lines.agg(F.count("*").alias("lines"), F.max("place").alias("last"))
    )
    split_stats_df = line_stats_df.groupBy("file_path", "split").agg(
        F.sum("lines").alias("lines"), F.max("last").alias("last")
    )
    last_line_no = F.sum("lines").over(Window.partitionBy("file_path").orderBy("split"))
    offsets_df = split_stats_df.select(
        "file_path", "split", (last_line_no - F.col("last")).alias("shift")
    )
    matched_df = line_stats_df.filter("line IS NOT NULL").join(
        materialize(offsets_df), ["file_path", "split"]
    )
    line_no = (F.col("line.place") + F.col("shift")).alias("line_no")
    return matched_df.select(
        "file_path", line_no, *(f"line.{name}" for name in passthrough_cols)
    )


def _reject_hidden_files(hidden_files: list[InputFile]) -> None:
    if hidden_files:
        paths = ", ".join(file.location for file in hidden_files)
        raise OSError(
            f"Spark cannot read names that start with _ or a dot; rename {paths}"
        )


def _staged_file_name(file: InputFile) -> str:
    """Return a non-hidden name that cannot collide across source folders or with an input file."""
    return f"{sha256(file.folder.encode()).hexdigest()[:16]}{file.file_path}.copy"


def _select_lines(text_df: DataFrame, *extra_cols: Column) -> DataFrame:
    file_path = F.regexp_replace(
        _decode_file_metadata("name"), r"^[0-9a-f]{16}(.*)\.copy$", "$1"
    )
    return text_df.select(
        file_path.alias("file_path"), F.col("value").alias("raw_line"), *extra_cols
    )


def _decode_file_metadata(field: str) -> Column:
    # File names and paths are percent-encoded, but plus signs are left unescaped.
    return F.url_decode(
        F.replace(F.col(f"_metadata.file_{field}"), F.lit("+"), F.lit("%2B"))
    )


def _strip_scheme_and_host(uri: Column) -> Column:
    return F.regexp_replace(uri, r"^[^/]*(//[^/]*)?", "")

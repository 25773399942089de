"""Monthly totals, updated incrementally as files arrive without rereading earlier files."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.functions.codes import get_dimension_code
from spokewise.operators.counts import roll_up_counts, count_trips
from spokewise.sources.folder import InputFiles, filter_input_lines
from spokewise.sources.records import parse_trips
from spokewise.storage.scratch import materialize
from spokewise.storage.table import StoredTable

_KEYS = ("month", "start_station", "user_type", "age_range")
_TOTALS_SCHEMA = (
    "month int, start_station bigint, user_type int, age_range int, "
    "trips bigint, total_seconds bigint, mean_seconds double"
)
_LEDGER_SCHEMA = "file_path string, counted_in int"


class MonthlyTotals:
    """Stored trip counts and durations per month of the year, origin, user type and age range.

    A ledger of processed files makes merges idempotent: a redelivered file is ignored, whether it
    arrives alone or with new files. The ledger is written before the totals and records which
    version of the totals adds each file. If a run stops between the two writes, that version is
    not committed and its ledger entries are ignored.
    """

    def __init__(self, spark: SparkSession, output: str):
        self._totals = StoredTable(spark, f"{output}/totals", _TOTALS_SCHEMA)
        self._ledger = StoredTable(spark, f"{output}/counted_files", _LEDGER_SCHEMA)

    def read(self) -> DataFrame:
        """Return the totals over all files merged so far."""
        return self._totals.read()

    def merge_files(self, files: InputFiles) -> None:
        """Merge trips from new input files. Files already processed are not opened."""

        def read_lines(new_files_df: DataFrame) -> DataFrame:
            return files.only({name for (name,) in new_files_df.collect()}).lines()

        self._merge(files.table(), read_lines)

    def merge(self, lines_df: DataFrame) -> None:
        """Merge trips from a DataFrame of raw lines, skipping files already processed."""
        self._merge(
            filter_input_lines(lines_df),
            lambda new_files_df: lines_df.join(new_files_df, "file_path", "left_semi"),
        )

    def _merge(
        self, incoming_df: DataFrame, read_lines: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Aggregate the unprocessed files and upsert the results into the totals."""
        version = self._totals.version
        processed_files_df = self._ledger.read().filter(F.col("counted_in") <= version)
        file_paths_df = incoming_df.select("file_path").distinct()
        new_files_df = materialize(
            file_paths_df.join(processed_files_df, "file_path", "left_anti")
        )
        if new_files_df.isEmpty():
            return
        trips_df = parse_trips(read_lines(new_files_df))
        with_month_df = trips_df.withColumn("month", get_dimension_code("month"))
        increment_df = count_trips(
            with_month_df, *_KEYS, total_seconds=F.sum("travel_seconds")
        )
        combined_df = self.read().drop("mean_seconds").unionByName(increment_df)
        total_seconds = F.sum("total_seconds")
        totals_df = roll_up_counts(
            combined_df,
            *_KEYS,
            total_seconds=total_seconds,
            mean_seconds=total_seconds / F.sum("trips"),
        )
        ledger_entries_df = new_files_df.withColumn("counted_in", F.lit(version + 1))
        self._ledger.replace(processed_files_df.unionByName(ledger_entries_df))
        self._totals.replace(totals_df)

"""Data quality audit that accounts for every delivered line before reporting."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokewise.sources.folder import (
    is_input_file,
    assign_line_numbers,
    filter_input_lines,
)
from spokewise.sources.records import decode_lines, is_blank, is_invalid, is_trip


def rejected_lines(lines_df: DataFrame) -> DataFrame:
    """Return the ingested lines that are neither valid trips nor blank, each with a `reason`."""
    invalid_df = invalid_lines(
        decode_lines(filter_input_lines(lines_df)), "raw_line", "defect"
    )
    return invalid_df.withColumnRenamed("defect", "reason")


def invalid_lines(decoded_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return `file_path`, `line_no` and `passthrough_cols` for each invalid decoded line.

    The lines must either have a `line_no` column or come from `InputFiles.placed_lines`.
    """
    if "line_no" in decoded_df.columns:
        return decoded_df.filter(is_invalid()).select(
            "file_path", "line_no", *passthrough_cols
        )
    return assign_line_numbers(decoded_df, is_invalid(), *passthrough_cols)


def source_files(lines_df: DataFrame) -> DataFrame:
    """Return one row per file: whether it is ingested and, if so, its line counts and date range.

    Only the names of skipped files are read.
    """
    trip_date = F.when(is_trip(), F.col("trip_date"))
    lines_by_file = decode_lines(filter_input_lines(lines_df)).groupBy("file_path")
    file_stats_df = lines_by_file.agg(
        F.lit(True).alias("taken"),
        F.count_if(is_trip()).alias("trips"),
        F.count_if(is_blank()).alias("blank_lines"),
        F.count_if(is_invalid()).alias("invalid_lines"),
        F.min(trip_date).alias("first_date"),
        F.max(trip_date).alias("last_date"),
    )
    skipped_files_df = (
        lines_df.filter(~is_input_file(F.col("file_path")))
        .select("file_path")
        .distinct()
    )
    return file_stats_df.unionByName(
        skipped_files_df.withColumn("taken", F.lit(False)), allowMissingColumns=True
    )

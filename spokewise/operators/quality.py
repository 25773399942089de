"""Data quality checks for the archive and the impact of cleaning on reported metrics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokewise.domains import (
    CODES,
    PLAUSIBLE_SECONDS,
    RIDER_GROUP_KEYS,
    ROUTE_KEYS,
    STAFF,
)
from spokewise.functions.codes import is_in_code_range, is_round_trip
from spokewise.functions.dates import parse_local_date
from spokewise.functions.measures import sum_travel_seconds
from spokewise.operators.counts import count_trips, fill_missing_codes
from spokewise.operators.partitions import repartition_by_size
from spokewise.sources.archive import ARCHIVE_COLUMNS

_TEXT_COLUMNS = ("user_day_code", "unplug_time")


def repeated_trips(df: DataFrame) -> DataFrame:
    """Return duplicated archive rows, valid or not, with their number of `copies`."""
    return _count_row_copies(df).filter(F.col("copies") > 1)


def field_quality(df: DataFrame, stations: DataFrame) -> DataFrame:
    """Profile each archive column with total, null, implausible and exact distinct counts.

    A single scan computes value counts for all columns. Each distinct value is then validated once.
    """
    unpivoted = df.select(
        F.inline(F.array(*map(_column_value_struct, ARCHIVE_COLUMNS)))
    )
    value_counts = count_trips(unpivoted, *unpivoted.columns)
    # Only station IDs need a match. Hash text values to avoid skew from null join keys.
    join_key = F.coalesce("number", F.xxhash64("text"))
    joined = value_counts.join(stations, join_key == stations["station_id"], "left")
    is_present = F.col("text").isNotNull() | F.col("number").isNotNull()
    profile = joined.groupBy("column_name").agg(
        F.sum("trips").alias("total_rows"),
        F.sum(F.when(~is_present, F.col("trips"))).alias("null_rows"),
        F.sum(F.when(is_present & _is_implausible(), F.col("trips"))).alias("odd_rows"),
        F.count_if(is_present).alias("distinct_values"),
    )
    return fill_missing_codes(profile, "column_name", ARCHIVE_COLUMNS).fillna(0)


def cleaning_impact(trips: DataFrame) -> DataFrame:
    """Compute trip count and mean duration per age range after each cleaning stage.

    Stage 0 is all trips. Stage 1 drops duplicates, 2 round trips, 3 staff trips, and 4 implausible
    durations. Each distinct row is aggregated once, under the last stage that retains it.
    """
    last_stage = (
        F.when(is_round_trip(), 1)
        .when(F.col("user_type") == STAFF, 2)
        .when(~F.col("travel_seconds").between(*PLAUSIBLE_SECONDS), 3)
        .otherwise(4)
    )
    totals = count_trips(
        _count_row_copies(trips),
        "age_range",
        last_stage.alias("last_stage"),
        seconds=sum_travel_seconds(),
        all_trips=F.sum("copies"),
        all_seconds=F.sum(F.col("travel_seconds").cast("double") * F.col("copies")),
    )
    stage_totals = totals.withColumn(
        "stage", F.explode(F.sequence(F.lit(0), "last_stage"))
    )
    trip_count, total_seconds = (
        F.sum(F.when(F.col("stage") == 0, F.col(f"all_{name}")).otherwise(F.col(name)))
        for name in ("trips", "seconds")
    )
    return stage_totals.groupBy("stage", "age_range").agg(
        trip_count.alias("trips"), (total_seconds / trip_count).alias("mean_seconds")
    )


def _count_row_copies(df: DataFrame) -> DataFrame:
    # Duplicates are rare, so map-side aggregation would buffer a whole file split for no benefit.
    repartitioned = repartition_by_size(df, *ARCHIVE_COLUMNS)
    return repartitioned.groupBy(*ARCHIVE_COLUMNS).agg(F.count("*").alias("copies"))


def _column_value_struct(name: str) -> Column:
    value, null_value = F.col(name), F.lit(None)
    text, number = (value, null_value) if name in _TEXT_COLUMNS else (null_value, value)
    return F.struct(
        F.lit(name).alias("column_name"),
        text.cast("string").alias("text"),
        number.cast("bigint").alias("number"),
    )


def _is_implausible() -> Column:
    name = F.col("column_name")
    text = F.col("text")
    number = F.col("number")
    is_implausible = (
        F.when(name == "user_day_code", text == "")
        .when(name == "unplug_time", parse_local_date(text).isNull())
        .when(name == "travel_seconds", number <= 0)
        .when(name.isin(*ROUTE_KEYS), F.col("station_id").isNull())
    )
    for dimension in RIDER_GROUP_KEYS:
        is_implausible = is_implausible.when(
            name == dimension, ~is_in_code_range(number, CODES[dimension])
        )
    return is_implausible

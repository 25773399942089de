"""Trip counts and mean durations by rider group and time period."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokewise.domains import CHARTED_CODES, CODES
from spokewise.functions.codes import get_dimension_code
from spokewise.functions.dates import parse_local_hour, get_season
from spokewise.functions.measures import percent, sum_travel_seconds
from spokewise.functions.once import evaluate_once
from spokewise.operators.counts import (
    roll_up_counts,
    count_trips,
    fill_missing_codes,
    global_aggregate,
    sum_trips_over,
)

# A day's baseline is the median for its weekday within this many weeks either side. Days below this
# ratio of the baseline are low-volume, unless the baseline is too small to rule out random noise.
_BASELINE_WEEKS = 9
_LOW_VOLUME_RATIO = 0.1
_MIN_BASELINE_TRIPS = 4


def trip_counts(trips: DataFrame, dimension: str) -> DataFrame:
    """Count trips per observed code of `dimension`, including undocumented codes."""
    return count_trips(trips, get_dimension_code(dimension).alias(dimension))


def trips_by_month(trips: DataFrame) -> DataFrame:
    """Count trips per month of the year across all years, filling missing months with zero."""
    return fill_missing_codes(
        trip_counts(trips, "month"), "month", CODES["month"]
    ).fillna(0)


def trip_shares(
    trips: DataFrame, dimension: str, codes: Sequence[int] | None = None
) -> DataFrame:
    """Return zero-filled trip counts for `codes`, with each code's percentage of their total.

    `codes` defaults to the codes shown in this dimension's chart.
    """
    counts = trip_counts(trips, dimension)
    selected_codes = list(
        CHARTED_CODES.get(dimension, CODES[dimension]) if codes is None else codes
    )
    total = global_aggregate(
        counts, F.sum(F.when(F.col(dimension).isin(selected_codes), F.col("trips")))
    )
    filled = fill_missing_codes(counts, dimension, selected_codes).fillna(0)
    return filled.withColumn("share_pct", percent(F.col("trips"), total))


def mean_duration(trips: DataFrame, dimension: str) -> DataFrame:
    """Compute mean duration per observed code, in seconds and minutes. Outliers are included."""
    grouped = trips.groupBy(get_dimension_code(dimension).alias(dimension))
    means = grouped.agg(F.avg("travel_seconds").alias("mean_seconds"))
    return means.withColumn("mean_minutes", F.col("mean_seconds") / 60)


def year_coverage(trips: DataFrame) -> DataFrame:
    """Return one row with how many months of the year have trips, and whether all twelve do."""
    months = trips.agg(F.count_distinct(get_dimension_code("month")).alias("months"))
    return months.withColumn("is_full_year", F.col("months") == len(CODES["month"]))


def monthly_coverage(trips: DataFrame, max_low_volume_days: int = 4) -> DataFrame:
    """Check data completeness for every calendar month from the first trip to the last.

    In monthly totals, a missing or truncated file looks like low demand, and late-arriving trips in
    other files leave few `missing_days` (days with no trips). Unlike a low-demand month, however,
    it has `thin_days`: days below a tenth of the rolling baseline for their weekday. A month is
    flagged `incomplete` if it has more than `max_low_volume_days` of them.
    """
    daily = count_trips(trips, "trip_date")
    date_range = F.sequence(
        F.trunc(F.min("trip_date"), "month"), F.last_day(F.max("trip_date"))
    )
    date_range_df = trips.sparkSession.range(1, numPartitions=1).withColumn(
        "span", global_aggregate(daily, date_range)
    )
    date_spine = date_range_df.select(
        F.explode("span").alias("trip_date"), F.lit(0).alias("trips")
    )
    weekday_window = Window.partitionBy(F.weekday("trip_date")).orderBy("trip_date")
    window_counts = F.collect_list("trips").over(
        weekday_window.rowsBetween(-_BASELINE_WEEKS, _BASELINE_WEEKS)
    )
    filled_daily = roll_up_counts(
        daily.unionByName(date_spine), "trip_date"
    ).withColumn("nearby", window_counts)
    baseline = F.get(F.sort_array("nearby"), F.shiftright(F.size("nearby"), 1))
    is_low_volume = (baseline >= _MIN_BASELINE_TRIPS) & (
        F.col("trips") / _LOW_VOLUME_RATIO < baseline
    )
    return roll_up_counts(
        filled_daily,
        F.trunc("trip_date", "month").alias("month"),
        missing_days=F.count_if(F.col("trips") == 0),
        thin_days=F.count_if(is_low_volume),
        incomplete=F.count_if(is_low_volume) > max_low_volume_days,
    )


def usage_cube(trips: DataFrame) -> DataFrame:
    """Cube trip counts and mean duration by season, weekday, user type and age; null means all.

    The sixteen grouping sets are computed from pre-aggregated rows rather than individual trips.
    """
    season = get_season(F.col("trip_date"))
    weekday = get_dimension_code("weekday")
    keys = [season.alias("season"), weekday.alias("weekday"), "user_type", "age_range"]
    aggregates = count_trips(trips, *keys, seconds=sum_travel_seconds())
    return aggregates.cube("season", "weekday", "user_type", "age_range").agg(
        F.sum("trips").alias("trips"),
        (F.sum("seconds") / F.sum("trips")).alias("mean_seconds"),
    )


def with_hour(trips: DataFrame) -> DataFrame:
    """Add the departure `hour`, dropping trips whose hour cannot be parsed."""
    parsed = trips.withColumn(
        "hour", evaluate_once(parse_local_hour(F.col("unplug_time")))
    )
    return parsed.filter(F.col("hour").isNotNull())


def weekday_hour_profile(trips: DataFrame) -> DataFrame:
    """Return departure counts and percentages per user type for all 168 hours of the week."""
    hour_of_week = (get_dimension_code("weekday") * 24 + F.col("hour")).alias("slot")
    counts = count_trips(with_hour(trips), "user_type", hour_of_week)
    filled = fill_missing_codes(
        counts, "slot", range(7 * 24), within=["user_type"]
    ).fillna(0)
    return filled.select(
        "user_type",
        F.floor(F.col("slot") / 24).cast("int").alias("weekday"),
        (F.col("slot") % 24).alias("hour"),
        "trips",
        percent(F.col("trips"), sum_trips_over("user_type")).alias("share_pct"),
    )

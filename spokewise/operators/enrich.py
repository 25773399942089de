"""Add calendar columns and readable labels to trips."""

import calendar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokewise.domains import AGE_LABELS, USER_TYPE_LABELS
from spokewise.functions.codes import map_code_to_label
from spokewise.functions.dates import is_leap_day, get_season, weekday_name


def with_calendar(trips: DataFrame) -> DataFrame:
    """Add weekday (Monday is 0), weekday_name, day, month, year and season of `trip_date`."""
    date = F.col("trip_date")
    return trips.withColumns(
        {
            "weekday": F.weekday(date),
            "weekday_name": weekday_name(date),
            "day": F.dayofmonth(date),
            "month": F.month(date),
            "year": F.year(date),
            "season": get_season(date),
        }
    )


def with_assumed_year(
    trips: DataFrame, year: int, drop_leap_days: bool = False
) -> DataFrame:
    """Replace the year of every `trip_date` with `year`, preserving the month and day.

    If `year` is not a leap year, trips on 29 February fail the job, or are dropped when
    `drop_leap_days` is set. They are never shifted to another day.
    """
    date = F.col("trip_date")
    adjusted_date = F.make_date(F.lit(year), F.month(date), F.dayofmonth(date))
    if calendar.isleap(year):
        return trips.withColumn("trip_date", adjusted_date)
    if drop_leap_days:
        return trips.filter(~is_leap_day(date)).withColumn("trip_date", adjusted_date)
    error = F.raise_error(f"A trip of 29 February has no date in {year}")
    return trips.withColumn(
        "trip_date", F.when(is_leap_day(date), error).otherwise(adjusted_date)
    )


def with_labels(trips: DataFrame) -> DataFrame:
    """Add user_type_label and age_label. An undocumented code gets a null label."""
    return trips.withColumns(
        {
            "user_type_label": map_code_to_label(F.col("user_type"), USER_TYPE_LABELS),
            "age_label": map_code_to_label(F.col("age_range"), AGE_LABELS),
        }
    )

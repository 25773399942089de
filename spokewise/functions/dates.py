"""Column expressions for departure dates, hours and seasons.

Departure times are local wall-clock strings, parsed without time zone conversion. Neither a UTC
offset in the log nor the session time zone can shift a trip to another date.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from spokewise.domains import SEASON_STARTS, WEEKDAY_NAMES

# Spark's cast alone would also accept "2019", "2019-3-4" and the year 0000.
_ISO_DATE_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_HOURS = [f"{hour:02d}" for hour in range(24)]


def parse_local_date(text: Column) -> Column:
    """Parse the leading YYYY-MM-DD date in `text`, returning null if it is missing or invalid."""
    return F.when(text.rlike(_ISO_DATE_PATTERN), text.substr(1, 10).try_cast("date"))


def parse_local_hour(text: Column) -> Column:
    """Parse the hour (00-23) after the date in `text`, returning null if missing or invalid."""
    digits = text.substr(12, 2)
    return F.when(digits.isin(_HOURS), digits.try_cast("int"))


def weekday_name(date: Column) -> Column:
    """Return the Spanish weekday name for `date`."""
    return F.get(F.lit(list(WEEKDAY_NAMES)), F.weekday(date))


def is_weekend(date: Column) -> Column:
    """Return whether `date` is a Saturday or a Sunday."""
    return F.weekday(date) >= 5


def is_leap_day(date: Column) -> Column:
    """Return whether `date` is 29 February."""
    return (F.month(date) == 2) & (F.dayofmonth(date) == 29)


def get_season(date: Column) -> Column:
    """Return the season name for `date`, or null if the date is null."""
    month_day = F.month(date) * 100 + F.dayofmonth(date)
    seasons_desc = list(reversed(SEASON_STARTS))
    season = F.when(date.isNull(), None)
    for name in seasons_desc:
        month, day = SEASON_STARTS[name]
        season = season.when(month_day >= month * 100 + day, name)
    return season.otherwise(seasons_desc[0])


def validate_season(name: str) -> str:
    """Return `name` if it exactly matches a season name; otherwise raise ValueError."""
    if name not in SEASON_STARTS:
        raise ValueError(
            f"Unknown season {name!r}; choose from {', '.join(SEASON_STARTS)}"
        )
    return name

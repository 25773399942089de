"""Tests for dates, seasons, labels and the filters that depend on them."""

from collections import Counter
from datetime import date, timedelta

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from spokewise.domains import DEFAULT_STATIONS, WEEKDAY_NAMES
from spokewise.functions.codes import get_dimension_code, get_endpoint_station
from spokewise.functions.dates import parse_local_date, parse_local_hour, get_season
from spokewise.operators.enrich import with_assumed_year, with_calendar
from spokewise.operators.scope import scope_trips, segment_trips
from tests.builders import EDGE_TRIPS, make_trip, trips
from tests.compare import collect_sorted

LEAP_YEAR_DATES = [date(2020, 1, 1) + timedelta(days) for days in range(366)]


def test_calendar_columns_for_every_day_of_leap_year(spark):
    trips_df = trips(spark, [make_trip(day=day, hour=0) for day in LEAP_YEAR_DATES])
    rows = with_calendar(trips_df).sort("trip_date").collect()
    assert [
        (row.year, row.month, row.day, row.weekday, row.weekday_name) for row in rows
    ] == [
        (day.year, day.month, day.day, day.weekday(), WEEKDAY_NAMES[day.weekday()])
        for day in LEAP_YEAR_DATES
    ]
    season_counts = Counter(row.season for row in rows)
    assert season_counts == {"Primavera": 93, "Verano": 93, "Otoño": 90, "Invierno": 90}
    season_starts = [
        (b.season, b.month, b.day)
        for a, b in zip(rows, rows[1:])
        if a.season != b.season
    ]
    assert season_starts == [
        ("Primavera", 3, 20),
        ("Verano", 6, 21),
        ("Otoño", 9, 22),
        ("Invierno", 12, 21),
    ]


def test_parses_date_and_hour_without_time_zone_conversion(spark):
    day = date(2019, 3, 1)
    invalid_dates = ("2019-02-29", "2019-3-1", "2019", "0000-01-01", "")
    cases = [
        ("2019-03-01T00:00:00.000+0100", day, 0, "Invierno"),
        ("2019-03-01T23:00:00Z", day, 23, "Invierno"),
        ("2019-03-01T24:00:00Z", day, None, "Invierno"),
        ("2019-03-01", day, None, "Invierno"),
        *((text, None, None, None) for text in invalid_dates),
    ]
    text = F.col("text")
    parsed_df = spark.createDataFrame(
        [case[:1] for case in cases], "text string"
    ).select(
        text,
        parse_local_date(text),
        parse_local_hour(text),
        get_season(parse_local_date(text)),
    )
    assert [tuple(row) for row in parsed_df.collect()] == cases


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_assumed_year_never_shifts_leap_day(spark, configure, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    dates_df = trips(
        spark, [make_trip(day="2020-02-29"), make_trip(day="2020-03-01")]
    ).select("trip_date")
    with pytest.raises(PySparkException, match="29 February has no date in 2017"):
        with_assumed_year(dates_df, 2017).collect()
    assert collect_sorted(with_assumed_year(dates_df, 2017, drop_leap_days=True)) == [
        (date(2017, 3, 1),)
    ]
    assert collect_sorted(with_assumed_year(dates_df, 2016)) == [
        (date(2016, 2, 29),),
        (date(2016, 3, 1),),
    ]


@pytest.mark.parametrize(
    ("stations", "season", "kept"),
    [
        (None, None, 12),
        (DEFAULT_STATIONS, None, 10),
        (None, "Otoño", 2),
        (DEFAULT_STATIONS, "Otoño", 1),
        ([], None, 0),
    ],
)
def test_station_and_season_filters_are_optional(spark, stations, season, kept):
    assert scope_trips(trips(spark, EDGE_TRIPS), stations, season).count() == kept


def test_segment_is_keyed_by_selected_endpoint(spark):
    staff_df = segment_trips(trips(spark, EDGE_TRIPS), {"user_type": 3}, "destination")
    assert collect_sorted(staff_df) == [
        ("user_type", 3, 40, "a", 70, date(2019, 9, 21))
    ]


def test_rejects_unknown_season_dimension_and_endpoint(spark):
    with pytest.raises(ValueError, match="Unknown season 'primavera'"):
        scope_trips(trips(spark, []), season="primavera")
    with pytest.raises(ValueError, match="Unknown dimension"):
        get_dimension_code("age")
    with pytest.raises(ValueError, match="Unknown endpoint"):
        get_endpoint_station("start")

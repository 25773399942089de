"""Tests for JSON line decoding. The input is synthetic, and most lines are deliberately invalid."""

import json
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from spokewise.domains import TRIP_COLUMNS
from spokewise.sources.records import FIELD_OF, decode_lines, parse_trips
from tests.builders import make_file_rows, line, make_record, table
from tests.compare import collect_sorted

VALID_LINE = line()
DEFECT_CASES = [
    (VALID_LINE, None),
    (f"  {VALID_LINE}\t", None),
    (json.dumps(dict(reversed(make_record().items()))), None),
    (line(booking={"travel_time": None, "ageRange": "x"}, track=[[1, 2]] * 9000), None),
    (line(idunplug_station="64", idplug_station="-3"), None),
    (line(ageRange=-1, user_type=99, travel_time=-(2**62), user_day_code=""), None),
    (line(unplug_hourTime={"$date": "2020-02-29"}), None),
    ("", "blank"),
    (" \t ", "blank"),
    ("\f", "not_json"),
    ("export interrupted", "not_json"),
    (VALID_LINE[:-1], "not_json"),
    (VALID_LINE[:40], "not_json"),
    (VALID_LINE + VALID_LINE, "not_json"),
    (f"{VALID_LINE},{VALID_LINE}", "not_json"),
    (f"{VALID_LINE} trailing", "not_json"),
    (f"{VALID_LINE}] trailing", "not_json"),
    (f"{VALID_LINE},null]", "not_json"),
    (f"{VALID_LINE},null] x", "not_json"),
    (f"{VALID_LINE},{VALID_LINE}] x", "not_json"),
    (f"[{VALID_LINE}]", "not_json"),
    (VALID_LINE.replace('"', "'"), "not_json"),
    ("null", "not_json"),
    ("12", "not_json"),
    ("{}", "ageRange"),
    (VALID_LINE.replace("ageRange", "agerange"), "ageRange"),
    (line(ageRange="4"), "ageRange"),
    (line(ageRange=2**31), "ageRange"),
    (line(ageRange=None, user_type=None), "ageRange"),
    (line(user_day_code=12), "user_day_code"),
    (line(user_day_code={"a": 1}), "user_day_code"),
    (line(user_day_code=None), "user_day_code"),
    (line(idunplug_station="43b"), "idunplug_station"),
    (line(idunplug_station=64.0), "idunplug_station"),
    (line(idplug_station=""), "idplug_station"),
    (line(idplug_station="10\n"), "idplug_station"),
    (line(idplug_station=2**63), "idplug_station"),
    (line(unplug_hourTime="2019-03-04T08:00:00Z"), "unplug_hourTime"),
    (line(unplug_hourTime={"$date": 1551682800000}), "unplug_hourTime"),
    (line(unplug_hourTime={"$date": "2019-02-29T08:00:00Z"}), "unplug_hourTime"),
    (line(travel_time=600.5), "travel_time"),
    (line(travel_time=600.0), "travel_time"),
    (line(user_type=True), "user_type"),
    (line(user_type=None, booking={"user_type": 1}), "user_type"),
]


def lines_table(spark, raw_lines):
    return table(spark, "trip_lines", make_file_rows("a.json", raw_lines))


def test_reports_first_defect_for_each_line(spark):
    decoded_df = decode_lines(
        lines_table(spark, [raw_line for raw_line, _ in DEFECT_CASES])
    ).sort("line_no")
    assert [(row.raw_line, row.defect) for row in decoded_df.collect()] == DEFECT_CASES


def test_line_truncated_at_any_position_is_invalid_json(spark):
    full_line = line(tags=[1, [2]], remark='a "b" ] }')
    truncated_df = lines_table(
        spark, [full_line[:length] for length in range(1, len(full_line))]
    )
    assert collect_sorted(decode_lines(truncated_df).select("defect").distinct()) == [
        ("not_json",)
    ]


def test_string_and_numeric_station_ids_parse_identically(spark):
    parsed_df = parse_trips(
        lines_table(spark, [line(idunplug_station="64"), VALID_LINE])
    )
    assert (
        collect_sorted(parsed_df.select(*TRIP_COLUMNS))
        == [(4, "a", 64, 10, date(2019, 3, 4), 600, 1)] * 2
    )


def test_strict_parsing_skips_blank_lines(spark):
    assert (
        parse_trips(lines_table(spark, ["", VALID_LINE, "  "]), strict=True).count()
        == 1
    )


def test_strict_parsing_raises_even_if_invalid_line_is_filtered_out(spark):
    parsed_df = parse_trips(
        lines_table(spark, [VALID_LINE, line(ageRange=None)]), strict=True
    )
    with pytest.raises(
        PySparkException, match=r'Invalid trip line \(ageRange\).*"line_no":2'
    ):
        parsed_df.filter("age_range = 4").select("start_station").collect()


INTS = st.integers(-(2**31), 2**31 - 1)
BIGINTS = st.integers(-(2**63), 2**63 - 1)
TRIP_STRATEGY = st.tuples(INTS, st.text(), BIGINTS, BIGINTS, st.dates(), BIGINTS, INTS)


@settings(max_examples=10, deadline=None, derandomize=True)
@given(st.lists(TRIP_STRATEGY, min_size=10, max_size=30), st.booleans())
def test_trips_round_trip_through_json(spark, trips, ensure_ascii):
    records = [dict(zip(FIELD_OF.values(), trip)) for trip in trips]
    for record in records:
        record["unplug_hourTime"] = {
            "$date": f"{record['unplug_hourTime']}T23:00:00.000-1100"
        }
    raw_lines = [json.dumps(record, ensure_ascii=ensure_ascii) for record in records]
    assert collect_sorted(
        parse_trips(lines_table(spark, raw_lines)).select(*TRIP_COLUMNS)
    ) == sorted(trips)

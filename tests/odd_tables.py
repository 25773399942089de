"""Edge-case input tables with many ties, nulls, duplicates and boundary values.

All data is synthetic, and the malformed lines and timestamps are intentional.
"""

import json
import random
from datetime import date, datetime, timedelta
from itertools import product

from tests.builders import make_file_rows, line, make_record, make_trip

STATIONS = [-3, 0, 43, 43, 43, 63, 64, 65, 91, 92, 5_000_000_000]
RIDERS = ["", "a", "A", "a ", "ñ", "0000", "0000", "0000", "x" * 640]
SECONDS = [
    -5,
    0,
    1,
    59,
    60,
    299,
    300,
    300,
    600,
    600,
    3600,
    7199,
    7200,
    7201,
    604_800,
    10**12,
]
DAYS = [
    *(
        "2019-03-19",
        "2019-03-20",
        "2019-06-20",
        "2019-06-21",
        "2019-09-21",
        "2019-09-22",
    ),
    *(
        "2019-12-20",
        "2019-12-21",
        "2020-02-29",
        "2020-06-30",
        "2020-07-01",
        "2020-12-31",
    ),
]
TIMES = [
    *(
        "",
        "2019",
        "2019-03",
        "2019-3-4 08:00",
        "2019-03-4T08",
        " 2019-03-04",
        "04/03/2019 08:00",
    ),
    *(
        "1551682800000",
        "2019-02-29T08:00",
        "2019-13-01T08:00",
        "0000-01-01T08:00",
        "2019-03-04",
    ),
    *(
        "2019-03-04T24:00:00Z",
        "2019-03-04T8:00",
        "2019-03-04T+1:00",
        "2019-03-045 09:00",
    ),
]
FILES = [
    *(
        "201901.json",
        "201902 copy.json",
        "2020+01%20ñ=[1].json",
        "_202002.json",
        "2020:03.json",
    ),
    *(
        "201903.JSON",
        "202004.json.bak",
        "old/201904.json",
        "year=2020/05.json",
        "notes.txt",
    ),
]


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate the rows of every input table, keyed by table name."""
    rng = random.Random(seed)
    files = {name: _random_lines(rng) for name in FILES}
    files |= {"201905 sound.json": [line(), "", line()], "202006.json": ["", "cut off"]}
    retained_lines = files["201901.json"][20:]
    return {
        "trips": _with_duplicates(
            rng, [_with_nulls(rng, _random_trip(rng)) for _ in range(1500)]
        ),
        "trip_lines": [
            row for name, lines in files.items() for row in make_file_rows(name, lines)
        ],
        "reissued_lines": [
            *make_file_rows("201901.json", _random_lines(rng), "2021-01-01"),
            *make_file_rows(
                "201901.json",
                [*retained_lines, *retained_lines[:5], line()],
                "2021-01-02",
            ),
            *make_file_rows("201902 copy.json", [""], "2021-01-01"),
            *make_file_rows("202101.json", _random_lines(rng), "2021-01-03"),
            *make_file_rows("202102.json", [" "], "2021-01-03"),
            *make_file_rows("201901.json.tmp", _random_lines(rng), "2021-01-04"),
        ],
        "trip_feed": [
            _random_message(rng, message_id)
            for message_id in rng.sample(range(900), 900)
        ],
        "stations": [
            {"station_id": 0, "east_m": -(2**31), "north_m": 0, "docks": -1},
            {
                "station_id": 43,
                "station_name": " Hub",
                "east_m": 10,
                "north_m": 10,
                "docks": 30,
            },
            {
                "station_id": 64,
                "station_name": "Twin",
                "east_m": 10,
                "north_m": 10,
                "docks": 0,
            },
            {"station_id": 65, "station_name": "Twin", "east_m": 900},
            {"station_id": 91, "east_m": 3010, "north_m": 4010, "docks": 12},
            {
                "station_id": 777,
                "station_name": "Unused",
                "east_m": 5,
                "north_m": 5,
                "docks": 9,
            },
        ],
        "district_stations": [
            {"district": district, "station_id": station}
            for district, stations in {
                "Cañavela": [64, 64, 65, 43, None],
                "cañavela ": [92],
                "Norte": [43, 91, 12345],
                "Sin viajes": [777],
                "": [0],
                None: [63],
            }.items()
            for station in stations
        ],
        "report_requests": [
            {
                "request_id": request_id,
                "district": district,
                "season": season,
                "monthly": monthly,
            }
            for request_id, (district, (season, monthly)) in enumerate(
                product(
                    [
                        None,
                        "Cañavela",
                        "Cañavela",
                        "Norte",
                        "Sin viajes",
                        "Nowhere",
                        "",
                    ],
                    [(None, None), ("Verano", True), ("Otoño", False), ("otoño", None)],
                ),
                start=-2,
            )
        ],
    }


def _random_trip(rng: random.Random) -> dict:
    random_day = str(date(2019, 1, 1) + timedelta(rng.randrange(731)))
    row = make_trip(
        start=rng.choice(STATIONS),
        end=rng.choice([*STATIONS, 500]),
        day=rng.choice([random_day, rng.choice(DAYS), rng.choice(DAYS)]),
        seconds=rng.choice(SECONDS),
        user_type=rng.choice([-1, 0, 1, 1, 1, 2, 2, 3, 7]),
        age=rng.choice([-1, 0, 0, 2, 3, 4, 4, 5, 6, 99]),
        rider=rng.choice(RIDERS),
        hour=rng.choice([0, 8, 8, 9, 18, 23]),
    )
    return row | {"unplug_time": rng.choice(TIMES)} if rng.random() < 0.1 else row


def _random_lines(rng: random.Random) -> list[str]:
    lines = []
    for _ in range(80):
        fields = _with_nulls(rng, make_record(_random_trip(rng)))
        field_name, json_line = rng.choice(list(fields)), json.dumps(fields)
        mistyped = fields | {
            field_name: rng.choice(["64", "", "43b", 1.5, 64.0, True, [64], {}])
        }
        incomplete = {key: value for key, value in fields.items() if key != field_name}
        malformed = [
            "",
            " \t",
            json_line[: rng.randrange(len(json_line))],
            json_line * 2,
            f"[{json_line}]",
            "null",
        ]
        edge_cases = [
            json.dumps(mistyped),
            json.dumps(incomplete),
            rng.choice(malformed),
            f"  {json_line}\t",
        ]
        lines.append(rng.choice(edge_cases) if rng.random() < 0.3 else json_line)
    return _with_duplicates(rng, lines)


def _random_message(rng: random.Random, message_id: int) -> dict:
    # Both evenings precede an overnight DST transition in the test session's time zone.
    base_time = rng.choice([datetime(2020, 3, 7, 21), datetime(2020, 10, 31, 21)])
    jitter = timedelta(microseconds=rng.choice([0, 0, 0, 1, -1, 500_000]))
    departed_at = base_time + timedelta(minutes=5 * rng.randrange(96)) + jitter
    record_id = rng.choice(
        [rng.randrange(600), rng.randrange(600), -1, 2**40 + rng.randrange(9)]
    )
    payload = _random_trip(rng) | {"record_id": record_id, "departed_at": departed_at}
    received_at = base_time + timedelta(hours=rng.randrange(12))
    return _with_nulls(rng, payload) | {
        "message_id": message_id,
        "received_at": received_at,
    }


def _with_nulls(rng: random.Random, row: dict) -> dict:
    return {name: None if rng.random() < 0.02 else value for name, value in row.items()}


def _with_duplicates(rng: random.Random, rows: list) -> list:
    return rows + rng.choices(rows[:30], k=len(rows) // 10)

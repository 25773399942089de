"""Test data builders. All rows, rider codes and log lines are synthetic."""

import json
from collections.abc import Iterable
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from spokewise.sources.archive import filter_valid_trips
from spokewise.sources.tables import SCHEMAS

# Synthetic, intentionally malformed input.
MALFORMED_LINE = "cut off"

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}


def make_trip(
    start=64,
    end=10,
    day="2019-03-04",
    seconds=600,
    user_type=1,
    age=4,
    rider="a",
    hour=8,
):
    """Build a trip archive row."""
    return {
        "user_day_code": rider,
        "start_station": start,
        "end_station": end,
        "unplug_time": f"{day}T{hour:02d}:00:00.000+0100",
        "travel_seconds": seconds,
        "user_type": user_type,
        "age_range": age,
    }


def make_record(row: dict | None = None, **fields) -> dict:
    """Convert an archive row to a JSON log record, overriding or adding any `fields`."""
    row = row or make_trip()
    return {
        "ageRange": row["age_range"],
        "user_day_code": row["user_day_code"],
        "idunplug_station": row["start_station"],
        "idplug_station": row["end_station"],
        "unplug_hourTime": {"$date": row["unplug_time"]},
        "travel_time": row["travel_seconds"],
        "user_type": row["user_type"],
    } | fields


def line(row: dict | None = None, **fields) -> str:
    """Serialize the result of `make_record` as a JSON line."""
    return json.dumps(make_record(row, **fields))


def make_file_rows(
    file_path: str, lines: Iterable[str], issued_at: str | None = None
) -> list[dict]:
    """Build one file's rows for `trip_lines`, or for `reissued_lines` if `issued_at` is given."""
    reissue_fields = (
        {"issued_at": datetime.fromisoformat(issued_at)} if issued_at else {}
    )
    return [
        {"file_path": file_path, "line_no": line_no, "raw_line": text, **reissue_fields}
        for line_no, text in enumerate(lines, 1)
    ]


def make_message(
    message_id, record_id, departed, received="2020-12-20 12:00", **fields
) -> dict:
    """Build a feed message. `fields` are passed to `make_trip`."""
    return make_trip(**fields) | {
        "message_id": message_id,
        "record_id": record_id,
        "departed_at": departed and datetime.fromisoformat(departed),
        "received_at": datetime.fromisoformat(received),
    }


def make_arrow_table(name: str, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table with the schema of input table `name`. Missing columns are null."""
    fields = (field.split() for field in SCHEMAS[name].split(","))
    schema = pa.schema(
        [(column, _ARROW_TYPES[data_type]) for column, data_type in fields]
    )
    return pa.Table.from_pylist(list(rows), schema)


def table(spark: SparkSession, name: str, rows: Iterable[dict]) -> DataFrame:
    """Return the result of `make_arrow_table` as a DataFrame."""
    return spark.createDataFrame(make_arrow_table(name, rows), SCHEMAS[name])


def trips(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    """Build a DataFrame of the valid trips in the given archive rows."""
    return filter_valid_trips(table(spark, "trips", rows))


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write all input tables to `folder` as Parquet. Omitted tables are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def write_files(folder: Path, files: dict[str, Iterable[str]]) -> str:
    """Write text files, given as lists of lines, to an input folder."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, lines in files.items():
        (folder / name).parent.mkdir(exist_ok=True)
        (folder / name).write_text(
            "".join(f"{text}\n" for text in lines), encoding="utf-8"
        )
    return str(folder)


# Twelve trips covering both sides of each season boundary and of the default district's bounds.
EDGE_TRIPS = [
    make_trip(64, 10, "2019-03-04", 600, 1, 4, hour=0),
    make_trip(64, 20, "2019-03-04", 300, 1, 4),
    make_trip(91, 20, "2019-03-04", 900, 1, 5, hour=23),
    make_trip(70, 30, "2019-03-19", 1200, 2, 0),
    make_trip(65, 30, "2019-03-19", 1800, 2, 0, hour=23),
    make_trip(80, 80, "2019-03-20", 60, 0, 3, hour=0),
    make_trip(91, 10, "2019-06-20", 420, 1, 4, hour=23),
    make_trip(91, 40, "2019-06-21", 480, 1, 5, hour=0),
    make_trip(70, 40, "2019-09-21", 3600, 3, 5),
    make_trip(65, 50, "2019-09-22", 720, 1, 6, hour=0),
    make_trip(63, 64, "2019-12-20", 240, 1, 4),
    make_trip(92, 91, "2019-12-21", 360, 2, 2, hour=0),
]

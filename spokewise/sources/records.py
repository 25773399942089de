"""Parse JSON lines into typed trips and report why the remaining lines are rejected.

The functions take a batch or streaming DataFrame with a `raw_line` column and pass its other
columns through. Each line is parsed once, inside the JVM.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokewise.domains import TRIP_COLUMNS
from spokewise.functions.dates import parse_local_date
from spokewise.functions.once import evaluate_once

# Station IDs are strings so that 64 and "64" both parse. The rider code is a variant because a
# string field would also accept a number or an object.
RECORD_SCHEMA = (
    "ageRange int, user_day_code variant, idunplug_station string, idplug_station string, "
    "unplug_hourTime struct<`$date`: string>, travel_time bigint, user_type int"
)

# Maps each trip column to its source JSON field, in validation order.
FIELD_OF = {
    "age_range": "ageRange",
    "user_day_code": "user_day_code",
    "start_station": "idunplug_station",
    "end_station": "idplug_station",
    "trip_date": "unplug_hourTime",
    "travel_seconds": "travel_time",
    "user_type": "user_type",
}

BLANK = "blank"
NOT_JSON = "not_json"

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def decode_lines(lines_df: DataFrame) -> DataFrame:
    """Add the trip columns and `defect` to every line.

    `defect` is null for a valid trip. Otherwise it is 'blank', 'not_json' or the name of the first
    JSON field that is missing, null or of the wrong type.
    """
    # `from_json` ignores any text after the first value. To detect trailing content, parse the line
    # as the first element of an array, followed by a sentinel. The sentinel holds the line's own
    # hash, so a line cannot forge it and close the array early.
    line_hash = F.xxhash64("raw_line")
    json_array = F.concat(
        F.lit("["), "raw_line", F.lit(',{"travel_time":'), line_hash, F.lit("}]")
    )
    parsed_df = lines_df.withColumn(
        "items",
        F.from_json(
            json_array, f"array<struct<{RECORD_SCHEMA}>>", _STRICT_JSON_OPTIONS
        ),
    )
    record = F.get("items", 0)
    has_sentinel = (F.size("items") == 2) & F.get("items", 1)["travel_time"].eqNullSafe(
        line_hash
    )
    is_object = record.isNotNull() & has_sentinel
    fields = evaluate_once(
        F.struct(is_object.alias("is_object"), *_trip_columns(record))
    )
    decoded_df = parsed_df.withColumn("fields", fields).select(
        *lines_df.columns, "fields.*"
    )
    return decoded_df.withColumn("defect", _first_defect()).drop("is_object")


def parse_trips(lines_df: DataFrame, strict: bool = False) -> DataFrame:
    """Replace `raw_line` with the trip columns, keeping only valid trips.

    With `strict`, a line that is neither a valid trip nor blank fails the job, even if a
    downstream filter would have excluded it.
    """
    passthrough_cols = [name for name in lines_df.columns if name != "raw_line"]
    trip_array = F.when(is_trip(), F.array(F.struct(*TRIP_COLUMNS)))
    if strict:
        line_json = F.to_json(F.struct(*lines_df.columns))
        error_message = F.format_string(
            "Invalid trip line (%s): %s", "defect", line_json
        )
        trip_array = trip_array.when(is_invalid(), F.raise_error(error_message))
    return decode_lines(lines_df).select(*passthrough_cols, F.inline(trip_array))


def is_trip() -> Column:
    """Check whether a decoded line is a valid trip."""
    return F.col("defect").isNull()


def is_blank() -> Column:
    """Check whether a decoded line is empty or contains only spaces and tabs."""
    return F.col("defect").eqNullSafe(BLANK)


def is_invalid() -> Column:
    """Check whether a decoded line is neither a valid trip nor blank."""
    return ~is_trip() & ~is_blank()


def _trip_columns(record: Column) -> list[Column]:
    column_exprs = {column: record[field] for column, field in FIELD_OF.items()}
    rider_code = column_exprs["user_day_code"]
    column_exprs.update(
        user_day_code=F.when(
            F.schema_of_variant(rider_code) == "STRING", rider_code.cast("string")
        ),
        start_station=_parse_station_id(column_exprs["start_station"]),
        end_station=_parse_station_id(column_exprs["end_station"]),
        trip_date=parse_local_date(column_exprs["trip_date"]["$date"]),
    )
    return [expr.alias(column) for column, expr in column_exprs.items()]


def _parse_station_id(raw_id: Column) -> Column:
    return F.when(raw_id.rlike(r"^-?[0-9]+\z"), raw_id.try_cast("bigint"))


def _first_defect() -> Column:
    non_object_defect = F.when(F.col("raw_line").rlike(r"^[ \t]*\z"), BLANK).otherwise(
        NOT_JSON
    )
    null_checks = " ".join(
        f"WHEN {column} IS NULL THEN '{field}'" for column, field in FIELD_OF.items()
    )
    return F.when(F.col("is_object"), F.expr(f"CASE {null_checks} END")).otherwise(
        non_object_defect
    )

"""Domain constants for trip logs: schema, codes, seasons and default settings."""

TRIP_SCHEMA = (
    "age_range int, user_day_code string, start_station bigint, end_station bigint, "
    "trip_date date, travel_seconds bigint, user_type int"
)
TRIP_COLUMNS = tuple(field.split()[0] for field in TRIP_SCHEMA.split(","))

# Spanish day names, Monday first.
WEEKDAY_NAMES = (
    "Lunes",
    "Martes",
    "Miércoles",
    "Jueves",
    "Viernes",
    "Sábado",
    "Domingo",
)

# Start (month, day) of each season. A season ends when the next one starts.
SEASON_STARTS = {
    "Primavera": (3, 20),
    "Verano": (6, 21),
    "Otoño": (9, 22),
    "Invierno": (12, 21),
}

# Labels for the user type and age range codes.
USER_TYPE_LABELS = {
    0: "undetermined",
    1: "annual pass",
    2: "occasional",
    3: "company staff",
}
AGE_LABELS = {
    0: "undetermined",
    1: "0-16",
    2: "17-18",
    3: "19-26",
    4: "27-40",
    5: "41-65",
    6: "66 and over",
}

UNDETERMINED, ANNUAL_PASS, OCCASIONAL, STAFF = USER_TYPE_LABELS
KNOWN_AGES = range(1, 7)

# Documented codes for each dimension. Logs also contain undocumented codes.
CODES = {
    "weekday": range(7),
    "user_type": range(4),
    "age_range": range(7),
    "month": range(1, 13),
}

# Charts exclude the undetermined user type but include the undetermined age range.
CHARTED_CODES = {"age_range": range(7), "user_type": range(1, 4), "month": range(1, 13)}

# Dimensions used for station rankings, and the station column for each trip endpoint.
SEGMENT_DIMENSIONS = ("weekday", "user_type", "age_range")
ENDPOINT_COLUMNS = {"origin": "start_station", "destination": "end_station"}
ROUTE_KEYS = tuple(ENDPOINT_COLUMNS.values())
RIDER_GROUP_KEYS = ("user_type", "age_range")

# A rider code is only valid for one day, so identifying a rider requires this composite key.
RIDER_DAY_KEYS = ("trip_date", "user_day_code")

# Shorter trips are mostly immediate returns; longer ones are mostly bikes that were not docked.
PLAUSIBLE_SECONDS = (60, 7200)

# Report defaults: the district and its stations (64 to 91), plus the season and calendar year
# for runs that need them.
DEFAULT_DISTRICT = "Cañavela"
DEFAULT_STATIONS = tuple(range(64, 92))
DEFAULT_SEASON = "Primavera"
DEFAULT_ASSUMED_YEAR = 2017

# Placeholder for stations that are not mapped to any district.
NO_DISTRICT = "(none)"

SELECT count(DISTINCT month(trip_date)) AS months, months = 12 AS is_full_year
FROM valid_trips

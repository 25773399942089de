WITH coded AS (
    SELECT dimension, code, start_station AS origin, end_station AS destination
    FROM valid_trips UNPIVOT (code FOR dimension IN (weekday, user_type, age_range))
)
SELECT dimension, code, endpoint, station, count(*) AS trips
FROM coded UNPIVOT (station FOR endpoint IN (origin, destination))
GROUP BY ALL

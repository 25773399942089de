SELECT 'user_day_code' AS column_name, count(*) AS total_rows,
       count(*) - count(user_day_code) AS null_rows,
       count(*) FILTER (user_day_code = '') AS odd_rows,
       count(DISTINCT user_day_code) AS distinct_values
FROM trips
UNION ALL
SELECT 'start_station', count(*), count(*) - count(start_station),
       count(*) FILTER (start_station IS NOT NULL
                        AND start_station NOT IN (SELECT station_id FROM stations)),
       count(DISTINCT start_station)
FROM trips
UNION ALL
SELECT 'end_station', count(*), count(*) - count(end_station),
       count(*) FILTER (end_station IS NOT NULL
                        AND end_station NOT IN (SELECT station_id FROM stations)),
       count(DISTINCT end_station)
FROM trips
UNION ALL
SELECT 'unplug_time', count(*), count(*) - count(unplug_time),
       count(*) FILTER (unplug_time IS NOT NULL AND coalesce(year(
           TRY_CAST(regexp_extract(unplug_time, '^\d{4}-\d{2}-\d{2}') AS DATE)), 0) < 1),
       count(DISTINCT unplug_time)
FROM trips
UNION ALL
SELECT 'travel_seconds', count(*), count(*) - count(travel_seconds),
       count(*) FILTER (travel_seconds <= 0),
       count(DISTINCT travel_seconds)
FROM trips
UNION ALL
SELECT 'user_type', count(*), count(*) - count(user_type),
       count(*) FILTER (user_type NOT BETWEEN 0 AND 3),
       count(DISTINCT user_type)
FROM trips
UNION ALL
SELECT 'age_range', count(*), count(*) - count(age_range),
       count(*) FILTER (age_range NOT BETWEEN 0 AND 6),
       count(DISTINCT age_range)
FROM trips

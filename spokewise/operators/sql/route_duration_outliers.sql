WITH rides AS (
    SELECT * FROM valid_trips WHERE travel_seconds > 0 AND start_station <> end_station
), medians AS (
    SELECT start_station, end_station,
           list_sort(list(travel_seconds))[(count(*) + 1) // 2] AS median_seconds
    FROM rides
    GROUP BY start_station, end_station
    HAVING count(*) >= 10
)
SELECT age_range, user_day_code, start_station, end_station, trip_date, travel_seconds, user_type,
       median_seconds
FROM rides JOIN medians USING (start_station, end_station)
WHERE travel_seconds > 3 * median_seconds

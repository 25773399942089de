SELECT user_day_code, start_station, end_station, unplug_time, travel_seconds, user_type, age_range,
       count(*) AS copies
FROM trips
GROUP BY ALL
HAVING count(*) > 1

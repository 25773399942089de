SELECT season, weekday, user_type, age_range, count(*) AS trips, avg(travel_seconds) AS mean_seconds
FROM valid_trips
GROUP BY CUBE (season, weekday, user_type, age_range)
HAVING count(*) > 0

SELECT age_range, avg(travel_seconds) AS mean_seconds, avg(travel_seconds) / 60 AS mean_minutes
FROM valid_trips
GROUP BY age_range

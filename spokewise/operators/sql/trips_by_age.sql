SELECT age_range, count(*) AS trips
FROM valid_trips
GROUP BY age_range

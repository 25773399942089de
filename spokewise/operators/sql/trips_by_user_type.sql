SELECT user_type, count(*) AS trips
FROM valid_trips
GROUP BY user_type

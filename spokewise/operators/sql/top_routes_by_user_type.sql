SELECT user_type, CAST(row_number() OVER most_ridden AS INT) AS position,
       start_station, end_station, count(*) AS trips
FROM valid_trips
WHERE user_type BETWEEN 0 AND 3
GROUP BY user_type, start_station, end_station
WINDOW most_ridden AS (PARTITION BY user_type ORDER BY count(*) DESC, start_station, end_station)
QUALIFY position <= 10

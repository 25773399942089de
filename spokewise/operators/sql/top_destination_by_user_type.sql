WITH winners AS (
    SELECT user_type, end_station AS station, count(*) AS trips
    FROM valid_trips
    GROUP BY user_type, station
    QUALIFY row_number() OVER (PARTITION BY user_type ORDER BY trips DESC, station) = 1
)
SELECT CAST(code AS INT) AS user_type, station, coalesce(trips, 0) AS trips
FROM range(4) AS codes(code) LEFT JOIN winners ON user_type = code

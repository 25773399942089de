WITH winners AS (
    SELECT age_range, end_station AS station, count(*) AS trips
    FROM valid_trips
    GROUP BY age_range, station
    QUALIFY row_number() OVER (PARTITION BY age_range ORDER BY trips DESC, station) = 1
)
SELECT CAST(code AS INT) AS age_range, station, coalesce(trips, 0) AS trips
FROM range(7) AS codes(code) LEFT JOIN winners ON age_range = code

WITH winners AS (
    SELECT weekday, end_station AS station, count(*) AS trips
    FROM valid_trips
    GROUP BY weekday, station
    QUALIFY row_number() OVER (PARTITION BY weekday ORDER BY trips DESC, station) = 1
)
SELECT CAST(code AS INT) AS weekday, station, coalesce(trips, 0) AS trips
FROM range(7) AS codes(code) LEFT JOIN winners ON weekday = code

WITH winners AS (
    SELECT trip_date, age_range, start_station AS station, count(*) AS trips
    FROM valid_trips
    GROUP BY trip_date, age_range, station
    QUALIFY row_number() OVER (PARTITION BY trip_date, age_range ORDER BY trips DESC, station) = 1
        AND count(*) OVER (PARTITION BY trip_date, age_range) >= 2
), groups AS (
    SELECT DISTINCT trip_date, CAST(unnest(range(7)) AS INT) AS age_range FROM valid_trips
)
SELECT trip_date, age_range, station, coalesce(trips, 0) AS trips
FROM groups LEFT JOIN winners USING (trip_date, age_range)

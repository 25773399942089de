WITH measured AS (
    SELECT user_type, age_range, travel_seconds,
           sqrt(pow(CAST(a.east_m AS BIGINT) - b.east_m, 2)
                + pow(CAST(a.north_m AS BIGINT) - b.north_m, 2)) AS metres
    FROM valid_trips
    JOIN stations AS a ON a.station_id = start_station
    JOIN stations AS b ON b.station_id = end_station
    WHERE travel_seconds > 0 AND start_station <> end_station AND metres IS NOT NULL
)
SELECT user_type, age_range, count(*) AS trips, avg(metres) AS mean_metres,
       3.6 * sum(metres) / sum(travel_seconds) AS speed_kmh
FROM measured
GROUP BY ALL

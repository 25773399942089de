WITH rides AS (
    SELECT * FROM current_versions WHERE departed_at IS NOT NULL
), levels AS (
    SELECT station, CAST(instant AS DATE) AS day,
           CAST(sum(change) OVER (PARTITION BY station, day ORDER BY instant) AS BIGINT) AS gained
    FROM (
        SELECT start_station AS station, departed_at AS instant, -1 AS change FROM rides
        UNION ALL
        SELECT end_station, departed_at + to_seconds(travel_seconds), 1 FROM rides
        WHERE travel_seconds BETWEEN 0 AND epoch(TIMESTAMP '9999-12-31 23:59:59' - departed_at)
    )
    WHERE station IS NOT NULL
)
SELECT station, day, greatest(-min(gained), 0) AS bikes_needed,
       greatest(max(gained), 0) AS free_docks_needed, docks,
       bikes_needed + free_docks_needed > docks AS needs_van
FROM levels LEFT JOIN stations ON station_id = station AND docks > 0
GROUP BY station, day, docks

WITH routes AS (
    SELECT start_station, end_station, count(*) AS trips, avg(travel_seconds) AS mean_seconds,
           100 * count(*) / sum(count(*)) OVER (PARTITION BY start_station) AS share_pct
    FROM valid_trips
    GROUP BY start_station, end_station
)
SELECT there.*, coalesce(back.trips, 0) AS reverse_trips
FROM routes AS there
LEFT JOIN routes AS back
    ON back.start_station = there.end_station AND back.end_station = there.start_station

WITH daily AS (
    SELECT district, trip_date, count(*) AS departures
    FROM valid_trips JOIN district_members ON station_id = start_station
    GROUP BY ALL
), span AS (
    SELECT generate_series(min(trip_date), max(trip_date), INTERVAL 1 DAY) AS days FROM valid_trips
), series AS (
    SELECT district, CAST(unnest((SELECT days FROM span)) AS DATE) AS trip_date
    FROM (SELECT DISTINCT district FROM daily)
)
SELECT district, trip_date, coalesce(departures, 0) AS trips,
       avg(trips) OVER (PARTITION BY district ORDER BY trip_date ROWS 6 PRECEDING) AS mean_7d
FROM series LEFT JOIN daily USING (district, trip_date)

WITH traffic AS (
    SELECT station, count(*) FILTER (side = 'start_station') AS starts,
           count(*) FILTER (side = 'end_station') AS ends,
           min(trip_date) AS first_date, max(trip_date) AS last_date
    FROM valid_trips UNPIVOT (station FOR side IN (start_station, end_station))
    GROUP BY station
)
SELECT coalesce(station, station_id) AS station, station_id IS NOT NULL AS registered, station_name,
       coalesce(starts, 0) AS departures, coalesce(ends, 0) AS arrivals,
       CASE WHEN docks > 0 THEN departures / docks END AS departures_per_dock, first_date, last_date
FROM traffic FULL JOIN stations ON station = station_id

WITH daily AS (
    SELECT station, trip_date, count(*) FILTER (side = 'start_station') AS departures,
           count(*) FILTER (side = 'end_station') AS arrivals, arrivals - departures AS net
    FROM valid_trips UNPIVOT (station FOR side IN (start_station, end_station))
    GROUP BY station, trip_date
)
SELECT *, CAST(sum(net) OVER (PARTITION BY station ORDER BY trip_date) AS BIGINT) AS running_net
FROM daily

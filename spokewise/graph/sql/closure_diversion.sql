WITH closures AS (${station_idle_spells}), pairs AS (
    SELECT station, idle_from, idle_to, other.station_id AS neighbour,
           sqrt((CAST(own.east_m AS DOUBLE) - other.east_m) ** 2
                + (CAST(own.north_m AS DOUBLE) - other.north_m) ** 2) AS metres
    FROM closures
    JOIN stations AS own ON own.station_id = station
    JOIN stations AS other ON other.station_id <> station
    WHERE metres <= 500
)
SELECT station, idle_from, idle_to, neighbour, metres,
       count(*) FILTER (start_station = neighbour AND trip_date < idle_from) AS trips_before,
       count(*) FILTER (start_station = neighbour AND trip_date >= idle_from) AS trips_during,
       trips_before * count(*) FILTER (trip_date >= idle_from)
           / count(*) FILTER (trip_date < idle_from) AS expected_trips,
       trips_during / nullif(expected_trips, 0) AS lift
FROM pairs JOIN valid_trips ON trip_date BETWEEN idle_from - 28 AND idle_to
GROUP BY station, idle_from, idle_to, neighbour, metres

WITH rides AS (
    SELECT * FROM valid_trips WHERE hour IS NOT NULL AND start_station <> end_station
), waits AS (
    SELECT start_station, end_station,
           (SELECT min(back.hour)
            FROM rides AS back
            WHERE back.trip_date = there.trip_date AND back.user_day_code = there.user_day_code
              AND back.start_station = there.end_station AND back.end_station = there.start_station
              AND back.hour > there.hour) - hour AS hours_away
    FROM rides AS there
)
SELECT start_station, end_station, count(*) AS trips, count(hours_away) AS returned_trips,
       avg(hours_away) AS mean_hours_away
FROM waits
GROUP BY ALL

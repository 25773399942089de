WITH flaws(flaw, district, station) AS (
    SELECT 'incomplete', * FROM district_stations WHERE district IS NULL OR station_id IS NULL
    UNION
    SELECT 'repeated', district, station_id FROM district_stations GROUP BY ALL HAVING count(*) > 1
    UNION
    SELECT 'shared', * FROM district_members QUALIFY count(*) OVER (PARTITION BY station_id) > 1
    UNION
    SELECT 'unregistered', * FROM district_members ANTI JOIN stations USING (station_id)
    UNION
    SELECT 'respelt', a.*
    FROM district_stations AS a
    JOIN district_stations AS b
        ON a.district <> b.district AND lower(trim(a.district)) = lower(trim(b.district))
    UNION
    SELECT 'unlisted', NULL, start_station
    FROM valid_trips ANTI JOIN district_members ON station_id = start_station
)
SELECT flaw, district, station, count(start_station) AS departures
FROM flaws LEFT JOIN valid_trips ON start_station = station
GROUP BY ALL

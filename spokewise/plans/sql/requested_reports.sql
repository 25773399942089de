WITH asked AS (
    SELECT request_id, district, season, 1 AS min_stations,
           coalesce(monthly, (SELECT count(DISTINCT month(trip_date)) = 12 FROM valid_trips))
               AS monthly
    FROM report_requests
    WHERE season IS NULL OR season IN ('Primavera', 'Verano', 'Otoño', 'Invierno')
), kept AS (
    SELECT request_id, valid_trips.*
    FROM asked
    JOIN valid_trips ON asked.season IS NULL OR asked.season = valid_trips.season
    LEFT JOIN district_members AS listed
        ON listed.district = asked.district AND listed.station_id = start_station
    WHERE asked.district IS NULL OR listed.district IS NOT NULL
)
SELECT * FROM (${report_answers})
UNION ALL
SELECT request_id, 'refused', 0, NULL, NULL, NULL, NULL
FROM report_requests ANTI JOIN asked USING (request_id)

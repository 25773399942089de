-- Each station once for every district that lists it.
SELECT DISTINCT district, station_id
FROM district_stations
WHERE district IS NOT NULL AND station_id IS NOT NULL

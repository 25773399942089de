SELECT coalesce(origin.district, '(none)') AS from_district,
       coalesce(destination.district, '(none)') AS to_district,
       count(*) AS trips, avg(travel_seconds) AS mean_seconds
FROM valid_trips
LEFT JOIN district_members AS origin ON origin.station_id = start_station
LEFT JOIN district_members AS destination ON destination.station_id = end_station
GROUP BY ALL

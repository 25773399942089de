SELECT trip_date, user_day_code, count(*) AS trips,
       CAST(sum(travel_seconds) AS BIGINT) AS total_seconds,
       count(*) FILTER (start_station = end_station) AS round_trips,
       list_sort(list_distinct(flatten(list([start_station, end_station])))) AS stations
FROM valid_trips
GROUP BY trip_date, user_day_code

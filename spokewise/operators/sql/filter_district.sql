SELECT age_range, user_day_code, start_station, end_station, trip_date, travel_seconds, user_type
FROM valid_trips
WHERE start_station IN (SELECT station_id FROM district_members WHERE district = 'Cañavela')

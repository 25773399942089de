SELECT age_range, user_day_code, start_station, end_station, trip_date, travel_seconds, user_type
FROM valid_trips
WHERE season = 'Primavera'

SELECT dimension, code, end_station AS station, user_day_code, start_station AS other_station,
       trip_date
FROM valid_trips UNPIVOT (code FOR dimension IN (age_range, user_type, weekday))
WHERE (dimension, code) IN (('age_range', 4), ('user_type', 1), ('weekday', 0))

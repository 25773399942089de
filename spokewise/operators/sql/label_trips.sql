SELECT age_range, user_day_code, start_station, end_station, trip_date, travel_seconds, user_type,
       CASE user_type WHEN 0 THEN 'undetermined' WHEN 1 THEN 'annual pass'
                      WHEN 2 THEN 'occasional' WHEN 3 THEN 'company staff' END AS user_type_label,
       CASE age_range WHEN 0 THEN 'undetermined' WHEN 1 THEN '0-16' WHEN 2 THEN '17-18'
                      WHEN 3 THEN '19-26' WHEN 4 THEN '27-40' WHEN 5 THEN '41-65'
                      WHEN 6 THEN '66 and over' END AS age_label
FROM valid_trips

SELECT 'archive' AS source, age_range, user_day_code, start_station, end_station, trip_date,
       travel_seconds, user_type
FROM valid_trips
UNION ALL
SELECT 'folder', * EXCLUDE (file_path)
FROM folder_trips

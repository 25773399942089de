SELECT file_path, age_range, user_day_code, start_station, end_station, trip_date, travel_seconds,
       user_type
FROM decoded_lines
WHERE taken
QUALIFY issued_at IS NOT DISTINCT FROM max(issued_at) OVER (PARTITION BY file_path)
    AND defect IS NULL

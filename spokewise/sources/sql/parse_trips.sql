SELECT file_path, line_no, age_range, user_day_code, start_station, end_station, trip_date,
       travel_seconds, user_type
FROM decoded_lines
WHERE issued_at IS NULL AND defect IS NULL

-- The trips of the delivered files that are taken in.
SELECT file_path, age_range, user_day_code, start_station, end_station, trip_date, travel_seconds,
       user_type
FROM decoded_lines
WHERE issued_at IS NULL AND taken AND defect IS NULL

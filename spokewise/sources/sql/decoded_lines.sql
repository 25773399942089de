-- Delivered lines (issued_at is null) and reissued ones, with their trip columns and defect.
WITH lines AS (
    SELECT *, CASE WHEN json_valid(raw_line) THEN CAST(raw_line AS JSON) END AS doc
    FROM (SELECT * FROM trip_lines UNION ALL BY NAME SELECT * FROM reissued_lines)
), fields AS (
    SELECT file_path, issued_at, line_no, raw_line,
           file_path LIKE '%.json' AND file_path NOT LIKE '%/%' AS taken,
           coalesce(json_type(doc) = 'OBJECT', false) AS is_object,
           CASE WHEN json_type(doc, '/ageRange') IN ('BIGINT', 'UBIGINT')
                THEN TRY_CAST(doc ->> '/ageRange' AS INT) END AS age_range,
           CASE WHEN json_type(doc, '/user_day_code') = 'VARCHAR'
                THEN doc ->> '/user_day_code' END AS user_day_code,
           TRY_CAST(regexp_extract(doc ->> '/idunplug_station', '^-?\d+$') AS BIGINT)
               AS start_station,
           TRY_CAST(regexp_extract(doc ->> '/idplug_station', '^-?\d+$') AS BIGINT) AS end_station,
           TRY_CAST(regexp_extract(doc ->> '/unplug_hourTime/$date', '^\d{4}-\d{2}-\d{2}') AS DATE)
               AS trip_date,
           CASE WHEN json_type(doc, '/travel_time') IN ('BIGINT', 'UBIGINT')
                THEN TRY_CAST(doc ->> '/travel_time' AS BIGINT) END AS travel_seconds,
           CASE WHEN json_type(doc, '/user_type') IN ('BIGINT', 'UBIGINT')
                THEN TRY_CAST(doc ->> '/user_type' AS INT) END AS user_type
    FROM lines
)
SELECT *,
       CASE WHEN regexp_full_match(raw_line, '[ \t]*') THEN 'blank'
            WHEN NOT is_object THEN 'not_json'
            WHEN age_range IS NULL THEN 'ageRange'
            WHEN user_day_code IS NULL THEN 'user_day_code'
            WHEN start_station IS NULL THEN 'idunplug_station'
            WHEN end_station IS NULL THEN 'idplug_station'
            WHEN trip_date IS NULL OR year(trip_date) < 1 THEN 'unplug_hourTime'
            WHEN travel_seconds IS NULL THEN 'travel_time'
            WHEN user_type IS NULL THEN 'user_type' END AS defect
FROM fields

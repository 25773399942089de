WITH dated AS (
    SELECT *, max(issued_at) OVER (PARTITION BY file_path) AS latest FROM decoded_lines WHERE taken
), copies AS (
    SELECT file_path, count(*) FILTER (defect IS NULL AND issued_at IS NULL) AS earlier,
           count(*) FILTER (defect IS NULL AND issued_at = latest) AS later
    FROM dated
    WHERE latest IS NOT NULL
    GROUP BY file_path, age_range, user_day_code, start_station, end_station, trip_date,
             travel_seconds, user_type
)
SELECT file_path, CAST(sum(least(earlier, later)) AS BIGINT) AS kept,
       CAST(sum(greatest(earlier - later, 0)) AS BIGINT) AS removed,
       CAST(sum(greatest(later - earlier, 0)) AS BIGINT) AS added
FROM copies
GROUP BY file_path

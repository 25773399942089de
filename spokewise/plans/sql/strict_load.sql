SELECT file_path, count(*) FILTER (defect <> 'blank') = 0 AS loaded,
       min(line_no) FILTER (defect <> 'blank') AS first_bad_line,
       CASE WHEN loaded THEN count(*) FILTER (defect IS NULL) ELSE 0 END AS trips_loaded
FROM decoded_lines
WHERE issued_at IS NULL AND taken
GROUP BY file_path

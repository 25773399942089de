SELECT file_path, taken,
       CASE WHEN taken THEN count(*) FILTER (defect IS NULL) END AS trips,
       CASE WHEN taken THEN count(*) FILTER (defect = 'blank') END AS blank_lines,
       CASE WHEN taken THEN count(*) FILTER (defect <> 'blank') END AS invalid_lines,
       min(trip_date) FILTER (taken AND defect IS NULL) AS first_date,
       max(trip_date) FILTER (taken AND defect IS NULL) AS last_date
FROM decoded_lines
WHERE issued_at IS NULL
GROUP BY file_path, taken

-- Archive rows with every field and a real date, and the calendar values derived from that.
SELECT *,
       CAST(isodow(trip_date) - 1 AS INT) AS weekday,
       CASE WHEN regexp_full_match(substr(unplug_time, 12, 2), '[01][0-9]|2[0-3]')
            THEN CAST(substr(unplug_time, 12, 2) AS INT) END AS hour,
       CASE WHEN strftime(trip_date, '%m-%d') BETWEEN '03-20' AND '06-20' THEN 'Primavera'
            WHEN strftime(trip_date, '%m-%d') BETWEEN '06-21' AND '09-21' THEN 'Verano'
            WHEN strftime(trip_date, '%m-%d') BETWEEN '09-22' AND '12-20' THEN 'Otoño'
            ELSE 'Invierno' END AS season
FROM (
    SELECT *, TRY_CAST(regexp_extract(unplug_time, '^\d{4}-\d{2}-\d{2}') AS DATE) AS trip_date
    FROM trips
)
WHERE COLUMNS(*) IS NOT NULL AND year(trip_date) >= 1

SELECT CAST(code AS INT) AS age_range, count(trip_date) AS trips,
       100 * count(trip_date) / nullif(sum(count(trip_date)) OVER (), 0) AS share_pct
FROM range(0, 7) AS codes(code) LEFT JOIN valid_trips ON age_range = code
GROUP BY code

SELECT CAST(code AS INT) AS user_type, count(trip_date) AS trips,
       100 * count(trip_date) / nullif(sum(count(trip_date)) OVER (), 0) AS share_pct
FROM range(1, 4) AS codes(code) LEFT JOIN valid_trips ON user_type = code
GROUP BY code

SELECT CAST(code AS INT) AS month, count(trip_date) AS trips
FROM range(1, 13) AS codes(code) LEFT JOIN valid_trips ON month(trip_date) = code
GROUP BY code

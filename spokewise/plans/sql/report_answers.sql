-- The eleven analyses for each row of asked(request_id, monthly, min_stations), computed on the
-- trips that kept(request_id, ...) holds for it.
WITH coded AS (
    SELECT request_id, title, code, travel_seconds, origin, destination
    FROM (
        SELECT request_id, travel_seconds, start_station AS origin, end_station AS destination,
               user_type, age_range AS age, CAST(isodow(trip_date) - 1 AS INT) AS weekday,
               CAST(month(trip_date) AS INT) AS month
        FROM kept
    ) UNPIVOT (code FOR title IN (weekday, user_type, age, month))
), winners AS (
    SELECT request_id, endpoint, title, code, station, count(*) AS trips,
           count(*) OVER (PARTITION BY request_id, endpoint, title, code) AS rivals
    FROM coded UNPIVOT (station FOR endpoint IN (origin, destination))
    GROUP BY request_id, endpoint, title, code, station
    QUALIFY row_number() OVER (
        PARTITION BY request_id, endpoint, title, code ORDER BY trips DESC, station
    ) = 1
), places AS (
    SELECT request_id, endpoint, title, CAST(unnest(range(codes)) AS INT) AS code,
           CASE WHEN title = 'weekday' THEN 1 ELSE min_stations END AS minimum
    FROM (
        SELECT *, unnest(['weekday', 'user_type', 'age']) AS title, unnest([7, 4, 7]) AS codes
        FROM (SELECT *, unnest(['origin', 'destination']) AS endpoint FROM asked)
    )
), months AS (
    SELECT request_id, 'month' AS title, CAST(unnest(range(1, 13)) AS INT) AS code
    FROM asked
    WHERE monthly
)
SELECT request_id, 'top_' || endpoint || '_by_' || title AS analysis, code,
       CASE WHEN rivals >= minimum THEN station END AS station,
       CASE WHEN rivals >= minimum THEN trips ELSE 0 END AS trips,
       CAST(NULL AS DOUBLE) AS mean_seconds, CAST(NULL AS DOUBLE) AS mean_minutes
FROM places LEFT JOIN winners USING (request_id, endpoint, title, code)
UNION ALL
SELECT request_id, 'trips_by_' || title, code, NULL, count(*), NULL, NULL
FROM coded
WHERE title IN ('age', 'user_type')
GROUP BY request_id, title, code
UNION ALL
SELECT request_id, 'mean_duration_by_' || title, code, NULL, NULL,
       avg(travel_seconds), avg(travel_seconds) / 60
FROM coded
WHERE title IN ('age', 'user_type')
GROUP BY request_id, title, code
UNION ALL
SELECT request_id, 'trips_by_month', code, NULL, count(origin), NULL, NULL
FROM months LEFT JOIN coded USING (request_id, title, code)
GROUP BY request_id, code

WITH week AS (
    SELECT user_type, CAST(slot // 24 AS INT) AS weekday, CAST(slot % 24 AS INT) AS hour
    FROM (
        SELECT user_type, unnest(range(168)) AS slot
        FROM (SELECT DISTINCT user_type FROM valid_trips WHERE hour IS NOT NULL)
    )
)
SELECT user_type, weekday, hour, count(trip_date) AS trips,
       100 * count(trip_date) / sum(count(trip_date)) OVER (PARTITION BY user_type) AS share_pct
FROM week LEFT JOIN valid_trips USING (user_type, weekday, hour)
GROUP BY user_type, weekday, hour

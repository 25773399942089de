WITH bins AS (
    SELECT user_type,
           CAST(CASE WHEN travel_seconds < 0 THEN -1
                     WHEN travel_seconds >= 7200 THEN 120
                     ELSE travel_seconds // 300 * 5 END AS INT) AS from_minute,
           count(*) AS trips
    FROM valid_trips
    GROUP BY ALL
)
SELECT *, 100 * sum(trips) OVER (PARTITION BY user_type ORDER BY from_minute)
              / sum(trips) OVER (PARTITION BY user_type) AS cumulative_pct
FROM bins

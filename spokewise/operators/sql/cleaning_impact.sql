WITH stage_1 AS (SELECT DISTINCT * FROM valid_trips),
     stage_2 AS (SELECT * FROM stage_1 WHERE start_station <> end_station),
     stage_3 AS (SELECT * FROM stage_2 WHERE user_type <> 3),
     stage_4 AS (SELECT * FROM stage_3 WHERE travel_seconds BETWEEN 60 AND 7200)
SELECT stage, age_range, count(*) AS trips, avg(travel_seconds) AS mean_seconds
FROM (
    SELECT 0 AS stage, * FROM valid_trips
    UNION ALL SELECT 1, * FROM stage_1
    UNION ALL SELECT 2, * FROM stage_2
    UNION ALL SELECT 3, * FROM stage_3
    UNION ALL SELECT 4, * FROM stage_4
)
GROUP BY ALL

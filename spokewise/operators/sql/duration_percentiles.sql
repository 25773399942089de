WITH groups AS (
    SELECT user_type, age_range, count(*) AS trips, list_sort(list(travel_seconds)) AS seconds
    FROM valid_trips
    GROUP BY ALL
)
SELECT user_type, age_range, trips,
       seconds[(25 * trips + 99) // 100] AS p25, seconds[(50 * trips + 99) // 100] AS p50,
       seconds[(75 * trips + 99) // 100] AS p75, seconds[(99 * trips + 99) // 100] AS p99
FROM groups

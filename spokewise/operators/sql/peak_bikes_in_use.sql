WITH rides AS (
    SELECT departed_at, departed_at + to_seconds(travel_seconds) AS ended_at
    FROM current_versions
    WHERE departed_at IS NOT NULL AND travel_seconds BETWEEN 1 AND 604800
), changes AS (
    SELECT departed_at AS instant, 1 AS change FROM rides
    UNION ALL
    SELECT ended_at, -1 FROM rides
    UNION ALL
    SELECT unnest(range(date_trunc('hour', departed_at), ended_at, INTERVAL 1 HOUR)), 0 FROM rides
), levels AS (
    SELECT instant, CAST(sum(sum(change)) OVER (ORDER BY instant) AS BIGINT) AS under_way
    FROM changes
    GROUP BY instant
)
SELECT date_trunc('hour', instant) AS hour_start, under_way AS peak_trips, instant AS peak_at
FROM levels
WHERE under_way > 0
QUALIFY row_number() OVER (PARTITION BY hour_start ORDER BY under_way DESC, instant) = 1

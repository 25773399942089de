WITH monthly AS (
    SELECT start_station, CAST(date_trunc('month', trip_date) AS DATE) AS month, count(*) AS trips
    FROM valid_trips
    GROUP BY ALL
)
SELECT this.*,
       CAST(rank() OVER (PARTITION BY this.month ORDER BY this.trips DESC) AS INT) AS position,
       coalesce(previous.trips, 0) AS previous_month_trips,
       coalesce(year_ago.trips, 0) AS year_ago_trips,
       100 * (this.trips - year_ago.trips) / year_ago.trips AS growth_pct
FROM monthly AS this
LEFT JOIN monthly AS previous
    ON previous.start_station = this.start_station
   AND previous.month = this.month - INTERVAL 1 MONTH
LEFT JOIN monthly AS year_ago
    ON year_ago.start_station = this.start_station
   AND year_ago.month = this.month - INTERVAL 1 YEAR

WITH dated AS (SELECT *, CAST(month(trip_date) AS INT) AS month FROM valid_trips)
SELECT dimension, code, count(*) AS trips,
       count(DISTINCT (trip_date, user_day_code)) AS rider_days,
       count(*) / rider_days AS trips_per_rider
FROM dated UNPIVOT (code FOR dimension IN (age_range, user_type, month))
GROUP BY dimension, code

SELECT start_station, age_range, count(*) AS trips,
       sum(count(*)) OVER (PARTITION BY start_station) * sum(count(*)) OVER (PARTITION BY age_range)
           / sum(count(*)) OVER () AS expected_trips,
       count(*) / expected_trips AS lift
FROM valid_trips
WHERE age_range BETWEEN 1 AND 6
GROUP BY start_station, age_range

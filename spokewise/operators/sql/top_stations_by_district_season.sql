SELECT district, season, CAST(row_number() OVER busiest AS INT) AS position,
       start_station AS station, count(*) AS trips,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY district, season) AS share_pct
FROM valid_trips JOIN district_members ON station_id = start_station
GROUP BY district, season, start_station
WINDOW busiest AS (PARTITION BY district, season ORDER BY count(*) DESC, start_station)
QUALIFY position <= 3

WITH RECURSIVE links AS (
    SELECT DISTINCT start_station, end_station FROM valid_trips
), reach(station, other) AS (
    SELECT id, id FROM (SELECT DISTINCT unnest([start_station, end_station]) AS id FROM links)
    UNION
    SELECT station, end_station FROM reach JOIN links ON start_station = other
)
SELECT there.station, min(there.other) AS component, count(*) AS component_size
FROM reach AS there JOIN reach AS back ON back.station = there.other AND back.other = there.station
GROUP BY there.station

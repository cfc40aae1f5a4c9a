WITH paired AS (
    SELECT route_id, source, destination, avg(time_taken) AS paired_minutes
    FROM segment_time_taken
    WHERE time_taken > 0
    GROUP BY ALL
), driven AS (
    SELECT route_id, source, destination, count(*) AS legs,
           count(*) FILTER (departure_ms // 3600000 != arrival_ms // 3600000) AS hour_crossing_legs,
           avg(minutes) AS leg_minutes
    FROM segment_legs
    GROUP BY ALL
)
SELECT *, paired_minutes - leg_minutes AS bias_minutes
FROM driven LEFT JOIN paired USING (route_id, source, destination)

WITH rides AS (
    SELECT route_id, a.stop_no AS origin_no, b.stop_no AS destination_no, a.stop_id AS origin, b.stop_id AS destination,
           (b.arrival_ms - a.departure_ms) / 60000 AS minutes
    FROM trip_stop_times a JOIN trip_stop_times b USING (userid, sessionstarttime, route_id, basis)
    WHERE basis = 'observed' AND a.stop_no < b.stop_no AND a.departure_ms < b.arrival_ms
)
SELECT * EXCLUDE (minutes), count(*) AS rides, min(minutes) AS min_minutes, avg(minutes) AS mean_minutes,
       max(minutes) AS max_minutes
FROM rides
GROUP BY ALL

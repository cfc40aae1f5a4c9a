WITH seen AS (
    SELECT DISTINCT vehicle_no, route_id, stop_id, timestamp_val AS ms
    FROM stop_visits_by_hour JOIN numbered_stops USING (stop_id)
    WHERE routeid = route_id
), paused AS (
    SELECT *, ms - lag(ms) OVER (PARTITION BY vehicle_no, route_id, stop_id ORDER BY ms) AS pause FROM seen
), numbered AS (
    SELECT *, sum(if(pause <= 300000, 0, 1)) OVER (PARTITION BY vehicle_no, route_id, stop_id ORDER BY ms) AS call_no
    FROM paused
)
SELECT vehicle_no, route_id, stop_id, min(ms) AS arrival_ms, max(ms) AS departure_ms, count(*) AS pings
FROM numbered
GROUP BY vehicle_no, route_id, stop_id, call_no

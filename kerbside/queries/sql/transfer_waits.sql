WITH arriving AS (
    SELECT *, count(*) OVER (PARTITION BY route_id, stop_id) AS arrivals FROM stop_calls
), waits AS (
    SELECT stop_id, a.route_id AS from_route, b.route_id AS to_route, arrivals, a.vehicle_no, a.arrival_ms,
           min(b.departure_ms - a.arrival_ms) / 60000 AS minutes
    FROM arriving a JOIN stop_calls b USING (stop_id)
    WHERE a.route_id != b.route_id AND a.vehicle_no != b.vehicle_no
         AND b.departure_ms - a.arrival_ms BETWEEN 0 AND 1800000
    GROUP BY ALL
)
SELECT stop_id, from_route, to_route, arrivals, count(*) AS connections, avg(minutes) AS mean_wait_minutes,
       max(minutes) AS max_wait_minutes
FROM waits
GROUP BY ALL

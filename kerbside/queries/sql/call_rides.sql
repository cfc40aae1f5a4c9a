SELECT vehicle_no, route_id, stop_id AS source, lead(stop_id) OVER w AS destination, departure_ms,
       lead(c.arrival_ms) OVER w AS arrival_ms
FROM stop_calls c
WINDOW w AS (PARTITION BY vehicle_no, route_id ORDER BY c.arrival_ms, stop_id)
QUALIFY lead(c.arrival_ms) OVER w - departure_ms BETWEEN 1 AND 1800000

SELECT *, (arrival_ms - departure_ms) / 60000 AS minutes
FROM call_rides SEMI JOIN route_stop_sequence USING (route_id, source, destination)
WHERE source != destination

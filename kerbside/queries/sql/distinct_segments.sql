SELECT DISTINCT route_id, source, destination FROM route_stop_sequence
WHERE source != '' AND destination != '' AND source != destination

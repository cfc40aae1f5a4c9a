SELECT problem, id, count(*) AS occurrences FROM (
    SELECT 'unknown_route' AS problem, routeid AS id FROM dispatch_ingest ANTI JOIN route_raw ON routeid = route_id
    UNION ALL SELECT 'silent_vehicle', userid FROM dispatch_ingest ANTI JOIN gps_ingest ON userid = vehicle_no
    UNION ALL SELECT 'undispatched_vehicle', vehicle_no FROM gps_ingest ANTI JOIN dispatch_ingest ON userid = vehicle_no
    UNION ALL SELECT 'unknown_stop', stop_id FROM numbered_stops ANTI JOIN stop_raw USING (stop_id)
    UNION ALL SELECT 'unserved_stop', stop_id FROM stop_raw ANTI JOIN numbered_stops USING (stop_id)
    UNION ALL SELECT 'unplaced_stop', stop_id FROM stop_raw ANTI JOIN placed_stops USING (stop_id)
)
WHERE id != ''
GROUP BY ALL

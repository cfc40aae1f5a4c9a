SELECT vehicle_no, "timestamp", latitude, longitude, stop_id, name, distance,
       coalesce(distance < 0.03, false) AS is_stop
FROM gps_ingest LEFT JOIN nearest_stops USING (latitude, longitude)

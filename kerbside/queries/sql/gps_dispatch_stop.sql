SELECT sessionstarttime, sessionendtime, routeid, longitude, latitude, "timestamp", vehicle_no,
       stop_id, name, lat_stop, lon_stop, distance
FROM dispatch_gps_interval_join LEFT JOIN nearest_stops USING (latitude, longitude)

SELECT userid, sessionstarttime, routeid AS route_id, "timestamp", latitude, longitude
FROM dispatch_session_upsert
JOIN gps_clean_fixes ON userid = vehicle_no AND "timestamp" BETWEEN sessionstarttime AND sessionendtime
